"""Top-k reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, k: int, *order_by: Column | str) -> DataFrame:
    """Return the top ``k`` rows, with their 1-based rank in a leading ``place`` column.

    Each task keeps only its local top ``k``, and the ranking window runs on just the final ``k`` rows.
    """
    rank = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(k).select(rank.alias("place"), "*")
