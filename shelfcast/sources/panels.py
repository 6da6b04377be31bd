"""Load a job's input panel from CSV or Parquet."""

from __future__ import annotations

from contextlib import AbstractContextManager, nullcontext

from pyspark.sql import SparkSession

from shelfcast.operators.cleaning import parse_panel
from shelfcast.operators.panel import Panel
from shelfcast.settings import Roles
from shelfcast.sources.csv import csv_panel


def open_panel(
    spark: SparkSession,
    path: str,
    roles: Roles = Roles(),
    *,
    strict: bool = True,
    multiline: bool = False,
) -> AbstractContextManager[Panel]:
    """Open the panel at ``path`` as a context manager. Reads Parquet if the path ends in ``.parquet``, else CSV.

    Fails if the path or a required column is missing. If ``strict``, also fails on malformed lines or invalid dates.
    """
    path = str(path).rstrip("/")
    if path.endswith(".parquet"):
        return nullcontext(
            Panel(parse_panel(spark.read.parquet(path), roles, strict), roles)
        )
    return csv_panel(spark, path, roles, strict=strict, multiline=multiline)
