"""Intermittent demand forecasting with the TSB method of Teunter, Syntetos and Babai (2011)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.metrics import total
from shelfcast.operators.panel import Panel


def intermittent_forecast(panel: Panel, smoothing: float = 0.1) -> DataFrame:
    """Forecast each series that contains a zero as smoothed sale probability times smoothed sale size.

    Exponential smoothing starts at the first sale. Every later row updates the probability and every later
    sale updates the size, so each is a weighted sum over the sales, with weights that decay at each update.
    """
    is_sale = panel.target > 0
    full_window = panel.by_month.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    running_window = panel.by_month.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    counts = {
        "_rows_since": F.count("*").over(full_window)
        - F.count("*").over(running_window),
        "_sales_since": F.count_if(is_sale).over(full_window)
        - F.count_if(is_sale).over(running_window),
        "_sales": F.count_if(is_sale).over(running_window),
    }
    is_first_sale = F.col("_sales") == 1
    weight = F.when(is_sale, F.when(is_first_sale, 1.0).otherwise(smoothing))
    return (
        panel.current(panel.series)
        .rows.where(panel.target.isNotNull())
        .withColumns(counts)
        .groupBy(*panel.keys)
        .agg(
            F.max(panel.day).alias("origin_date"),
            total(weight * F.pow(1 - smoothing, "_rows_since")).alias("p_sale"),
            F.sum(weight * F.pow(1 - smoothing, "_sales_since") * panel.target).alias(
                "sale_size"
            ),
            F.bool_or(panel.target == 0).alias("has_zero"),
        )
        .where("has_zero")
        .drop("has_zero")
        .withColumn(
            "y_pred", F.coalesce(F.col("p_sale") * F.col("sale_size"), F.lit(0.0))
        )
    )
