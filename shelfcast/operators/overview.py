"""Exploratory summaries of a panel's shape and date coverage.

``by_date`` is the result of ``shelfcast.operators.trends.date_totals``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.columns import any_null
from shelfcast.operators.panel import Panel


def combine_summaries(*summaries: DataFrame) -> DataFrame:
    """Merge the columns of several DataFrames into one row. Each column must have at most one non-null value."""
    unioned = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), summaries
    )
    return unioned.agg(*[F.max(name).alias(name) for name in unioned.columns])


def overview(panel: Panel, per_series: DataFrame, by_date: DataFrame) -> DataFrame:
    """Return a one-row summary: size, exact key cardinalities, date range and fraction of month-start rows.

    ``per_series`` is any DataFrame with the series keys and exactly one row per series.
    """
    roles = panel.roles
    month_start_count = F.sum(
        F.when(F.dayofmonth("date") == 1, F.col("n_rows")).otherwise(0)
    )
    key_counts = per_series.agg(
        F.lit(len(roles.cell) + len(panel.measures)).alias("n_columns"),
        F.count_distinct(roles.store).alias("n_stores"),
        F.count_distinct(roles.product).alias("n_products"),
        F.count_if(~any_null(panel.keys)).alias("n_series"),
    )
    date_stats = by_date.agg(
        F.coalesce(F.sum("n_rows"), F.lit(0)).alias("n_rows"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count("date").alias("n_dates"),
        (month_start_count / F.sum("n_rows")).alias("month_start_ratio"),
    )
    return combine_summaries(key_counts, date_stats).select(
        "n_rows", *key_counts.columns, *date_stats.columns[1:]
    )


def preview(panel: Panel, k: int = 5) -> DataFrame:
    """Return the first ``k`` rows, ordered by series and date."""
    return panel.in_order().limit(k)


def date_gaps(by_date: DataFrame) -> DataFrame:
    """Return the days since the previous date and the row count for each distinct date except the first."""
    # An unpartitioned window is safe here: there is at most one row per day, regardless of panel size.
    previous_date = F.lag("date").over(Window.orderBy("date"))
    return (
        by_date.where("date IS NOT NULL")
        .withColumn("previous_date", previous_date)
        .where("previous_date IS NOT NULL")
        .select(
            "date",
            "previous_date",
            F.datediff("date", "previous_date").alias("gap_days"),
            "n_rows",
        )
    )


def date_gap_summary(by_date: DataFrame) -> DataFrame:
    """Return one row of summary statistics for the date gaps. In a monthly panel, all gaps are 28 to 31 days."""
    gap = F.col("gap_days").cast("double")
    return date_gaps(by_date).agg(
        F.count(gap).alias("n_values"),
        F.avg(gap).alias("mean_value"),
        F.stddev_samp(gap).alias("std_value"),
        F.min(gap).alias("min_value"),
        *[
            F.percentile(gap, percent / 100).alias(f"p{percent}")
            for percent in (25, 50, 75)
        ],
        F.max(gap).alias("max_value"),
    )
