"""Exact distribution statistics: moments, percentiles, histograms and drift.

Rows are reduced to value counts first, so duplicate values add no cost. Percentiles come from cumulative
sums of the counts, which are distributed across tasks when cardinality is high.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.columns import explode_records, column, numeric_columns
from shelfcast.operators.groups import (
    Grouping,
    Groups,
    percentile_columns,
    rank_values,
    value_counts,
)
from shelfcast.operators.panel import Panel
from shelfcast.operators.splits import TEST, holdout_conditions
from shelfcast.sources.scratch import checkpoint

# Default percentiles for a distribution summary.
PERCENTS = (1, 5, 10, 25, 50, 75, 90, 95, 99)


def unpivot_columns(
    df: DataFrame, value_cols: Sequence[str], name_col: str, *id_cols: Column
) -> DataFrame:
    """Unpivot ``value_cols`` to long format, with the column name in ``name_col`` and a double ``value``."""
    return df.select(
        *id_cols,
        explode_records(
            {name_col: F.lit(c), "value": column(c).cast("double")} for c in value_cols
        ),
    )


def describe_groups(
    df: DataFrame,
    keys: Sequence[str],
    value: Column,
    percentiles: Sequence[int] = PERCENTS,
) -> DataFrame:
    """Compute per-group count, mean, sample standard deviation, min, max, percentiles, skewness and zero rate.

    Skewness is the population skewness. Nulls are ignored, except in the denominator of the zero rate.
    """
    x = F.col("value")
    count = F.col("count")
    n = F.max("n_values")
    deviation = x - F.col("_sum") / F.nullif(F.col("n_values"), F.lit(0))
    sum_squares = F.sum(count * deviation**2)
    sum_cubes = F.sum(count * deviation**3)
    has_variance = F.min(x) < F.max(x)

    def summarise(counts: DataFrame, groups: Groups) -> DataFrame:
        return (
            rank_values(counts, groups, {"_sum": F.sum(x * count)})
            .groupBy(*keys)
            .agg(
                n.alias("n_values"),
                F.try_divide(F.max("_sum"), n).alias("mean_value"),
                F.when(has_variance, F.sqrt(F.try_divide(sum_squares, n - 1)))
                .when(n > 1, 0.0)
                .alias("std_value"),
                F.min(x).alias("min_value"),
                *percentile_columns(
                    {f"p{percent:02d}": percent for percent in percentiles}
                ),
                F.max(x).alias("max_value"),
                F.when(
                    has_variance, F.try_divide(F.sqrt(n) * sum_cubes, sum_squares**1.5)
                ).alias("skewness"),
                (F.sum(F.when(x == 0, count).otherwise(0)) / F.sum(count)).alias(
                    "zero_rate"
                ),
            )
        )

    counts = checkpoint(value_counts(df, keys, value))
    return Grouping.measure(counts, keys).apply(counts, summarise)


def describe(
    df: DataFrame, value: Column, percentiles: Sequence[int] = PERCENTS
) -> DataFrame:
    """Apply ``describe_groups`` to the whole DataFrame. Returns exactly one row, even for empty input."""
    summary = describe_groups(
        df.withColumn("_all", F.lit(0)), ["_all"], value, percentiles
    )
    statistics = [
        F.max(name).alias(name) for name in summary.drop("_all", "n_values").columns
    ]
    return summary.agg(
        F.coalesce(F.max("n_values"), F.lit(0)).alias("n_values"), *statistics
    )


def histogram(
    df: DataFrame, value: Column, bins: int, count_col: str = "n_rows"
) -> DataFrame:
    """Count non-null values in equal-width bins from the minimum to the maximum, including empty bins.

    The last bin includes its upper edge. If all values are equal, the range is widened by 0.5 on each side.
    """
    x = F.col("x")
    values = df.select(value.cast("double").alias("x")).where(x.isNotNull())
    low, high = values.agg(F.min(x), F.max(x)).collect()[0]
    if low is None:
        low = 0.0
        value_range = 1.0
        bin_index = F.lit(0)
        n_bins = 0
    elif low == high:
        low = low - 0.5
        value_range = 1.0
        bin_index = F.lit(bins // 2)
        n_bins = bins
    else:
        value_range, n_bins = high - low, bins
        # Multiply before dividing so that integers on a bin edge are not rounded into the wrong bin.
        bin_index = F.least(F.floor((x - low) * bins / value_range), F.lit(bins - 1))

    empty_bins = df.sparkSession.range(n_bins, numPartitions=1).select(
        "id", F.lit(0).alias("n")
    )
    bin_id = F.col("id")
    return (
        values.select(bin_index.alias("id"), F.lit(1).alias("n"))
        .unionByName(empty_bins)
        .groupBy(bin_id)
        .agg(F.sum("n").alias(count_col))
        .select(
            (bin_id + 1).cast("int").alias("bin"),
            (low + bin_id * value_range / bins).alias("lower_edge"),
            (low + (bin_id + 1) * value_range / bins).alias("upper_edge"),
            count_col,
        )
    )


def log_target_histogram(panel: Panel, bins: int = 60) -> DataFrame:
    """Compute the histogram of ln(1 + target), excluding targets of -1 or less, where it is undefined."""
    return histogram(panel.rows, F.log1p(panel.target), bins)


def covariate_shift(panel: Panel, recent_months: int = 12) -> DataFrame:
    """Compare each numeric measure's distribution in the recent months with all earlier months.

    ``max_cdf_gap`` is the exact two-sample Kolmogorov-Smirnov statistic.
    """
    measure_cols = [
        name for name in numeric_columns(panel.rows) if name in panel.measures
    ]
    x, is_recent = F.col("value"), F.col("recent")
    periods = {"earlier": ~is_recent, "recent": is_recent}
    # Null placeholders are not counted, but guarantee one output row per measure even for an empty panel.
    placeholders = F.explode(F.lit(measure_cols)).alias("column_name")
    counts = checkpoint(
        unpivot_columns(
            panel.rows,
            measure_cols,
            "column_name",
            holdout_conditions(panel, recent_months)[TEST].alias("recent"),
        )
        .unionByName(
            panel.spark.range(1).select(placeholders), allowMissingColumns=True
        )
        .groupBy("column_name", "value")
        .agg(
            *[
                F.count_if(in_period & x.isNotNull()).alias(period)
                for period, in_period in periods.items()
            ]
        )
    )

    def compare_periods(df: DataFrame, groups: Groups) -> DataFrame:
        df = groups.running_totals(
            df, ["value"], {f"up_to_{p}": F.col(p) for p in periods}
        )
        df = groups.with_aggregates(df, {f"size_{p}": F.sum(p) for p in periods})
        cdf_gap = F.try_divide("up_to_earlier", "size_earlier") - F.try_divide(
            "up_to_recent", "size_recent"
        )
        return df.groupBy("column_name").agg(
            *[F.sum(p).alias(f"n_{p}") for p in periods],
            *[
                F.try_divide(F.sum(x * F.col(p)), F.sum(p)).alias(f"mean_{p}")
                for p in periods
            ],
            F.max(F.abs(cdf_gap)).alias("max_cdf_gap"),
        )

    return Grouping.measure(counts, ["column_name"]).apply(counts, compare_periods)
