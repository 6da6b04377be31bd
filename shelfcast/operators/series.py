"""Per-series statistics: length, gaps, zero runs and demand pattern."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from shelfcast.functions.calendar import day_literal, month_index, months_spanned
from shelfcast.functions.columns import explode_records
from shelfcast.functions.metrics import share
from shelfcast.functions.numeric import checked_int
from shelfcast.operators.distribution import describe_groups, histogram, unpivot_columns
from shelfcast.operators.groups import Groups
from shelfcast.operators.panel import Panel
from shelfcast.sources.scratch import checkpoint

# Series lengths, in months, below which forecasting gets difficult.
SHORT_MONTHS = (4, 8, 12)

# Zero-run length thresholds to report. A series that reaches the first is classified as dormant.
DORMANT_RUNS = (12, 24)


def _calendar_months(panel: Panel) -> Column:
    return months_spanned(day_literal(panel.first_date), day_literal(panel.last_date))


def lengths(panel: Panel) -> DataFrame:
    """Return the first date, last date, row count and distinct month count of each series.

    Months are tracked in a bitmap which, unlike a distinct count, allows partial aggregation before the shuffle.
    """
    bitmaps_df = (
        panel.rows.withColumn("_month", month_index(panel.day))
        .groupBy(*panel.keys, F.expr("_month div 64"))
        .agg(
            F.min(panel.day).alias("first_date"),
            F.max(panel.day).alias("last_date"),
            F.count("*").alias("n_rows"),
            F.bit_or(F.expr("shiftleft(1L, _month % 64)")).alias("months"),
        )
    )
    return bitmaps_df.groupBy(*panel.keys).agg(
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        F.sum("n_rows").alias("n_rows"),
        F.coalesce(F.sum(F.bit_count("months")), F.lit(0)).alias("n_months"),
    )


def coverage(panel: Panel) -> DataFrame:
    """Return each series' length and its missing month counts over the panel's calendar and its own date range."""
    series_span = months_spanned(F.col("first_date"), F.col("last_date"))
    n_months = F.col("n_months")
    return lengths(panel).withColumns(
        {
            "n_missing_months": _calendar_months(panel) - n_months,
            "n_inner_missing": series_span - n_months,
        }
    )


def length_histogram(per_series: DataFrame, bins: int = 20) -> DataFrame:
    """Build a histogram of series length in months from the output of ``lengths`` or ``structure``."""
    return histogram(
        checkpoint(per_series.select("n_months")), F.col("n_months"), bins, "n_series"
    )


def compute_activity_stats(panel: Panel) -> DataFrame:
    """Compute zero-run and sales statistics per series in a single shuffle; select the columns you need.

    A null or negative volume ends a zero run, but a missing month does not. If several runs tie for
    longest, the earliest is reported. A sale is a volume above 0.
    """
    is_zero = panel.target.eqNullSafe(0)
    sale_volume = F.when(panel.target > 0, panel.target)
    month = F.trunc(panel.day, "month")

    def flag_month_start(window: WindowSpec) -> dict[str, Column]:
        return {
            "_starts_month": month.isNotNull()
            & ~month.eqNullSafe(F.lag(month).over(window))
        }

    def aggregate_series(df: DataFrame, groups: Groups) -> DataFrame:
        df = groups.running_totals(df, panel.order, {"_breaks": (~is_zero).cast("int")})
        df = groups.windowed(df, panel.order, flag_month_start, before=1, after=0)
        # Gaps and islands: the running count of non-zero rows identifies each zero run. Other rows get a null run ID.
        runs_df = df.groupBy(
            *panel.keys, F.when(is_zero, F.col("_breaks")).alias("run")
        ).agg(
            F.count("*").alias("size"),
            F.count_if("_starts_month").alias("n_months"),
            F.min(panel.day).alias("start"),
            F.max(panel.day).alias("end"),
            F.count(sale_volume).alias("n_sales"),
            F.avg(sale_volume).alias("mean_sale"),
            F.stddev_pop(sale_volume).alias("std_sale"),
            F.max(F.when(sale_volume.isNotNull(), panel.day)).alias("last_sale_date"),
        )
        is_zero_run = F.col("run").isNotNull()
        return runs_df.groupBy(*panel.keys).agg(
            F.sum("size").alias("n_rows"),
            F.sum("n_months").alias("n_months"),
            F.sum(F.when(is_zero_run, F.col("size")).otherwise(0)).alias("n_zeros"),
            F.max(
                F.when(is_zero_run, F.struct("size", -F.col("run"), "start", "end"))
            ).alias("longest"),
            *[
                F.max(name).alias(name)
                for name in ("n_sales", "mean_sale", "std_sale", "last_sale_date")
            ],
        )

    max_streak = F.coalesce("longest.size", F.lit(0))
    return panel.series.apply(
        panel.rows.select(*panel.ids, panel.target), aggregate_series
    ).select(
        *panel.keys,
        "n_rows",
        "n_months",
        (F.col("n_zeros") / F.col("n_rows")).alias("zero_rate"),
        checked_int(max_streak).alias("max_zero_streak"),
        F.col("longest.start").alias("streak_start"),
        F.col("longest.end").alias("streak_end"),
        F.when(max_streak >= DORMANT_RUNS[0], "dormant")
        .when(max_streak > 0, "intermittent")
        .otherwise("regular")
        .alias("segment"),
        "n_sales",
        F.try_divide("n_rows", "n_sales").alias("rows_per_sale"),
        "mean_sale",
        (F.col("std_sale") / F.col("mean_sale")).alias("sale_cv"),
        "last_sale_date",
    )


def compute_intermittency(panel: Panel) -> DataFrame:
    """Return the zero rate and longest zero run of each series."""
    columns = ("n_rows", "zero_rate", "max_zero_streak", "streak_start", "streak_end")
    return compute_activity_stats(panel).select(*panel.keys, *columns)


def segment_series(panel: Panel) -> DataFrame:
    """Classify each series as regular, intermittent or dormant, and report its sales frequency and variability."""
    columns = (
        "segment",
        "n_sales",
        "rows_per_sale",
        "mean_sale",
        "sale_cv",
        "last_sale_date",
    )
    return compute_activity_stats(panel).select(*panel.keys, *columns)


def structure(panel: Panel) -> DataFrame:
    """Compute the four per-series metrics used by ``structure_summary`` and ``threshold_counts``."""
    n_missing = (_calendar_months(panel) - F.col("n_months")).alias("n_missing_months")
    return compute_activity_stats(panel).select(
        *panel.keys, "n_months", n_missing, "zero_rate", "max_zero_streak"
    )


def structure_summary(per_series: DataFrame) -> DataFrame:
    """Summarise the distribution of each ``structure`` metric across series."""
    long_df = unpivot_columns(
        per_series,
        ["n_months", "n_missing_months", "zero_rate", "max_zero_streak"],
        "measure",
    )
    summary_df = describe_groups(long_df, ["measure"], F.col("value"))
    return summary_df.withColumnRenamed("n_values", "n_series").drop(
        "skewness", "zero_rate"
    )


def finding_conditions() -> dict[str, Column]:
    """Return the predicates on ``structure`` columns that flag a series for special handling."""
    return {
        **{
            f"shorter_than_{months}": F.col("n_months") < months
            for months in SHORT_MONTHS
        },
        "has_missing_month": F.col("n_missing_months") > 0,
        **{
            f"dormant_{run_length}": F.col("max_zero_streak") >= run_length
            for run_length in DORMANT_RUNS
        },
    }


def threshold_counts(per_series: DataFrame) -> DataFrame:
    """Return the count and share of series in ``structure`` that match each finding."""
    return per_series.agg(
        explode_records(
            {
                "finding": F.lit(name),
                "n_series": F.count_if(condition),
                "share": share(F.count_if(condition)),
            }
            for name, condition in finding_conditions().items()
        )
    )
