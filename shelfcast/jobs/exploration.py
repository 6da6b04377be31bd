"""Exploratory data analysis of a panel, written as one Parquet table per report.

The panel is aggregated per series, per date and per column. Most reports are then derived from those
materialized summaries to avoid rescanning the panel.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.columns import explode_records
from shelfcast.operators import (
    baselines,
    distribution,
    overview,
    quality,
    series,
    spikes,
    trends,
)
from shelfcast.operators.panel import Panel
from shelfcast.session import map_concurrently, run_concurrently
from shelfcast.settings import Roles
from shelfcast.sources.csv import CsvPanel
from shelfcast.sources.files import write_parquet
from shelfcast.sources.panels import open_panel
from shelfcast.sources.versions import resolve_committed_path, replacing

# Findings and checks included in the headline summary, mapped to their output column names.
_HEADLINE_GAPS = {"has_missing_month": "series_with_gaps"}
_HEADLINE_DORMANCY = {
    f"dormant_{length}": f"dormant_{length}" for length in series.DORMANT_RUNS
}
_HEADLINE_CHECKS = {
    "duplicate_key": "duplicate_rows",
    "negative_price": "negative_prices",
    "discount_over_100": "discounts_over_100",
}


class Report(NamedTuple):
    """A report table definition and the downstream reports built from its materialized output."""

    name: str
    build: Callable[[Any], DataFrame]
    derived: Sequence[Report] = ()


def _build_reports(panel: Panel) -> list[Report]:
    roles = panel.roles
    structure_reports = [
        Report("series_summary", series.structure_summary),
        Report("series_threshold_counts", series.threshold_counts),
        Report("series_length_histogram", series.length_histogram),
    ]
    spike_reports = [
        Report("spike_summary", spikes.spike_summary),
        Report("top_spiky_series", lambda stats: spikes.spikiest(stats, panel.keys)),
    ]
    date_reports = [
        Report("monthly_trend", trends.monthly_trend),
        Report("month_seasonality", trends.month_seasonality),
        Report("season_totals", trends.season_totals),
        Report("date_gap_summary", overview.date_gap_summary),
    ]
    col_reports = [
        Report("missing_values", quality.missing_values),
        Report("negative_values", quality.negative_values),
    ]
    reports = [
        Report("series_structure", series.structure, structure_reports),
        Report("spike_stats", spikes.spike_stats, spike_reports),
        Report("date_totals", trends.date_totals, date_reports),
        Report(
            "column_types",
            lambda p: quality.column_stats(p.rows.drop(roles.arrival)),
            col_reports,
        ),
        Report("baseline_comparison", baselines.baseline_comparison),
        Report(
            "volume_distribution", lambda p: distribution.describe(p.rows, p.target)
        ),
        Report("top_product_store_history", trends.top_product_store_history),
        Report("quality_report", lambda p: quality.quality_report(p.rows, roles)),
        Report("log_volume_histogram", distribution.log_target_histogram),
        Report("top_series_history", trends.top_series_history),
        Report("preview", overview.preview),
    ]
    if {roles.discount, roles.arrival} <= set(panel.rows.columns):
        reports.append(
            Report(
                "invalid_discounts", lambda p: quality.invalid_discounts(p.rows, roles)
            )
        )
    if isinstance(panel, CsvPanel):
        reports.append(Report("file_faults", _count_file_errors))
    return reports


def _count_file_errors(panel: CsvPanel) -> DataFrame:
    counts = [
        {"fault": F.lit(name), "n_rows": F.lit(count).cast("bigint")}
        for name, count in panel.faults.items()
    ]
    return panel.spark.range(1).select(explode_records(counts))


def _write_reports(
    spark: SparkSession,
    reports: Sequence[Report],
    source: Panel | DataFrame,
    output_dir: str,
) -> dict[str, DataFrame]:
    """Write the reports concurrently and return their tables, including derived reports, keyed by name."""

    def write_report(report: Report) -> dict[str, DataFrame]:
        report_df = write_parquet(report.build(source), f"{output_dir}/{report.name}")
        return {
            report.name: report_df,
            **_write_reports(spark, report.derived, report_df, output_dir),
        }

    return {
        name: df
        for tables in map_concurrently(spark, write_report, reports)
        for name, df in tables.items()
    }


def _pivot_report(
    df: DataFrame, key_col: str, value_col: str, aliases: Mapping[str, str]
) -> DataFrame:
    return df.select(
        *[
            F.when(F.col(key_col) == key, F.col(value_col)).alias(name)
            for key, name in aliases.items()
        ]
    )


def _build_headline_summary(
    overview_df: DataFrame, tables: Mapping[str, DataFrame]
) -> DataFrame:
    findings = tables["series_threshold_counts"]
    return overview.combine_summaries(
        overview_df.select(
            "n_rows",
            "n_stores",
            "n_products",
            "n_series",
            "n_dates",
            "first_date",
            "last_date",
        ),
        _pivot_report(findings, "finding", "n_series", _HEADLINE_GAPS),
        tables["volume_distribution"].select("zero_rate", "skewness"),
        _pivot_report(findings, "finding", "n_series", _HEADLINE_DORMANCY),
        tables["spike_summary"],
        _pivot_report(
            tables["quality_report"], "check_name", "n_rows", _HEADLINE_CHECKS
        ),
    )


def explore(panel: Panel, report_dir: str) -> DataFrame:
    """Write all reports to ``report_dir``, replacing any previous run, and return a one-row headline summary.

    Fails if a series key is null.
    """
    spark = panel.spark
    # Compute the panel statistics up front so that the concurrent reports don't each recompute them.
    run_concurrently(
        spark,
        lambda: quality.require_non_null_keys(panel.rows, panel.roles),
        panel.measure,
    )

    with replacing(spark, report_dir) as run_dir:
        tables = _write_reports(spark, _build_reports(panel), panel, run_dir)
        overview_df = overview.overview(
            panel, tables["series_structure"], tables["date_totals"]
        )
        write_parquet(
            _build_headline_summary(
                write_parquet(overview_df, f"{run_dir}/overview"), tables
            ),
            f"{run_dir}/headline",
        )
    return read_report(spark, report_dir, "headline")


def run_exploration(
    spark: SparkSession,
    data_path: str,
    report_dir: str,
    *,
    roles: Roles = Roles(),
    multiline: bool = False,
) -> DataFrame:
    """Run ``explore`` on a CSV or Parquet panel.

    Unparseable dates become null and appear in the quality report. For CSV input, ``file_faults`` also counts them,
    along with unparseable numbers and malformed lines. Malformed lines are excluded from the analysis.
    """
    with open_panel(
        spark, data_path, roles, strict=False, multiline=multiline
    ) as panel:
        return explore(panel, report_dir)


def read_report(spark: SparkSession, report_dir: str, name: str) -> DataFrame:
    """Read a report table from the latest committed run."""
    return spark.read.parquet(f"{resolve_committed_path(spark, report_dir)}/{name}")
