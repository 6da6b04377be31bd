"""Data quality checks and ingestion for unvalidated data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.columns import column, numeric_columns
from shelfcast.jobs.intake import ingest_uploads, validate_staged
from shelfcast.operators import cleaning, overview, quality, uploads
from shelfcast.operators.panel import Panel
from shelfcast.operators.trends import date_totals
from shelfcast.settings import Roles
from shelfcast.sources.scratch import new_scratch_path
from shelfcast.sources.tables import panel_csv_lines, panel_staging


def _load_staged_panel(spark: SparkSession, data_dir: str) -> Panel:
    return Panel(cleaning.parse_panel(panel_staging(spark, data_dir)))


def panel_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the staged panel: shape, key cardinalities, date range and share of month-start rows."""
    panel = _load_staged_panel(spark, data_dir)
    return overview.overview(
        panel, panel.rows.select(*panel.keys).distinct(), date_totals(panel)
    )


def column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type and non-null count of each staged column after parsing."""
    stats_df = quality.column_stats(_load_staged_panel(spark, data_dir).rows)
    return stats_df.select("position", "column_name", "column_type", "n_values")


def date_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gaps in days between consecutive distinct dates, which show the actual granularity."""
    return overview.date_gaps(date_totals(_load_staged_panel(spark, data_dir)))


def date_gap_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the date gaps in one row: count, mean, standard deviation, min, max and quartiles."""
    return overview.date_gap_summary(date_totals(_load_staged_panel(spark, data_dir)))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null keys, invalid dates, duplicate keys and out-of-range prices or discounts."""
    return quality.quality_report(panel_staging(spark, data_dir))


def missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank columns by their number of missing or unparseable values, highest first."""
    panel = _load_staged_panel(spark, data_dir)
    return quality.missing_values(
        quality.column_stats(panel.rows.drop(panel.roles.arrival))
    )


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate (store, product, date) keys and flag those with conflicting volumes."""
    return quality.duplicate_keys(panel_staging(spark, data_dir))


def negative_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count negative values per numeric column."""
    panel = _load_staged_panel(spark, data_dir)
    numeric_cols = numeric_columns(panel.rows.drop(*panel.ids))
    return quality.negative_values(
        quality.column_stats(panel.rows.select(*map(column, numeric_cols)))
    )


def invalid_discount_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five rows with a discount above 100 percent, as examples for the data owner."""
    return quality.invalid_discounts(panel_staging(spark, data_dir))


def preprocess_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse dates and volumes in the staged rows, defaulting missing or unparseable volumes to 0."""
    return cleaning.preprocess(panel_staging(spark, data_dir))


def validate_and_quarantine(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Write the clean panel and quarantine table, then read both back and return each row's validation result."""
    outputs = validate_staged(
        panel_staging(spark, data_dir),
        store_dir or new_scratch_path(spark, "validated"),
    )
    accepted_df = outputs.accepted.withColumn("verdict", F.lit(cleaning.ACCEPTED))
    roles = Roles()
    return accepted_df.unionByName(cleaning.parse_panel(outputs.quarantine)).select(
        roles.arrival, *roles.required, "verdict"
    )


def csv_ingest(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Load uploaded CSV files with differing headers into one typed table, quarantining invalid lines."""
    return ingest_uploads(
        panel_csv_lines(spark, data_dir),
        store_dir or new_scratch_path(spark, "uploads"),
    ).accepted


def csv_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each uploaded file for the required columns and count its malformed lines."""
    return uploads.audit_files(panel_csv_lines(spark, data_dir))
