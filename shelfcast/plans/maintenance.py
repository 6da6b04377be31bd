"""Queries that keep the stored history, features and forecasts up to date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.jobs.consolidation import run_consolidation
from shelfcast.jobs.history import History, LagFeatures, VersionHistory
from shelfcast.jobs.publishing import PublishedForecasts
from shelfcast.operators.publishing import audit_runs
from shelfcast.operators.updates import get_latest_updates
from shelfcast.sources.csv import replace_csv
from shelfcast.sources.scratch import new_scratch_path
from shelfcast.sources.tables import (
    demand_panel,
    issued_forecasts,
    model_runs,
    panel_csv_lines,
    panel_staging,
    panel_updates,
)


def panel_csv_export(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Export the panel as the input CSV for the train, forecast and exploration jobs, and read it back."""
    return replace_csv(
        demand_panel(spark, data_dir).rows,
        store_dir or new_scratch_path(spark, "panel-export"),
    )


def panel_upsert(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Initialize the history table, merge the feed's inserts, updates and deletes, and return the result."""
    history = History(spark, store_dir or new_scratch_path(spark, "history"))
    history.open_with(demand_panel(spark, data_dir))
    history.merge(panel_updates(spark, data_dir))
    return history.months()


def panel_version_history(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Write and return every version of each monthly record with its validity period (SCD Type 2)."""
    versions = VersionHistory(spark, store_dir or new_scratch_path(spark, "versions"))
    versions.open_with(demand_panel(spark, data_dir))
    versions.load(panel_updates(spark, data_dir))
    return versions.read()


def consolidate_panel(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Merge the history, update feed, staging data and uploads into one cleaned CSV panel, and return it."""
    sources = (
        reader(spark, data_dir)
        for reader in (demand_panel, panel_updates, panel_staging, panel_csv_lines)
    )
    return run_consolidation(
        *sources, store_dir or new_scratch_path(spark, "consolidated")
    )


def incremental_feature_refresh(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Initialize the lag feature table, refresh the series affected by the feed, and return the changed rows."""
    features = LagFeatures(spark, store_dir or new_scratch_path(spark, "lag-features"))
    features.open_with(demand_panel(spark, data_dir))
    return features.refresh(get_latest_updates(panel_updates(spark, data_dir)))


def publish_forecasts(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Load all finished runs into the table of current forecasts, and return it."""
    published = PublishedForecasts(
        spark, store_dir or new_scratch_path(spark, "published")
    )
    published.publish(issued_forecasts(spark, data_dir), model_runs(spark, data_dir))
    return published.read()


def run_manifest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each run's manifest can be parsed and its forecasts cover the declared horizons."""
    return audit_runs(model_runs(spark, data_dir), issued_forecasts(spark, data_dir))
