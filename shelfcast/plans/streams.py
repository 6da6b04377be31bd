"""Streaming queries that each process their source from the beginning until all available data is consumed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.sources.scratch import new_scratch_path
from shelfcast.sources.tables import (
    PANEL_SCHEMA,
    UPDATE_SCHEMA,
    demand_panel,
    issued_forecasts,
    table_path,
)
from shelfcast.streaming.monitoring import FeedQuality, SpikeAlerts
from shelfcast.streaming.months import CurrentMonths, ForecastAccuracy, MonthlyTotals
from shelfcast.streaming.series_state import SeriesState
from shelfcast.streaming.view import file_stream


def _read_update_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return file_stream(spark, table_path(data_dir, "panel_updates"), UPDATE_SCHEMA)


def stream_panel_upsert(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Return the current version of every monthly record in the update feed."""
    return CurrentMonths(
        spark, store_dir or new_scratch_path(spark, "current-months")
    ).catch_up(_read_update_stream(spark, data_dir))


def stream_monthly_totals(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Aggregate totals per product and month, retracting superseded and withdrawn volumes."""
    return MonthlyTotals(
        spark, store_dir or new_scratch_path(spark, "monthly-totals")
    ).catch_up(_read_update_stream(spark, data_dir))


def stream_quality_monitor(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Count duplicate deliveries, late arrivals, missing fields and invalid values in the feed per day."""
    return FeedQuality(
        spark, store_dir or new_scratch_path(spark, "feed-quality")
    ).catch_up(_read_update_stream(spark, data_dir))


def stream_forecast_accuracy(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Compute error metrics for published forecasts against the actuals in the feed."""
    view = ForecastAccuracy(
        spark,
        store_dir or new_scratch_path(spark, "live-accuracy"),
        issued_forecasts(spark, data_dir),
    )
    return view.catch_up(_read_update_stream(spark, data_dir))


def stream_spike_alerts(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Return the updates whose volume exceeds the spike threshold of their series."""
    view = SpikeAlerts(
        spark,
        store_dir or new_scratch_path(spark, "spike-alerts"),
        demand_panel(spark, data_dir),
    )
    return view.catch_up(_read_update_stream(spark, data_dir))


def stream_series_state(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Stream the panel and track the latest month, trailing mean and current zero streak of each series."""
    stream_df = file_stream(spark, table_path(data_dir, "demand_panel"), PANEL_SCHEMA)
    return SeriesState(
        spark, store_dir or new_scratch_path(spark, "series-state")
    ).catch_up(stream_df)
