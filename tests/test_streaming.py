"""Test that streaming tables match the batch results across multiple micro-batches, a failure and restarts."""

import pyarrow.parquet as pq
import pytest

from shelfcast.operators import groups
from shelfcast.operators.updates import has_missing_key
from shelfcast.plans import streams, streams_sql
from shelfcast.sources.tables import (
    PANEL_SCHEMA,
    UPDATE_SCHEMA,
    demand_panel,
    issued_forecasts,
    panel_updates,
    table_path,
)
from shelfcast.streaming.monitoring import FeedQuality, SpikeAlerts
from shelfcast.streaming.months import CurrentMonths, ForecastAccuracy, MonthlyTotals
from shelfcast.streaming.series_state import SeriesState
from shelfcast.streaming.view import file_stream
from tests.helpers import assert_same_table, run_sql, stopping_before_commit

SCHEMAS = {"panel_updates": UPDATE_SCHEMA, "demand_panel": PANEL_SCHEMA}

# Test cases: (view class, static inputs, source table, last table written per batch, SQL for the expected result).
VIEWS = [
    (CurrentMonths, [], "panel_updates", "months", streams_sql.STREAM_PANEL_UPSERT),
    (MonthlyTotals, [], "panel_updates", "totals", streams_sql.STREAM_MONTHLY_TOTALS),
    (FeedQuality, [], "panel_updates", "days", streams_sql.STREAM_QUALITY_MONITOR),
    (
        ForecastAccuracy,
        [issued_forecasts],
        "panel_updates",
        "metrics",
        streams_sql.STREAM_FORECAST_ACCURACY,
    ),
    (
        SpikeAlerts,
        [demand_panel],
        "panel_updates",
        "alerts",
        streams_sql.STREAM_SPIKE_ALERTS,
    ),
    (SeriesState, [], "demand_panel", "states", streams_sql.STREAM_SERIES_STATE),
]


@pytest.mark.parametrize(
    ("view", "static", "source", "last_table", "sql"),
    VIEWS,
    ids=[v[0].__name__ for v in VIEWS],
)
def test_restarts_process_rows_exactly_once(
    spark, awkward_dir, tmp_path, view, static, source, last_table, sql
):
    source_table = pq.read_table(table_path(awkward_dir, source))
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def write_batch_and_restart(index):
        pq.write_table(
            source_table.take(list(range(index, source_table.num_rows, 3))),
            input_dir / f"{index}.parquet",
        )
        restarted_view = view(
            spark,
            tmp_path / "view",
            *[load_table(spark, awkward_dir) for load_table in static],
        )
        return restarted_view.catch_up(
            file_stream(spark, input_dir, SCHEMAS[source], batch_files=1)
        )

    write_batch_and_restart(0)
    with stopping_before_commit(last_table):
        write_batch_and_restart(1)
    assert_same_table(write_batch_and_restart(2), run_sql(sql, awkward_dir))


def test_accuracy_is_unchanged_when_batch_exceeds_broadcast_limit(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(groups, "MAX_BROADCAST_ROWS", 1)
    metrics_df = streams.stream_forecast_accuracy(spark, awkward_dir)
    assert_same_table(
        metrics_df, run_sql(streams_sql.STREAM_FORECAST_ACCURACY, awkward_dir)
    )


def test_running_stream_quarantines_updates_with_missing_keys_once(
    spark, awkward_dir, tmp_path
):
    view = CurrentMonths(spark, tmp_path)
    query = view.follow(
        file_stream(spark, table_path(awkward_dir, "panel_updates"), UPDATE_SCHEMA),
        "1 second",
    )
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    missing_key_df = (
        panel_updates(spark, awkward_dir).where(has_missing_key()).distinct()
    )
    quarantine_df = view.quarantine.read()
    assert_same_table(quarantine_df, missing_key_df.select(*quarantine_df.columns))
