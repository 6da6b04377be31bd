"""Tests that stored tables reach the same state regardless of update order, batching or interruptions."""

import re

from pyspark.sql import functions as F

from shelfcast.jobs.consolidation import QUARANTINE, REPAIRS
from shelfcast.jobs.history import History, LagFeatures, VersionHistory
from shelfcast.jobs.publishing import PublishedForecasts
from shelfcast.operators import updates as feed
from shelfcast.plans import maintenance, maintenance_sql, quality_sql
from shelfcast.sources.keyed import KeyedTable
from shelfcast.sources.panels import open_panel
from shelfcast.sources.tables import (
    demand_panel,
    issued_forecasts,
    model_runs,
    panel_updates,
)
from tests.helpers import (
    assert_same_table,
    get_final_plan,
    make_panel,
    run_sql,
    stopping_before_commit,
    values,
)


def test_history_and_features_handle_out_of_order_batches(spark, awkward_dir, tmp_path):
    panel = demand_panel(spark, awkward_dir)
    updates = panel_updates(spark, awkward_dir)
    history = History(spark, tmp_path / "history")
    features = LagFeatures(spark, tmp_path / "features")
    history.open_with(panel)
    features.open_with(panel)
    for batch in (updates.where("update_id >= 200"), updates.where("update_id < 300")):
        history.merge(batch)
        features.refresh(history.versions_of(batch))

    assert_same_table(
        history.months(), run_sql(maintenance_sql.PANEL_UPSERT, awkward_dir)
    )
    assert_same_table(
        history.quarantine.read(), updates.where(feed.has_missing_key()).distinct()
    )
    assert_same_table(features.table.read(), feed.build_lag_table(history.panel()))
    assert features.refresh(feed.get_latest_updates(updates)).isEmpty()


def test_interrupted_merge_leaves_history_readable_and_completes_on_rerun(
    spark, awkward_dir, tmp_path
):
    panel = demand_panel(spark, awkward_dir)
    updates = panel_updates(spark, awkward_dir)

    def run_merge():
        history = History(spark, tmp_path)
        history.open_with(panel)
        history.merge(updates)

    History(spark, tmp_path).open_with(panel)
    with stopping_before_commit("months"):
        run_merge()
    assert_same_table(History(spark, tmp_path).panel().rows, panel.current().rows)
    run_merge()
    assert_same_table(
        History(spark, tmp_path).months(),
        run_sql(maintenance_sql.PANEL_UPSERT, awkward_dir),
    )


def test_apply_updates_matches_sql_upsert(spark, awkward_dir, split_groups_above):
    split_groups_above(39)
    updated = feed.apply_updates(
        demand_panel(spark, awkward_dir), panel_updates(spark, awkward_dir)
    )
    assert_same_table(
        updated.rows,
        run_sql(maintenance_sql.PANEL_UPSERT, awkward_dir).drop_columns("status"),
    )


def test_publishing_is_idempotent_and_order_independent(spark, awkward_dir, tmp_path):
    forecasts = issued_forecasts(spark, awkward_dir)
    runs = model_runs(spark, awkward_dir)
    published = PublishedForecasts(spark, tmp_path)
    for run_ids in ("5, 3, 1", "0, 99, 5", "4, 2"):
        published.publish(forecasts.where(f"run_id IN ({run_ids})"), runs)
    assert_same_table(
        published.read(), run_sql(maintenance_sql.PUBLISH_FORECASTS, awkward_dir)
    )


def test_version_history_is_batch_independent_and_supports_point_in_time_reads(
    spark, awkward_dir, tmp_path
):
    panel = demand_panel(spark, awkward_dir)
    updates = panel_updates(spark, awkward_dir)
    versions = VersionHistory(spark, tmp_path)
    versions.open_with(panel)
    for condition in ("update_id % 3 = 1", "update_id % 3 = 0", "true"):
        versions.load(updates.where(condition))
    assert_same_table(
        versions.read(), run_sql(maintenance_sql.PANEL_VERSION_HISTORY, awkward_dir)
    )

    received_times = values(updates, "received_at", "received_at")
    as_of = received_times[len(received_times) // 2]
    expected_snapshot = feed.apply_updates(
        panel, updates.where(F.col("received_at") <= as_of)
    )
    assert_same_table(versions.as_known_at(as_of).rows, expected_snapshot.rows)


def test_consolidation_writes_readable_panel_and_records_rejects_and_repairs(
    spark, small_dir, tmp_path
):
    output_dir = tmp_path / "panel"
    for _ in range(2):
        consolidated_df = maintenance.consolidate_panel(
            spark, small_dir, store_dir=str(output_dir)
        )
    with open_panel(spark, output_dir) as panel:
        assert_same_table(
            panel.rows.drop("row_id"), consolidated_df.drop("source", "repaired")
        )

    rejected_counts = dict(
        spark.read.parquet(str(output_dir / QUARANTINE))
        .groupBy("source")
        .count()
        .collect()
    )
    verdicts = run_sql(quality_sql.VALIDATE_AND_QUARANTINE, small_dir)[
        "verdict"
    ].to_pylist()
    assert (
        rejected_counts["staging"] == len(verdicts) - verdicts.count("accepted")
        and rejected_counts["upload"] > 0
    )
    repairs = spark.read.parquet(str(output_dir / REPAIRS))
    invalid = repairs.where(
        "least(price_regular, price_actual, discount_in_percent) < 0 OR discount_in_percent > 100"
    )
    assert (
        invalid.count()
        == repairs.count()
        == consolidated_df.where("repaired").count()
        > 0
    )


def test_large_feature_table_is_written_once(spark, tmp_path):
    panel = make_panel(spark, {f"P{n}": [n] * 20 for n in range(20)})
    features = LagFeatures(spark, tmp_path)
    features.table.partition_bytes = 2000
    features.open_with(panel)
    assert (
        len(list(tmp_path.rglob("_partition=*"))) > 1
        and not features.table.superseded()
    )
    assert_same_table(features.table.read(), feed.build_lag_table(panel))


def test_lag_computation_and_write_share_one_shuffle(spark, tmp_path, monkeypatch):
    original_write = KeyedTable._write_placed
    plans = []

    def capture_plan(table, df, *args):
        plans.append(get_final_plan(df))
        return original_write(table, df, *args)

    monkeypatch.setattr(KeyedTable, "_write_placed", capture_plan)
    LagFeatures(spark, tmp_path).open_with(
        make_panel(spark, {"P1": [1, 2, 3], "P2": [4, 5]})
    )
    assert [re.findall("Exchange|Sort ", plan) for plan in plans] == [
        ["Sort ", "Exchange"]
    ]


def test_lag_changes_partition_count_scales_with_stored_rows(spark, monkeypatch):
    monkeypatch.setattr(feed, "_TASK_ROWS", 2)
    stored = feed.build_lag_table(
        make_panel(spark, {f"P{n}": [1, 2] for n in range(20)})
    )
    updates = stored.where("volume = 2").selectExpr(
        "agency", "sku", "date", "3D AS volume", "false AS withdrawn"
    )
    changes = feed.lag_changes(stored, updates)
    assert changes.rdd.getNumPartitions() == 21
    assert (
        changes.select("change_type", "volume", "lag_1").collect()
        == [("update", 3, 1)] * 20
    )
