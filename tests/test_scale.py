"""Tests for physical query plans and data skew handling."""

import re
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from shelfcast import Panel, TrainingSettings
from shelfcast.operators import groups
from shelfcast.operators.features import build_features
from shelfcast.operators.groups import Grouping
from shelfcast.operators.samples import select_samples_and_origins, select_origins
from shelfcast.operators.spikes import spike_stats
from shelfcast.plans import accuracy, demand, exploration, features
from shelfcast.settings import HISTORY_ONLY
from shelfcast.sources.tables import demand_panel
from tests.helpers import assert_same_table, get_final_plan, make_df, make_panel


def origins(spark, data_dir):
    panel = demand_panel(spark, data_dir)
    return select_origins(
        build_features(panel, train_end=panel.months_before_end(8))
    ).rows


@pytest.mark.parametrize(
    "query",
    [
        features.build_features,
        features.training_table,
        origins,
        features.store_level_features,
        exploration.series_intermittency,
        exploration.spike_stats,
        demand.fill_month_gaps,
        demand.intermittent_demand_forecast,
        demand.store_assortment,
    ],
)
def test_per_series_queries_use_one_shuffle_and_no_joins_or_python_udfs(
    spark, small_dir, query
):
    plan = get_final_plan(query(spark, small_dir))
    assert re.findall(r"Exchange \w+", plan) == ["Exchange hashpartitioning"]
    assert not re.search("Join|Python|Arrow", plan)


def test_scans_use_column_pruning_and_predicate_pushdown(spark, small_dir):
    assert "ReadSchema: struct<date:date,volume:double>" in get_final_plan(
        exploration.monthly_trend(spark, small_dir)
    )
    assert "GreaterThanOrEqual(date,20" in get_final_plan(
        accuracy.accuracy_by_level(spark, small_dir)
    )


def test_hot_series_is_split_across_partitions(spark, split_groups_above):
    split_groups_above(1000)
    df = spark.range(30_000).selectExpr(
        "id AS row_id",
        "'S1' AS agency",
        "'A' AS sku",
        "DATE '2020-01-01' AS date",
        "double(id) AS volume",
    )
    features_df = build_features(Panel(df), HISTORY_ONLY).rows
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        correct_lag_count = F.count_if(F.col("lag_12") == F.col("row_id") - 12)
        partition_counts = [
            n
            for _, n in features_df.groupBy(F.spark_partition_id())
            .agg(correct_lag_count)
            .collect()
        ]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sum(partition_counts) == 30_000 - 12
    assert max(partition_counts) < 10_000


def test_results_are_exact_when_hot_group_limit_is_exceeded(
    spark, awkward_dir, split_groups_above, monkeypatch
):
    expected = spike_stats(demand_panel(spark, awkward_dir)).toArrow()
    split_groups_above(5)
    monkeypatch.setattr(groups, "MAX_HOT_GROUPS", 3)
    panel = demand_panel(spark, awkward_dir)
    assert len(panel.series.hot) == 3
    assert_same_table(spike_stats(panel), expected)


def test_only_groups_above_threshold_are_hot(spark, awkward_dir, split_groups_above):
    split_groups_above(100)
    df = demand_panel(spark, awkward_dir).rows
    hot_df = df.where(Grouping.measure(df, ["agency", "sku"]).is_hot)
    assert hot_df.select("agency", "sku").distinct().collect() == [("A", "P")]


def test_size_estimates_classify_groups_near_default_threshold(spark):
    df = spark.range(600_000).selectExpr(
        "CASE WHEN id < 120000 THEN NULL WHEN id < 200000 THEN 0 ELSE id END AS key"
    )
    assert df.where(Grouping.measure(df, ["key"]).is_hot).distinct().collect() == [
        (None,)
    ]


def test_attach_with_hot_groups_matches_left_join(spark, split_groups_above):
    split_groups_above(2)
    df = make_df(spark, [(key,) for key in [1] * 5 + [None] * 5 + [2, 3]], "key int")
    lookup_df = make_df(
        spark,
        [(1, "hot"), (2, "ordinary"), (None, "keyless")],
        "key bigint, label string",
    )
    assert_same_table(
        Grouping.measure(df, ["key"]).attach(df, lookup_df),
        df.join(lookup_df, "key", "left"),
    )


def test_materialized_samples_use_under_a_quarter_of_uncompressed_size(spark):
    panel = make_panel(
        spark,
        {f"P{n}": [float(n * step % 7) for step in range(60)] for n in range(100)},
    )
    samples_df = select_samples_and_origins(panel, TrainingSettings())[0].rows
    n_bytes = sum(
        Path(urlparse(file).path).stat().st_size for file in samples_df.inputFiles()
    )
    assert 0 < n_bytes < samples_df.count() * len(samples_df.columns) * 8 / 4
