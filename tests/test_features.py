"""Tests for features, labels and the series profile against hand-computed values."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from shelfcast import FeatureSettings, Panel, Roles, TrainingSettings
from shelfcast.functions.columns import sanitize_column_names
from shelfcast.operators import samples
from shelfcast.operators.features import build_features
from shelfcast.operators.profile import extract_profile, fit_profile
from shelfcast.operators.splits import DateSplit
from shelfcast.settings import HISTORY_ONLY
from shelfcast.sources.tables import demand_panel
from tests.helpers import (
    GOLDEN_VOLUMES,
    assert_same_table,
    collect_by_key,
    make_df,
    month,
    make_panel,
    values,
)


@pytest.fixture(scope="module")
def golden(spark):
    return make_panel(spark, GOLDEN_VOLUMES)


@pytest.fixture(scope="module")
def golden_rows(golden):
    return collect_by_key(
        build_features(golden, horizons=(1, 2, 3, 4), train_end=month(17)).rows,
        "sku",
        "date",
    )


def test_lags_rolling_statistics_and_labels(golden_rows):
    row = golden_rows["A", month(13)]
    assert [row[f"lag_{k}"] for k in (1, 2, 3, 4, 6, 12)] == [10, 0, 6, 4, 2, 0]
    assert [row[f"roll_mean_{w}"] for w in (3, 6, 12)] == pytest.approx(
        [5.333333, 3.666667, 2.916667]
    )
    assert [row[f"roll_std_{w}"] for w in (3, 6, 12)] == pytest.approx(
        [4.109609, 3.543382, 3.451047]
    )
    assert row.nonzero_rate_12 == 0.5
    assert [row[f"y_h{h}"] for h in (1, 2, 3, 4)] == [0, 3, 7, 1]


def test_intermittency_features_by_month(golden_rows):
    rows = [golden_rows["A", month(step)] for step in range(18)]
    assert [row.time_since_last_sale for row in rows] == [None] * 3 + [
        0,
        1,
        2,
        3,
        0,
        0,
        1,
        0,
        0,
        1,
        0,
        1,
        2,
        0,
        0,
    ]
    assert [row.zeros_last_3 for row in rows] == [None] * 3 + [
        2,
        2,
        2,
        3,
        2,
        1,
        1,
        1,
        1,
        1,
        1,
        2,
        2,
        2,
        1,
    ]
    assert rows[0].is_zero_lag1 == 1


def test_series_profile_statistics(golden):
    profile = {
        sku: list(row[2:])
        for sku, row in collect_by_key(fit_profile(golden, month(17)), "sku").items()
    }
    assert profile["A"] == pytest.approx([2.555556, 3.218389, 0.5, 16])
    assert profile["B"] == [0, 0, 0, 18]
    assert profile["D"] == pytest.approx([32.5, 113.385405, 1, 18])


def test_intermittency_features_handle_nulls_returns_and_long_zero_runs(spark):
    panel = make_panel(
        spark,
        {"null": [5, None, 0, 0], "return": [-2, -2, -2, 1], "pause": [1] + [0] * 30},
    )
    features_df = build_features(panel).rows
    assert values(features_df.where("sku = 'null'"), "time_since_last_sale") == [
        None,
        0,
        None,
        2,
    ]
    assert values(features_df.where("sku = 'pause'"), "time_since_last_sale")[-7:] == [
        23,
        24,
        24,
        24,
        24,
        24,
        24,
    ]
    after_returns = collect_by_key(features_df, "sku", "date")["return", month(3)]
    assert (after_returns.zeros_last_3, after_returns.time_since_last_sale) == (0, None)


def test_rolling_std_is_numerically_stable(spark):
    panel = make_panel(
        spark, {"flat": [0.1] * 4, "high": [1e12, 1e12 + 1, 1e12 + 2, 0]}
    )
    rows_by_sku = collect_by_key(
        build_features(panel, HISTORY_ONLY).rows.where(panel.day == month(3)), "sku"
    )
    assert rows_by_sku["flat"].roll_std_3 == 0
    assert rows_by_sku["high"].roll_std_3 == pytest.approx((2 / 3) ** 0.5, rel=1e-12)


def test_discounts_are_clamped_before_lagging(spark):
    features_df = build_features(
        make_panel(spark, {"A": [1] * 5}, discount_in_percent=[-5, 40, 120, None, 0])
    ).rows
    assert values(features_df, "discount_in_percent") == [0, 40, 100, None, 0]
    assert values(features_df, "has_discount_lag1") == [0, 0, 1, 1, 0]
    assert values(features_df, "discount_roll_mean_3") == [
        None,
        None,
        None,
        pytest.approx(140 / 3),
        None,
    ]


def test_skips_price_and_discount_features_when_columns_are_missing(golden):
    table = build_features(golden)
    assert table.inputs_of("price", "discount") == []
    assert len(table.inputs) == 24


@pytest.mark.parametrize(
    "family", ["calendar", "intermittence", "price", "discount", "profile"]
)
def test_disabling_feature_family_removes_only_its_inputs(spark, family):
    panel = make_panel(spark, {"A": [1]}, price_actual=[1], discount_in_percent=[0])
    full = build_features(panel)
    reduced = build_features(panel, FeatureSettings(**{f"use_{family}": False}))
    assert full.inputs_of(family)
    assert reduced.inputs == [
        name for name in full.inputs if name not in full.inputs_of(family)
    ]


def test_custom_column_roles_and_feature_settings(spark):
    rows = [(7, month(step), units) for step, units in enumerate([3, 0, 0, 0, 9])]
    panel = Panel(
        make_df(spark, rows, "depot int, period date, units int"),
        Roles(("depot",), "period", "units"),
    )
    settings = FeatureSettings(
        lags=(0, 2), rolling_windows=(2,), rolling_stats=("mean",), recency_cap=2
    )
    table = build_features(panel, settings, base_year=2019)
    last_row = collect_by_key(table.rows, "period")[month(4)]
    assert table.inputs_of("history") == ["lag_0", "lag_2", "roll_mean_2"]
    assert (
        last_row.lag_0,
        last_row.lag_1,
        last_row.time_since_last_sale,
        last_row.time_idx,
    ) == (9, 0, 2, 16)


def test_rejects_invalid_panels(spark, golden):
    with pytest.raises(ValueError, match="missing: sku, volume"):
        Panel(golden.rows.drop("sku", "volume"))
    with pytest.raises(ValueError, match="drop or encode: note"):
        build_features(Panel(golden.rows.withColumn("note", F.lit("text"))))
    with pytest.raises(ValueError, match="share names: y_h2"):
        samples.check_features(Panel(golden.rows.withColumn("y_h2", F.lit(1.0))))


def test_sanitize_column_names():
    assert sanitize_column_names(["a[b]: c", "{x},y", "plain"]) == [
        "a_b___c",
        "_x__y",
        "plain",
    ]
    with pytest.raises(ValueError, match="share a name"):
        sanitize_column_names(["a b", "a_b"])


def test_features_do_not_leak_current_or_future_targets(golden):
    modified = Panel(
        golden.rows.withColumn(
            "volume", F.when(golden.day >= month(14), 999).otherwise(golden.target)
        )
    )

    def build_inputs_through_cutoff(panel):
        table = build_features(panel, train_end=month(9))
        return table.select(*table.inputs).where(panel.day <= month(14))

    assert_same_table(
        build_inputs_through_cutoff(modified), build_inputs_through_cutoff(golden)
    )


def test_holdout_months_do_not_leak_into_training_samples(spark, small_dir):
    panel = demand_panel(spark, small_dir)
    is_holdout = panel.day > DateSplit.for_training(panel).train_end
    modified = Panel(
        panel.rows.withColumn(
            "volume", F.when(is_holdout, panel.target * 3 + 1).otherwise(panel.target)
        )
    )
    before, after = (
        samples.build_training_table(variant).where("split = 'train'")
        for variant in (panel, modified)
    )
    assert_same_table(after, before)


@pytest.mark.parametrize(
    "features",
    [
        FeatureSettings(discount_windows=(), price_windows=(5,)),
        replace(HISTORY_ONLY, lags=(7,), rolling_windows=(2,)),
    ],
)
def test_prerequisites_identify_rows_with_complete_inputs(spark, awkward_dir, features):
    table = build_features(
        demand_panel(spark, awkward_dir), features, train_end=month(30)
    )
    by_inputs, by_prerequisites = (
        table.rows.dropna(subset=columns)
        for columns in (table.inputs, table.prerequisites)
    )
    assert_same_table(by_prerequisites.select("row_id"), by_inputs.select("row_id"))


def test_single_pass_matches_separately_computed_samples_origins_and_profile(
    spark, awkward_dir
):
    panel = demand_panel(spark, awkward_dir)
    profile = fit_profile(panel, DateSplit.for_training(panel).train_end)
    table, origins = samples.select_samples_and_origins(panel, TrainingSettings())
    columns = ["split", *table.inputs, *table.labels]
    assert_same_table(
        table.select(*columns), samples.select_samples(panel).select(*columns)
    )
    assert_same_table(
        origins.rows,
        samples.select_origins(build_features(panel, profile=profile)).rows,
    )
    assert_same_table(extract_profile(origins.rows, panel.keys), profile)


def test_scoring_fails_if_every_series_is_too_short(spark):
    table = build_features(make_panel(spark, {"A": [1] * 12}), train_end=month(3))
    with pytest.raises(ValueError, match="no series can be forecast"):
        samples.require_scorable(samples.select_origins(table))
