"""Tests for the holdout accuracy of the global model and its experimental variants."""

import math
import time
from dataclasses import replace

import numpy as np
import pytest
from shelfcast.models.two_stage import intermittent_demand_samples, two_stage_forecast
from shelfcast.plans import features_sql, modelling
from shelfcast.sources.tables import demand_panel
from tests.helpers import (
    collect_by_key,
    month,
    make_panel,
    read_pandas,
    run_sql,
    values,
)

HORIZONS = (1, 2, 3, 4)
KEYS = ["agency", "sku"]


def wape(actual, predicted):
    return (predicted - actual).abs().sum() / actual.abs().sum()


@pytest.fixture(scope="module")
def samples(medium_dir):
    table = run_sql(features_sql.TRAINING_TABLE, medium_dir).to_pandas()
    return dict(list(table.groupby("split")))


@pytest.fixture(scope="module")
def naive_wapes(samples):
    """Return the test WAPE of the naive lag-1 baseline for each horizon."""
    return [
        wape(samples["test"][f"y_h{horizon}"], samples["test"]["lag_1"])
        for horizon in HORIZONS
    ]


def test_backtest_beats_last_value_baseline(spark, medium_dir):
    scores = modelling.model_backtest(spark, medium_dir).toPandas()
    last_date = read_pandas(medium_dir, "demand_panel")["date"].max()
    expected = {
        (month(-offset, last_date), horizon)
        for offset in (4, 8, 12)
        for horizon in HORIZONS
    }
    assert set(zip(scores["cutoff"], scores["horizon"])) == expected
    assert scores["wape"].mean() < scores["baseline_wape"].mean()


def test_both_target_transforms_beat_naive_baseline(
    spark, medium_dir, samples, naive_wapes
):
    scores = (
        modelling.target_transform_comparison(spark, medium_dir)
        .toPandas()
        .sort_values("horizon")
    )
    assert set(scores["n_train_samples"]) == {len(samples["train"])}
    assert set(scores["target_transform"]) == {"log1p", "none"}
    for _, variant in scores.groupby("target_transform"):
        assert variant["mean_actual"].tolist() == pytest.approx(
            [samples["test"][f"y_h{h}"].mean() for h in HORIZONS]
        )
        assert variant["wape"].mean() < np.mean(naive_wapes)


def test_tuning_evaluates_only_best_candidate_on_test_set(
    spark, medium_dir, naive_wapes
):
    best, *others = (
        modelling.validation_tuning(spark, medium_dir)
        .orderBy("val_wape", "candidate")
        .collect()
    )
    assert best.chosen and best.test_wape < np.mean(naive_wapes)
    assert [(row.chosen, row.test_wape) for row in others] == [(False, None)] * 2
    assert len({row.settings for row in (best, *others)}) == 3


def test_feature_set_comparison(spark, medium_dir, naive_wapes):
    scores = collect_by_key(
        modelling.feature_set_comparison(spark, medium_dir), "feature_set"
    )
    assert [
        scores[name].n_inputs
        for name in ("standard", "without_price", "with_embeddings")
    ] == [33, 31, 49]
    assert len(scores) == 7
    assert all(row.wape < naive_wapes[-1] for row in scores.values())


def test_sale_probability_beats_base_rate_on_brier_score(spark, medium_dir):
    panel_df = read_pandas(medium_dir, "demand_panel").sort_values(["date", "row_id"])
    volumes = panel_df.groupby(KEYS)["volume"]
    lags = np.column_stack([volumes.shift(lag) for lag in range(1, 13)])
    is_intermittent = (
        ~np.isnan(lags).any(axis=1)
        & (lags == 0).any(axis=1)
        & volumes.shift(-1).notna()
    )
    expected = panel_df[
        is_intermittent & panel_df["date"].isin(sorted(set(panel_df["date"]))[-8:-4])
    ]

    forecast = modelling.two_stage_forecast(spark, medium_dir).toPandas()
    train_df = intermittent_demand_samples(demand_panel(spark, medium_dir)).rows.where(
        "split = 'train'"
    )
    (base_rate,) = train_df.selectExpr("avg(int(y_h1 > 0))").first()
    has_sale = forecast["y_true"] > 0
    assert sorted(forecast["row_id"]) == sorted(expected["row_id"])
    assert forecast["p_sale"].between(0, 1).all() and (forecast["sale_size"] >= 0).all()
    assert ((forecast["p_sale"] - has_sale) ** 2).mean() < (
        (base_rate - has_sale) ** 2
    ).mean()


def test_two_stage_forecast_predicts_zero_without_sales(spark):
    forecast = two_stage_forecast(make_panel(spark, {"A": [0] * 30}))
    assert forecast.select("p_sale", "y_pred").collect() == [(0, 0)] * 4
