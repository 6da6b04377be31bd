"""Tests that the modelling queries return the expected rows and agree with each other on edge-case data."""

import pandas as pd
import pytest

from shelfcast.plans import features_sql, maintenance_sql, modelling
from shelfcast.plans.common_sql import nth_last_date
from shelfcast.session import map_concurrently
from tests.helpers import SMALL_BOOSTER, month, read_pandas, run_sql

HORIZONS = (1, 2, 3, 4)
KEYS = ["agency", "sku"]
FORECAST_KEYS = [*KEYS, "forecast_date", "horizon"]

QUERIES = [
    modelling.model_backtest,
    modelling.monthly_forecast_cycle,
    modelling.train_job,
    modelling.forecast_job,
    modelling.forecast_updated_history,
    modelling.validation_tuning,
    modelling.target_transform_comparison,
    modelling.forecast_with_fallback,
    modelling.holdout_predictions,
    modelling.outlier_strategy_comparison,
    modelling.feature_importance,
]


@pytest.fixture(scope="module")
def results(spark, awkward_dir):
    tables = map_concurrently(
        spark,
        lambda query: query(spark, awkward_dir, booster=SMALL_BOOSTER).toPandas(),
        QUERIES,
    )
    return {query.__name__: table for query, table in zip(QUERIES, tables)}


@pytest.fixture(scope="module")
def panel(awkward_dir):
    return read_pandas(awkward_dir, "demand_panel").sort_values(["date", "row_id"])


@pytest.fixture(scope="module")
def as_of(panel, tmp_path_factory):
    """Return a function that runs SQL on the panel rows up to and including a cutoff date."""

    def run_sql_as_of(sql, cutoff):
        snapshot_dir = tmp_path_factory.mktemp("earlier")
        panel[panel["date"] <= cutoff].to_parquet(
            snapshot_dir / "demand_panel.parquet", index=False
        )
        return run_sql(sql, snapshot_dir).to_pandas()

    return run_sql_as_of


def to_sorted_tuples(df, columns):
    return sorted(df[columns].itertuples(index=False, name=None))


def expected_forecast_keys(origins):
    return sorted(
        (*keys, month(h, day), h)
        for *keys, day in to_sorted_tuples(origins, [*KEYS, "date"])
        for h in HORIZONS
    )


def wape(actual, predicted):
    return (predicted - actual).abs().sum() / actual.abs().sum()


def test_reported_wape_matches_holdout_predictions(results, awkward_dir):
    predictions = results["holdout_predictions"]
    expected = [
        wape(group["y_true"], group["y_pred"])
        for _, group in predictions.groupby("horizon")
    ]
    samples = run_sql(features_sql.TRAINING_TABLE, awkward_dir).to_pandas()
    assert set(predictions["row_id"]) == set(samples.query("split == 'test'")["row_id"])

    train_report = results["train_job"].sort_values("horizon")
    log1p_report = (
        results["target_transform_comparison"]
        .query("target_transform == 'log1p'")
        .sort_values("horizon")
    )
    plain_report = results["outlier_strategy_comparison"].query("strategy == 'plain'")
    assert train_report["wape"].tolist() == pytest.approx(
        [*expected, sum(expected) / 4]
    )
    assert log1p_report["wape"].tolist() == pytest.approx(expected)
    assert plain_report["wape"].tolist() == pytest.approx(expected[-1:])
    for report in (train_report, log1p_report, plain_report):
        assert set(report["n_train_samples"]) == {(samples["split"] == "train").sum()}


def test_forecast_queries_return_consistent_predictions(results, awkward_dir):
    forecasts = results["forecast_job"].sort_values(FORECAST_KEYS)
    origins = run_sql(features_sql.ORIGIN_FEATURES, awkward_dir).to_pandas()
    assert to_sorted_tuples(forecasts, FORECAST_KEYS) == expected_forecast_keys(origins)

    cycle_forecasts = results["monthly_forecast_cycle"]
    model_forecasts = results["forecast_with_fallback"].query("method == 'model'")
    for other in (
        model_forecasts,
        cycle_forecasts[cycle_forecasts["as_of"] == cycle_forecasts["as_of"].max()],
    ):
        assert other.sort_values(FORECAST_KEYS)["y_pred"].tolist() == pytest.approx(
            forecasts["y_pred"].tolist()
        )


def test_monthly_runs_score_series_eligible_as_of_run_date(results, panel, as_of):
    runs = dict(list(results["monthly_forecast_cycle"].groupby("as_of")))
    assert list(runs) == sorted(set(panel["date"]))[-2:]
    for day, forecasts in runs.items():
        assert to_sorted_tuples(forecasts, FORECAST_KEYS) == expected_forecast_keys(
            as_of(features_sql.ORIGIN_FEATURES, day)
        )


def test_updated_history_scores_only_eligible_series_with_existing_profile(
    results, awkward_dir
):
    history = (
        run_sql(maintenance_sql.PANEL_UPSERT, awkward_dir)
        .to_pandas()
        .sort_values("date")
    )
    profiled_keys = (
        run_sql(features_sql.SERIES_PROFILE, awkward_dir).to_pandas().dropna()[KEYS]
    )

    def is_scorable(series):
        return (
            series["volume"].iloc[-13:-1].count() == 12
            and (series["volume"].iloc[:-1] > 0).any()
            and series[["price_actual", "discount_in_percent"]]
            .iloc[-4:]
            .notna()
            .all(axis=None)
            and series.drop(columns="volume").iloc[-1].notna().all()
        )

    origins = (
        history.merge(profiled_keys)
        .groupby(KEYS)
        .filter(is_scorable)
        .groupby(KEYS)
        .tail(1)
    )
    assert to_sorted_tuples(
        results["forecast_updated_history"], FORECAST_KEYS
    ) == expected_forecast_keys(origins)


def test_backtest_pair_counts_and_baseline_wape(results, panel, as_of):
    actuals = panel.drop_duplicates([*KEYS, "date"], keep="last").dropna(
        subset="volume"
    )
    expected = {}
    for cutoff in (month(-offset, panel["date"].max()) for offset in (12, 8, 4)):
        origins = as_of(features_sql.ORIGIN_FEATURES, cutoff)
        last_volumes = (
            panel[panel["date"] <= cutoff]
            .groupby(KEYS)["volume"]
            .last()
            .rename("carried")
        )
        baseline = origins.loc[origins["date"] == cutoff, KEYS].join(
            last_volumes, on=KEYS
        )
        for horizon in HORIZONS:
            pairs = baseline.merge(actuals[actuals["date"] == month(horizon, cutoff)])
            if len(pairs):
                expected[cutoff, horizon] = (
                    len(pairs),
                    pytest.approx(wape(pairs["volume"], pairs["carried"])),
                )

    scores = results["model_backtest"].itertuples()
    assert {
        (row.cutoff, row.horizon): (row.n_pairs, row.baseline_wape) for row in scores
    } == expected


def test_tuning_shifts_both_split_boundaries_back_four_dates(results, awkward_dir):
    sql = features_sql.TRAINING_TABLE
    for boundary in (9, 5):
        sql = sql.replace(nth_last_date(boundary), nth_last_date(boundary + 4))
    split_sizes = run_sql(sql, awkward_dir).to_pandas()["split"].value_counts()
    counts = to_sorted_tuples(
        results["validation_tuning"], ["n_train_samples", "n_val_samples"]
    )
    assert counts == [(split_sizes["train"], split_sizes["test"])] * 3


def test_feature_importances_sum_to_one_per_horizon(results):
    totals = (
        results["feature_importance"]
        .groupby("horizon")["importance"]
        .agg(["size", "sum"])
    )
    pd.testing.assert_frame_equal(
        totals, pd.DataFrame({"size": 33, "sum": 1.0}, totals.index)
    )
