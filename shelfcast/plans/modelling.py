"""Training, forecasting and model experiments.

Every gradient boosting query takes its hyperparameters as ``booster``. The same panel and booster produce the same
models on any cluster, so results are consistent across these queries.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from shelfcast.jobs.aging import run_aging_study
from shelfcast.jobs.cycle import run_cycle
from shelfcast.jobs.forecasting import (
    forecast_and_write,
    load_latest_forecaster,
    run_forecast,
)
from shelfcast.jobs.training import run_training, store_run
from shelfcast.models import clustering, embeddings, experiments, two_stage
from shelfcast.models.forecaster import train
from shelfcast.operators.panel import Panel
from shelfcast.operators.updates import apply_updates
from shelfcast.settings import (
    EARLY_STOPPED_BOOSTER,
    QUICK_BOOSTER,
    BoosterSettings,
    TrainingSettings,
    make_training_settings,
)
from shelfcast.sources.csv import csv_export
from shelfcast.sources.scratch import new_scratch_path
from shelfcast.sources.tables import demand_panel, panel_updates, table_path
from shelfcast.sources.versions import is_committed

# Subdirectories of ``store_dir`` shared by training and forecasting.
ARTIFACTS, FORECASTS = "artifacts", "forecasts"


def _load_panel(spark: SparkSession, data_dir: str) -> Panel:
    return demand_panel(spark, data_dir).measure()


def _ensure_artifacts(
    panel: Panel, store_dir: str | None, booster: BoosterSettings
) -> str:
    """Return a directory with committed model artifacts, training on the panel only if none exist."""
    store_dir = store_dir or new_scratch_path(panel.spark, "forecasting")
    if not is_committed(panel.spark, f"{store_dir}/{ARTIFACTS}"):
        store_run(
            train(panel, make_training_settings(booster)), f"{store_dir}/{ARTIFACTS}"
        )
    return store_dir


def train_job(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    booster: BoosterSettings = QUICK_BOOSTER,
) -> DataFrame:
    """Train on the panel's CSV export, save the artifacts and return the holdout metrics."""
    artifacts_dir = f"{store_dir or new_scratch_path(spark, 'forecasting')}/{ARTIFACTS}"
    settings = make_training_settings(booster)
    with csv_export(demand_panel(spark, data_dir).rows) as export:
        return run_training(
            spark,
            export.path,
            artifacts_dir,
            settings=settings,
            multiline=export.multiline,
        )


def early_stopped_training(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    booster: BoosterSettings = EARLY_STOPPED_BOOSTER,
) -> DataFrame:
    """Train at full settings with validation-based early stopping, save the artifacts and report stopping points."""
    run = train(_load_panel(spark, data_dir), make_training_settings(booster))
    report = experiments.stopping_report(run)
    store_run(run, f"{store_dir or new_scratch_path(spark, 'forecasting')}/{ARTIFACTS}")
    return report


def forecast_job(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    booster: BoosterSettings = QUICK_BOOSTER,
) -> DataFrame:
    """Forecast four months per series from the CSV export and saved artifacts, training only if none exist."""
    panel = demand_panel(spark, data_dir)
    store_dir = _ensure_artifacts(panel, store_dir, booster)
    job_dirs = f"{store_dir}/{ARTIFACTS}", f"{store_dir}/{FORECASTS}"
    with csv_export(panel.rows) as export:
        return run_forecast(spark, export.path, *job_dirs, multiline=export.multiline)


def forecast_updated_history(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    booster: BoosterSettings = QUICK_BOOSTER,
) -> DataFrame:
    """Apply the update feed to the history and forecast with artifacts saved before the updates."""
    panel = demand_panel(spark, data_dir)
    store_dir = _ensure_artifacts(panel, store_dir, booster)
    forecaster = load_latest_forecaster(spark, f"{store_dir}/{ARTIFACTS}")
    updated_panel = apply_updates(panel, panel_updates(spark, data_dir))
    return forecast_and_write(updated_panel, forecaster, f"{store_dir}/{FORECASTS}")


def forecast_with_fallback(
    spark: SparkSession, data_dir: str, *, booster: BoosterSettings = QUICK_BOOSTER
) -> DataFrame:
    """Forecast four months per series, falling back to the last value for series the model cannot score."""
    run = train(_load_panel(spark, data_dir), make_training_settings(booster))
    return run.forecaster.forecast_with_fallback(run.origins)


def monthly_forecast_cycle(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    booster: BoosterSettings = QUICK_BOOSTER,
) -> DataFrame:
    """Retrain and forecast as of each of the last two months, and return the central forecast table."""
    panel = _load_panel(spark, data_dir)
    return run_cycle(
        panel,
        store_dir or new_scratch_path(spark, "cycle"),
        panel.calendar[-2:],
        make_training_settings(booster),
    )


def stored_model_aging(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    booster: BoosterSettings = QUICK_BOOSTER,
) -> DataFrame:
    """Measure the monthly coverage and accuracy of a model trained a year ago and never retrained."""
    store_dir = store_dir or new_scratch_path(spark, "aging")
    job_dirs = f"{store_dir}/{ARTIFACTS}", f"{store_dir}/{FORECASTS}"
    return run_aging_study(
        spark,
        table_path(data_dir, "demand_panel"),
        *job_dirs,
        settings=make_training_settings(booster),
    )


def holdout_predictions(
    spark: SparkSession, data_dir: str, *, booster: BoosterSettings = QUICK_BOOSTER
) -> DataFrame:
    """Return the predicted and actual values for every test sample and horizon."""
    return train(
        _load_panel(spark, data_dir), make_training_settings(booster)
    ).predictions()


def feature_importance(
    spark: SparkSession, data_dir: str, *, booster: BoosterSettings = QUICK_BOOSTER
) -> DataFrame:
    """Rank features by importance for each horizon's model."""
    return experiments.feature_importance(
        train(_load_panel(spark, data_dir), make_training_settings(booster))
    )


def model_backtest(
    spark: SparkSession, data_dir: str, *, booster: BoosterSettings = QUICK_BOOSTER
) -> DataFrame:
    """Backtest the model against the last-value baseline at three earlier origins, refitting at each."""
    return experiments.backtest(
        _load_panel(spark, data_dir), make_training_settings(booster)
    )


def target_transform_comparison(
    spark: SparkSession, data_dir: str, *, booster: BoosterSettings = QUICK_BOOSTER
) -> DataFrame:
    """Compare test accuracy with and without a log-transformed target."""
    return experiments.compare_transforms(
        _load_panel(spark, data_dir), make_training_settings(booster)
    )


def validation_tuning(
    spark: SparkSession, data_dir: str, *, booster: BoosterSettings = QUICK_BOOSTER
) -> DataFrame:
    """Tune tree and leaf counts on four validation months, evaluating only the best candidate on the test set."""
    shallow = replace(
        booster, trees=2 * booster.trees, leaves=max(2, booster.leaves // 8)
    )
    deep = replace(booster, trees=max(1, booster.trees // 2), leaves=4 * booster.leaves)
    return experiments.tune(
        _load_panel(spark, data_dir),
        TrainingSettings(val_size=4),
        (shallow, booster, deep),
    )


def outlier_strategy_comparison(
    spark: SparkSession, data_dir: str, *, booster: BoosterSettings = QUICK_BOOSTER
) -> DataFrame:
    """Compare standard training, winsorized labels and a robust loss at the four-month horizon."""
    return experiments.compare_outlier_strategies(
        _load_panel(spark, data_dir), make_training_settings(booster)
    )


def feature_set_comparison(
    spark: SparkSession, data_dir: str, *, booster: BoosterSettings = QUICK_BOOSTER
) -> DataFrame:
    """Compare four-month accuracy when ablating each optional feature group or adding store and product embeddings."""
    return experiments.compare_feature_sets(
        _load_panel(spark, data_dir), make_training_settings(booster)
    )


def two_stage_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast intermittent demand as the predicted probability of a sale times the predicted volume given a sale."""
    return two_stage.two_stage_forecast(_load_panel(spark, data_dir))


def store_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stores into four clusters by their seasonal demand profile."""
    return clustering.cluster_stores(demand_panel(spark, data_dir))


def series_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn an eight-dimensional embedding for every store and product from its demand history."""
    return embeddings.learn_embeddings(demand_panel(spark, data_dir))
