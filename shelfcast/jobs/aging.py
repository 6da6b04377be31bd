"""Backtest that trains once and forecasts monthly to measure how model accuracy degrades over time."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.calendar import day_literal
from shelfcast.functions.columns import any_null, explode_records, column
from shelfcast.functions.metrics import accuracy_metrics, wape
from shelfcast.jobs.forecasting import load_latest_forecaster
from shelfcast.jobs.training import store_run
from shelfcast.models.forecaster import Forecaster, train
from shelfcast.operators.accuracy import actuals_between
from shelfcast.operators.features import label_date_name
from shelfcast.operators.panel import Panel
from shelfcast.settings import Roles, TrainingSettings
from shelfcast.sources.artifacts import METADATA
from shelfcast.sources.csv import replace_csv
from shelfcast.sources.files import read_json
from shelfcast.sources.panels import open_panel
from shelfcast.sources.scratch import checkpoint
from shelfcast.sources.versions import is_committed


def _load_or_train_forecaster(
    panel: Panel, settings: TrainingSettings, artifacts_dir: str
) -> Forecaster:
    """Load the saved forecaster if its data fingerprint, settings and roles match; otherwise train and save one."""
    spark = panel.spark
    row_hash = F.xxhash64(F.to_json(F.struct(*map(column, panel.rows.columns))))
    fingerprint = str(panel.rows.agg(F.sum(row_hash.cast("decimal(20)"))).first()[0])
    if (
        is_committed(spark, artifacts_dir)
        and read_json(spark, f"{artifacts_dir}/{METADATA}").get("data") == fingerprint
    ):
        forecaster = load_latest_forecaster(spark, artifacts_dir)
        if (forecaster.settings, forecaster.roles) == (settings, panel.roles):
            return forecaster
    store_run(train(panel, settings), artifacts_dir, data=fingerprint)
    return load_latest_forecaster(spark, artifacts_dir)


def _forecasts_as_of(
    panel: Panel, forecaster: Forecaster, run_dates: Sequence[date]
) -> DataFrame:
    """Return point-in-time forecasts for each run date. Features have no lookahead, so they are computed only once."""
    features = forecaster.features(panel.until(run_dates[-1]), horizons=[1])
    as_of = F.col("as_of")
    next_date = F.col(label_date_name(1))
    origins = (
        features.rows.where(~any_null(features.inputs))
        .withColumn("as_of", F.explode(F.array(*map(day_literal, run_dates))))
        .where((panel.day <= as_of) & (next_date.isNull() | (next_date > as_of)))
    )
    forecast_date = F.add_months(panel.day, F.col("horizon")).alias("forecast_date")
    predictions = forecaster.models.predict(origins, "as_of", *panel.roles.cell)
    return predictions.select("as_of", *panel.keys, forecast_date, "horizon", "y_pred")


def _score(
    forecasts: DataFrame,
    panel: Panel,
    run_dates: Sequence[date],
    horizons: Sequence[int],
) -> DataFrame:
    def build_naive_baseline(as_of: date) -> dict:
        is_observed = (panel.day <= day_literal(as_of)) & panel.target.isNotNull()
        return {
            "as_of": day_literal(as_of),
            "last_value": F.max_by(panel.target, F.when(is_observed, panel.sequence)),
        }

    baselines = panel.rows.groupBy(*panel.keys).agg(
        explode_records(map(build_naive_baseline, run_dates))
    )
    actuals = actuals_between(
        panel, day_literal(run_dates[0]), day_literal(panel.last_date)
    )
    y_true = F.when(
        F.col("forecast_date") == F.add_months("as_of", F.col("horizon")),
        F.col("y_true"),
    )
    # Null placeholder rows ensure every run date and horizon appears in the report.
    placeholders = panel.spark.range(1).select(
        explode_records(
            {"as_of": day_literal(as_of), "horizon": F.lit(horizon)}
            for as_of in run_dates
            for horizon in horizons
        )
    )
    model_age = (
        F.months_between("as_of", day_literal(run_dates[0]))
        .cast("int")
        .alias("model_age")
    )
    return (
        forecasts.join(baselines, [*panel.keys, "as_of"])
        .join(actuals, [*panel.keys, "forecast_date"], "left")
        .unionByName(placeholders, allowMissingColumns=True)
        .groupBy(model_age, "as_of", "horizon")
        .agg(
            F.count("y_pred").alias("n_scored"),
            *accuracy_metrics(y_true, F.col("y_pred")),
            wape(y_true, F.col("last_value")).alias("baseline_wape"),
        )
    )


def run_aging_study(
    spark: SparkSession,
    data_path: str,
    artifacts_dir: str,
    output_path: str,
    *,
    months: int = 12,
    settings: TrainingSettings = TrainingSettings(),
    roles: Roles = Roles(),
    multiline: bool = False,
) -> DataFrame:
    """Train as of ``months`` before the panel ends, then backtest each month whose horizons all fall within the panel.

    The forecasts overwrite the CSV files in ``output_path``. For each ``model_age`` and horizon, return the number of
    series scored, plus the model and last-value baseline errors for series that had data in the as-of month.
    """
    if months < max(settings.horizons):
        raise ValueError(
            "the study must reach back at least as far as the longest horizon"
        )
    with open_panel(spark, data_path, roles, multiline=multiline) as panel:
        run_dates = [
            panel.measure().months_before_end(n)
            for n in range(months, max(settings.horizons) - 1, -1)
        ]
        forecaster = _load_or_train_forecaster(
            panel.until(run_dates[0]), settings, artifacts_dir
        )
        forecasts = replace_csv(
            _forecasts_as_of(panel, forecaster, run_dates), output_path
        )
        return checkpoint(_score(forecasts, panel, run_dates, settings.horizons))
