"""Accuracy queries for naive baselines and published forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import accuracy, baselines, completion
from shelfcast.sources.csv import replace_csv
from shelfcast.sources.scratch import new_scratch_path
from shelfcast.sources.tables import demand_panel, issued_forecasts, order_lines


def baseline_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return last-value and seasonal naive predictions for every row in the last four months."""
    return baselines.baseline_predictions(demand_panel(spark, data_dir).measure())


def baseline_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score both naive baselines on the last four months to set the minimum accuracy for any model."""
    return baselines.baseline_comparison(demand_panel(spark, data_dir).measure())


def order_lines_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score both naive baselines per product type, starting from raw order lines."""
    sales = completion.aggregate_monthly_sales(order_lines(spark, data_dir))
    return baselines.score_baselines(
        baselines.zero_filled_predictions(sales), sales.target, [sales.roles.product]
    )


def rolling_origin_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest both naive baselines from every eligible forecast origin."""
    return baselines.rolling_origin_backtest(demand_panel(spark, data_dir).measure())


def horizon_metrics(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Write each published run's per-horizon and overall MAE and WAPE to CSV and read them back."""
    joined_df = accuracy.join_with_actuals(
        issued_forecasts(spark, data_dir), demand_panel(spark, data_dir)
    )
    metrics = accuracy.horizon_metrics(joined_df, ["run_id"])
    return replace_csv(metrics, store_dir or new_scratch_path(spark, "horizon-metrics"))


def forecast_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute forecast coverage and error metrics per month and horizon."""
    return accuracy.forecast_scorecard(
        issued_forecasts(spark, data_dir), demand_panel(spark, data_dir)
    )


def forecasts_vs_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each run with both naive baselines on the same series and months."""
    return accuracy.forecasts_vs_baselines(
        issued_forecasts(spark, data_dir), demand_panel(spark, data_dir)
    )


def accuracy_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate published forecasts by demand segment: regular, intermittent and dormant."""
    return accuracy.accuracy_by_segment(
        issued_forecasts(spark, data_dir), demand_panel(spark, data_dir)
    )


def accuracy_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate published forecasts at the series, store, product and total aggregation levels."""
    return accuracy.accuracy_by_level(
        issued_forecasts(spark, data_dir), demand_panel(spark, data_dir)
    )


def worst_stores_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five stores that contribute most to each product's forecast error."""
    return accuracy.worst_stores_per_product(
        issued_forecasts(spark, data_dir), demand_panel(spark, data_dir)
    )


def biased_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the series that published forecasts consistently over- or underestimate."""
    return accuracy.biased_series(
        issued_forecasts(spark, data_dir), demand_panel(spark, data_dir)
    )


def forecast_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much each run revised the previous forecasts and whether accuracy improved."""
    return accuracy.forecast_revisions(
        issued_forecasts(spark, data_dir), demand_panel(spark, data_dir)
    )


def forecast_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 80% prediction intervals for forecasts of future months."""
    return accuracy.forecast_intervals(
        issued_forecasts(spark, data_dir), demand_panel(spark, data_dir)
    )
