"""Queries that prepare demand data for modelling and analyse demand drivers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import (
    assortment,
    completion,
    distribution,
    intermittent,
    like_for_like,
    series,
    spikes,
)
from shelfcast.operators.splits import DateSplit
from shelfcast.sources.scratch import new_scratch_path
from shelfcast.sources.tables import demand_panel, order_lines
from shelfcast.sources.versions import replace_table


def panel_from_order_lines(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Aggregate order lines into a balanced monthly panel per supplier and product type, and save it."""
    sales = completion.aggregate_monthly_sales(order_lines(spark, data_dir))
    return replace_table(
        completion.zero_fill_missing_months(sales),
        store_dir or new_scratch_path(spark, "order-panel"),
    )


def fill_month_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exactly one row per series and month, so that lags and labels align with the calendar."""
    return completion.fill_month_gaps(demand_panel(spark, data_dir).measure())


def winsorize_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cap each volume at its series' spike threshold, fitted on the training months."""
    panel = demand_panel(spark, data_dir).measure()
    return spikes.winsorize(panel, DateSplit.for_training(panel).train_end)


def demand_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each series as regular, intermittent or dormant, with statistics for model selection."""
    return series.segment_series(demand_panel(spark, data_dir))


def intermittent_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast intermittent series as smoothed demand probability times smoothed demand size."""
    return intermittent.intermittent_forecast(demand_panel(spark, data_dir))


def store_assortment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return assortment depth, volume, top product and product churn per store and month."""
    return assortment.store_assortment(demand_panel(spark, data_dir))


def assortment_depth_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how each product's volume varies with the number of other products its store sells."""
    return assortment.depth_effect(demand_panel(spark, data_dir))


def promotion_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's promotional uplift and number of spikes in promoted months."""
    return spikes.promotion_effect(demand_panel(spark, data_dir))


def like_for_like_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a monthly demand index that is unaffected by series starting, ending or pausing."""
    return like_for_like.like_for_like_trend(demand_panel(spark, data_dir).measure())


def covariate_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each measure's distribution drift between the last twelve months and earlier history."""
    return distribution.covariate_shift(demand_panel(spark, data_dir))
