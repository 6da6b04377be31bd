"""Queries that build features, labels, splits, and the training and scoring tables."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import assortment, features, profile, samples, splits
from shelfcast.operators.features import FeatureTable
from shelfcast.settings import HISTORY_ONLY, FeatureSettings, TrainingSettings
from shelfcast.sources.scratch import new_scratch_path
from shelfcast.sources.tables import demand_panel
from shelfcast.sources.versions import replace_table

_HORIZONS = TrainingSettings().horizons
_NO_FEATURES = replace(HISTORY_ONLY, lags=(), rolling_windows=())


def _select_feature_family(
    spark: SparkSession, data_dir: str, family: str, settings: FeatureSettings
) -> DataFrame:
    table = features.build_features(demand_panel(spark, data_dir), settings)
    return table.select(*table.inputs_of(family))


def _build_all_features(spark: SparkSession, data_dir: str) -> FeatureTable:
    panel = demand_panel(spark, data_dir).measure()
    return features.build_features(
        panel, train_end=splits.DateSplit.for_training(panel).train_end
    )


def _build_origins(spark: SparkSession, data_dir: str) -> FeatureTable:
    return samples.select_origins(_build_all_features(spark, data_dir)).checkpointed()


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build date parts, a cyclical month encoding, a global time index and the season for every row."""
    return features.calendar_features(demand_panel(spark, data_dir))


def lag_rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build six volume lags and the rolling mean and standard deviation over the previous 3, 6 and 12 rows."""
    return _select_feature_family(spark, data_dir, "history", HISTORY_ONLY)


def intermittence_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build intermittency features from prior rows: recent zeros, share with sales and time since the last sale."""
    return _select_feature_family(
        spark,
        data_dir,
        "intermittence",
        replace(_NO_FEATURES, use_intermittence=True, lags=(1,)),
    )


def price_discount_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the discount clipped to 0-100, with lagged and rolling price and promotion features."""
    panel = demand_panel(spark, data_dir)
    table = features.build_features(
        panel, replace(_NO_FEATURES, use_price=True, use_discount=True)
    )
    return table.select(panel.roles.discount, *table.inputs_of("price", "discount"))


def horizon_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the next four volumes as labels; ``aligned`` is false where gaps or duplicates shift them in time."""
    panel = demand_panel(spark, data_dir)
    table = features.build_features(panel, _NO_FEATURES, horizons=_HORIZONS)
    is_aligned = features.labels_aligned(panel.day, _HORIZONS)
    return table.rows.select(*panel.ids, *table.labels, is_aligned.alias("aligned"))


def build_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all model inputs for every row: the covariates and 28 derived features."""
    table = _build_all_features(spark, data_dir)
    return table.select(*table.inputs)


def store_level_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build lags, rolling statistics and labels for each store's total volume."""
    store_panel = assortment.aggregate_to_stores(demand_panel(spark, data_dir))
    settings = replace(HISTORY_ONLY, lags=(1, 12), rolling_windows=(6,))
    table = features.build_features(store_panel, settings, horizons=_HORIZONS)
    return table.select(store_panel.roles.target, *table.inputs, *table.labels)


def series_profile(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Save each series' scale, variability, activity and age over the training months, and read the table back."""
    panel = demand_panel(spark, data_dir).measure()
    profile_df = profile.fit_profile(
        panel, splits.DateSplit.for_training(panel).train_end
    )
    return replace_table(
        profile_df, store_dir or new_scratch_path(spark, "series-profile")
    )


def temporal_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each row to the train, validation or test split by date, or mark it as excluded."""
    panel = demand_panel(spark, data_dir)
    return splits.temporal_split(panel).select(*panel.ids, panel.target, "split")


def cutoff_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the data on each side of cutoffs four and eight months before the panel's last date."""
    return splits.cutoff_report(demand_panel(spark, data_dir))


def training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build complete, leakage-free train and test samples with raw and transformed labels."""
    return samples.build_training_table(demand_panel(spark, data_dir).measure())


def origin_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model inputs at the latest row of each scorable series. Raise if no series is scorable."""
    return samples.filter_scorable(
        samples.require_scorable(_build_origins(spark, data_dir))
    )


def skipped_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the series that a forecast run would skip, with the reason for each."""
    return samples.get_skipped_series(_build_origins(spark, data_dir))


def feature_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run feature building without the last eight months and return the ten inputs with the highest null rate."""
    return samples.check_features(demand_panel(spark, data_dir).measure())
