"""Forecast next month's intermittent demand as sale probability times expected sale size."""

from __future__ import annotations

from dataclasses import replace

from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.calendar import day_literal
from shelfcast.models.boosting import Samples, TrainingSet, with_vectors
from shelfcast.operators.features import (
    FeatureTable,
    build_features,
    label_date_name,
    label_name,
)
from shelfcast.operators.panel import Panel
from shelfcast.operators.splits import TEST, TRAIN, DateSplit
from shelfcast.session import run_concurrently
from shelfcast.settings import FeatureSettings

# Use only calendar features and volumes up to the forecast origin. Lag 11 is one year before the target month.
_FEATURES = FeatureSettings(
    lags=(0, 1, 2, 3, 11),
    zeros_window=12,
    use_price=False,
    use_discount=False,
    use_profile=False,
)
_LABEL = label_name(1)


def intermittent_demand_samples(panel: Panel) -> FeatureTable:
    """Build features for labelled rows whose twelve previous volumes are all non-null and include a zero."""
    split = DateSplit.for_training(panel)
    table = build_features(panel.keeping([]), _FEATURES, horizons=[1])
    label_in_train_period = F.col(label_date_name(1)) <= day_literal(split.train_end)
    samples_df = (
        table.rows.withColumn("split", split.label(panel.day))
        .where((F.col("zeros_last_12") > 0) & F.col(_LABEL).isNotNull())
        .where(label_in_train_period | (F.col("split") == TEST))
        .fillna({"time_since_last_sale": _FEATURES.recency_cap + 1})
        .withColumn("lag_0", F.coalesce("lag_0", "lag_1"))
    )
    return replace(table, rows=samples_df)


def _mean_sale_size() -> Column:
    """Return the mean non-zero sale over the last twelve rows, floored at 1. Used to scale the sale size label."""
    return F.greatest(F.try_divide("roll_mean_12", "nonzero_rate_12"), F.lit(1.0))


def two_stage_forecast(
    panel: Panel, num_trees: int = 20, max_depth: int = 6, seed: int = 42
) -> DataFrame:
    """Return ``p_sale``, ``sale_size``, their product and the actual for each test sample.

    Both stages are random forests, which average their training labels, so predictions stay within the
    label range. A stage with no training data predicts 0.
    """
    table = intermittent_demand_samples(panel)
    scaled_df = table.rows.withColumn("multiple", F.col(_LABEL) / _mean_sale_size())
    samples = Samples.of(replace(table, rows=scaled_df, labels=[_LABEL, "multiple"]))
    has_sale = F.col(_LABEL) > 0

    def fit(
        data: TrainingSet, condition: Column, label: Column, output_col: str
    ) -> RandomForestRegressionModel | None:
        forest = RandomForestRegressor(
            predictionCol=output_col,
            numTrees=num_trees,
            maxDepth=max_depth,
            minInstancesPerNode=20,
            seed=seed,
        )
        train_df = data.vectors.where(condition).withColumn("label", label)
        with data.room_to_fit():
            return None if train_df.isEmpty() else forest.fit(train_df)

    stages = dict.fromkeys(["p_sale", "size_multiple"])
    if samples.counts[TRAIN]:
        training_set = samples.training_set()
        stages["p_sale"], stages["size_multiple"] = run_concurrently(
            panel.spark,
            lambda: fit(training_set, F.lit(True), has_sale.cast("double"), "p_sale"),
            lambda: fit(training_set, has_sale, F.col("multiple"), "size_multiple"),
        )

    scored_df = with_vectors(samples.part(TEST), samples.inputs)
    for output_col, model in stages.items():
        scored_df = (
            model.transform(scored_df)
            if model
            else scored_df.withColumn(output_col, F.lit(0.0))
        )
    sale_size = F.col("size_multiple") * _mean_sale_size()
    return scored_df.select(
        *panel.ids,
        F.col(_LABEL).alias("y_true"),
        "p_sale",
        sale_size.alias("sale_size"),
        (F.col("p_sale") * sale_size).alias("y_pred"),
    )
