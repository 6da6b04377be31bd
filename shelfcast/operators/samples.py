"""Select training samples and forecast origins from feature rows."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.calendar import day_literal
from shelfcast.functions.columns import any_null, column, require_columns
from shelfcast.functions.numeric import transform_target
from shelfcast.operators.features import (
    IS_LAST,
    SOLD_BEFORE,
    FeatureTable,
    build_features,
    label_date_name,
    label_name,
)
from shelfcast.operators.groups import POSITION
from shelfcast.operators.panel import Panel
from shelfcast.operators.quality import null_counts
from shelfcast.operators.ranking import top_k
from shelfcast.operators.splits import DateSplit
from shelfcast.settings import TrainingSettings
from shelfcast.sources.scratch import checkpoint_as_parquet

SKIP_REASON = "reason"


def _build_candidate_samples(
    panel: Panel, settings: TrainingSettings
) -> tuple[FeatureTable, Column]:
    """Return all feature rows with a date-based ``split`` column, and the predicate that selects valid samples."""
    split = DateSplit.for_training(panel, settings)
    table = build_features(
        panel, settings.features, horizons=settings.horizons, train_end=split.train_end
    )
    train_end = day_literal(split.train_end)
    is_trainable = F.col(label_date_name(max(settings.horizons))) <= train_end
    is_holdout = (panel.day > train_end) & (panel.day <= day_literal(split.test_end))
    is_sample = (
        (is_trainable | is_holdout)
        & ~any_null([*panel.keys, *table.prerequisites])
        & F.expr(" AND ".join(f"{label} > -1" for label in table.labels))
    )
    return (
        replace(table, rows=table.rows.withColumn("split", split.label(panel.day))),
        is_sample,
    )


def select_samples(
    panel: Panel, settings: TrainingSettings = TrainingSettings()
) -> FeatureTable:
    """Return the feature rows usable for training or evaluation, with a ``split`` column.

    Features are computed over the full history, so holdout rows have their lags. A sample has no null input
    and labels above -1, where the log transform is defined. A training sample's labels all fall on training dates.
    """
    table, is_sample = _build_candidate_samples(panel, settings)
    return replace(table, rows=table.rows.where(is_sample))


def select_samples_and_origins(
    panel: Panel, settings: TrainingSettings
) -> tuple[FeatureTable, FeatureTable]:
    """Return the results of ``select_samples`` and ``select_origins``, computing and checkpointing features once."""
    table, is_sample = _build_candidate_samples(panel, settings)
    # The last row of a series has no labels, so no row is both a sample and an origin.
    filtered_table = replace(table, rows=table.rows.where(is_sample | F.col(IS_LAST)))
    df = filtered_table.select(
        "split", *table.inputs, *table.labels, IS_LAST, POSITION, SOLD_BEFORE
    )
    df = checkpoint_as_parquet(df, dictionaries=False)
    return replace(table, rows=df.where(~F.col(IS_LAST))), select_origins(
        replace(table, rows=df)
    )


def build_training_table(
    panel: Panel, settings: TrainingSettings = TrainingSettings()
) -> DataFrame:
    """Return the samples with their split, inputs, labels and transformed labels (``fit_h1`` ...)."""
    samples = select_samples(panel, settings)
    transformed_labels = {
        f"fit_h{horizon}": transform_target(
            F.col(label_name(horizon)), settings.target_transform
        )
        for horizon in settings.horizons
    }
    return samples.select("split", *samples.inputs, *samples.labels).withColumns(
        transformed_labels
    )


def select_origins(table: FeatureTable) -> FeatureTable:
    """Return the last row of each series, with its ``n_rows`` and a skip ``reason`` if any input is null."""
    target_features = table.inputs_of("history", "intermittence", "profile")
    reason = F.when(~any_null(table.inputs), None)
    if "series_nonzero_rate_train" in table.inputs:
        reason = reason.when(
            F.col("series_nonzero_rate_train").isNull(), "not_in_profile"
        )
    reason = reason.when(F.col(POSITION) <= table.warm_up, "short_history")
    if "time_since_last_sale" in table.inputs:
        reason = reason.when(~F.col(SOLD_BEFORE), "never_sold")
    reason = reason.when(any_null(target_features), "null_volume").otherwise(
        "null_covariate"
    )
    origins_df = table.rows.where(IS_LAST).select(
        *table.panel.ids,
        *map(column, table.inputs),
        F.col(POSITION).alias("n_rows"),
        reason.alias(SKIP_REASON),
    )
    return replace(table, rows=origins_df)


def filter_scorable(origins: FeatureTable) -> DataFrame:
    """Return the origins that have no null inputs."""
    return origins.rows.where(F.col(SKIP_REASON).isNull()).drop("n_rows", SKIP_REASON)


def require_scorable(origins: FeatureTable) -> FeatureTable:
    """Return ``origins`` unchanged, or raise ``ValueError`` if none can be scored."""
    if filter_scorable(origins).isEmpty():
        raise ValueError(
            "no series can be forecast: the last row of each lacks a model input"
        )
    return origins


def get_skipped_series(origins: FeatureTable) -> DataFrame:
    """Return the series that cannot be forecast, each with the first matching skip reason."""
    panel = origins.panel
    return origins.rows.where(F.col(SKIP_REASON).isNotNull()).select(
        *panel.keys, panel.day.alias("origin_date"), "n_rows", SKIP_REASON
    )


def check_features(
    panel: Panel,
    settings: TrainingSettings = TrainingSettings(),
    holdout_months: int = 8,
    k: int = 10,
) -> DataFrame:
    """Build features without the holdout months and return the ``k`` inputs with the highest null rate.

    Raises an error unless each horizon has its own label column that is not among the inputs.
    """
    cutoff = panel.months_before_end(holdout_months)
    table = build_features(
        panel.until(cutoff),
        settings.features,
        horizons=settings.horizons,
        train_end=cutoff,
    )
    require_columns(table.rows, map(label_name, settings.horizons))
    null_rates_df = (
        null_counts(table.rows, table.inputs)
        .where("n_rows > 0")
        .select(
            F.col("column_name").alias("feature"),
            "n_null",
            F.try_divide("n_null", "n_rows").alias("null_rate"),
        )
    )
    return top_k(null_rates_df, k, F.desc("n_null"), "feature")
