"""Forecast versioning for production runs, and audits of each run's output against its manifest."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.operators.groups import broadcast_if_small
from shelfcast.settings import Roles

_INTEGER_LIST_PATTERN = r"\A\[(?:-?[0-9]++(?:,-?[0-9]++)*+)?\]\z"


def forecast_versions(
    forecasts: DataFrame,
    runs: DataFrame,
    existing_versions: DataFrame | None = None,
    roles: Roles = Roles(),
) -> DataFrame:
    """Collect the forecast ``versions``, newest first, for each series and month covered by finished runs.

    There is at most one version per run. Merging with ``existing_versions`` is idempotent, so runs may be
    loaded in any order and more than once.
    """
    merge_keys = [*roles.keys, "forecast_date"]
    finished_runs = runs.where("finished_at IS NOT NULL").select(
        "run_id", "finished_at"
    )
    incoming = (
        forecasts.where("y_pred IS NOT NULL")
        .join(broadcast_if_small(finished_runs), "run_id")
        .groupBy(*merge_keys)
        .agg(
            F.collect_set(F.struct("finished_at", "run_id", "horizon", "y_pred")).alias(
                "loaded"
            )
        )
    )
    versions = F.col("loaded")
    if existing_versions is not None:
        incoming = incoming.join(existing_versions, merge_keys, "left")
        versions = F.coalesce(F.array_union("loaded", "versions"), "loaded")
    return incoming.select(
        *merge_keys, F.sort_array(versions, asc=False).alias("versions")
    )


def current_forecasts(versions: DataFrame, roles: Roles = Roles()) -> DataFrame:
    """Return the latest forecast and the previous prediction for each series and month in ``forecast_versions``."""
    latest_version = F.get("versions", 0)
    return versions.select(
        *roles.keys,
        "forecast_date",
        *[latest_version[name].alias(name) for name in ("run_id", "horizon", "y_pred")],
        F.get("versions", 1)["y_pred"].alias("previous_y_pred"),
        F.size("versions").cast("bigint").alias("n_versions"),
    )


def parse_manifests(runs: DataFrame) -> DataFrame:
    """Parse each run's distinct ``horizons`` and its ``target_transform``. Both are null for invalid manifests.

    A valid (``readable``) manifest is a well-formed JSON object whose ``horizons`` is a list of integers.
    """
    manifest_json = F.col("metadata_json")
    # The parser stops after the first value. Wrapping the JSON in an array forces it to read the whole string.
    documents = F.try_parse_json(F.concat(F.lit("["), manifest_json, F.lit("]")))
    horizons_json = F.get_json_object(manifest_json, "$.horizons")
    is_valid = (
        manifest_json.rlike(r"\}\s*\z")
        & (F.size(F.try_variant_get(documents, "$", "array<variant>")) == 1)
        & F.try_variant_get(documents, "$[0].horizons", "array<variant>").isNotNull()
        & horizons_json.rlike(_INTEGER_LIST_PATTERN)
    )
    transform = F.coalesce(
        F.try_variant_get(documents, "$[0].target_transform", "string"), F.lit("none")
    )
    return runs.select(
        "run_id",
        F.col("finished_at").isNotNull().alias("finished"),
        F.coalesce(is_valid, F.lit(False)).alias("readable"),
        F.when(is_valid, transform).alias("target_transform"),
        F.when(
            is_valid, F.array_distinct(F.from_json(horizons_json, "array<bigint>"))
        ).alias("horizons"),
    )


def audit_runs(
    runs: DataFrame, forecasts: DataFrame, roles: Roles = Roles()
) -> DataFrame:
    """Summarise each run's manifest and count its forecasts, duplicates and series missing a declared horizon.

    Series are pre-aggregated by their set of delivered horizons to avoid a skewed join with the manifests,
    as one run may hold most of the forecasts.
    """
    delivered_horizons = F.collect_set(
        F.when(F.col("y_pred").isNotNull(), F.col("horizon").cast("bigint"))
    )
    horizon_set_counts = (
        forecasts.groupBy(*forecasts.columns)
        .count()
        .groupBy("run_id", *roles.keys)
        .agg(
            F.sort_array(delivered_horizons).alias("delivered"),
            F.count("*").alias("forecasts"),
            F.sum(F.col("count") - 1).alias("repeats"),
        )
        .groupBy("run_id", "delivered")
        .agg(
            F.sum("forecasts").alias("forecasts"),
            F.sum("repeats").alias("repeats"),
            F.count("*").alias("series"),
        )
    )
    n_incomplete = F.when(
        F.size(F.array_except("horizons", "delivered")) > 0, F.col("series")
    ).otherwise(0)
    return (
        parse_manifests(runs)
        .join(horizon_set_counts, "run_id", "left")
        .groupBy(
            "run_id",
            "finished",
            "readable",
            "target_transform",
            F.array_size("horizons").alias("n_horizons"),
        )
        .agg(
            *[
                F.coalesce(F.sum(name), F.lit(0)).alias(f"n_{name}")
                for name in ("forecasts", "repeats", "series")
            ],
            F.when(F.col("readable"), F.sum(n_incomplete)).alias("n_incomplete_series"),
        )
    )
