"""Apply a change feed of new months, corrections and withdrawals to a history table.

An update is a full record for one series and month, with ``update_id``, ``reported_at`` and ``withdrawn``.
The latest ``reported_at`` takes precedence, then the higher ``update_id``. The history stores the latest version,
keeping withdrawals as tombstones, so the result does not depend on batching, ordering or redelivery.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.columns import any_null, column
from shelfcast.operators.features import build_features
from shelfcast.operators.groups import is_broadcastable
from shelfcast.operators.panel import Panel
from shelfcast.session import min_partition_args
from shelfcast.settings import HISTORY_ONLY, Roles

_VERSION = ("reported_at", "update_id")
_BOOKKEEPING = (*_VERSION, "withdrawn", "status")
_LAST_ARRIVAL = 2**63 - 1

# Target rows per task when comparing lags. A task buffers its rows three times: for one aggregation and two sorts.
_TASK_ROWS = 400_000


def has_missing_key(roles: Roles = Roles()) -> Column:
    """Return a predicate matching updates with a null series key or date."""
    return any_null(roles.cell)


def latest_version_agg(updates_df: DataFrame, roles: Roles = Roles()) -> Column:
    """Return an aggregate that selects the latest update in a group, as a struct of its version and payload."""
    payload_cols = [
        name
        for name in updates_df.columns
        if name not in (*_VERSION, "received_at", *roles.cell)
    ]
    return F.max(F.struct(*_VERSION, *payload_cols))


def get_latest_updates(updates_df: DataFrame, roles: Roles = Roles()) -> DataFrame:
    """Return the latest update for each series and month, ignoring updates with a missing key."""
    grouped = updates_df.where(~has_missing_key(roles)).groupBy(*roles.cell)
    return grouped.agg(latest_version_agg(updates_df, roles).alias("winner")).select(
        *roles.cell, "winner.*"
    )


def as_initial_history(panel_df: DataFrame) -> DataFrame:
    """Convert panel rows to a history table with no updates applied."""
    return panel_df.withColumns(
        {
            "reported_at": F.lit(None).cast("timestamp"),
            "update_id": F.lit(None).cast("bigint"),
            "withdrawn": F.lit(False),
            "status": F.lit("kept"),
        }
    )


def history_changes(
    history_df: DataFrame, updates_df: DataFrame, roles: Roles = Roles()
) -> DataFrame:
    """Return the rows to upsert into the history: the latest updates that are newer than the stored versions."""
    stored_df = history_df.select(
        *roles.cell,
        F.struct(*_VERSION).alias("_stored"),
        (F.col("status") != "inserted").alias("_in_panel"),
    )
    return (
        get_latest_updates(updates_df, roles)
        .join(stored_df, roles.cell, "left")
        .where(
            F.col("_stored.update_id").isNull()
            | (F.struct(*_VERSION) > F.col("_stored"))
        )
        .withColumn(
            "status", F.when(F.col("_in_panel"), "replaced").otherwise("inserted")
        )
        .select(*history_df.columns)
    )


def get_active_months(history_df: DataFrame, roles: Roles = Roles()) -> DataFrame:
    """Return the history rows that are not withdrawn, with their measures and ``status``."""
    measures = [
        name for name in history_df.columns if name not in (*roles.cell, *_BOOKKEEPING)
    ]
    return history_df.where(~F.col("withdrawn")).select(
        *roles.cell, *measures, "status"
    )


def apply_updates(panel: Panel, updates_df: DataFrame) -> Panel:
    """Apply a full change feed and return the panel partitioned by series, without persisting anything."""
    roles = panel.roles
    columns = [*roles.cell, *map(column, panel.measures)]
    # Give the latest updates the maximum arrival order so they supersede the panel's rows during deduplication.
    latest_df = get_latest_updates(updates_df, roles).select(
        *columns, "withdrawn", F.lit(_LAST_ARRIVAL).alias(roles.arrival)
    )
    existing_df = panel.rows.select(
        *columns, F.lit(False).alias("withdrawn"), panel.arrival.alias(roles.arrival)
    )
    merged_df = (
        Panel(existing_df.unionByName(latest_df), roles).current(panel.series).rows
    )
    return Panel(merged_df.where(~F.col("withdrawn")).drop("withdrawn"), roles)


def build_lag_table(panel: Panel, lags: Sequence[int] = HISTORY_ONLY.lags) -> DataFrame:
    """Return the current target and its lags for each series and month."""
    settings = replace(HISTORY_ONLY, lags=tuple(lags), rolling_windows=())
    table = build_features(panel.current(panel.series), settings)
    return table.select(panel.roles.target, *table.inputs_of("history"))


def lag_changes(
    stored_df: DataFrame,
    updates_df: DataFrame,
    roles: Roles = Roles(),
    lags: Sequence[int] = HISTORY_ONLY.lags,
) -> DataFrame:
    """Compute the inserts, updates and deletes that apply ``updates_df`` to a stored ``build_lag_table`` result.

    ``updates_df`` has at most one row per series and month, with its target and ``withdrawn``. Only the affected
    series are recomputed, using the targets in the stored table and a single shuffle.
    """
    keys, target = list(roles.keys), roles.target
    offsets = {target: 0, **{f"lag_{offset}": offset for offset in lags}}
    affected_keys_df = updates_df.select(*keys).distinct()
    existing_df = stored_df.withColumn("_stored", F.lit(True))
    if is_broadcastable(affected_keys_df):
        existing_df = existing_df.join(F.broadcast(affected_keys_df), keys, "left_semi")
    incoming_df = updates_df.select(
        *roles.cell, F.col(target).alias("_reported"), "withdrawn"
    )
    partition_args = min_partition_args(
        stored_df.sparkSession, stored_df.count() // _TASK_ROWS + 1
    )
    merged_df = (
        existing_df.unionByName(incoming_df, allowMissingColumns=True)
        .repartition(*partition_args, *keys)
        .groupBy(*roles.cell)
        .agg(
            *[
                F.max(name).alias(name)
                for name in (*offsets, "_stored", "_reported", "withdrawn")
            ]
        )
        .withColumn("_n_reported", F.count("withdrawn").over(Window.partitionBy(*keys)))
        .where("_n_reported > 0")
    )
    is_withdrawn = F.col("withdrawn").eqNullSafe(True)
    new_target = F.when(F.col("withdrawn").isNull(), F.col(target)).when(
        ~is_withdrawn, F.col("_reported")
    )
    # Put withdrawn months in a separate window partition so the lags of the remaining months skip them.
    lag_window = Window.partitionBy(*keys, "_gone").orderBy(roles.date)
    new_values = F.struct(
        *[
            F.lag("_value", offset).over(lag_window).alias(name)
            for name, offset in offsets.items()
        ]
    )
    change_type = (
        F.when(F.col("_gone"), F.when(F.col("_stored"), "delete"))
        .when(F.col("_stored").isNull(), "insert")
        .when(F.col("_after") != F.struct(*offsets), "update")
    )
    return (
        merged_df.withColumns({"_gone": is_withdrawn, "_value": new_target})
        .withColumn("_after", new_values)
        .select(*roles.cell, change_type.alias("change_type"), "_after.*")
        .where("change_type IS NOT NULL")
    )
