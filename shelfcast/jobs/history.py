"""Tables maintained incrementally from the update feed: current history, version history and lag features."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.columns import column
from shelfcast.operators import timeline
from shelfcast.operators import updates as feed
from shelfcast.operators.panel import Panel
from shelfcast.session import run_concurrently
from shelfcast.settings import Roles
from shelfcast.sources.keyed import DELETED, KeyedTable
from shelfcast.sources.scratch import checkpoint


class History:
    """Current-state table with one row per series and month, plus a quarantine for updates with missing keys."""

    def __init__(self, spark: SparkSession, root: str, roles: Roles = Roles()) -> None:
        self.roles = roles
        self.table = KeyedTable(
            spark,
            f"{root}/months",
            roles.cell,
            period=roles.date,
            spread_by=[roles.store],
        )
        self.quarantine = KeyedTable(spark, f"{root}/quarantine", ["update_id"])

    def open_with(self, panel: Panel) -> None:
        """Initialize the history from the panel, unless the table already exists."""
        self.table.open_with(
            feed.as_initial_history(panel.contenders()),
            panel.rows.count(),
            panel.roles.arrival,
        )

    def merge(self, updates: DataFrame) -> None:
        """Idempotently upsert a batch of updates, rewriting only the partitions that change."""
        changes = feed.history_changes(self.versions_of(updates), updates, self.roles)
        rejected = updates.where(feed.has_missing_key(self.roles)).distinct()
        run_concurrently(
            updates.sparkSession,
            lambda: self.table.upsert(changes),
            lambda: self.quarantine.upsert(rejected),
        )

    def versions_of(self, updates: DataFrame) -> DataFrame:
        """Return the current rows matching the update keys, including soft-deleted (withdrawn) rows."""
        return self.table.matching(updates)

    def months(self) -> DataFrame:
        """Return the active monthly rows with a ``status``: kept from the panel, replaced, or inserted by the feed."""
        return feed.get_active_months(self.table.read(), self.roles)

    def panel(self) -> Panel:
        """Return the active monthly rows as a panel for training or forecasting."""
        return Panel(self.months().drop("status"), self.roles)


class VersionHistory:
    """SCD Type 2 table holding every version of each monthly row and its validity period, for point-in-time reads."""

    def __init__(self, spark: SparkSession, root: str, roles: Roles = Roles()) -> None:
        self.roles = roles
        self.table = KeyedTable(
            spark,
            root,
            [*roles.cell, "version"],
            period=roles.date,
            spread_by=[roles.store],
        )

    def open_with(self, panel: Panel) -> None:
        """Write the panel rows as the initial versions, unless the table already exists."""
        self.table.open_with(
            timeline.as_initial_versions(panel.contenders()),
            panel.rows.count(),
            panel.roles.arrival,
        )

    def load(self, updates: DataFrame) -> None:
        """Merge updates into the version history. Ordering, batching and replays do not affect the result."""
        existing = self.table.matching(updates, by=self.roles.cell)
        incoming = timeline.as_versions(
            updates, timeline.get_measure_columns(existing, self.roles), self.roles
        )
        combined = checkpoint(
            existing.drop("valid_to").unionByName(incoming, allowMissingColumns=True)
        )
        versions = timeline.sequence_versions(combined.drop("version"), self.roles)
        # An update with an earlier received time can supersede several later versions, whose keys must be deleted.
        existing_keys = combined.where("version IS NOT NULL").select(*self.table.keys)
        changes = versions.withColumn("_kept", F.lit(True)).join(
            existing_keys, self.table.keys, "full"
        )
        self.table.upsert(changes.withColumn(DELETED, F.isnull("_kept")).drop("_kept"))

    def read(self) -> DataFrame:
        """Return all versions, numbered from 1 within each series and month."""
        df = self.table.read()
        measures = timeline.get_measure_columns(df, self.roles)
        return df.select(
            *self.roles.cell, *timeline.METADATA_COLUMNS, *map(column, measures)
        )

    def as_known_at(self, timestamp: datetime) -> Panel:
        """Return a snapshot of the panel as of ``timestamp``."""
        snapshot_df = self.read().where(
            timeline.is_valid_at(F.lit(timestamp)) & ~F.col("withdrawn")
        )
        return Panel(snapshot_df.drop(*timeline.METADATA_COLUMNS), self.roles)


class LagFeatures:
    """Table of the target and its lags for every series and month, refreshed incrementally per series."""

    def __init__(self, spark: SparkSession, root: str, roles: Roles = Roles()) -> None:
        self.roles = roles
        self.table = KeyedTable(spark, root, roles.cell, spread_by=roles.keys)

    def open_with(self, panel: Panel) -> None:
        """Build and write the features for the whole panel, unless the table already exists."""
        roles = panel.roles

        def with_lags(df: DataFrame, layout_cols: list[str]) -> DataFrame:
            return feed.build_lag_table(
                Panel(df, replace(roles, keys=(*layout_cols, *roles.keys)))
            )

        self.table.open_with(
            panel.keeping([]).contenders(), panel.rows.count(), roles.arrival, with_lags
        )

    def refresh(self, latest_df: DataFrame) -> DataFrame:
        """Refresh the features from the latest versions of updated monthly rows, and return the changed feature rows.

        Pass a full feed deduplicated to the latest update per key, or ``History.versions_of`` for a just-merged batch.
        """
        changes = checkpoint(
            feed.lag_changes(self.table.around(latest_df), latest_df, self.roles)
        )
        self.table.upsert(
            changes.withColumn(DELETED, F.col("change_type") == "delete").drop(
                "change_type"
            )
        )
        return changes
