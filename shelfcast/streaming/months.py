"""Streaming views of the latest version of each reported month, and the tables derived from it.

Each batch reads and rewrites only the partitions of the affected months. Derived tables recompute the
affected groups rather than subtracting old values, so retracting an extreme outlier leaves no
residual floating-point error.
"""

from __future__ import annotations

from abc import abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from shelfcast.functions.metrics import wape_from_totals, total
from shelfcast.operators.groups import is_broadcastable
from shelfcast.operators.panel import Panel
from shelfcast.operators.updates import has_missing_key, latest_version_agg
from shelfcast.settings import Roles
from shelfcast.sources.keyed import DELETED, KeyedTable
from shelfcast.sources.versions import VersionedFolder
from shelfcast.streaming.deliveries import DeliveryDeduplicator
from shelfcast.streaming.view import StreamingView


class CurrentMonths(StreamingView):
    """Maintains the latest update and ``n_versions`` per series and month. Quarantines updates with missing keys."""

    def __init__(self, spark: SparkSession, root: str, roles: Roles = Roles()) -> None:
        super().__init__(spark, root, roles)
        self.months = KeyedTable(
            spark,
            f"{self.root}/months",
            roles.cell,
            period=roles.date,
            spread_by=[roles.store],
        )
        self.quarantine = KeyedTable(spark, f"{self.root}/quarantine", ["update_id"])
        self.deliveries = DeliveryDeduplicator(spark, f"{self.root}/deliveries")

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.foreachBatch(self._apply)

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        roles = self.roles
        with self._staged(
            self.deliveries.first_of(batch_df, batch_id).drop("received_at")
        ) as updates:
            self.quarantine.upsert(updates.where(has_missing_key(roles)), batch_id)
            versions = updates.where(~has_missing_key(roles)).withColumn(
                "n_versions", F.lit(1)
            )
            if self.months.exists():
                versions = versions.unionByName(self.months.matching(versions))
            latest = versions.groupBy(*roles.cell).agg(
                latest_version_agg(updates, roles).alias("winner"),
                F.sum("n_versions").alias("n_versions"),
            )
            self.months.upsert(
                latest.select(*roles.cell, "winner.*", "n_versions"), batch_id
            )

    def read(self) -> DataFrame:
        active_df = self.months.read().where(~F.col("withdrawn")).drop("withdrawn")
        leading_cols = [*self.roles.cell, "update_id"]
        return active_df.select(*leading_cols, *active_df.drop(*leading_cols).columns)


class _LatestVolumeView(StreamingView):
    """Stores the latest volume per series and month, including withdrawals, then updates the derived tables.

    A stateful aggregation selects the latest versions. Each month is bucketed by the grouping key of ``_derive``.
    """

    def __init__(
        self, spark: SparkSession, root: str, roles: Roles, group_key: str
    ) -> None:
        super().__init__(spark, root, roles)
        self.winners = KeyedTable(
            spark,
            f"{self.root}/months",
            roles.cell,
            period=roles.date,
            spread_by=[group_key],
        )

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        roles = self.roles
        updates = stream.where(~has_missing_key(roles)).select(
            *roles.required, "reported_at", "update_id", "withdrawn"
        )
        latest = updates.groupBy(*roles.cell).agg(
            latest_version_agg(updates, roles).alias("winner")
        )
        return (
            latest.select(*roles.cell, "winner.*")
            .writeStream.outputMode("update")
            .foreachBatch(self._apply)
        )

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        with self._staged(batch_df) as changes:
            self.winners.upsert(changes, batch_id)
            self._derive(Panel(changes, self.roles), batch_id)

    @abstractmethod
    def _derive(self, changes: Panel, batch_id: int) -> None:
        """Update the derived tables for the months changed by a batch."""


class MonthlyTotals(_LatestVolumeView):
    """Maintains the store count, total volume and mean volume per product and month, excluding withdrawn records."""

    def __init__(self, spark: SparkSession, root: str, roles: Roles = Roles()) -> None:
        super().__init__(spark, root, roles, roles.product)
        self.totals = KeyedTable(
            spark, f"{self.root}/totals", [roles.product, roles.date], period=roles.date
        )

    def _derive(self, changes: Panel, batch_id: int) -> None:
        is_active = ~F.col("withdrawn")
        volume = F.when(is_active, F.col(self.roles.target))
        totals = (
            self.winners.matching(changes.rows, by=self.totals.keys)
            .groupBy(*self.totals.keys)
            .agg(
                F.count_if(is_active).alias("n_stores"),
                total(volume).alias("total_volume"),
                F.avg(volume).alias("mean_volume"),
            )
        )
        self.totals.upsert(totals.withColumn(DELETED, F.col("n_stores") == 0), batch_id)

    def read(self) -> DataFrame:
        return self.totals.read()


class ForecastAccuracy(_LatestVolumeView):
    """Maintains MAE and WAPE per run and horizon for a fixed set of forecasts as the actuals change.

    Error sums are stored per store and month, the grain at which stores report, so a batch rescores only the
    affected store-months. If there are too many to broadcast, it rescores the affected months in full.
    The metrics are computed from a small monthly rollup of those sums.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        forecasts: DataFrame,
        roles: Roles = Roles(),
    ) -> None:
        super().__init__(spark, root, roles, roles.store)
        self.forecasts = forecasts.where("y_pred IS NOT NULL").withColumnRenamed(
            "forecast_date", roles.date
        )
        keys = [roles.store, roles.date, "run_id", "horizon"]
        self.error_sums = KeyedTable(
            spark,
            f"{self.root}/error_sums",
            keys,
            period=roles.date,
            spread_by=[roles.store],
        )
        self.monthly_sums = VersionedFolder(spark, f"{self.root}/metrics")

    def _derive(self, changes: Panel, batch_id: int) -> None:
        roles = self.roles
        join_keys = [roles.store, roles.date]
        actual = F.when(~F.col("withdrawn"), F.col(roles.target))
        actuals_df = self.winners.during(changes.calendar)
        forecasts_df = self.forecasts.where(changes.day.isin(changes.calendar))
        affected_keys = changes.rows.select(*join_keys).distinct()
        if is_broadcastable(affected_keys):
            actuals_df = self.winners.around(affected_keys).join(
                F.broadcast(affected_keys), join_keys, "left_semi"
            )
            forecasts_df = forecasts_df.join(
                F.broadcast(affected_keys), join_keys, "left_semi"
            )
        sums = (
            actuals_df.join(forecasts_df.distinct(), roles.cell)
            .groupBy(*self.error_sums.keys)
            .agg(
                F.count(actual).alias("n_pairs"),
                F.sum(F.abs(F.col("y_pred") - actual)).alias("error"),
                F.sum(F.abs(actual)).alias("demand"),
            )
        )
        self.error_sums.upsert(sums, batch_id)

        monthly = (
            self.error_sums.during(changes.calendar)
            .groupBy(roles.date, "run_id", "horizon")
            .agg(*_error_sum_aggregates())
        )
        if self.monthly_sums.latest():
            monthly = monthly.unionByName(
                self.monthly_sums.read().where(~changes.day.isin(changes.calendar))
            )
        self.monthly_sums.write(monthly)

    def read(self) -> DataFrame:
        sums = (
            self.monthly_sums.read()
            .where("n_pairs > 0")
            .groupBy("run_id", "horizon")
            .agg(*_error_sum_aggregates())
        )
        mae = F.col("error") / F.col("n_pairs")
        wape = wape_from_totals(F.col("error"), F.col("demand"))
        return sums.select(
            "run_id", "horizon", "n_pairs", mae.alias("mae"), wape.alias("wape")
        )


def _error_sum_aggregates() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("n_pairs", "error", "demand")]
