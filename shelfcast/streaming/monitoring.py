"""Update feed monitoring: daily data quality metrics and volume spike alerts."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from shelfcast.functions.calendar import to_utc_date
from shelfcast.functions.columns import alias_columns
from shelfcast.operators.groups import Grouping
from shelfcast.operators.panel import Panel
from shelfcast.operators.quality import price_checks
from shelfcast.operators.spikes import spike_thresholds
from shelfcast.operators.updates import has_missing_key
from shelfcast.settings import Roles
from shelfcast.sources.keyed import KeyedTable
from shelfcast.sources.versions import VersionedFolder
from shelfcast.streaming.deliveries import DeliveryDeduplicator
from shelfcast.streaming.view import StreamingView

LATE_AFTER = timedelta(hours=24)

_MONITORED_PRICE_CHECKS = ("negative_price", "price_above_regular", "discount_over_100")


class FeedQuality(StreamingView):
    """Counts deliveries, distinct updates and the updates flagged by each quality check, per received date (UTC)."""

    def __init__(self, spark: SparkSession, root: str, roles: Roles = Roles()) -> None:
        super().__init__(spark, root, roles)
        self.days = VersionedFolder(spark, f"{self.root}/days")
        self.deliveries = DeliveryDeduplicator(spark, f"{self.root}/deliveries")

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.foreachBatch(self._apply)

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.days.has_reached(batch_id):
            return
        received_day = to_utc_date(F.col("received_at")).alias("received_day")
        delay_micros = F.unix_micros("received_at") - F.unix_micros("reported_at")
        is_active = ~F.col("withdrawn")
        violations = price_checks(batch_df, self.roles)
        flags = {
            "n_updates": F.lit(True),
            "n_late": delay_micros > LATE_AFTER // timedelta(microseconds=1),
            "n_null_key": has_missing_key(self.roles),
            "n_withdrawn": ~is_active,
            "n_null_volume": is_active & F.col(self.roles.target).isNull(),
            **{
                f"n_{name}": is_active & violations[name]
                for name in _MONITORED_PRICE_CHECKS
                if name in violations
            },
        }
        deliveries = batch_df.select(received_day, F.lit(True).alias("n_deliveries"))
        updates = self.deliveries.first_of(batch_df, batch_id).select(
            received_day, *alias_columns(flags)
        )
        count_cols = ("n_deliveries", *flags)
        daily_counts = (
            deliveries.unionByName(updates, allowMissingColumns=True)
            .groupBy("received_day")
            .agg(*[F.count_if(name).alias(name) for name in count_cols])
        )
        if self.days.latest():
            combined = self.days.read().unionByName(daily_counts)
            daily_counts = combined.groupBy("received_day").agg(
                *[F.sum(name).alias(name) for name in count_cols]
            )
        self.days.write(daily_counts, batch_id)

    def read(self) -> DataFrame:
        return self.days.read()


class SpikeAlerts(StreamingView):
    """Records an alert for each update whose volume exceeds the historical spike threshold of its series.

    Thresholds are persisted on the first start, so a replayed batch is checked against the same values.
    """

    def __init__(self, spark: SparkSession, root: str, history: Panel) -> None:
        super().__init__(spark, root, history.roles)
        self.history = history
        self.thresholds = KeyedTable(spark, f"{self.root}/thresholds", self.roles.keys)
        self.alerts = KeyedTable(
            spark, f"{self.root}/alerts", ["update_id"], period=self.roles.date
        )

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        roles = self.roles
        if not self.thresholds.exists():
            self.thresholds.upsert(spike_thresholds(self.history))
        active_updates = stream.where(~has_missing_key(roles) & ~F.col("withdrawn"))
        writer = active_updates.select(
            "update_id", *roles.cell, "reported_at", roles.target
        ).writeStream
        return writer.foreachBatch(self._apply)

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        joined = Grouping.measure(batch_df, self.roles.keys).attach(
            batch_df, self.thresholds.matching(batch_df)
        )
        spikes = joined.where(F.col(self.roles.target) > F.col("thresh"))
        self.alerts.upsert(
            spikes.select(*batch_df.columns, "thresh").distinct(), batch_id
        )

    def read(self) -> DataFrame:
        return self.alerts.read()
