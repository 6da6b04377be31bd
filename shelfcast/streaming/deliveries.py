"""Deduplicate an at-least-once feed so that each update appears exactly once across micro-batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.calendar import to_utc_date
from shelfcast.functions.columns import alias_columns
from shelfcast.sources.keyed import KeyedTable


class DeliveryDeduplicator:
    """Tracks the batch in which each ``update_id`` was first delivered.

    A redelivery is an exact duplicate, so lookups only need to scan the IDs with the same received date.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.table = KeyedTable(spark, root, ["update_id"], period="received_day")

    def first_of(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Return the distinct updates not seen in an earlier batch. Replaying a batch gives the same result.

        Duplicates are combined map-side, so a burst of redeliveries cannot overload a single task.
        """
        metadata_cols = {
            "received_day": to_utc_date(F.col("received_at")),
            "batch": F.lit(batch_id).cast("bigint"),
        }
        ids, updates = (
            batch_df.select("update_id", *alias_columns(metadata_cols)).distinct(),
            batch_df.distinct(),
        )
        if self.table.exists():
            seen_ids = self.table.matching(ids).where(F.col("batch") < batch_id)
            ids, updates = (
                df.join(seen_ids, "update_id", "left_anti") for df in (ids, updates)
            )
        self.table.upsert(ids, batch_id)
        return updates
