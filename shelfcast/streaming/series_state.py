"""Per-series state, updated incrementally from a stream of panel rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from shelfcast.operators.panel import Panel
from shelfcast.operators.series import DORMANT_RUNS
from shelfcast.settings import Roles
from shelfcast.sources.keyed import KeyedTable
from shelfcast.streaming.view import StreamingView

_LEVEL_MONTHS = 12


class SeriesState(StreamingView):
    """Track each series' latest month, trailing mean, last sale date and current zero-volume streak.

    A restated month can change any of these, so each stored row also holds the series' history, one
    entry per calendar month. A micro-batch reads and rewrites only the partitions of the series it contains.
    """

    def __init__(self, spark: SparkSession, root: str, roles: Roles = Roles()) -> None:
        super().__init__(spark, root, roles)
        self.states = KeyedTable(spark, f"{self.root}/states", roles.keys)

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.select(
            self.roles.arrival, *self.roles.required
        ).writeStream.foreachBatch(self._apply)

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        roles, keys = self.roles, list(self.roles.keys)
        combined_df = batch_df
        if self.states.exists():
            combined_df = (
                self.states.matching(batch_df)
                .select(*keys, F.inline("months"))
                .unionByName(batch_df)
            )
        panel = Panel(combined_df.withColumn("_arrival", F.col(roles.arrival)), roles)
        monthly_df = panel.current(panel.series).rows.withColumnRenamed(
            "_arrival", roles.arrival
        )
        months_desc = F.sort_array(
            F.collect_list(F.struct(roles.date, roles.arrival, roles.target)), asc=False
        )
        self.states.upsert(
            self._with_state(
                monthly_df.groupBy(*keys).agg(months_desc.alias("months"))
            ),
            batch_id,
        )

    def _with_state(self, series_df: DataFrame) -> DataFrame:
        date_col = self.roles.date
        target_col = self.roles.target
        n_months = F.size("months")
        volumes = F.col("months")[target_col]
        recent_total = F.aggregate(
            F.slice(volumes, 1, _LEVEL_MONTHS), F.lit(0.0), lambda acc, x: acc + x
        )
        first_nonzero_pos = F.array_position(
            F.transform(volumes, lambda volume: volume.eqNullSafe(0)), False
        )
        zero_streak = (
            F.when(first_nonzero_pos == 0, n_months)
            .otherwise(first_nonzero_pos - 1)
            .cast("int")
        )
        return series_df.withColumns(
            {
                "n_months": n_months.cast("bigint"),
                "last_date": F.get("months", 0)[date_col],
                "last_volume": F.get(volumes, 0),
                f"mean_last_{_LEVEL_MONTHS}": F.when(
                    n_months >= _LEVEL_MONTHS, recent_total / _LEVEL_MONTHS
                ),
                "last_sale_date": F.get(
                    F.filter("months", lambda month: month[target_col] > 0), 0
                )[date_col],
                "zero_streak": zero_streak,
                "dormant_now": zero_streak >= DORMANT_RUNS[0],
            }
        )

    def read(self) -> DataFrame:
        return self.states.read().drop("months")
