"""Skew-aware window functions and group aggregates.

A window sends all rows of a group to one task. That is the best plan for ordinary series, but a
series whose months were loaded repeatedly can hold a large share of the table. ``Grouping``
detects such hot groups and runs the same calculation in two ways: with plain windows on the ordinary
groups (``WindowedGroups``) and slice by slice on the hot ones (``SkewedGroups``). Both are exact.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shelfcast.functions.columns import alias_columns
from shelfcast.functions.numeric import ranked_percentile
from shelfcast.sources.scratch import checkpoint

# Spark config key for the row count above which a group is split across tasks.
MAX_GROUP_ROWS_SETTING = "spark.shelfcast.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 100_000

# Maximum number of hot groups, which also bounds the rows that ``SkewedGroups`` broadcasts.
MAX_HOT_GROUPS = 10_000

# Row limit for any other table that the library broadcasts.
MAX_BROADCAST_ROWS = 100_000

# Expected sample size for a group at the row limit. Keeps the size estimate within a few percent.
_PROBED_ROWS = 1000

POSITION = "_position"

Columns = Mapping[str, Column]


class Groups(ABC):
    """Interface for per-group calculations. Every method only adds columns."""

    def __init__(self, keys: Sequence[str]) -> None:
        self.keys = list(keys)

    @abstractmethod
    def running_totals(
        self,
        rows: DataFrame,
        order_by: Sequence[str],
        totals: Columns,
        maxima: Columns | None = None,
    ) -> DataFrame:
        """Add the 1-based row number ``POSITION``, running sums of non-null integers and optional running maxima.

        ``order_by`` must be unique within a group.
        """

    @abstractmethod
    def windowed(
        self,
        rows: DataFrame,
        order_by: Sequence[str],
        columns: Callable[[WindowSpec], Columns],
        *,
        before: int,
        after: int,
    ) -> DataFrame:
        """Add window columns that depend on at most ``before`` preceding and ``after`` following rows.

        ``running_totals`` must be applied first, with the same ordering.
        """

    @abstractmethod
    def with_aggregates(
        self, rows: DataFrame, aggregates: Columns, order_by: Sequence[str] = ()
    ) -> DataFrame:
        """Add aggregates over the whole group. Each must be a single aggregate function.

        ``order_by`` does not affect the result; matching an adjacent ``windowed`` call lets both share one pass.
        """

    @abstractmethod
    def with_percentiles(
        self, rows: DataFrame, value: Column, percents: Mapping[str, float]
    ) -> DataFrame:
        """Add exact, linearly interpolated percentiles of the group's non-null values."""

    @abstractmethod
    def attach(self, rows: DataFrame, lookup: DataFrame) -> DataFrame:
        """Left join a lookup table with at most one row per group. Unmatched groups get nulls."""


class WindowedGroups(Groups):
    """Plain window implementation for groups that each fit in one task. All calculations share one shuffle."""

    def running_totals(self, rows, order_by, totals, maxima=None):
        window = Window.partitionBy(*self.keys).orderBy(*order_by)
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        sums = {
            name: F.sum(value).over(running_window) for name, value in totals.items()
        }
        maxes = {
            name: F.max(value).over(running_window)
            for name, value in (maxima or {}).items()
        }
        return rows.withColumns(
            {POSITION: F.row_number().over(window).cast("long"), **sums, **maxes}
        )

    def windowed(self, rows, order_by, columns, *, before, after):
        return rows.withColumns(
            dict(columns(Window.partitionBy(*self.keys).orderBy(*order_by)))
        )

    def with_aggregates(self, rows, aggregates, order_by=()):
        window = Window.partitionBy(*self.keys).orderBy(*order_by)
        full_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return rows.withColumns(
            {
                name: aggregate.over(full_window)
                for name, aggregate in aggregates.items()
            }
        )

    def with_percentiles(self, rows, value, percents):
        fractions = [percent / 100 for percent in percents.values()]
        aggregated = self.with_aggregates(
            rows, {"_percentiles": F.percentile(value, fractions)}
        )
        unpacked = {
            name: F.col("_percentiles")[index] for index, name in enumerate(percents)
        }
        return aggregated.withColumns(unpacked).drop("_percentiles")

    def attach(self, rows, lookup):
        return rows.join(lookup, self.keys, "left")


class SkewedGroups(Groups):
    """Implementation for up to ``MAX_HOT_GROUPS`` hot groups, each split across many tasks."""

    def __init__(self, keys: Sequence[str], is_member: Column, slice_rows: int) -> None:
        super().__init__(keys)
        self.is_member = is_member
        self.slice_rows = slice_rows

    def running_totals(self, rows, order_by, totals, maxima=None):
        totals, maxima = {POSITION: F.lit(1), **totals}, maxima or {}
        agg_funcs = dict.fromkeys(totals, F.sum) | dict.fromkeys(maxima, F.max)
        # Range boundaries are nondeterministic, so checkpoint before two branches of the plan rely on them.
        partitioned = checkpoint(
            rows.repartitionByRange(*self.keys, *order_by).withColumn(
                "_range", F.spark_partition_id()
            )
        )
        range_keys = [*self.keys, "_range"]
        preceding = (
            Window.partitionBy(*self.keys)
            .orderBy("_range")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        # Ranges are contiguous, so this table has fewer rows than hot groups plus partitions.
        prefix_aggs = (
            partitioned.groupBy(*range_keys)
            .agg(
                *[
                    agg_funcs[name](value).alias(name)
                    for name, value in {**totals, **maxima}.items()
                ]
            )
            .withColumn(
                "_carried",
                F.struct(
                    *[
                        fn(name).over(preceding).alias(name)
                        for name, fn in agg_funcs.items()
                    ]
                ),
            )
            .drop(*agg_funcs)
        )
        window = (
            Window.partitionBy(*range_keys)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        sums = {
            name: F.coalesce(F.col("_carried")[name], F.lit(0))
            + F.sum(value).over(window)
            for name, value in totals.items()
        }
        maxes = {
            name: F.greatest(F.col("_carried")[name], F.max(value).over(window))
            for name, value in maxima.items()
        }
        return (
            _broadcast_join(partitioned, prefix_aggs, range_keys)
            .withColumns(sums | maxes)
            .drop("_range", "_carried")
        )

    def windowed(self, rows, order_by, columns, *, before, after):
        def get_slice_id(offset: int) -> Column:
            return F.floor((F.col(POSITION) + offset) / self.slice_rows)

        # Replicate rows near a boundary into every slice whose windows need them, then filter out the copies.
        replicated = rows.withColumn(
            "_slice", F.explode(F.sequence(get_slice_id(-after), get_slice_id(before)))
        )
        window = Window.partitionBy(*self.keys, "_slice").orderBy(POSITION)
        return (
            replicated.withColumns(dict(columns(window)))
            .where(F.col("_slice") == get_slice_id(0))
            .drop("_slice")
        )

    def with_aggregates(self, rows, aggregates, order_by=()):
        return _broadcast_join(
            rows, rows.groupBy(*self.keys).agg(*alias_columns(aggregates)), self.keys
        )

    def with_percentiles(self, rows, value, percents):
        counts = value_counts(rows.where(value.isNotNull()), self.keys, value)
        percentiles = (
            rank_values(counts, self)
            .groupBy(*self.keys)
            .agg(*percentile_columns(percents))
        )
        return _broadcast_join(rows, percentiles, self.keys)

    def attach(self, rows, lookup):
        # Align key types because the hash depends on them. Drop null keys, which never match in a regular join.
        cast_keys = {
            key: F.col(key).try_cast(rows.schema[key].dataType) for key in self.keys
        }
        hot_lookup = (
            lookup.withColumns(cast_keys).dropna(subset=self.keys).where(self.is_member)
        )
        return _broadcast_join(rows, hot_lookup, self.keys)


def _broadcast_join(rows: DataFrame, lookup: DataFrame, keys: list[str]) -> DataFrame:
    """Left join a broadcast lookup on a struct of the keys, so that null keys match as they do in a window."""
    join_key = F.struct(*keys)
    keyed_lookup = F.broadcast(lookup.withColumn("_key", join_key).drop(*keys))
    return (
        rows.withColumn("_key", join_key)
        .join(keyed_lookup, "_key", "left")
        .drop("_key")
    )


@dataclass(frozen=True)
class Grouping:
    """The grouping keys of a table, with the key hashes of the hot groups that are too large for one task."""

    keys: tuple[str, ...]
    hot: tuple[int, ...] = ()
    max_rows: int = DEFAULT_MAX_GROUP_ROWS

    @classmethod
    def measure(cls, rows: DataFrame, keys: Sequence[str]) -> Grouping:
        """Detect hot groups by estimating group sizes from a sample of the key columns.

        The estimate only selects each group's execution strategy, so sampling error does not affect results.
        If more than ``MAX_HOT_GROUPS`` exceed the limit, only the largest are split. Each of the others then
        holds at most about ``1 / MAX_HOT_GROUPS`` of the rows, and is computed in one task.
        """
        max_rows = int(
            rows.sparkSession.conf.get(
                MAX_GROUP_ROWS_SETTING, str(DEFAULT_MAX_GROUP_ROWS)
            )
        )
        fraction = min(_PROBED_ROWS / max_rows, 1.0)
        sample_counts = (
            rows.select(*keys)
            .sample(fraction, seed=0)
            .groupBy(F.xxhash64(*keys).alias("hash"))
            .count()
        )
        oversized = sample_counts.where(F.col("count") > max_rows * fraction)
        hot_groups = (
            oversized.orderBy(F.desc("count"), "hash").limit(MAX_HOT_GROUPS).collect()
        )
        return cls(tuple(keys), tuple(row["hash"] for row in hot_groups), max_rows)

    def refined(self, rows: DataFrame, *extra_keys: str) -> Grouping:
        """Return a grouping with extra keys. Only hot groups can have hot subgroups, so only they are sampled."""
        keys = (*self.keys, *extra_keys)
        return (
            Grouping.measure(rows.where(self.is_hot), keys)
            if self.hot
            else Grouping(keys)
        )

    @property
    def is_hot(self) -> Column:
        """True for the rows of hot groups."""
        return F.xxhash64(*self.keys).isin(*self.hot)

    def shrink(
        self, rows: DataFrame, aggregation: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Pre-aggregate hot groups so that each fits in one task, leaving other rows unchanged."""
        if not self.hot:
            return rows
        return rows.where(~self.is_hot).unionByName(
            aggregation(rows.where(self.is_hot)), allowMissingColumns=True
        )

    def apply(
        self, rows: DataFrame, transform: Callable[[DataFrame, Groups], DataFrame]
    ) -> DataFrame:
        """Apply a per-group transformation to ordinary and hot groups separately, and union the results."""
        windowed_groups = WindowedGroups(self.keys)
        if not self.hot:
            return transform(rows, windowed_groups)
        is_hot = self.is_hot
        skewed_groups = SkewedGroups(self.keys, is_hot, self.max_rows)
        return transform(rows.where(~is_hot), windowed_groups).unionByName(
            transform(rows.where(is_hot), skewed_groups)
        )

    def attach(self, rows: DataFrame, lookup: DataFrame) -> DataFrame:
        """Left join a lookup table with one row per group, without shuffling the rows of hot groups."""
        return self.apply(rows, lambda subset, groups: groups.attach(subset, lookup))


def is_broadcastable(lookup: DataFrame) -> bool:
    """Return whether a narrow table has few enough rows to be broadcast."""
    return lookup.count() <= MAX_BROADCAST_ROWS


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Add a broadcast hint if the lookup table is small. A shuffle on so few join keys would be skewed."""
    return F.broadcast(lookup) if is_broadcastable(lookup) else lookup


def value_counts(rows: DataFrame, keys: Sequence[str], value: Column) -> DataFrame:
    """Return one row per group and distinct ``value``, with its ``count``."""
    return rows.groupBy(*keys, value.cast("double").alias("value")).count()


def rank_values(
    counts: DataFrame, groups: Groups, aggregates: Columns | None = None
) -> DataFrame:
    """Extend value counts with the ``rank`` and ``n_values`` columns required by ``percentile_columns``.

    Null values have zero weight. Any extra group-level ``aggregates`` are added in the same pass.
    """
    weight = F.when(F.col("value").isNotNull(), F.col("count")).otherwise(0)
    ranked = groups.running_totals(counts, ["value"], {"rank": weight})
    return groups.with_aggregates(
        ranked, {"n_values": F.sum(weight), **(aggregates or {})}
    )


def percentile_columns(percents: Mapping[str, float]) -> list[Column]:
    """Build aggregate expressions for exact percentiles over the result of ``rank_values``."""
    value = F.col("value")
    rank = F.col("rank")
    n_values = F.col("n_values")
    return [
        ranked_percentile(value, rank, n_values, percent).alias(name)
        for name, percent in percents.items()
    ]
