"""Size-balanced sharding that colocates similar documents in the leaves of a k-d tree. Uses only built-in functions.

Each node is split along its widest metadata dimension at the weighted median, or at the corresponding quantile if it
covers an odd number of shards. Split points for all nodes in a level are found together by refining byte-weighted
histograms. Only the histograms and the tree are held on the driver; texts are read once and never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from shelfcast.functions.columns import column
from shelfcast.llm.frames import (
    join_lookup,
    add_group_row_number,
    pack_columns,
    materialize,
    unpack_columns,
)
from shelfcast.operators.groups import POSITION, Grouping
from shelfcast.sources.scratch import temporary_folder

# Per-document storage overhead in a shard, in addition to the text.
RECORD_BYTES = 16

# A sort key is a coordinate followed by hash bits that break ties.
_COORDINATE_BITS = 20
_TIE_BITS = 42
_KEY_UPPER_BOUND = 1 << (_COORDINATE_BITS + _TIE_BITS)

# Total histogram bins per tree level, and minimum bins per node.
_LEVEL_BINS = 4096
_NODE_BINS = 16

# As fractions of the shard size: the allowed split error, and the maximum size of a colocated duplicate group.
_TOLERANCE = 0.001
_MAX_COLOCATED_FRACTION = 0.02


@dataclass
class _Node:
    """A tree node covering shards ``first`` to ``end`` (exclusive), preceded by ``offset`` bytes in earlier shards.

    During the search, the split point lies in the key range ``low`` to ``high`` of ``dimension``, and ``below`` is
    the number of corpus bytes before that range. Once ``cut`` is set, ``below`` is the number of bytes before it.
    """

    first: int
    end: int
    offset: int
    dimension: int = 0
    low: int = 0
    high: int = 0
    below: int = 0
    cut: int | None = None

    @property
    def middle(self) -> int:
        return (self.first + self.end) // 2

    def narrow(self, bins: Iterable[Row], shard_bytes: float) -> None:
        """Narrow the key range to the bin containing the target quantile.

        Split at the bin's nearer edge if that edge is within tolerance or the bin contains a single key.
        """
        target = self.middle * shard_bytes
        running_total = self.below
        for bin_row in bins:
            self.low, self.high, self.below = (
                bin_row["low"],
                bin_row["high"],
                running_total,
            )
            running_total += bin_row["bytes"]
            if running_total >= target:
                break
        if (
            self.low == self.high
            or min(target - self.below, running_total - target)
            <= _TOLERANCE * shard_bytes
        ):
            split_before_bin = target - self.below <= running_total - target
            self.cut, self.below = (
                (self.low, self.below)
                if split_before_bin
                else (self.high + 1, running_total)
            )


def assign_shards(
    docs: DataFrame,
    shards: int | None = None,
    target_bytes: int = 1 << 30,
    dimensions: Sequence[str] = ("source", "lang", "n_chars"),
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Assign each row a ``shard`` and ``slot``, returned with the ``keep`` columns, ``size`` and ``text_crc32``.

    The shard count is ``shards`` if given, and is otherwise derived from ``target_bytes`` per shard. Slots are
    numbered from 0 within each shard in a deterministic pseudorandom order. Identical texts are colocated unless
    their total size exceeds both the largest document and 2% of a shard. Since texts are never split, a shard's size
    can deviate from the mean by at most the larger of those two values.

    Numeric dimensions preserve ordering; other dimensions only group equal values. Ties, including between duplicate
    rows, are broken by a hash. Null is a valid dimension value, and a null text is treated as empty. Some shards are
    empty if there are too few rows. Output columns overwrite ``keep`` columns of the same name.
    """
    if not dimensions or target_bytes < 1 or (shards is not None and shards < 1):
        raise ValueError(
            "sharding needs a dimension, and a positive number of shards or bytes"
        )
    text_bytes = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    metadata_df = docs.select(
        pack_columns(docs, keep),
        "doc_id",
        (F.length(text_bytes).cast("long") + RECORD_BYTES).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.xxhash64(text_bytes).alias("digest"),
        F.array(*[_dimension_to_number(docs, name) for name in dimensions]).alias(
            "place"
        ),
        F.monotonically_increasing_id().alias("serial"),
    )
    with temporary_folder(docs.sparkSession, "sharding") as temp_dir:
        metadata_df = materialize(metadata_df, "measured", temp_dir)
        size_aggs = F.sum("size").alias("bytes"), F.max("size").alias("largest")
        stats = metadata_df.agg(
            *size_aggs, *_elementwise_bounds("place", len(dimensions))
        ).first()
        shards = shards or math.ceil((stats["bytes"] or 1) / target_bytes)
        shard_bytes = (stats["bytes"] or 0) / shards
        max_group_bytes = max(
            stats["largest"] or 0, _MAX_COLOCATED_FRACTION * shard_bytes
        )
        colocated_df = materialize(
            _find_colocated_groups(metadata_df, max_group_bytes), "groups", temp_dir
        )
        points_df = materialize(
            _with_sort_keys(metadata_df, colocated_df, stats["lows"], stats["highs"]),
            "points",
            temp_dir,
        )
        sharded_df = materialize(
            _build_partition_tree(points_df, len(dimensions), shards, shard_bytes).drop(
                "keys"
            ),
            "shards",
        )
    numbered_df = add_group_row_number(
        sharded_df, "shard", ["doc_id", "digest"], "slot"
    )
    return unpack_columns(
        numbered_df,
        {name: F.col(name) for name in ("size", "text_crc32", "shard", "slot")},
    )


def write_shards(docs: DataFrame, path: str, **options) -> None:
    """Write all columns to a new Parquet directory, one file per shard in slot order. See ``assign_shards``."""
    sharded_df = assign_shards(docs, keep=docs.columns, **options)
    sharded_df.repartition("shard").sortWithinPartitions(
        "shard", "slot"
    ).write.partitionBy("shard").parquet(path)


def _dimension_to_number(docs: DataFrame, name: str) -> Column:
    """Convert a dimension to a finite double or null, hashing non-numeric values."""
    if not isinstance(docs.select(column(name)).schema[0].dataType, NumericType):
        return F.hash(column(name).cast("string")).cast("double")
    return F.when(
        F.abs(column(name).cast("double")) < math.inf, column(name).cast("double")
    )


def _elementwise_bounds(name: str, n_dims: int) -> list[Column]:
    """Return aggregates for the element-wise minimum (``lows``) and maximum (``highs``) of an array column."""
    values = [F.col(name)[index] for index in range(n_dims)]
    return [
        F.array(*map(F.min, values)).alias("lows"),
        F.array(*map(F.max, values)).alias("highs"),
    ]


def _find_colocated_groups(metadata_df: DataFrame, max_group_bytes: float) -> DataFrame:
    """Return shared coordinates (``group_place``) per duplicated ``digest`` totalling at most ``max_group_bytes``."""
    should_colocate = (F.count("*") > 1) & (F.sum("size") <= max_group_bytes)
    groups_df = metadata_df.groupBy("digest").agg(
        F.when(should_colocate, F.min("place")).alias("group_place")
    )
    return groups_df.where("group_place IS NOT NULL")


def _with_sort_keys(
    metadata_df: DataFrame, colocated_df: DataFrame, lows: list, highs: list
) -> DataFrame:
    """Add sort ``keys``, one per dimension. Rows in a colocated group share keys; other rows get distinct ones."""
    grouping = Grouping.measure(metadata_df, ["digest", "doc_id"])
    numbered_df = grouping.apply(
        metadata_df,
        lambda df, groups: groups.running_totals(df, ["place", "serial"], {}),
    )
    joined_df = join_lookup(numbered_df, colocated_df, "digest")
    coords = F.coalesce("group_place", "place")
    row_id = F.when(F.isnull("group_place"), F.struct("doc_id", POSITION))
    tiebreaker = F.shiftrightunsigned(F.xxhash64("digest", row_id), 64 - _TIE_BITS)
    keys = []
    for index, (low, high) in enumerate(zip(lows, highs)):
        scaled = (
            F.lit(0)
            if low == high
            else F.coalesce(
                (coords[index] / 2 - low / 2) / (high / 2 - low / 2), F.lit(0)
            )
        )
        keys.append(
            F.shiftleft(
                (scaled * ((1 << _COORDINATE_BITS) - 1)).cast("long"), _TIE_BITS
            )
            + tiebreaker
        )
    return joined_df.select(
        *metadata_df.drop("place").columns, F.array(*keys).alias("keys")
    )


def _lookup_node_value(
    values: Mapping[int, int], shards: int, default: int = 0
) -> Column:
    """Look up the value for each row's node in ``values``, which is keyed by the node's first shard."""
    values_csv = ",".join(
        str(values.get(node_id, default)) for node_id in range(shards)
    )
    return F.split(F.lit(values_csv), ",").cast("array<long>")[F.col("shard")]


def _build_partition_tree(
    points_df: DataFrame, n_dims: int, shards: int, shard_bytes: float
) -> DataFrame:
    """Add ``shard`` by building the tree top-down. At each level, the column holds the row's node's first shard."""
    points_df = points_df.withColumn("shard", F.lit(0))
    level = [_Node(0, shards, 0)]
    while internal_nodes := {
        node.first: node for node in level if node.end - node.first > 1
    }:
        nodes = []
        for bbox in (
            points_df.groupBy("shard")
            .agg(*_elementwise_bounds("keys", n_dims))
            .collect()
        ):
            if node := internal_nodes.get(bbox["shard"]):
                node.dimension = max(
                    range(n_dims),
                    key=lambda index: bbox["highs"][index] - bbox["lows"][index],
                )
                node.low, node.high, node.below = (
                    bbox["lows"][node.dimension],
                    bbox["highs"][node.dimension],
                    node.offset,
                )
                nodes.append(node)
        key = F.col("keys")[
            _lookup_node_value(
                {node.first: node.dimension for node in nodes}, shards
            ).cast("int")
        ]
        _find_split_points(points_df.withColumn("key", key), nodes, shards, shard_bytes)

        is_right = key >= _lookup_node_value(
            {node.first: node.cut for node in nodes}, shards, _KEY_UPPER_BOUND
        )
        right_offset = _lookup_node_value(
            {node.first: node.middle - node.first for node in nodes}, shards
        )
        points_df = points_df.withColumn(
            "shard", (F.col("shard") + is_right.cast("int") * right_offset).cast("int")
        )
        level = [_Node(node.first, node.middle, node.offset) for node in nodes]
        level += [_Node(node.middle, node.end, node.below) for node in nodes]
    return points_df


def _find_split_points(
    points_df: DataFrame, nodes: list[_Node], shards: int, shard_bytes: float
) -> None:
    """Narrow each node's key range to its split point, using one aggregation per pass for all nodes."""
    key = F.col("key")
    while pending := {node.first: node for node in nodes if node.cut is None}:
        n_bins = max(_NODE_BINS, _LEVEL_BINS // len(pending))
        low = _lookup_node_value(
            {node_id: node.low for node_id, node in pending.items()},
            shards,
            _KEY_UPPER_BOUND,
        )
        high = _lookup_node_value(
            {node_id: node.high for node_id, node in pending.items()}, shards
        )
        bin_width = _lookup_node_value(
            {
                node_id: (node.high - node.low) // n_bins + 1
                for node_id, node in pending.items()
            },
            shards,
            1,
        )
        # Out-of-range rows go to a null bin. A filter would be pushed down through every level and grow with each.
        bin_index = F.when(
            (key >= low) & (key <= high), F.call_function("div", key - low, bin_width)
        )
        histogram_df = points_df.groupBy("shard", bin_index.alias("bin")).agg(
            F.sum("size").alias("bytes"),
            F.min(key).alias("low"),
            F.max(key).alias("high"),
        )
        bins = sorted(row for row in histogram_df.collect() if row["bin"] is not None)
        for node_id, node_bins in groupby(bins, key=lambda row: row["shard"]):
            pending[node_id].narrow(node_bins, shard_bytes)
