"""DataFrame helpers shared by the corpus operators: materialization, and skew-aware joins and row numbering."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.columns import column, alias_columns
from shelfcast.operators.groups import POSITION, Grouping, is_broadcastable
from shelfcast.sources.scratch import new_scratch_path

# Target number of rows per hash range when numbering rows within a group.
_RANGE_ROWS = 20_000
_MIN_RANGE_BITS = 6


def materialize(df: DataFrame, label: str, scratch_dir: str | None = None) -> DataFrame:
    """The rows as read back from a new table in ``folder``, or else under ``spark.checkpoint.dir``."""
    spark = df.sparkSession
    path = f"{scratch_dir}/{label}" if scratch_dir else new_scratch_path(spark, label)
    df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def compute_digest(value: Column) -> Column:
    """Compute a 128-bit fingerprint, so equal values can be matched without shuffling the values themselves."""
    return F.unhex(F.md5(value.cast("string")))


def attach(df: DataFrame, lookup_df: DataFrame, *keys: str) -> DataFrame:
    """Left join a lookup table with one row per key, without shuffling the rows of hot keys."""
    return Grouping.measure(df, keys).attach(df, lookup_df)


def join_lookup(df: DataFrame, lookup_df: DataFrame, *keys: str) -> DataFrame:
    """Left join a narrow lookup table, broadcasting it if its row count is small and using ``attach`` otherwise."""
    if is_broadcastable(lookup_df):
        return df.join(F.broadcast(lookup_df), list(keys), "left")
    return attach(df, lookup_df, *keys)


def get_consistent_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return one ``label`` (0 or 1) per ``doc_id``, dropping null, non-binary and conflicting labels."""
    typed = labels.select(
        F.col("doc_id").cast("long"),
        column(label_col).try_cast("double").alias("label"),
    )
    means = (
        typed.where("doc_id IS NOT NULL AND label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
    )
    return means.where("label IN (0, 1)").withColumn(
        "label", F.col("label").cast("int")
    )


def compute_salt_counts(
    df: DataFrame, key: str, weight: Column, capacity: int
) -> DataFrame:
    """Compute how many salt buckets (``slices``) each key needs to keep the mean bucket weight within ``capacity``."""
    return df.groupBy(key).agg(F.ceil(F.sum(weight) / capacity).alias("slices"))


def compute_salt(id_col: str) -> Column:
    """Compute each row's salt bucket. Requires the ``slices`` column from ``compute_salt_counts``."""
    return F.pmod(F.xxhash64(id_col), F.col("slices"))


def add_group_row_number(
    df: DataFrame, group_col: str, id_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Add a zero-based row number within each group, in a pseudo-random order determined only by ``id_cols``.

    Each group is split into hash ranges, which are counted and then numbered in separate tasks. ``df`` must be
    materialized and have a unique ``serial`` column, which lets rows with equal ``id_cols`` be spread across tasks.
    """
    bits = max(_MIN_RANGE_BITS, math.ceil(math.log2(df.count() / _RANGE_ROWS + 1)))
    bucketed = df.withColumn("_hash", F.xxhash64(*id_cols)).withColumn(
        "_part", F.shiftright("_hash", 64 - bits)
    )
    window = Window.partitionBy(group_col).orderBy("_part")
    counts = bucketed.groupBy(group_col, "_part").count()
    offsets = counts.select(
        group_col,
        "_part",
        (F.sum("count").over(window) - F.col("count")).alias("_first"),
    )

    def number_rows(subset_df, grouping):
        return grouping.attach(
            grouping.running_totals(subset_df, ["_hash", *id_cols, "serial"], {}),
            offsets,
        )

    numbered = Grouping.measure(bucketed, [group_col, "_part"]).apply(
        bucketed, number_rows
    )
    return numbered.select(
        *df.columns, (F.col("_first") + F.col(POSITION) - 1).alias(output_col)
    )


def pack_columns(df: DataFrame, names: Sequence[str] | None = None) -> Column:
    """Pack input columns into a ``row`` struct to avoid name collisions with intermediate columns."""
    return F.struct(*map(column, df.columns if names is None else names)).alias("row")


def unpack_columns(df: DataFrame, results: Mapping[str, Column]) -> DataFrame:
    """Expand the struct built by ``pack_columns`` and add ``results``, replacing columns of the same name."""
    names = df.schema["row"].dataType.names
    input_cols = {
        name.lower() if name.lower() in results else name: F.col("row").getField(name)
        for name in names
    }
    # Compute the results first, so references to intermediate columns cannot resolve to unpacked columns.
    computed = df.select(
        "row", *[value.alias(f"_{name}") for name, value in results.items()]
    )
    return computed.select(
        *alias_columns(input_cols | {name: F.col(f"_{name}") for name in results})
    )
