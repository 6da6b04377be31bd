"""Bloom filtering to avoid shuffling unmatched rows when the other side of a join is too large to broadcast."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BLOOM_BITS_PER_KEY = 32

# The bitmap is split into blocks of 64-bit words and capped at 16 MB. More keys only raise the false positive rate.
_WORDS_PER_BLOCK = 32
_MAX_BLOCKS = 1 << 16


def likely_matches(
    rows: DataFrame, wanted: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return all rows whose join keys occur in ``wanted``, plus some false positives, without shuffling ``rows``."""
    n_blocks = min(
        wanted.count() * _BLOOM_BITS_PER_KEY // (64 * _WORDS_PER_BLOCK) + 1, _MAX_BLOCKS
    )
    bit_index = F.pmod(F.xxhash64(*keys), F.lit(n_blocks * _WORDS_PER_BLOCK * 64)).cast(
        "int"
    )
    word_index = F.expr(f"shiftright(_slot, 6) % {_WORDS_PER_BLOCK}")
    bit_mask = F.expr("shiftleft(1L, _slot % 64)")
    block_index = F.expr(f"_slot div {64 * _WORDS_PER_BLOCK}")

    # Cast the keys to matching types, because a key's hash depends on its type.
    keys_df = wanted.select(
        *[F.col(key).try_cast(rows.schema[key].dataType).alias(key) for key in keys]
    )
    hashed_df = (
        keys_df.select(bit_index.alias("_slot"))
        .withColumn("_line", block_index)
        .repartition("_line")
    )
    words = [
        F.bit_or(F.when(word_index == i, bit_mask).otherwise(0))
        for i in range(_WORDS_PER_BLOCK)
    ]
    bitmap_df = hashed_df.groupBy("_line").agg(F.array(*words).alias("_words"))
    is_bit_set = (block_index == F.col("_line")) & (
        F.col("_words")[word_index].bitwiseAND(bit_mask) != 0
    )
    return (
        rows.withColumn("_slot", bit_index)
        .join(F.broadcast(bitmap_df), is_bit_set, "left_semi")
        .drop("_slot")
    )
