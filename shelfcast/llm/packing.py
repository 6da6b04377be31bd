"""Training sequences without padding or mixed documents, by cutting documents into power-of-two pieces.

A document of 5,000 tokens becomes sequences of 4096, 512, 256, 128 and 8. Sequences of equal length form a bucket,
from which batches can be drawn as they are.
"""

from __future__ import annotations

import os
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.arrays import to_binary_array, counts_to_offsets
from shelfcast.llm.frames import add_group_row_number, materialize
from shelfcast.llm.word_tokens import WordTokenizer
from shelfcast.llm.workers import LARGE_SLICE_BYTES, map_slices

_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
_ID_TYPE = np.dtype("<u4")


def split_documents(
    docs: DataFrame, tokenizer_path: str, end_id: int, max_length: int = 4096
) -> DataFrame:
    """One row per piece: ``doc_id``, ``start``, ``length``, ``doc_tokens``, ``ids`` and their ``ids_crc32``.

    A document is the tokens of its whole text followed by ``end_id``, and is cut longest piece first. ``ids`` are
    little-endian unsigned 32-bit numbers. A null or empty text is ``end_id`` alone. Every row is a document, even
    if its id is null or repeated, and no rows give no pieces. Other columns are ignored. The tokenizer is read on
    the application's machine.
    """
    if max_length < 1 or max_length & (max_length - 1):
        raise ValueError("max_length must be a power of two")
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    tokenizer = docs.sparkSession.sparkContext.broadcast(WordTokenizer(definition))

    def split(batch: pa.RecordBatch) -> pa.RecordBatch:
        # A task has one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        ids, offsets = tokenizer.value.encode(batch["text"])
        ended = np.insert(ids.astype(_ID_TYPE, copy=False), offsets[1:], end_id)
        return _split_into_pieces(
            batch["doc_id"], ended, np.diff(offsets) + 1, max_length
        )

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return map_slices(split, texts, _PIECE_SCHEMA, LARGE_SLICE_BYTES).withColumn(
        "ids_crc32", F.crc32("ids")
    )


def bucket_pieces(pieces: DataFrame) -> DataFrame:
    """Make each piece a sequence, with a ``sequence_id`` and an ``offset`` in it of 0.

    The ids run from 0 without gaps, through the buckets from the longest length down. Within a bucket the order is
    shuffled, the same in every run; only equal pieces of repeated rows are in no particular order.
    """
    kept = materialize(
        pieces.withColumn("serial", F.monotonically_increasing_id()), "pieces"
    )
    buckets = sorted(kept.groupBy("length").count().collect(), reverse=True)
    first_id = F.lit(0)
    for bucket, earlier in zip(
        buckets, accumulate((bucket["count"] for bucket in buckets), initial=0)
    ):
        first_id = F.when(F.col("length") == bucket["length"], earlier).otherwise(
            first_id
        )
    placed = add_group_row_number(
        kept, "length", ["doc_id", "start", "ids_crc32"], "place"
    )
    sequence_id = (first_id + F.col("place")).alias("sequence_id")
    return placed.select(
        *pieces.columns, sequence_id, F.lit(0).cast("long").alias("offset")
    )


def _split_into_pieces(
    doc_ids: pa.Array, ids: np.ndarray, doc_tokens: np.ndarray, max_length: int
) -> pa.RecordBatch:
    """As many full pieces as fit, then one for each binary digit of the remainder."""
    sizes = max_length >> np.arange(max_length.bit_length())
    counts = doc_tokens[:, None] // sizes
    counts[:, 1:] &= 1
    lengths = np.repeat(np.tile(sizes, len(doc_tokens)), counts.ravel())
    document = np.repeat(np.arange(len(doc_tokens)), counts.sum(axis=1))
    bounds = counts_to_offsets(lengths)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(document),
            "start": bounds[:-1] - counts_to_offsets(doc_tokens)[document],
            "length": lengths,
            "doc_tokens": doc_tokens[document],
            "ids": to_binary_array(ids.view(np.uint8), bounds * _ID_TYPE.itemsize).cast(
                pa.binary()
            ),
        }
    )
