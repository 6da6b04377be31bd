"""Self-join documents on the Jaccard similarity of their word n-grams using MinHash LSH.

Identical texts are deduplicated first. Texts that match on a signature band become candidates and are verified
against their full n-gram sets. Candidate pairs are never materialized as rows: texts are partitioned into
bounded-size blocks, co-located with their candidates, and each task verifies one pair of blocks (a tile). This
spreads a large near-duplicate cluster across many tasks while still counting each pair exactly once.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.arrays import (
    to_list_array,
    dictionary_encode,
    offsets_to_segment_ids,
)
from shelfcast.llm.components import (
    LINK_COUNTS_SCHEMA,
    LinkAccumulator,
    assign_duplicate_classes,
    deduplicate_members,
)
from shelfcast.llm.frames import (
    attach,
    compute_digest,
    join_lookup,
    pack_columns,
    compute_salt_counts,
    compute_salt,
    materialize,
    unpack_columns,
)
from shelfcast.llm.words import GOLDEN_RATIO, WordBatch, ngram_hashes, mix64
from shelfcast.llm.workers import apply_arrow_udf
from shelfcast.sources.scratch import temporary_folder

# Fixed weight added to each text's n-gram count to limit the number of short texts per block.
_TEXT_WEIGHT = 512

# Number of shared n-grams processed per matrix multiplication.
_PRODUCT_GRAMS = 2048


@dataclass(frozen=True)
class JaccardSettings:
    """Settings for the Jaccard similarity join.

    ``recall`` is the minimum probability of finding a pair at the threshold; it rises for more similar pairs.
    ``block_grams`` limits per-task memory and does not affect the result.
    """

    threshold: float = 0.8
    gram_words: int = 5
    recall: float = 0.9999
    max_hashes: int = 256
    block_grams: int = 1 << 19

    def banding(self) -> tuple[int, int]:
        """Return the band count and rows per band that meet the target recall with the fewest false positives."""
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError("threshold must lie in (0, 1] and recall in (0, 1)")
        for rows in range(self.max_hashes, 0, -1):
            match_prob = self.threshold**rows
            if (1 - match_prob) ** (self.max_hashes // rows) <= 1 - self.recall:
                return (
                    1
                    if match_prob == 1
                    else math.ceil(math.log1p(-self.recall) / math.log1p(-match_prob))
                ), rows
        raise ValueError(
            f"{self.max_hashes} hashes cannot reach a recall of {self.recall} at {self.threshold}"
        )


def jaccard_join(
    docs: DataFrame, settings: JaccardSettings = JaccardSettings()
) -> DataFrame:
    """Return each row's ``doc_id``, ``class_id`` and number of links to other rows (``n_links``).

    Two rows are linked if the Jaccard similarity of their lowercase word n-gram sets is at least the threshold.
    A class is a connected component, identified by its smallest id. A text shorter than one n-gram is treated as
    a single n-gram, and long texts are not truncated. Rows with no words or a null id have no links and use their
    own id as the class id. Duplicate rows are linked to each other. Other columns are ignored, and empty input
    produces empty output.
    """
    texts = docs.select(
        F.col("doc_id").cast("long").alias("id"), F.col("text").cast("string")
    )
    compute_sketch = partial(
        _compute_minhash_bands, settings.gram_words, *settings.banding()
    )
    sketches = texts.withColumn(
        "sketch",
        apply_arrow_udf(compute_sketch, F.col("text"), "grams long, bands array<long>"),
    )
    digest = F.when(
        F.expr("id IS NOT NULL AND sketch.grams > 0"), compute_digest(F.col("text"))
    )
    members = materialize(
        sketches.select("id", digest.alias("digest"), "sketch.*"), "sketches"
    )

    with temporary_folder(docs.sparkSession, "jaccard") as temp_dir:
        distinct_docs = materialize(
            deduplicate_members(members, "grams", "bands"), "distinct", temp_dir
        )
        candidates = materialize(
            distinct_docs.join(_assign_blocks(distinct_docs, settings, temp_dir), "id"),
            "candidates",
            temp_dir,
        )
        candidate_texts = join_lookup(
            texts, candidates.groupBy("id").count(), "id"
        ).where("count > 0")
        candidate_texts = candidate_texts.select(
            compute_digest(F.col("text")).alias("digest"), "text"
        ).distinct()
        tile_rows = candidates.join(candidate_texts, "digest").select(
            "digest",
            "id",
            "copies",
            "bands",
            "text",
            "block",
            F.explode("partners").alias("partner"),
        )
        tiles = tile_rows.withColumns(
            {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
        )
        link_counts = tiles.groupBy("low", "high").applyInArrow(
            lambda tile: _verify_tile_pairs(tile, settings), LINK_COUNTS_SCHEMA
        )
        classes = assign_duplicate_classes(
            members, distinct_docs, link_counts, temp_dir
        )
    return classes.select(F.col("id").alias("doc_id"), "class_id", "n_links")


def drop_near_duplicates(
    docs: DataFrame, settings: JaccardSettings = JaccardSettings()
) -> DataFrame:
    """Keep the document with the smallest id in each ``jaccard_join`` class, preserving all columns.

    Among rows with the same id, the one whose text sorts first is kept. All rows with a null id are kept.
    """
    classes = jaccard_join(docs, settings).where("doc_id IS NOT NULL")
    duplicate_flags = classes.groupBy("doc_id").agg(
        F.expr("every(class_id < doc_id) AS dropped"), F.count("*").alias("rows")
    )
    duplicate_flags = materialize(
        duplicate_flags.where("dropped OR rows > 1"), "near-duplicates"
    )
    flagged_docs = join_lookup(
        docs.select(pack_columns(docs), F.col("doc_id").cast("long")),
        duplicate_flags,
        "doc_id",
    )
    deduplicated = flagged_docs.where("dropped IS NULL").select("row")
    if duplicate_flags.where("NOT dropped").count():
        first_row = F.min_by("row", F.struct("row.text", F.to_json("row"))).alias("row")
        deduplicated = deduplicated.unionByName(
            flagged_docs.where("NOT dropped")
            .groupBy("doc_id")
            .agg(first_row)
            .select("row")
        )
    return unpack_columns(deduplicated, {})


def _compute_minhash_bands(
    gram_words: int, bands: int, rows: int, texts: pa.Array
) -> pa.Array:
    """Return each text's n-gram count and one hash per band of its MinHash signature."""
    words = WordBatch.lowered(texts)
    ngrams, offsets = ngram_hashes(words.hashes(), words.offsets, gram_words)
    counts = np.diff(offsets)
    starts = offsets[:-1][counts > 0]
    # Multiplying by an odd number permutes the odd 32-bit integers.
    values = ngrams.astype(np.uint32) | 1
    permuted = np.empty(len(ngrams), np.uint32)
    multipliers = (
        mix64(np.arange(1, bands * rows + 1, dtype=np.uint64)).astype(np.uint32) | 1
    )
    minhashes = [
        np.minimum.reduceat(np.multiply(values, factor, out=permuted), starts)
        for factor in multipliers
    ]
    band_hashes = np.arange(bands, dtype=np.uint64)[:, None] * GOLDEN_RATIO
    for row in np.reshape(minhashes, (rows, bands, len(starts))):
        band_hashes = mix64(band_hashes + row)
    band_lists = to_list_array(
        band_hashes.T.ravel().view(np.int64), bands * np.searchsorted(starts, offsets)
    )
    return pa.StructArray.from_arrays(
        [pa.array(counts), band_lists], ["grams", "bands"]
    )


def _assign_blocks(
    distinct_docs: DataFrame, settings: JaccardSettings, temp_dir: str
) -> DataFrame:
    """Assign a ``block`` to each ``id`` that has candidates, and list its candidates' blocks as ``partners``.

    Texts are grouped by the smallest id in their LSH buckets, so most clusters need only one block.
    """
    band_entries = distinct_docs.select("id", "grams", F.explode("bands").alias("band"))
    buckets = (
        band_entries.groupBy("band")
        .agg(F.min("id").alias("lead"), F.count("*").alias("texts"))
        .where("texts > 1")
    )
    collisions = attach(band_entries, buckets, "band").where("lead IS NOT NULL")
    candidates = collisions.groupBy("id").agg(
        F.min("lead").alias("lead"),
        F.max("grams").alias("grams"),
        F.collect_set("band").alias("bands"),
    )
    candidates = materialize(candidates, "leads", temp_dir)
    with_salt_counts = attach(
        candidates,
        compute_salt_counts(
            candidates, "lead", F.col("grams") + _TEXT_WEIGHT, settings.block_grams
        ),
        "lead",
    )
    blocks = materialize(
        with_salt_counts.select(
            "id", "bands", F.xxhash64("lead", compute_salt("id")).alias("block")
        ),
        "blocks",
        temp_dir,
    )

    block_bands = blocks.select("id", "block", F.explode("bands").alias("band"))
    partner_blocks = attach(
        block_bands,
        block_bands.groupBy("band").agg(F.collect_set("block").alias("blocks")),
        "band",
    )
    return partner_blocks.groupBy("id", "block").agg(
        F.array_distinct(F.flatten(F.collect_set("blocks"))).alias("partners")
    )


def _verify_tile_pairs(tile: pa.Table, settings: JaccardSettings) -> pa.Table:
    """Accumulate links for candidate pairs that meet the threshold, across two blocks or within one."""
    block = tile["block"].to_numpy()
    partner = tile["partner"].to_numpy()
    left = np.flatnonzero(block <= partner)
    right = np.flatnonzero(block >= partner)
    is_candidate = np.zeros((len(left), len(right)), bool)
    for band in (
        tile["bands"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1).T
    ):
        is_candidate |= band[left, None] == band[right]
    left_idx, right_idx = np.nonzero(
        np.triu(is_candidate, 1) if block[0] == partner[0] else is_candidate
    )

    set_sizes, overlaps = _count_shared_ngrams(
        tile["text"].combine_chunks(), left, right, settings.gram_words
    )
    n_shared = overlaps[left_idx, right_idx]
    left_idx = left[left_idx]
    right_idx = right[right_idx]
    is_linked = (
        n_shared / (set_sizes[left_idx] + set_sizes[right_idx] - n_shared)
        >= settings.threshold
    )
    accumulator = LinkAccumulator(tile)
    accumulator.add(left_idx[is_linked], right_idx[is_linked])
    return accumulator.table()


def _count_shared_ngrams(
    texts: pa.Array, left: np.ndarray, right: np.ndarray, gram_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's n-gram set size and the intersection size for every left/right pair of texts."""
    words = WordBatch.lowered(texts)
    ngrams, offsets = ngram_hashes(words.hashes(), words.offsets, gram_words)
    packed_keys = np.sort(
        dictionary_encode(ngrams)[0].astype(np.int64) << 32
        | offsets_to_segment_ids(offsets)
    )
    packed_keys = packed_keys[np.diff(packed_keys, prepend=-1) > 0]
    ngram_ids = packed_keys >> 32
    text_ids = packed_keys & 0xFFFFFFFF
    set_sizes = np.bincount(text_ids, minlength=len(texts))

    is_shared = np.bincount(ngram_ids) > 1
    ngram_ids, text_ids = (np.cumsum(is_shared) - 1)[
        ngram_ids[is_shared[ngram_ids]]
    ], text_ids[is_shared[ngram_ids]]
    overlaps = np.zeros((len(left), len(right)))
    n_shared = int(is_shared.sum())
    for start in range(0, n_shared, _PRODUCT_GRAMS):
        chunk = slice(*np.searchsorted(ngram_ids, [start, start + _PRODUCT_GRAMS]))
        incidence = np.zeros(
            (len(texts), min(_PRODUCT_GRAMS, n_shared - start)), np.float32
        )
        incidence[text_ids[chunk], ngram_ids[chunk] - start] = 1
        overlaps += incidence[left] @ incidence[right].T
    return set_sizes, overlaps
