"""Find near-duplicate vectors by exact cosine similarity, using an int8 prefilter.

Distinct vectors are hash-partitioned into blocks, and each pair of blocks is compared once as a tile of int8 codes.
Each vector's quantisation error is known, so the prefilter has no false negatives. Only a tile's candidate vectors
are shuffled to it in full precision, and only candidate pairs are recomputed.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.components import (
    LINK_COUNTS_SCHEMA,
    LinkAccumulator,
    assign_duplicate_classes,
    deduplicate_members,
)
from shelfcast.llm.frames import (
    compute_digest,
    join_lookup,
    compute_salt_counts,
    compute_salt,
    materialize,
)
from shelfcast.llm.workers import prepare_workers
from shelfcast.sources.scratch import temporary_folder

_MAX_QUANTISED_VALUE = 127

# Integer sums below this limit are exact in float32.
_FLOAT32_EXACT_INT_LIMIT = 1 << 24

# Upper bound on the prefilter's own rounding error, given float32 terms of order 1.
_ROUNDING_TOLERANCE = 1e-5

# Number of dot products or vector elements held in memory per chunk.
_MAX_CHUNK_ELEMENTS = 1 << 20

_BLOCK_SCHEMA = "width int, block long, slices long, keys binary, codes binary, scales binary, errors binary"


class QuantisedVectors(NamedTuple):
    """Quantised unit vectors. Each original is within ``error`` of ``scale * codes`` in Euclidean distance."""

    codes: np.ndarray
    scales: np.ndarray
    errors: np.ndarray

    @classmethod
    def of(cls, unit_vectors: np.ndarray) -> QuantisedVectors:
        """Quantise each row symmetrically to 255 levels, scaled by its largest absolute value."""
        scales = np.abs(unit_vectors).max(axis=1) / _MAX_QUANTISED_VALUE
        codes = np.rint(unit_vectors / scales[:, None]).astype(np.int8)
        return cls(
            codes,
            scales,
            np.linalg.norm(unit_vectors - codes * scales[:, None], axis=1),
        )


def iter_candidate_pairs(
    left: QuantisedVectors, right: QuantisedVectors, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield chunks of row indices for all pairs whose cosine similarity may reach the threshold.

    By the Cauchy-Schwarz inequality, the dot product of two quantised unit vectors with errors ``e`` and ``f`` is
    within ``e + f + e * f`` of the exact value.
    """
    dtype = (
        np.float32
        if left.codes.shape[1] * _MAX_QUANTISED_VALUE**2 < _FLOAT32_EXACT_INT_LIMIT
        else np.float64
    )
    right_codes = right.codes.astype(dtype).T
    right_scales = right.scales.astype(dtype)
    max_error = right.errors.max()
    chunk_size = max(1, _MAX_CHUNK_ELEMENTS // len(right.codes))
    for start in range(0, len(left.codes), chunk_size):
        codes, scales, errors = (array[start : start + chunk_size] for array in left)
        products = codes.astype(dtype) @ right_codes
        products *= right_scales
        cutoffs = threshold - _ROUNDING_TOLERANCE - errors
        rows = np.flatnonzero(
            products.max(axis=1) * scales + (1 + errors) * max_error >= cutoffs
        )
        scores = products[rows] * scales[rows, None] + np.outer(
            1 + errors[rows], right.errors
        )
        left_idx, right_idx = np.nonzero(scores >= cutoffs[rows, None])
        yield start + rows[left_idx], right_idx


def cosine_components(
    vectors: DataFrame, threshold: float = 0.95, block_numbers: int = 1 << 18
) -> DataFrame:
    """Cluster near-duplicate vectors, returning ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each row.

    Two rows are linked if the double-precision cosine similarity of their ``embedding`` is at least ``threshold``.
    Each connected component is identified by its smallest id, which is the one marked as kept. Vectors that are
    null, empty or all zero, contain a null or non-finite value, or have no id are never linked and always kept.
    Vectors of different dimensions are not linked; duplicate rows are. Other columns are ignored, and empty input
    gives empty output.

    The cost is quadratic in the number of distinct vectors. Each block holds about ``block_numbers`` vector
    elements, which bounds the task size without affecting the result.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("threshold must lie between -1 and 1")
    prepare_workers()
    typed = vectors.selectExpr(
        "CAST(vec_id AS long) AS id", "CAST(embedding AS array<double>) AS vector"
    )
    is_finite = F.forall("vector", lambda value: F.abs(value) < float("inf"))
    is_valid = (
        F.col("id").isNotNull()
        & is_finite
        & F.exists("vector", lambda value: value != 0)
    )
    members = materialize(
        typed.withColumn("digest", F.when(is_valid, compute_digest(F.col("vector")))),
        "vectors",
    )

    with temporary_folder(vectors.sparkSession, "cosine") as scratch_dir:
        deduped = deduplicate_members(members, "vector").withColumn(
            "width", F.size("vector")
        )
        deduped = materialize(
            deduped.withColumn("key", F.xxhash64("digest")), "distinct", scratch_dir
        )
        with_salt_counts = join_lookup(
            deduped,
            compute_salt_counts(deduped, "width", F.col("width"), block_numbers),
            "width",
        )
        salted = with_salt_counts.withColumn("block", compute_salt("key"))

        blocks = salted.groupBy("width", "block").applyInArrow(
            _pack_block, _BLOCK_SCHEMA
        )
        block_pairs = blocks.withColumn(
            "partner", F.explode(F.sequence(F.lit(0), F.col("slices") - 1))
        )
        tiles = block_pairs.withColumns(
            {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
        )
        candidates = tiles.groupBy("width", "low", "high").applyInArrow(
            lambda tile: _find_tile_candidates(tile, threshold),
            "key long, width int, low long, high long",
        )
        link_counts = (
            candidates.join(salted, ["width", "key"])
            .groupBy("width", "low", "high")
            .applyInArrow(
                lambda tile: _verify_tile_pairs(tile, threshold), LINK_COUNTS_SCHEMA
            )
        )
        classes = assign_duplicate_classes(members, deduped, link_counts, scratch_dir)
    return classes.selectExpr(
        "id AS vec_id", "n_links", "class_id AS component_id", "id <=> class_id AS kept"
    )


def _unit_vectors(table: pa.Table) -> np.ndarray:
    vectors = (
        table["vector"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)
    )
    # Scaling by a power of two is exact and prevents overflow or underflow when squaring.
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _pack_block(block: pa.Table) -> pa.Table:
    """Quantise a block of vectors and serialise it into a single row."""
    arrays = {
        "keys": block["key"].to_numpy(),
        **QuantisedVectors.of(_unit_vectors(block))._asdict(),
    }
    metadata = {name: block[name][:1] for name in ("width", "block", "slices")}
    return pa.table(
        {**metadata, **{name: [values.tobytes()] for name, values in arrays.items()}}
    )


def _unpack_block(block: dict) -> tuple[np.ndarray, QuantisedVectors]:
    codes = np.frombuffer(block["codes"], np.int8).reshape(-1, block["width"])
    quantised = QuantisedVectors(
        codes, np.frombuffer(block["scales"]), np.frombuffer(block["errors"])
    )
    return np.frombuffer(block["keys"], np.int64), quantised


def _find_tile_candidates(tile: pa.Table, threshold: float) -> pa.Table:
    """Return the keys of vectors that may have a match in this tile of one or two blocks."""
    blocks = tile.to_pylist()
    (left_keys, left), (right_keys, right) = _unpack_block(blocks[0]), _unpack_block(
        blocks[-1]
    )
    left_mask = np.zeros(len(left_keys), bool)
    right_mask = np.zeros(len(right_keys), bool)
    for left_idx, right_idx in iter_candidate_pairs(left, right, threshold):
        is_distinct = (left_idx != right_idx) | (len(blocks) == 2)
        left_mask[left_idx[is_distinct]] = right_mask[right_idx[is_distinct]] = True
    keys = np.union1d(left_keys[left_mask], right_keys[right_mask])
    return pa.table(
        {
            "key": keys,
            **{
                name: pa.repeat(tile[name][0], len(keys))
                for name in ("width", "low", "high")
            },
        }
    )


def _verify_tile_pairs(tile: pa.Table, threshold: float) -> pa.Table:
    """Check a tile's candidate pairs against the threshold in full precision and return link counts and roots."""
    block_ids = tile["block"].to_numpy()
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    left = np.flatnonzero(block_ids == low)
    right = np.flatnonzero(block_ids == high)
    unit_vectors = _unit_vectors(tile)
    accumulator = LinkAccumulator(tile)
    chunk_size = max(1, _MAX_CHUNK_ELEMENTS // unit_vectors.shape[1])
    for rows, columns in iter_candidate_pairs(
        QuantisedVectors.of(unit_vectors[left]),
        QuantisedVectors.of(unit_vectors[right]),
        threshold,
    ):
        pairs = np.stack([left[rows], right[columns]])[
            :, (rows < columns) | (low != high)
        ]
        for start in range(0, pairs.shape[1], chunk_size):
            left_idx, right_idx = pairs[:, start : start + chunk_size]
            is_match = (
                np.einsum("ij,ij->i", unit_vectors[left_idx], unit_vectors[right_idx])
                >= threshold
            )
            accumulator.add(left_idx[is_match], right_idx[is_match])
    return accumulator.table()
