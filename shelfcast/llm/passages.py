"""Fuzzy substring deduplication: remove long passages that exactly or approximately match an earlier document.

Matching is seed-and-extend. Every word k-mer is a seed, and k is small enough that every valid passage keeps at
least one seed intact. A span of text is first aligned against the earliest document that contains its seeds, so the
work scales with corpus size rather than quadratically with the number of duplicates. Words are hashed once, and
every step except the final removal operates on those hashes.

A passage may consist of short fragments that each first occur in a different document, in which case it aligns with
none of those sources. Every passage-length run of shared seeds is therefore also hashed as a single long seed.
Near-duplicates of such a passage are found through seed pairs that are one passage length apart. The span is aligned
against the earliest document that contains a pair and, while it remains unresolved, against the other earlier
documents that could contain the words between the two seeds.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from shelfcast.llm.arrays import (
    to_binary_array,
    to_list_array,
    get_utf8_buffers,
    dictionary_encode,
    counts_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    stable_argsort,
    deduplicate_sorted,
)
from shelfcast.llm.bloom import bloom_filter, may_contain
from shelfcast.llm.chaining import align, best_chains, merge_runs
from shelfcast.llm.frames import (
    attach,
    join_lookup,
    pack_columns,
    compute_salt_counts,
    compute_salt,
    materialize,
    unpack_columns,
)
from shelfcast.llm.spans import replace_spans
from shelfcast.llm.witnesses import match_by_rare_words
from shelfcast.llm.words import GOLDEN_RATIO, WordBatch, mix64
from shelfcast.llm.workers import map_slices, apply_arrow_udf
from shelfcast.sources.files import resolve_hadoop_path
from shelfcast.sources.scratch import temporary_folder

# A seed with more occurrences than this in a source is anchored where the next seeds match best, not at each one.
_MAX_ALTERNATIVES = 4

# Bytes of input text per bucket. The seeds in a bucket are sorted together.
_BUCKET_BYTES = 1 << 22

# Seeds are larger than their text, so a large corpus is shuffled in multiple passes, with one on disk at a time.
_PASS_BYTES = 1 << 26
_MAX_PASSES = 4

# Number of seeds per chunk when generating pairs, sized so that the pairs fit in the CPU cache.
_PAIRED_SEEDS = 512

# IDs are assigned to passes modulo this prime, which avoids skew even when they increase in round-number steps.
_ID_PRIME = 1009

# A pair is frequent (a hot key) if both its span count and its document count exceed this threshold.
_CROWD = 8

_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_OCCURRENCE = np.dtype([("seed", "<i8"), ("doc_id", "<i8"), ("position", "<i4")])
_SHARED = np.dtype([("doc_id", "<i8"), ("position", "<i4"), ("source_id", "<i8")])
_NUMBERS = pa.list_(pa.int64())
_STRETCH = {"serial": pa.int64(), "first": pa.int32(), "words": pa.binary()}
_REQUEST_SCHEMA = pa.schema({**_STRETCH, "source_id": pa.int64()})
_WINDOWS = dict.fromkeys(["left", "right", "start", "end"], _NUMBERS)
_OPEN_SCHEMA = pa.schema({**_STRETCH, "doc_id": pa.int64(), **_WINDOWS})
_HELD_SCHEMA = pa.schema({"source_id": pa.int64(), "pair": pa.int64()})
_ENCLOSED_SCHEMA = _HELD_SCHEMA.append(pa.field("words", pa.binary()))
_LONG_SEED_SCHEMA = pa.schema(
    {"serial": pa.int64(), "doc_id": pa.int64(), "first": pa.int64(), "seeds": _NUMBERS}
)
_ALIGNMENT_SCHEMA = pa.schema(
    dict.fromkeys(["serial", "source_id", "start", "end", "edits"], pa.int64())
)
_PASSAGE_TYPE = pa.struct(
    {
        "start": pa.int32(),
        "end": pa.int32(),
        "source_id": pa.int64(),
        "n_words": pa.int32(),
        "edits": pa.int32(),
    }
)
_FOUND_TYPE = pa.struct(
    {"passages": pa.list_(_PASSAGE_TYPE), "removed_words": pa.int64()}
)


@dataclass(frozen=True)
class PassageSettings:
    """Matching thresholds: a passage has at least ``min_words`` words and at most one edit per ``words_per_edit``.

    A passage starts and ends with a seed, so a few matching words past an edit do not extend it. ``task_seeds`` limits
    the seeds processed per replica of a source's text and does not affect the result.
    """

    min_words: int = 50
    words_per_edit: int = 5
    gap_cost: float = 0.1
    task_seeds: int = 20_000

    def __post_init__(self) -> None:
        if self.min_words < 1 or self.words_per_edit < 2:
            raise ValueError("a passage must have a word that is not edited")

    @cached_property
    def seed_words(self) -> int:
        """Seed length: the number of consecutive matching words guaranteed in a passage, wherever its edits fall."""
        lengths = range(self.min_words, self.min_words + self.words_per_edit)
        return min(length // (length // self.words_per_edit + 1) for length in lengths)

    @property
    def pair_distances(self) -> tuple[int, int]:
        """Minimum and maximum distance in a source between the two boundary seeds of an unresolved window."""
        shortest = self.min_words - self.min_words // self.words_per_edit
        longest = 2 * self.min_words + 2 * self.min_words // self.words_per_edit
        return shortest - self.seed_words, longest - self.seed_words

    def fewest_seeds(self, n_words: np.ndarray) -> np.ndarray:
        """Return the worst-case number of intact seeds for passages of the given lengths."""
        return n_words + 1 - self.seed_words * (n_words // self.words_per_edit + 1)


class _HashedTextBatch(NamedTuple):
    """A batch's concatenated word hashes, with the location and earliest document of each shared seed.

    Each location in ``places`` packs an index into ``hashes`` (low 32 bits) and a row index (high 32 bits), so
    locations in different texts are always far apart.
    """

    rows: pa.RecordBatch
    hashes: np.ndarray
    offsets: np.ndarray
    places: np.ndarray
    source_ids: np.ndarray | None

    @classmethod
    def of(cls, rows: pa.RecordBatch, settings: PassageSettings) -> _HashedTextBatch:
        hashes, offsets = _unpack_word_hashes(rows)
        row_ids = offsets_to_segment_ids(
            counts_to_offsets(rows["positions"].value_lengths().to_numpy())
        )
        starts = offsets[row_ids] + rows["positions"].flatten().to_numpy()
        # Rows with the same ID also receive each other's positions, which may be out of bounds.
        in_bounds = starts + settings.seed_words <= offsets[row_ids + 1]
        source_ids = (
            rows["source_ids"].flatten().to_numpy()[in_bounds]
            if "source_ids" in rows.column_names
            else None
        )
        return cls(
            rows, hashes, offsets, (row_ids << 32 | starts)[in_bounds], source_ids
        )

    def earlier_seeds(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the locations and source IDs of seeds that occur in an earlier document."""
        is_earlier = self.source_ids < self.rows["doc_id"].to_numpy()[self.places >> 32]
        return self.places[is_earlier], self.source_ids[is_earlier]

    def alignments(self) -> Iterator[tuple[int, int, int]]:
        """Return ``(start, end, edits)`` for each existing alignment, with bounds as indices into ``hashes``."""
        alignment_lists = self.rows["alignments"]
        row_offsets = self.offsets[:-1].repeat(
            alignment_lists.value_lengths().fill_null(0).to_numpy()
        )
        starts, ends, edits = (
            alignment_lists.flatten().field(name).to_numpy()
            for name in ("start", "end", "edits")
        )
        return zip(
            (row_offsets + starts).tolist(),
            (row_offsets + ends).tolist(),
            edits.tolist(),
        )

    def located(self, place: int) -> dict:
        """Decode a packed location into its row's identifiers and its word position in that row (``first``)."""
        row, start = divmod(int(place), 1 << 32)
        identifiers = {
            name: self.rows[name][row].as_py() for name in ("serial", "doc_id")
        }
        return identifiers | {"first": start - int(self.offsets[row])}

    def stretch(
        self, first_seed: int, last_seed: int, settings: PassageSettings
    ) -> dict:
        """Return the span of words from one seed to another, padded on both sides for alignment extension."""
        row = first_seed >> 32
        span = self.located(first_seed)
        end = (
            span["first"]
            + last_seed
            - first_seed
            + settings.seed_words
            + settings.min_words
        )
        start = max(0, span["first"] - settings.min_words)
        words = self.hashes[self.offsets[row] : self.offsets[row + 1]]
        return span | {"first": start, "words": words[start:end].tobytes()}


def remove_repeated_passages(
    docs: DataFrame, settings: PassageSettings = PassageSettings()
) -> DataFrame:
    """Return all rows, removing passages from ``text`` that also occur in a document with a smaller ``doc_id``.

    Adds ``removed_words`` and ``passages``, overwriting any existing columns with those names. Each passage has
    ``start`` and ``end`` (code point offsets into the original text), ``source_id``, ``n_words`` and ``edits``. It
    includes trailing whitespace and may overlap the next passage. Words are lowercased for comparison, and texts are
    never truncated.

    Null or short texts and rows with a null ID are left unchanged, as are duplicates within a document or between
    rows with the same ID. Empty input gives empty output. An exact duplicate stays intact only in its first document.
    """
    doc_id = F.col("doc_id").cast("long")
    text = F.col("text").cast("string")
    texts = docs.select(doc_id, text).where("doc_id IS NOT NULL")
    with temporary_folder(
        docs.sparkSession, "passages"
    ) as folder, _eager_shuffle_cleanup(docs.sparkSession):
        seeded, n_bytes = _with_shared_seeds(texts, settings, folder)
        sources = seeded.select(F.col("doc_id").alias("source_id"), "words")
        targets = seeded.drop("digest").where(
            F.size("positions") >= max(1, settings.fewest_seeds(settings.min_words))
        )

        requests = _map_text_batches(
            _initial_alignment_requests, targets, settings, _REQUEST_SCHEMA
        )
        alignments = _align_requests(requests, sources, settings, f"{folder}/first")
        alignments = alignments.unionByName(
            _match_long_seeds(targets, alignments, settings, f"{folder}/long")
        )
        alignments = _align_by_pairs(
            targets, alignments, sources, n_bytes, settings, folder
        )

        # The digest distinguishes texts that have the same ID.
        alignments = alignments.join(
            seeded.select("serial", "doc_id", "digest"), "serial"
        )
        rows = docs.select(pack_columns(docs), doc_id, F.xxhash64(text).alias("digest"))
        rows = _with_alignments(
            rows, alignments, f"{folder}/all", keys=("doc_id", "digest")
        )
        text = F.col("row.text").cast("string")
        target = F.struct(
            F.when(F.col("alignments").isNotNull(), text).alias("text"), "alignments"
        )
        matches = apply_arrow_udf(
            _build_passage_array, target, from_arrow_type(_FOUND_TYPE)
        )
        rows = materialize(
            rows.select("row", matches.alias("found")).select("row", "found.*"),
            "aligned",
        )

    output_columns = {
        "text": replace_spans(text, F.col("passages"), ""),
        "removed_words": F.col("removed_words"),
    }
    return unpack_columns(rows, {**output_columns, "passages": F.col("passages")})


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Delete shuffle files as soon as each step ends. Results are materialized, so the files are never reread."""
    previous_value = spark.conf.get(_CLEANUP_SETTING)
    spark.conf.set(_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_CLEANUP_SETTING, previous_value)


def _hash_texts(texts: DataFrame) -> DataFrame:
    """Replace each text with its ``digest``, ``n_bytes`` and ``words`` (one 4-byte hash per word)."""

    def hash_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = WordBatch.lowered(batch["text"])
        hashes = to_binary_array(words.hashes().astype(np.uint32), 4 * words.offsets)
        return batch.drop_columns("text").append_column(
            "words", hashes.cast(pa.binary())
        )

    with_metadata = texts.selectExpr(
        "doc_id", "xxhash64(text) AS digest", "octet_length(text) AS n_bytes", "text"
    )
    return map_slices(
        hash_batch, with_metadata, "doc_id long, digest long, n_bytes int, words binary"
    )


def _unpack_word_hashes(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened hashes and row offsets of the ``words`` column."""
    data, offsets = get_utf8_buffers(batch["words"])
    return data.view(np.uint32), offsets // 4


def _compute_seed_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash every sliding window of ``size`` words in a text."""
    words = hashes.astype(np.uint64)
    seeds = words[: max(0, len(words) - size + 1)].copy()
    for shift in range(1, size):
        seeds *= GOLDEN_RATIO
        seeds += words[shift : shift + len(seeds)]
    return mix64(seeds).view(np.int64)


def _pack_records(records: np.ndarray, buckets: np.ndarray) -> dict:
    """Serialize each bucket's records into one binary value, byte-transposed so the numbers compress well."""
    buckets = buckets.astype(np.min_scalar_type(buckets.max(initial=0)))
    sizes = np.bincount(buckets)
    nonempty = np.flatnonzero(sizes)
    data = (
        records.take(np.argsort(buckets, kind="stable"))
        .view(np.uint8)
        .reshape(-1, records.itemsize)
    )
    blobs = [
        data[start:end].T.copy().tobytes()
        for start, end in pairwise(counts_to_offsets(sizes[nonempty]).tolist())
    ]
    return {"bucket": nonempty, "pack": pa.array(blobs, pa.binary())}


def _unpack_records(bucket: pa.Table, kind: np.dtype) -> np.ndarray:
    chunks = [
        np.frombuffer(blob.as_buffer(), np.uint8).reshape(kind.itemsize, -1)
        for blob in bucket["pack"]
    ]
    return np.concatenate(chunks, axis=1).T.copy().view(kind).ravel()


def _find_shared_seeds(
    texts: DataFrame,
    pass_id: int,
    n_passes: int,
    n_buckets: int,
    settings: PassageSettings,
) -> DataFrame:
    """Find this pass's occurrences of seeds shared by multiple documents, with the earliest as ``source_id``.

    There is one seed per word, so seeds are bucketed by hash and shuffled as packed blobs instead of individual rows.
    The output is bucketed by document, and ``part`` identifies the corpus partition that those documents belong to.
    """

    def pack_occurrences(batch: pa.RecordBatch) -> pa.RecordBatch:
        hashes, offsets = _unpack_word_hashes(batch)
        seeds = _compute_seed_hashes(hashes, settings.seed_words)
        starts = np.flatnonzero(
            (seeds.astype(np.uint16).astype(np.uint32) * n_passes) >> 16 == pass_id
        )
        row_ids = offsets_to_segment_ids(np.searchsorted(starts, offsets))
        in_bounds = starts + settings.seed_words <= offsets[row_ids + 1]
        starts = starts[in_bounds]
        row_ids = row_ids[in_bounds]
        records = np.empty(len(starts), _OCCURRENCE)
        records["seed"], records["doc_id"] = (
            seeds[starts],
            batch["doc_id"].to_numpy()[row_ids],
        )
        records["position"] = starts - offsets[row_ids]
        return pa.record_batch(
            _pack_records(records, (records["seed"] >> 16) % n_buckets)
        )

    def filter_shared(bucket: pa.Table) -> pa.Table:
        records = _unpack_records(bucket, _OCCURRENCE)
        order = stable_argsort(seeds := records["seed"].copy())
        is_duplicate = np.diff(seeds[order]) == 0
        records = records.take(
            order[np.append(False, is_duplicate) | np.append(is_duplicate, False)]
        )
        starts, _ = _find_run_bounds(
            records["seed"][1:] != records["seed"][:-1], len(records)
        )
        min_id = np.minimum.reduceat(records["doc_id"], starts)
        max_id = np.maximum.reduceat(records["doc_id"], starts)
        counts = np.diff(starts, append=len(records)) * (min_id < max_id)
        shared_indices = concat_ranges(starts, counts)
        shared = np.empty(len(shared_indices), _SHARED)
        shared["doc_id"], shared["position"] = (
            records["doc_id"][shared_indices],
            records["position"][shared_indices],
        )
        shared["source_id"] = min_id.repeat(counts)
        shared = shared.take(stable_argsort(shared["doc_id"]))
        doc_ids = shared["doc_id"].copy()
        buckets = mix64(doc_ids.view(np.uint64)).view(np.int64) % n_buckets
        return pa.table(
            _pack_records(shared, buckets * n_passes + doc_ids % _ID_PRIME % n_passes)
        )

    packed = map_slices(
        pack_occurrences,
        texts.select("doc_id", "words"),
        "bucket long, pack binary",
        bulk="words",
    )
    return (
        packed.groupBy("bucket")
        .applyInArrow(filter_shared, packed.schema)
        .withColumn("part", F.col("bucket") % n_passes)
    )


def _group_seeds_by_document(bucket: pa.Table) -> pa.Table:
    shared = _unpack_records(bucket, _SHARED)
    codes, doc_ids = dictionary_encode(shared["doc_id"].copy())
    shared, counts = shared.take(
        stable_argsort(codes.astype(np.int64) << 32 | shared["position"])
    ), np.bincount(codes)
    positions, source_ids = (
        to_list_array(shared[name].copy(), counts_to_offsets(counts))
        for name in ("position", "source_id")
    )
    return pa.table(
        {"doc_id": doc_ids, "positions": positions, "source_ids": source_ids}
    )


def _with_shared_seeds(
    texts: DataFrame, settings: PassageSettings, folder: str
) -> tuple[DataFrame, int]:
    """Return the hashed texts and the total size of the input text in bytes.

    Each row is materialized with a unique ``serial`` and the ``positions`` and ``source_ids`` of its shared seeds.
    """
    spark = texts.sparkSession
    with temporary_folder(spark, "words") as words_dir, temporary_folder(
        spark, "seeds"
    ) as seeds_dir:
        texts = materialize(_hash_texts(texts), "words", words_dir)
        n_bytes = texts.agg(F.sum("n_bytes")).first()[0] or 0
        rows = texts.drop("n_bytes")
        n_passes = min(n_bytes // _PASS_BYTES + 1, _MAX_PASSES)
        n_buckets = n_bytes // _BUCKET_BYTES // n_passes + 1
        partition_key = F.pmod("doc_id", F.lit(_ID_PRIME)) % n_passes
        partitions = []
        for pass_id in range(n_passes):
            packed = _find_shared_seeds(texts, pass_id, n_passes, n_buckets, settings)
            packed.write.parquet(
                seeds_dir, mode="append", partitionBy="part", compression="zstd"
            )
        for part in range(n_passes):
            buckets = (
                spark.read.schema(packed.schema)
                .parquet(seeds_dir)
                .where(F.col("part") == part)
                .groupBy("bucket")
            )
            shared = buckets.applyInArrow(
                _group_seeds_by_document,
                "doc_id long, positions array<int>, source_ids array<long>",
            )
            with temporary_folder(spark, "shared") as scratch_dir:
                shared = materialize(shared, "shared", scratch_dir)
                file_system, partition_path = resolve_hadoop_path(
                    spark, f"{seeds_dir}/part={part}"
                )
                file_system.delete(partition_path, True)
                # Force a sort-merge join: the arrays are far larger than their files, so Spark must not broadcast them.
                joined = attach(
                    rows.where(partition_key == part), shared.hint("merge"), "doc_id"
                )
                serial = F.monotonically_increasing_id() * n_passes + part
                partitions.append(
                    materialize(
                        joined.withColumn("serial", serial), f"rows-{part}", folder
                    )
                )
    return reduce(DataFrame.unionByName, partitions), n_bytes


def _map_text_batches(
    func: Callable[[_HashedTextBatch, PassageSettings], Iterator[dict]],
    rows: DataFrame,
    settings: PassageSettings,
    schema: pa.Schema,
) -> DataFrame:
    def process_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist(
            list(func(_HashedTextBatch.of(batch, settings), settings)), schema
        )

    return map_slices(process_batch, rows, from_arrow_schema(schema), bulk="words")


def _with_alignments(
    rows: DataFrame,
    alignments: DataFrame,
    folder: str,
    keys: tuple[str, ...] = ("serial",),
) -> DataFrame:
    alignment_set = F.collect_set(F.struct("source_id", "start", "end", "edits")).alias(
        "alignments"
    )
    return join_lookup(
        rows,
        materialize(alignments.groupBy(*keys).agg(alignment_set), "by-row", folder),
        *keys,
    )


def _find_run_bounds(
    is_break: np.ndarray, n_items: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last index of each run, given a mask of the breaks between adjacent items."""
    breaks = np.flatnonzero(is_break)
    return np.append(0, breaks + 1)[:n_items], np.append(breaks, n_items - 1)[:n_items]


def _initial_alignment_requests(
    texts: _HashedTextBatch, settings: PassageSettings
) -> Iterator[dict]:
    """Yield a request for each span in which enough seeds for a passage have the same earliest source."""
    locations, source_ids = texts.earlier_seeds()
    order = stable_argsort(source_ids)
    locations = locations[order]
    source_ids = source_ids[order]
    run_starts, run_ends = _find_run_bounds(
        (source_ids[1:] != source_ids[:-1]) | (np.diff(locations) > settings.min_words),
        len(locations),
    )
    is_long_enough = (
        locations[run_ends] - locations[run_starts] + settings.seed_words
        >= settings.min_words
    )
    is_candidate = is_long_enough & (
        run_ends - run_starts + 1 >= settings.fewest_seeds(settings.min_words)
    )
    for first, last in zip(run_starts[is_candidate], run_ends[is_candidate]):
        yield texts.stretch(locations[first], locations[last], settings) | {
            "source_id": int(source_ids[first])
        }


def _find_unresolved_spans(
    texts: _HashedTextBatch, settings: PassageSettings
) -> Iterator[dict]:
    """Yield the spans that may still contain a passage, along with their candidate windows.

    A window covers ``start`` to ``end`` in its text and is bounded by its ``left`` and ``right`` seeds.
    """
    locations = deduplicate_sorted(texts.earlier_seeds()[0])
    size = settings.seed_words
    distance = settings.min_words - settings.seed_words
    indices = np.arange(len(locations))
    left = np.concatenate(
        [indices, locations.searchsorted(locations - distance, side="right") - 1]
    )
    right = np.concatenate([locations.searchsorted(locations + distance), indices])
    in_bounds = (left >= 0) & (right < len(locations))
    left, right = left[in_bounds], right[in_bounds]
    n_words = locations[right] - locations[left] + size
    is_candidate = (n_words <= 2 * settings.min_words) & (
        right - left + 1 >= settings.fewest_seeds(n_words)
    )

    uncovered = np.ones(len(texts.hashes), bool)
    starts = locations.astype(np.int32)
    for start, end, _ in texts.alignments():
        uncovered[start:end] = False
    uncovered_prefix_sum = counts_to_offsets(uncovered)
    is_candidate &= uncovered_prefix_sum.take(
        starts[right] + size
    ) > uncovered_prefix_sum.take(starts[left])

    packed_bounds = deduplicate_sorted(
        np.sort(left[is_candidate] << 32 | right[is_candidate])
    )
    left = packed_bounds >> 32
    right = packed_bounds.astype(np.int32)
    seeds = _compute_seed_hashes(texts.hashes, size)
    for first, last in zip(
        *_find_run_bounds(left[1:] > right[:-1], len(packed_bounds))
    ):
        left_pos = starts[left[first : last + 1]]
        right_pos = starts[right[first : last + 1]]
        offset = texts.offsets[locations[left[first]] >> 32]
        windows = dict(
            zip(
                _WINDOWS,
                (
                    seeds[left_pos],
                    seeds[right_pos],
                    left_pos - offset,
                    right_pos + size - offset,
                ),
            )
        )
        yield texts.stretch(
            locations[left[first]], locations[right[last]], settings
        ) | windows


def _iter_pair_keys(
    locations: np.ndarray, seeds: np.ndarray, settings: PassageSettings
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield chunks of start locations and keys for all seed pairs that could bound an unresolved span after edits.

    A repeated word produces a run of identical seeds, and each such run is paired only once.
    """
    min_distance, max_distance = settings.pair_distances
    is_boundary = np.ones(len(locations) + 1, bool)
    is_boundary[1:-1] = (seeds[1:] != seeds[:-1]) | (locations[1:] - locations[:-1] > 1)
    starts = locations[is_boundary[:-1]]
    ends = locations[is_boundary[1:]]
    seeds = seeds[is_boundary[:-1]]
    nearest = ends.searchsorted(starts + min_distance)
    counts = starts.searchsorted(ends + max_distance, side="right") - nearest
    for chunk_start in range(0, len(starts), _PAIRED_SEEDS):
        chunk = slice(chunk_start, chunk_start + _PAIRED_SEEDS)
        keys = np.repeat(seeds[chunk] >> 1, counts[chunk]) ^ seeds.take(
            concat_ranges(nearest[chunk], counts[chunk])
        )
        yield starts[chunk].repeat(counts[chunk]), keys


def _bloom_filter_pairs(
    batch: pa.RecordBatch,
    seed_filter: np.ndarray,
    pair_filter: np.ndarray,
    settings: PassageSettings,
) -> pa.RecordBatch:
    """Return each text's pairs that pass both the seed and pair Bloom filters. Vectorized over the whole batch."""
    texts = _HashedTextBatch.of(batch, settings)
    locations = texts.places
    seeds = _compute_seed_hashes(texts.hashes, settings.seed_words)[
        texts.places.astype(np.int32)
    ]
    is_candidate = may_contain(seed_filter, seeds)
    chunks = [np.empty((2, 0), np.int64)]
    for starts, keys in _iter_pair_keys(
        locations[is_candidate], seeds[is_candidate], settings
    ):
        hits = np.flatnonzero(may_contain(pair_filter, keys))
        chunks.append(np.stack([starts[hits] >> 32, keys[hits]]))
    row_ids, keys = np.hstack(chunks)
    codes, unique_keys = dictionary_encode(keys)
    packed = deduplicate_sorted(np.sort(row_ids << 32 | codes))
    return pa.record_batch(
        [batch["doc_id"].take(packed >> 32), unique_keys.take(packed.astype(np.int32))],
        _HELD_SCHEMA,
    )


def _pair_join_key() -> Column:
    return F.shiftright("left", 1).bitwiseXOR(F.col("right")).alias("pair")


def _get_distinct_span_pairs(spans: DataFrame) -> DataFrame:
    """Return one row per span and seed pair, deduplicating pairs that recur in repetitive text."""
    pairs = spans.select(
        "serial",
        "first",
        "doc_id",
        F.inline(F.array_distinct(F.arrays_zip("left", "right"))),
    )
    return pairs.withColumn("pair", _pair_join_key())


def _find_pair_sources(
    pairs: DataFrame, rows: DataFrame, settings: PassageSettings, folder: str
) -> DataFrame:
    """Find every document (``source_id``) that contains one of the pairs. Bloom filters prune pairs before the join."""
    seeds = pairs.select(F.explode(F.array("left", "right")).alias("seed"))
    sc = rows.sparkSession.sparkContext
    seed_filter, pair_filter = map(
        sc.broadcast, (bloom_filter(seeds, "seed"), bloom_filter(pairs, "pair"))
    )

    def filter_pairs(batch: pa.RecordBatch) -> pa.RecordBatch:
        return _bloom_filter_pairs(
            batch, seed_filter.value, pair_filter.value, settings
        )

    docs = rows.select("doc_id", "words", "positions")
    candidates = map_slices(
        filter_pairs, docs, from_arrow_schema(_HELD_SCHEMA), bulk="words"
    )
    pair_sources = materialize(
        candidates.join(pairs.select("pair").distinct().hint("merge"), "pair", "semi"),
        "holders",
        folder,
    )
    seed_filter.unpersist()
    pair_filter.unpersist()
    return pair_sources


def _extract_words_between_seeds(
    batch: pa.RecordBatch, settings: PassageSettings
) -> Iterator[dict]:
    """For each of a text's ``pairs``, yield the distinct words from left seed to right seed across all occurrences."""
    (hashes, offsets), (min_distance, max_distance) = (
        _unpack_word_hashes(batch),
        settings.pair_distances,
    )
    for row, source_id in enumerate(batch["source_id"].to_pylist()):
        row_hashes = hashes[offsets[row] : offsets[row + 1]]
        seeds = _compute_seed_hashes(row_hashes, settings.seed_words)
        order = seeds.argsort(kind="stable")
        pairs, *pair_seeds = (
            field.to_numpy() for field in batch["pairs"][row].values.flatten()
        )
        bounds = [
            seeds[order].searchsorted(query, side).tolist()
            for query in pair_seeds
            for side in ("left", "right")
        ]
        for pair, left_start, left_end, right_start, right_end in zip(
            pairs.tolist(), *bounds
        ):
            left_pos = order[left_start:left_end]
            right_pos = np.append(-max_distance - 1, order[right_start:right_end])
            farthest = right_pos[
                right_pos.searchsorted(left_pos + max_distance, side="right") - 1
            ]
            lengths = (farthest - left_pos + settings.seed_words) * (
                farthest - left_pos >= min_distance
            )
            words = deduplicate_sorted(
                np.sort(row_hashes[concat_ranges(left_pos, lengths)])
            )
            yield {"source_id": source_id, "pair": pair, "words": words.tobytes()}


def _match_frequent_pairs(
    spans: DataFrame,
    pair_sources: DataFrame,
    sources: DataFrame,
    frequent_pairs: DataFrame,
    settings: PassageSettings,
    folder: str,
) -> tuple[DataFrame, list[DataFrame]]:
    """Run ``match_by_rare_words`` on the windows and source documents of ``frequent_pairs``."""

    def extract_words(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist(
            list(_extract_words_between_seeds(batch, settings)), _ENCLOSED_SCHEMA
        )

    windows = spans.select(
        "serial", "first", "doc_id", "words", F.inline(F.arrays_zip(*_WINDOWS))
    )
    window_words = F.expr(
        "substring(words, 4 * (start - first) + 1, 4 * (end - start)) AS words"
    )
    windows = windows.select(
        "serial", "first", "doc_id", "start", "end", _pair_join_key(), window_words
    )
    windows = (
        join_lookup(windows, frequent_pairs, "pair")
        .where("left IS NOT NULL")
        .drop("left", "right")
    )

    pair_sources = join_lookup(pair_sources, frequent_pairs, "pair").where(
        "left IS NOT NULL"
    )
    pair_sources = pair_sources.groupBy("source_id").agg(
        F.collect_set(F.struct("pair", "left", "right")).alias("pairs")
    )
    pair_sources = join_lookup(
        sources, materialize(pair_sources, "crowds", folder), "source_id"
    ).where("pairs IS NOT NULL")
    source_words = materialize(
        map_slices(
            extract_words,
            pair_sources,
            from_arrow_schema(_ENCLOSED_SCHEMA),
            bulk="words",
        ),
        "enclosed",
        folder,
    )
    return match_by_rare_words(windows, source_words, settings.words_per_edit, folder)


def _align_by_pairs(
    rows: DataFrame,
    alignments: DataFrame,
    sources: DataFrame,
    n_bytes: int,
    settings: PassageSettings,
    folder: str,
) -> DataFrame:
    """Extend ``alignments`` by aligning unresolved spans against earlier documents that share a seed pair.

    A pair's earliest source resolves most duplicates, so only the remaining spans are joined to its other sources.
    For frequent pairs, a window is tried only against viable candidates, in rounds of increasing size, until covered.
    Each span is replicated per source, so the requests are processed in passes that are each smaller than the corpus.
    """

    def find_unresolved(
        rows: DataFrame, alignments: DataFrame, folder: str
    ) -> DataFrame:
        rows = _with_alignments(rows, alignments, folder)
        return materialize(
            _map_text_batches(_find_unresolved_spans, rows, settings, _OPEN_SCHEMA),
            "open",
            folder,
        )

    def align_candidates(
        spans: DataFrame, matches: list[DataFrame], folder: str
    ) -> tuple[DataFrame, list[DataFrame]]:
        hits = [
            df.where("source_id < doc_id").select("serial", "first", "source_id")
            for df in matches
        ]
        hits = materialize(
            reduce(DataFrame.unionByName, hits).distinct(), "hits", folder
        )
        sizes = spans.select("serial", "first", F.length("words").alias("size")).join(
            hits, ["serial", "first"]
        )
        n_passes = math.ceil(
            (sizes.agg(F.sum("size")).first()[0] or 0) / max(n_bytes / 2, _PASS_BYTES)
        )
        results = []
        for pass_id in range(n_passes):
            pass_hits = hits.where(
                F.pmod(F.xxhash64("source_id"), F.lit(n_passes)) == pass_id
            )
            requests = spans.join(pass_hits, ["serial", "first"])
            results.append(
                _align_requests(requests, sources, settings, f"{folder}/{pass_id}")
            )
        return hits, results

    initial_dir = f"{folder}/first-holders"
    fallback_dir = f"{folder}/other-holders"
    spans = find_unresolved(rows, alignments, initial_dir)
    pair_sources = _find_pair_sources(
        _get_distinct_span_pairs(spans), rows, settings, folder
    )
    first_sources = pair_sources.groupBy("pair").agg(
        F.min("source_id").alias("source_id"), F.count("*").alias("holders")
    )
    first_sources = materialize(first_sources, "firsts", folder)
    hits, results = align_candidates(
        spans,
        [join_lookup(_get_distinct_span_pairs(spans), first_sources, "pair")],
        initial_dir,
    )
    alignments = reduce(DataFrame.unionByName, results, alignments)

    spans = find_unresolved(
        rows.join(hits.select("serial").distinct(), "serial", "semi"),
        alignments,
        fallback_dir,
    )
    pairs = _get_distinct_span_pairs(spans)
    frequent_pairs = (
        pairs.groupBy("pair", "left", "right")
        .count()
        .where(F.col("count") > _CROWD)
        .drop("count")
    )
    frequent_pairs = materialize(
        frequent_pairs.join(
            first_sources.where(F.col("holders") > _CROWD), "pair", "semi"
        ),
        "crowded",
        fallback_dir,
    )
    if frequent_pairs.isEmpty():
        return reduce(
            DataFrame.unionByName,
            align_candidates(spans, [pairs.join(pair_sources, "pair")], fallback_dir)[
                1
            ],
            alignments,
        )

    window_keys, source_rounds = _match_frequent_pairs(
        spans, pair_sources, sources, frequent_pairs, settings, fallback_dir
    )
    pairs, pair_sources = (
        join_lookup(df, frequent_pairs, "pair")
        for df in (pairs.drop("left", "right"), pair_sources)
    )
    infrequent_matches = [
        pairs.where("left IS NULL").join(pair_sources.where("left IS NULL"), "pair")
    ]
    for round_id, round_sources in enumerate(source_rounds):
        _, results = align_candidates(
            spans,
            [window_keys.join(round_sources, "witness"), *infrequent_matches],
            f"{fallback_dir}/wave-{round_id}",
        )
        alignments, infrequent_matches = (
            reduce(DataFrame.unionByName, results, alignments),
            [],
        )
        for result in results:
            covered = result.selectExpr(
                "serial AS cut", "start AS cut_start", "end AS cut_end"
            ).distinct()
            window_keys = window_keys.join(
                covered,
                F.expr("serial = cut AND cut_start <= start AND end <= cut_end"),
                "anti",
            )
    return alignments


def _align_requests(
    requests: DataFrame, sources: DataFrame, settings: PassageSettings, folder: str
) -> DataFrame:
    """Align each span against its source. Heavily duplicated sources are salted across tasks to reduce skew."""

    def align_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist(
            list(_compute_alignments(batch, settings)), _ALIGNMENT_SCHEMA
        )

    with temporary_folder(requests.sparkSession, "requests") as scratch_dir:
        requests = materialize(
            requests.select(*_REQUEST_SCHEMA.names), "requests", scratch_dir
        )
        salt_counts = compute_salt_counts(
            requests, "source_id", F.length("words") / 4, settings.task_seeds
        )
        salt_counts = materialize(salt_counts, "loads", scratch_dir)
        requests = join_lookup(requests, salt_counts, "source_id").groupBy(
            "source_id", compute_salt("serial").alias("slice")
        )
        requests = requests.agg(F.collect_list(F.struct(*_STRETCH)).alias("requests"))
        sources = join_lookup(sources, salt_counts, "source_id").where("slices > 0")
        salt = F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("slice")
        joined = (
            sources.distinct()
            .select("source_id", "words", salt)
            .join(requests, ["source_id", "slice"])
        )
        alignments = map_slices(
            align_batch, joined, from_arrow_schema(_ALIGNMENT_SCHEMA), bulk="words"
        )
        return materialize(alignments, "alignments", folder)


def _compute_alignments(
    sources: pa.RecordBatch, settings: PassageSettings
) -> Iterator[dict]:
    """Check each span for an exact match in its source; otherwise chain the common seeds and align along each chain."""
    (hashes, offsets), size = _unpack_word_hashes(sources), settings.seed_words
    for row, source_id in enumerate(sources["source_id"].to_pylist()):
        source_hashes = hashes[offsets[row] : offsets[row + 1]]
        vocabulary = np.sort(source_hashes)
        source_bytes = source_hashes.tobytes()
        source = None
        for request in sources["requests"][row].as_py():
            span = np.frombuffer(request["words"], np.uint32)
            offset = request["first"]
            if (
                len(span) >= settings.min_words
                and source_bytes.find(request["words"]) % source_hashes.itemsize == 0
            ):
                yield dict(
                    zip(
                        _ALIGNMENT_SCHEMA.names,
                        (request["serial"], source_id, offset, offset + len(span), 0),
                    )
                )
                continue
            if not _has_enough_shared_words(span, vocabulary, settings):
                continue
            if source is None:
                source = source_hashes.tolist()
                source_seeds = _compute_seed_hashes(source_hashes, size)
                order = source_seeds.argsort()
            target_pos, source_pos = _find_anchors(
                _compute_seed_hashes(span, size), source_seeds, order, settings
            )
            if (
                not len(target_pos)
                or target_pos.max() - target_pos.min() + size < settings.min_words
            ):
                continue
            target = span.tolist()
            covered = np.zeros(len(span), bool)
            for chain in best_chains(
                merge_runs(target_pos, source_pos),
                size,
                settings.gap_cost,
                settings.min_words,
            ):
                if covered[chain[0][0] : chain[-1][0] + size].all():
                    continue
                for start, end, edits in align(
                    target, source, chain, settings.min_words, settings.words_per_edit
                ):
                    covered[start:end] = True
                    alignment = (
                        request["serial"],
                        source_id,
                        offset + start,
                        offset + end,
                        edits,
                    )
                    yield dict(zip(_ALIGNMENT_SCHEMA.names, alignment))


def _has_enough_shared_words(
    span: np.ndarray, vocabulary: np.ndarray, settings: PassageSettings
) -> bool:
    """Check whether a span could contain a passage, counting each word not in the sorted ``vocabulary`` as an edit."""
    if not len(vocabulary):
        return False
    is_missing = vocabulary.take(np.searchsorted(vocabulary, span), mode="clip") != span
    edit_budget = counts_to_offsets(1 - settings.words_per_edit * is_missing)
    return bool(
        (
            edit_budget[settings.min_words :]
            >= np.minimum.accumulate(edit_budget[: -settings.min_words])
        ).any()
    )


def _find_anchors(
    seeds: np.ndarray,
    source_seeds: np.ndarray,
    order: np.ndarray,
    settings: PassageSettings,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the span and source positions of matching seeds. ``order`` is the argsort of ``source_seeds``."""
    sorted_source = source_seeds.take(order)
    target_order = seeds.argsort()
    starts, ends, queries = *np.empty((2, len(seeds)), np.int64), seeds.take(
        target_order
    )
    starts[target_order], ends[target_order] = sorted_source.searchsorted(
        queries
    ), sorted_source.searchsorted(queries, side="right")
    is_frequent = ends - starts > _MAX_ALTERNATIVES
    rare_counts = np.where(is_frequent, 0, ends - starts)
    rare_anchors = np.arange(len(seeds)).repeat(rare_counts), order.take(
        concat_ranges(starts, rare_counts)
    )
    if not is_frequent.any():
        return rare_anchors
    anchors = []
    diagonals = [0]
    last_scored = -settings.min_words
    n_source_seeds = len(source_seeds)
    get_source_seed = source_seeds.item
    for position, seed in zip(
        np.flatnonzero(is_frequent).tolist(), seeds[is_frequent].tolist()
    ):
        source_pos = position + diagonals[0]
        if (
            position - last_scored >= settings.min_words // 4
            or source_pos >= n_source_seeds
            or get_source_seed(source_pos) != seed
        ):
            candidates = np.sort(order[starts[position] : ends[position]])
            diagonals = _best_diagonals(
                seeds, source_seeds, position, candidates, diagonals, settings.min_words
            )
            last_scored = position
        for diagonal in diagonals:
            if (
                position + diagonal < n_source_seeds
                and get_source_seed(position + diagonal) == seed
            ):
                anchors += position, position + diagonal
    return np.concatenate([rare_anchors[0], anchors[0::2]]), np.concatenate(
        [rare_anchors[1], anchors[1::2]]
    )


def _best_diagonals(
    seeds: np.ndarray,
    source_seeds: np.ndarray,
    position: int,
    source_pos: np.ndarray,
    earlier: list[int],
    lookahead: int,
) -> list[int]:
    """Return a seed's diagonal with the most lookahead matches, plus those nearest to the ``earlier`` diagonals."""
    next_seeds = seeds[position : position + lookahead]
    diagonals = source_pos - position
    next_pos = source_pos[:, None] + np.arange(len(next_seeds))
    n_matches = (
        (source_seeds.take(next_pos, mode="clip") == next_seeds)
        & (next_pos < len(source_seeds))
    ).sum(axis=1)
    best = diagonals[n_matches == n_matches.max()].tolist()
    candidates = diagonals.tolist()
    selected = [
        _nearest(best, earlier[0]),
        *(_nearest(candidates, diagonal) for diagonal in earlier[:_MAX_ALTERNATIVES]),
    ]
    return list(dict.fromkeys(selected))


def _nearest(sorted_values: list[int], target: int) -> int:
    """Return the value closest to ``target``, preferring the lower one on ties."""
    index = bisect_left(sorted_values, target, hi=len(sorted_values) - 1)
    lower = sorted_values[max(0, index - 1)]
    upper = sorted_values[index]
    return lower if target - lower <= upper - target else upper


def _build_passage_array(targets: pa.StructArray) -> pa.Array:
    texts, alignments = targets.flatten()
    words = WordBatch.of(texts)
    continuation_bytes = np.flatnonzero(words.data >> 6 == 0b10)
    results = [{"passages": [], "removed_words": 0}] * len(texts)
    for row, row_alignments in enumerate(alignments.to_pylist()):
        if row_alignments:
            row_slice = slice(words.offsets[row], words.offsets[row + 1])
            bounds = np.concatenate(
                [
                    [words.text_offsets[row]],
                    words.starts[row_slice],
                    [words.text_offsets[row + 1] - 1],
                ]
            )
            bounds -= np.searchsorted(continuation_bytes, bounds)
            results[row] = _select_passages(bounds[1:] - bounds[0], row_alignments)
    return pa.array(results, _FOUND_TYPE)


def _select_passages(code_points: np.ndarray, alignments: list[dict]) -> dict:
    """Greedily select a text's alignments, longest first, skipping any that are already fully covered."""
    candidates = [
        (item["source_id"], item["start"], item["end"], item["edits"])
        for item in alignments
    ]
    passages = []
    covered = np.zeros(len(code_points) - 1, bool)
    for source_id, start, end, edits in sorted(
        candidates, key=lambda x: (x[1] - x[2], x)
    ):
        if not covered[start:end].all():
            covered[start:end] = True
            passages.append(
                (
                    int(code_points[start]),
                    int(code_points[end]),
                    source_id,
                    end - start,
                    edits,
                )
            )
    return {"passages": sorted(passages), "removed_words": int(covered.sum())}


def _iter_long_seeds(
    texts: _HashedTextBatch, settings: PassageSettings
) -> Iterator[dict]:
    """Yield hashes of the ``min_words``-word windows whose seeds are all shared, grouped into consecutive runs.

    Windows from the earliest document are emitted too. Only those inside an exact match are skipped, since the
    source of that match already contains them.
    """
    locations = deduplicate_sorted(texts.places)
    distance = settings.min_words - settings.seed_words
    ends = locations[distance:]
    locations = locations[: len(ends)][ends - locations[: len(ends)] == distance]
    is_candidate = np.ones(len(texts.hashes), bool)
    for start, end, edits in texts.alignments():
        if not edits:
            is_candidate[start : end - settings.min_words + 1] = False
    locations = locations[is_candidate[locations.astype(np.int32)]]
    starts = locations & 0xFFFFFFFF
    seeds = _compute_seed_hashes(texts.hashes, settings.seed_words).view(np.uint64)
    long_seeds = np.zeros(len(starts), np.uint64)
    for shift in (*range(0, distance, settings.seed_words), distance):
        long_seeds *= GOLDEN_RATIO
        long_seeds += seeds.take(starts + shift)
    for first, last in zip(*_find_run_bounds(np.diff(locations) > 1, len(locations))):
        yield texts.located(locations[first]) | {
            "seeds": long_seeds[first : last + 1].view(np.int64)
        }


def _find_repeated_seeds(seeds: DataFrame, label: str, folder: str) -> DataFrame:
    """Return the rows whose ``seed`` occurs in an earlier document, with the earliest one as ``source_id``."""
    id_ranges = seeds.groupBy("seed").agg(
        F.min("doc_id").alias("source_id"), F.max("doc_id").alias("last_id")
    )
    shared = materialize(
        id_ranges.where("source_id < last_id").drop("last_id"), label, folder
    )
    return join_lookup(seeds, shared, "seed").where("source_id < doc_id")


def _match_long_seeds(
    rows: DataFrame, alignments: DataFrame, settings: PassageSettings, folder: str
) -> DataFrame:
    """Return zero-edit alignments for contiguous runs of long seeds that occur in an earlier document."""
    rows = _with_alignments(rows.drop("source_ids"), alignments, folder)
    candidates = materialize(
        _map_text_batches(_iter_long_seeds, rows, settings, _LONG_SEED_SCHEMA),
        "seeds",
        folder,
    )
    seeds = candidates.select(
        "serial", "doc_id", "first", F.posexplode("seeds").alias("step", "seed")
    )
    seeds = seeds.selectExpr("serial", "doc_id", "seed", "first + step AS position")
    window_spec = Window.partitionBy("serial").orderBy("position")
    gap = F.col("position") - F.lag("position").over(window_spec)
    is_break = (gap > 1) | (F.col("source_id") != F.lag("source_id").over(window_spec))
    runs = _find_repeated_seeds(seeds, "shared", folder).withColumn(
        "is_break", is_break
    )
    per_run = runs.withColumn("run", F.count_if("is_break").over(window_spec)).groupBy(
        "serial", "run", "source_id"
    )
    exact_matches = per_run.agg(
        F.min("position").alias("start"),
        (F.max("position") + settings.min_words).alias("end"),
    )
    return materialize(
        exact_matches.drop("run").withColumn("edits", F.lit(0).cast("long")),
        "alignments",
        folder,
    )
