"""Vectorised word splitting, word hashing and n-gram hashing for batches of texts."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfcast.llm.arrays import (
    to_binary_array,
    get_utf8_buffers,
    dictionary_encode,
    counts_to_offsets,
    sliding_int_view,
    concat_ranges,
)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function on 64-bit integers."""
    values = values ^ (values >> 30)
    values *= _MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def is_word_byte(data: np.ndarray) -> np.ndarray:
    """Return a mask that is false for space, tab, line feed, vertical tab, form feed and carriage return bytes."""
    return (data != 0x20) & ((data < 0x09) | (data > 0x0D))


@dataclass(frozen=True)
class WordBatch:
    """A batch of texts split into words on ASCII whitespace.

    ``data`` holds the texts, starting at ``text_offsets`` and each followed by a line feed. Word ``i`` is
    ``data[starts[i]:ends[i]]``, and ``offsets`` gives the range of word indices for each text.
    """

    data: np.ndarray
    text_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> WordBatch:
        """Split the texts into words. Null texts produce no words."""
        data, text_offsets = get_utf8_buffers(
            pc.binary_join_element_wise(texts.cast(pa.string()).fill_null(""), "", "\n")
        )
        boundaries = np.flatnonzero(np.diff(is_word_byte(data), prepend=False))
        starts = boundaries[0::2].copy()
        ends = boundaries[1::2].copy()
        return cls(
            data, text_offsets, starts, ends, np.searchsorted(starts, text_offsets)
        )

    @classmethod
    def lowered(cls, texts: pa.Array) -> WordBatch:
        """Split the texts into lowercase words. Lowercasing preserves word counts and lengths in code points."""
        return cls.of(pc.utf8_lower(texts))

    def spellings(self) -> pa.Array:
        """Return the bytes of each word."""
        return to_binary_array(
            self.data[is_word_byte(self.data)],
            counts_to_offsets(self.ends - self.starts),
        )

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash over all bytes of each word, in 8-byte chunks."""
        chunks = sliding_int_view(self.data, "<u8")
        lengths = self.ends - self.starts
        hashes = mix64(
            chunks[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        ) + lengths.view(np.uint64)
        long_word_ids = np.flatnonzero(lengths > 8)
        tail_counts = (lengths[long_word_ids] - 1) // 8
        word_ids = np.repeat(long_word_ids, tail_counts)
        byte_offsets = 8 * concat_ranges(1, tail_counts)
        tail_chunks = (
            chunks[self.starts[word_ids] + byte_offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word_ids] - byte_offsets, 8)]
        )
        np.add.at(
            hashes, word_ids, mix64(mix64(tail_chunks) + byte_offsets.view(np.uint64))
        )
        return hashes


def pad_sequences(
    values: np.ndarray, offsets: np.ndarray, pad_width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sequences with ``pad_width`` zeros before, between and after them, and their new start offsets."""
    starts = offsets[:-1] + pad_width * np.arange(1, len(offsets))
    padded = np.zeros(len(values) + pad_width * len(offsets), values.dtype)
    padded[concat_ranges(starts, np.diff(offsets))] = values
    return padded, starts


def ngram_hashes(
    word_hashes: np.ndarray, offsets: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return word n-gram hashes and per-text offsets. A non-empty text with fewer than ``n`` words yields one hash."""
    padded, starts = pad_sequences(word_hashes, offsets, n - 1)
    hashes = np.zeros(len(padded) - n + 1, np.uint64)
    for shift in range(n):
        hashes *= GOLDEN_RATIO
        hashes += padded[shift : shift + len(hashes)]
    word_counts = np.diff(offsets)
    ngram_counts = np.maximum(word_counts - n + 1, np.minimum(word_counts, 1))
    return mix64(hashes[concat_ranges(starts, ngram_counts)]), counts_to_offsets(
        ngram_counts
    )


def encode_by_fragment(
    data: np.ndarray,
    offsets: np.ndarray,
    split_boundaries: np.ndarray,
    encode: Callable[[pa.Array], pa.ListArray],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened token ids and per-text offsets, encoding each distinct fragment only once.

    ``split_boundaries[a, b]`` is true if no token spans byte ``a`` followed by byte ``b``, so texts are split there.
    """
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:] = split_boundaries.T.ravel()[sliding_int_view(data, "<u2")]
    is_boundary[offsets] = True
    fragment_offsets = np.flatnonzero(is_boundary)
    fragment_ids, distinct_fragments = dictionary_encode(
        to_binary_array(data, fragment_offsets)
    )
    ids = encode(distinct_fragments).take(fragment_ids)
    return ids.values.to_numpy(), ids.offsets.to_numpy()[
        np.searchsorted(fragment_offsets, offsets)
    ].astype(np.int64)
