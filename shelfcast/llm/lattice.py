"""Exact SentencePiece BPE encoding as a path through the lattice of all piece occurrences.

Each piece's occurrences are found by binary search in a suffix array of the concatenated text. They form the
lattice edges, which are sorted by position and relaxed from left to right. A piece sequence is the BPE encoding of
its text if and only if every adjacent pair, encoded in isolation, yields the same two pieces. Of the edges ending
at a given position, only one is therefore compatible with its preceding piece, and relaxation keeps that edge.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import cache, cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa

from shelfcast.llm.arrays import (
    to_list_array,
    get_utf8_buffers,
    counts_to_offsets,
    sliding_int_view,
    concat_ranges,
)
from shelfcast.llm.words import GOLDEN_RATIO

# Sentinel rank used when no merge is possible.
_NO_MERGE_RANK = np.iinfo(np.int32).max

# This byte never occurs in valid UTF-8, so no piece can match across it.
_SEPARATOR = 0xFF

# Suffix sort key length in bytes. Longer pieces are compared chunk by chunk after a prefix match.
_CHUNK = 8

# Few fragments exceed this many bytes, so positions from this depth onward are relaxed one edge at a time.
_DEEP = 255

_INDEXED_CHARACTERS = 1 << 17
_MEMO_BITS = 20


class Lattice:
    """A BPE vocabulary indexed for batch encoding of text fragments.

    ``pieces`` maps ids to their text, and ``ranks`` maps ids to their merge order, with ties merged leftmost first.
    ``byte_ids`` are the byte fallback ids used for out-of-vocabulary characters.
    """

    def __init__(
        self,
        pieces: Mapping[int, str],
        ranks: Mapping[int, int],
        byte_ids: Sequence[int],
    ) -> None:
        vocab = {text: piece for piece, text in pieces.items()}
        histories = {
            piece: _merge_history(text, vocab, ranks) for piece, text in pieces.items()
        }
        histories = {piece: history for piece, history in histories.items() if history}
        self.size = max([*pieces, *byte_ids]) + 1
        self.byte_ids = np.array(byte_ids, np.int32)

        # Indexed by piece and merge step: (leftmost symbol, rightmost symbol, next merge rank).
        self.history = np.full(
            (self.size, max(map(len, histories.values())), 3), _NO_MERGE_RANK, np.int32
        )
        self.history[:, 0, :2] = np.arange(self.size)[:, None]
        for piece, history in histories.items():
            self.history[piece, : len(history)] = history
        merges = {
            vocab[text[:split_pos]] * self.size + vocab[text[split_pos:]]: ranks[piece]
            for piece, text in pieces.items()
            for split_pos in range(1, len(text))
            if text[:split_pos] in vocab and text[split_pos:] in vocab
        }
        self.merge_pairs, self.merge_ranks = np.array(
            [*sorted(merges.items()), (self.size**2, _NO_MERGE_RANK)]
        ).T.copy()

        encoded_pieces = sorted((pieces[piece].encode(), piece) for piece in histories)
        self.searched = np.array([piece for _, piece in encoded_pieces], np.int32)
        self.lengths = np.ones(self.size, np.int32)
        self.lengths[self.searched] = [
            len(piece_bytes) for piece_bytes, _ in encoded_pieces
        ]
        self.lowest, self.highest = (
            self._padded(encoded_pieces, pad_byte) for pad_byte in (b"\x00", b"\xff")
        )

        # Text can be split between any two bytes that are never adjacent within a piece.
        self.cuts = np.ones((256, 256), bool)
        for pair in {
            pair for piece_bytes, _ in encoded_pieces for pair in pairwise(piece_bytes)
        }:
            self.cuts[pair] = False

    def _padded(
        self, encoded_pieces: list[tuple[bytes, int]], pad_byte: bytes
    ) -> np.ndarray:
        """Pad and pack each piece's bytes into order-preserving integer keys, indexed by chunk and piece id."""
        n_chunks = -(-int(self.lengths.max()) // _CHUNK)
        padded = b"".join(
            piece_bytes.ljust(n_chunks * _CHUNK, pad_byte)
            for piece_bytes, _ in encoded_pieces
        )
        sort_keys = np.zeros((n_chunks, self.size), np.uint64)
        sort_keys[:, self.searched] = (
            np.frombuffer(padded, ">u8").reshape(-1, n_chunks).T
        )
        return sort_keys

    def encode(self, fragments: pa.Array) -> pa.ListArray:
        """Encode each UTF-8 fragment as a list of token ids."""
        data, offsets = get_utf8_buffers(fragments)
        text = np.insert(data, offsets[1:], _SEPARATOR)
        offsets = offsets + np.arange(len(offsets))
        depths = np.minimum(concat_ranges(0, np.diff(offsets)), _DEEP).astype(np.uint8)

        # Any piece can follow a byte token, so one also serves as the start-of-fragment marker.
        last_piece = np.full(len(text), self.byte_ids[0])
        window_starts = np.flatnonzero((text >> 6 != 0b10) | (depths == 0))[
            ::_INDEXED_CHARACTERS
        ].tolist()
        for start, end in pairwise([*window_starts, len(text)]):
            edge_starts, pieces = self._edges(
                text[start : end + self.lengths.max()], end - start
            )
            self._relax(start + edge_starts, pieces, depths, last_piece)

        on_path = np.zeros(len(text), bool)
        ends = offsets[1:] - 1
        while len(ends := ends[depths[ends] > 0]):
            on_path[ends] = True
            ends = ends - self.lengths[last_piece[ends]]
        path = np.flatnonzero(on_path)
        return to_list_array(last_piece[path], np.searchsorted(path, offsets))

    def _edges(
        self, text: np.ndarray, window_size: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offsets and ids of all pieces starting before ``window_size``, including byte fallbacks."""
        prefixes = sliding_int_view(text, ">u8").astype(np.uint64)
        text = text[:window_size]
        suffix_array = np.argsort(prefixes[:window_size])
        sorted_prefixes = prefixes[suffix_array]
        lower_bounds = np.searchsorted(
            sorted_prefixes, self.lowest[0, self.searched], side="left"
        )
        counts = (
            np.searchsorted(
                sorted_prefixes, self.highest[0, self.searched], side="right"
            )
            - lower_bounds
        )
        starts = suffix_array[concat_ranges(lower_bounds, counts)]
        pieces = np.repeat(self.searched, counts)

        is_match = np.ones(len(pieces), bool)
        pending = np.flatnonzero(self.lengths[pieces] > _CHUNK)
        for chunk in range(1, len(self.lowest)):
            text_keys = prefixes[starts[pending] + chunk * _CHUNK]
            candidates = pieces[pending]
            is_match[pending] = (text_keys >= self.lowest[chunk, candidates]) & (
                text_keys <= self.highest[chunk, candidates]
            )
            pending = pending[
                is_match[pending] & (self.lengths[candidates] > (chunk + 1) * _CHUNK)
            ]
        starts = starts[is_match]
        pieces = pieces[is_match]

        is_known = text == _SEPARATOR
        is_first_byte = text >> 6 != 0b10
        is_first_byte[0] = True
        is_first_byte[1:] |= is_known[:-1]
        is_known[starts] = True
        fallback_starts = np.flatnonzero(
            ~is_known[is_first_byte][np.cumsum(is_first_byte) - 1]
        )
        return np.concatenate([starts, fallback_starts]), np.concatenate(
            [pieces, self.byte_ids[text[fallback_starts]]]
        )

    def _relax(
        self,
        starts: np.ndarray,
        pieces: np.ndarray,
        depths: np.ndarray,
        last_piece: np.ndarray,
    ) -> None:
        """Record the final piece of each fragment prefix in ``last_piece``, vectorized across fragments by depth."""
        ends = starts + self.lengths[pieces]
        end_depths = depths[ends]
        order = np.argsort(end_depths, kind="stable")
        for lo, hi in pairwise(counts_to_offsets(np.bincount(end_depths)[:_DEEP])):
            edges = order[lo:hi]
            edges = edges[self._may_follow(last_piece[starts[edges]], pieces[edges])]
            last_piece[ends[edges]] = pieces[edges]

        deep_edges = np.flatnonzero(end_depths == _DEEP)
        deep_edges = deep_edges[np.argsort(ends[deep_edges])]
        may_follow = cache(
            lambda left, right: bool(
                self._may_follow(np.array([left]), np.array([right]))[0]
            )
        )
        last_piece_view = memoryview(last_piece)
        for start, piece, end in zip(
            *(memoryview(values[deep_edges]) for values in (starts, pieces, ends))
        ):
            if may_follow(last_piece_view[start], piece):
                last_piece_view[end] = piece

    @cached_property
    def _memo(self) -> np.ndarray:
        return np.full(1 << _MEMO_BITS, -1, np.int64)

    def _may_follow(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the result of ``_stay_apart``, cached in a fixed-size hash table as ``2 * pair_key + result``."""
        pair_keys = left.astype(np.int64) * self.size + right
        slots = (pair_keys.view(np.uint64) * GOLDEN_RATIO >> (64 - _MEMO_BITS)).view(
            np.int64
        )
        entries = self._memo[slots]
        if len(misses := np.flatnonzero(entries >> 1 != pair_keys)):
            entries[misses] = 2 * pair_keys[misses] + self._stay_apart(
                left[misses], right[misses]
            )
            self._memo[slots[misses]] = entries[misses]
        return (entries & 1).astype(bool)

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Replay each pair's merge histories and return True where no cross-boundary merge takes priority."""
        steps = self.history.reshape(-1, 3)
        steps_per_piece = self.history.shape[1]
        is_compatible = np.ones(len(left), bool)
        pending = np.arange(len(left))
        left = left * steps_per_piece
        right = right * steps_per_piece
        while len(pending):
            (_, left_symbol, left_rank), (right_symbol, _, right_rank) = (
                steps[left].T,
                steps[right].T,
            )
            pair_keys = left_symbol.astype(np.int64) * self.size + right_symbol
            merge_idx = np.searchsorted(self.merge_pairs, pair_keys)
            boundary_rank = np.where(
                self.merge_pairs[merge_idx] == pair_keys,
                self.merge_ranks[merge_idx],
                _NO_MERGE_RANK,
            )
            has_boundary_merge = (boundary_rank < left_rank) & (
                boundary_rank <= right_rank
            )
            is_compatible[pending[has_boundary_merge]] = False
            is_active = ~has_boundary_merge & (
                np.minimum(left_rank, right_rank) < _NO_MERGE_RANK
            )
            advance_left = left_rank <= right_rank
            pending = pending[is_active]
            left = (left + advance_left)[is_active]
            right = (right + ~advance_left)[is_active]
        return is_compatible


def _merge_history(
    text: str, vocab: Mapping[str, int], ranks: Mapping[int, int]
) -> list[tuple[int, int, int]]:
    """Return a piece's boundary symbols and next merge rank at each step, or an empty list if it is unreachable."""
    symbols, history = list(text), []
    if not all(symbol in vocab for symbol in symbols):
        return []
    while len(symbols) > 1:
        merged_ids = (vocab.get(left + right) for left, right in pairwise(symbols))
        rank, pos = min(
            (ranks.get(piece, _NO_MERGE_RANK), pos)
            for pos, piece in enumerate(merged_ids)
        )
        if rank == _NO_MERGE_RANK:
            return []
        history.append((vocab[symbols[0]], vocab[symbols[-1]], rank))
        symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
    return [*history, (vocab[text], vocab[text], _NO_MERGE_RANK)]
