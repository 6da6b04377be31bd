"""A word-level support vector machine (SVM) using a gap-weighted subsequence kernel and the Nyström approximation."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfcast.llm.arrays import (
    get_utf8_buffers,
    counts_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
)
from shelfcast.llm.workers import slices

# Subsequences are hashed into 2**_FEATURE_BITS features.
_FEATURE_BITS = 22
_MULTIPLIER = np.uint32(0x9E3779B1)

# The margin of a word with no similarity to any landmark. Fixed so that unknown words are never classified as positive.
_BIAS = -1.0

_SCORED_BYTES = 1 << 15
_COMPARED_BYTES = 1 << 10


class EncodedWords:
    """Words wrapped in boundary markers and encoded as a flat array of code points, ``codes``.

    ``room`` holds the number of characters from each position to the end of its word.
    """

    def __init__(self, words: pa.Array) -> None:
        delimited = pc.binary_join_element_wise("<", words.cast(pa.string()), ">", "")
        self.codes = np.frombuffer(
            get_utf8_buffers(delimited)[0].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        self.lengths = pc.utf8_length(delimited).to_numpy()
        self.offsets = counts_to_offsets(self.lengths)
        self.room = (
            np.repeat(self.offsets[1:], self.lengths) - np.arange(len(self.codes))
        ).astype(np.int32)


@dataclass(frozen=True)
class SubsequenceKernel:
    """A string kernel that compares words by their shared subsequences, including the boundary markers.

    A subsequence may skip up to ``max_gaps`` characters, each of which multiplies its weight by ``decay``.
    """

    lengths: tuple[int, ...] = (3, 4, 5)
    max_gaps: int = 2
    decay: float = 0.7

    def subsequences(
        self, words: EncodedWords
    ) -> Iterator[tuple[np.ndarray, int, float]]:
        """Yield each gap pattern's feature id at every position, its span in characters, and its weight."""
        num_chars = len(words.codes)
        padded_codes = np.concatenate(
            [words.codes, np.zeros(max(self.lengths) + self.max_gaps, np.uint32)]
        )
        stack = [(words.codes * _MULTIPLIER, 1, 0)]
        while stack:
            hashes, length, gaps = stack.pop()
            if length in self.lengths:
                yield hashes >> (32 - _FEATURE_BITS), length + gaps, self.decay**gaps
            if length < max(self.lengths):
                hashes = hashes ^ (hashes >> 15)
                for total_gaps in range(gaps, self.max_gaps + 1):
                    next_codes = padded_codes[length + total_gaps :][:num_chars]
                    stack.append(
                        ((hashes + next_codes) * _MULTIPLIER, length + 1, total_gaps)
                    )

    def features(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the word index, feature id and value of every subsequence. Values are L2-normalised per word."""
        encoded = EncodedWords(words)
        segment_ids = offsets_to_segment_ids(encoded.offsets)
        word_ids = []
        features = []
        weights = []
        for hashes, span, weight in self.subsequences(encoded):
            in_bounds = encoded.room >= span
            word_ids.append(segment_ids[in_bounds])
            features.append(hashes[in_bounds])
            weights.append(np.full(len(word_ids[-1]), weight))
        word_ids, features, weights = map(np.concatenate, (word_ids, features, weights))
        return (
            word_ids,
            features,
            weights / np.sqrt(np.bincount(word_ids, weights**2))[word_ids],
        )

    def matrix(self, words: pa.Array, landmarks: pa.Array) -> np.ndarray:
        """Compute the kernel matrix, with one row per word and one column per landmark."""
        landmark_ids, features, values = self.features(landmarks)
        packed_keys, inverse = np.unique(
            features.astype(np.int64) << 32 | landmark_ids, return_inverse=True
        )
        landmark_ids = packed_keys & 0xFFFFFFFF
        features = packed_keys >> 32
        values = np.bincount(inverse, values)
        matrix = np.zeros((len(words), len(landmarks)))
        for rows in slices(words, _COMPARED_BYTES):
            word_ids, word_features, weights = self.features(words[rows])
            starts = np.searchsorted(features, word_features, side="left")
            counts = np.searchsorted(features, word_features, side="right") - starts
            matches = concat_ranges(starts, counts)
            flat_indices = (
                np.repeat(word_ids, counts) * len(landmarks) + landmark_ids[matches]
            )
            np.add.at(
                matrix[rows].reshape(-1),
                flat_indices,
                np.repeat(weights, counts) * values[matches],
            )
        return matrix


@dataclass(frozen=True)
class WordSVM:
    """A fitted SVM. Landmarks are summed into one weight per feature, so their number does not affect scoring time."""

    kernel: SubsequenceKernel
    features: np.ndarray
    weights: np.ndarray

    @classmethod
    def indifferent(cls, kernel: SubsequenceKernel) -> WordSVM:
        """Return an empty model that classifies every word as negative."""
        return cls(kernel, np.zeros(0, np.uint32), np.zeros(0))

    @cached_property
    def _table(self) -> np.ndarray:
        dense_weights = np.zeros(1 << _FEATURE_BITS, np.float32)
        dense_weights[self.features] = self.weights
        return dense_weights

    def __getstate__(self) -> dict:
        return {name: value for name, value in vars(self).items() if name != "_table"}

    def margins(self, words: pa.Array) -> np.ndarray:
        """Return the decision value of each word: about 1 or more for positive words, and about -1 for others."""
        margins = np.full(len(words), _BIAS)
        for rows in slices(words, _SCORED_BYTES):
            encoded = EncodedWords(words[rows])
            totals = np.zeros(len(encoded.codes), np.float32)
            squared_norms = np.zeros(len(encoded.lengths))
            for features, span, weight in self.kernel.subsequences(encoded):
                totals += self._table.take(features) * (
                    (encoded.room >= span) * np.float32(weight)
                )
                squared_norms += weight**2 * np.maximum(encoded.lengths - span + 1, 0)
            margins[rows] += np.add.reduceat(totals, encoded.offsets[:-1]) / np.sqrt(
                np.maximum(squared_norms, 1e-9)
            )
        return margins


def fit_svm(
    kernel: SubsequenceKernel,
    landmarks: Sequence[str],
    words: Sequence[str],
    weights: np.ndarray,
) -> WordSVM:
    """Fit an SVM by minimising the L2-regularised squared hinge loss in the span of the landmarks.

    ``weights`` has one row per word, with its cost as a positive and as a negative example. The Nyström map gives
    feature vectors whose inner products approximate the kernel, so Newton's method can solve the primal problem.
    """
    landmarks = pa.array(landmarks, pa.string())
    eigenvalues, eigenvectors = np.linalg.eigh(kernel.matrix(landmarks, landmarks))
    whitening = eigenvectors[:, eigenvalues > 1e-8] / np.sqrt(
        eigenvalues[eigenvalues > 1e-8]
    )
    embeddings = kernel.matrix(pa.array(words, pa.string()), landmarks).astype(
        np.float32
    ) @ np.float32(whitening)

    coefficients = np.zeros(embeddings.shape[1])
    margins = np.zeros(len(words))
    costs = None
    for _ in range(20):
        previous_costs = costs
        costs = weights * np.column_stack([margins < 1, margins > -1])
        if np.array_equal(previous_costs, costs):
            break
        scaled = embeddings * np.sqrt(
            costs.sum(axis=1, keepdims=True), dtype=np.float32
        )
        rhs = embeddings.T @ np.float32(costs @ [1 - _BIAS, -1 - _BIAS])
        coefficients = np.linalg.solve(
            scaled.T @ scaled + np.eye(len(coefficients)), rhs
        )
        margins = _BIAS + embeddings @ coefficients.astype(np.float32)

    landmark_ids, features, values = kernel.features(landmarks)
    features, inverse = np.unique(features, return_inverse=True)
    feature_weights = np.bincount(
        inverse, values * (whitening @ coefficients)[landmark_ids]
    )
    return WordSVM(kernel, features, feature_weights)
