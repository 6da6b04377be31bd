"""Toxicity scoring with a string-kernel support vector machine (SVM) that also detects obfuscated insults.

Training uses multiple-instance learning: each sentence inherits the label of its text and is represented by its
highest-scoring word, the witness. It alternates between finding the witnesses of all sentences on the executors and
fitting the SVM to the witness counts. Logistic calibration then maps a text's pooled word scores to a probability.

Non-letters inside a word and spaces between single letters are ignored. The kernel tolerates inserted letters.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.arrays import (
    to_binary_array,
    to_list_array,
    get_utf8_buffers,
    dictionary_encode,
    offsets_to_segment_ids,
)
from shelfcast.llm.frames import get_consistent_labels
from shelfcast.llm.string_kernel import SubsequenceKernel, WordSVM, fit_svm
from shelfcast.llm.words import WordBatch
from shelfcast.llm.workers import LARGE_SLICE_BYTES, map_slices, apply_arrow_udf
from shelfcast.sources.scratch import staged

# Maps each word to its (toxic, clean) text counts.
WordCounts = dict[str, tuple[int, int]]

# Minimum number of consecutive single letters to merge into one word.
_SPELLED_LETTERS = 3

# Longer words are still scored, but are excluded from the training examples.
_MAX_EXAMPLE_LETTERS = 64

# Minimum smoothed ratio of toxic to clean texts for a word to count as a high-confidence insult.
_MIN_CONFIDENT_TEXTS = 8

_COMMON_WORDS = 500

# Hard example mining: prioritise witnesses near the decision boundary in clean texts, or beyond it in toxic texts.
_LOSS_EXPR = "clean * pow(greatest(margin + 0.5, 0), 2) + toxic * greatest(margin, 0)"

# A word's score rises from 0 at a margin of 0 and saturates at this margin.
_FULL_MARGIN = 0.6
_POOLED_VALUES = 4


@dataclass(frozen=True)
class ToxicitySettings:
    """Training settings. At most ``max_texts`` labelled texts are used, sampled by a hash of their ids.

    The ``suspects`` words most associated with toxic texts are the initial landmarks, and each fit adds ``landmarks``
    more. Each of the ``steps`` iterations adds the ``witnesses`` highest-loss words to the training examples. ``cost``
    controls the trade-off between loss and margin width.
    """

    max_texts: int = 20_000
    suspects: int = 256
    landmarks: int = 200
    witnesses: int = 1000
    steps: int = 4
    cost: float = 1.0
    kernel: SubsequenceKernel = SubsequenceKernel()


@dataclass(frozen=True)
class ToxicityModel:
    """A word-level SVM (``machine``) and the logistic coefficients that calibrate its pooled scores (``curve``)."""

    machine: WordSVM
    curve: np.ndarray

    def scores(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is toxic."""
        return pa.array(
            _sigmoid((_pool_word_scores(self.machine, texts) * self.curve).sum(axis=1))
        )


class TokenizedBatch:
    """The words of a batch of texts, lowercased and stripped of non-letters.

    ``ids`` index into the ``distinct`` words. ``offsets`` and ``sentences`` mark text and sentence boundaries.
    """

    def __init__(self, texts: pa.Array) -> None:
        words = WordBatch.of(texts)
        raw_ids, raw_vocabulary = dictionary_encode(words.spellings())
        lowercased = pc.utf8_lower(raw_vocabulary.cast(pa.large_string()))
        has_non_letters = pc.invert(pc.utf8_is_alpha(lowercased))
        cleaned = pc.replace_substring_regex(
            lowercased.filter(has_non_letters), r"\P{L}+", ""
        )
        normalised_ids, self.distinct = dictionary_encode(
            pc.replace_with_mask(lowercased, has_non_letters, cleaned)
        )
        self.ids = normalised_ids[raw_ids]
        self.offsets = words.offsets
        is_boundary = np.zeros(len(raw_ids) + 1, bool)
        is_boundary[1:] = np.isin(words.data[words.ends - 1], list(b".!?")) | np.isin(
            words.data[words.ends], list(b"\r\n")
        )
        is_boundary[words.offsets] = True
        self.sentences = np.flatnonzero(is_boundary)
        self._join_spelled_words()

    def _join_spelled_words(self) -> None:
        """Replace the first token in each long enough run of single letters with the word that the run spells."""
        letter_positions = np.flatnonzero(
            (pc.utf8_length(self.distinct).to_numpy() == 1)[self.ids]
        )
        is_run_start = (np.diff(letter_positions, prepend=-2) > 1) | np.isin(
            letter_positions, self.offsets
        )
        run_offsets = np.append(np.flatnonzero(is_run_start), len(letter_positions))
        data, byte_offsets = get_utf8_buffers(
            self.distinct.take(self.ids[letter_positions])
        )
        is_word = np.diff(run_offsets) >= _SPELLED_LETTERS
        joined_words = (
            to_binary_array(data, byte_offsets[run_offsets])
            .filter(is_word)
            .cast(pa.large_string())
        )
        self.ids[letter_positions[run_offsets[:-1][is_word]]] = len(
            self.distinct
        ) + np.arange(len(joined_words))
        self.distinct = pa.concat_arrays([self.distinct, joined_words])


def train_toxicity(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Fit a model to the sentences or longer texts whose ``doc_id`` has a ``toxic`` label of 0 or 1.

    Null, invalid and conflicting labels are dropped, and texts are deduplicated by id. A fifth of the texts is held
    out for calibration. Without toxic examples, all texts get the same low score.
    """
    sampled_labels = (
        get_consistent_labels(labels, "toxic")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(settings.max_texts)
    )
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    labelled = (
        texts.join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min("text").alias("text"))
    )
    with staged(labelled.drop("doc_id")) as sample:
        is_holdout = F.pmod(F.xxhash64("text"), F.lit(5)) == 0
        svm = _train_word_svm(sample.where(~is_holdout), settings)
        return ToxicityModel(svm, _fit_calibration_curve(sample.where(is_holdout), svm))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace the ``score`` column with the toxicity of each row's full ``text``, from 0 to 1.

    The score depends only on the text, so identical texts and duplicate rows get the same score. Null or empty text
    is scored as having no offensive words, and empty input yields an empty DataFrame.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    text = F.col("text").cast("string")
    score = apply_arrow_udf(
        lambda texts: broadcast_model.value.scores(texts),
        text,
        "double",
        LARGE_SLICE_BYTES,
    )
    return docs.withColumn("score", score)


def _train_word_svm(texts: DataFrame, settings: ToxicitySettings) -> WordSVM:
    """Fit an SVM to toxic seed words and common words, then alternate between selecting witnesses and refitting."""
    with staged(_count_words(texts, None)) as vocabulary:
        seed_words = _top_words(
            vocabulary, _toxicity_evidence(texts), settings.suspects
        )
        examples = _top_words(vocabulary, F.col("clean"), _COMMON_WORDS) | seed_words
    svm = WordSVM.indifferent(settings.kernel)
    if not seed_words:
        return svm
    svm, landmarks = _refit_svm(examples, svm, list(seed_words), settings)
    for _ in range(settings.steps):
        with staged(_count_words(texts, svm, known=list(examples))) as witnesses:
            updated_counts = _top_words(
                witnesses.where("is_known"),
                F.col("toxic") + F.col("clean"),
                len(examples),
            )
            examples |= _top_words(
                witnesses.where("NOT is_known"), F.expr(_LOSS_EXPR), settings.witnesses
            )
        # A toxic text counts only if the word is a witness in it, but every clean text containing the word counts.
        examples |= {
            word: (toxic, max(clean, examples[word][1]))
            for word, (toxic, clean) in updated_counts.items()
        }
        svm, landmarks = _refit_svm(examples, svm, landmarks, settings)
    return svm


def _top_words(counts: DataFrame, score: Column, limit: int) -> WordCounts:
    top_counts = counts.where(score > 0).orderBy(score.desc(), "word").limit(limit)
    return {row["word"]: (row["toxic"], row["clean"]) for row in top_counts.collect()}


def _toxicity_evidence(texts: DataFrame) -> Column:
    """Return the log-likelihood ratio of a word's counts under a 90% toxic rate versus the corpus base rate."""
    length = F.coalesce(F.octet_length("text"), F.lit(0))
    base_rate = min(
        texts.agg((F.sum(length * F.col("label")) + 1) / (F.sum(length) + 2)).first()[0]
        or 0.5,
        0.8,
    )
    return F.col("toxic") * math.log(0.9 / base_rate) + F.col("clean") * math.log(
        0.1 / (1 - base_rate)
    )


def _count_words(
    texts: DataFrame, svm: WordSVM | None, known: Sequence[str] = ()
) -> DataFrame:
    """Count the ``toxic`` and ``clean`` texts in which each ``word`` is a sentence witness, and report its ``margin``.

    If ``svm`` is None, all words tie, so every word is a witness. ``is_known`` flags the words listed in ``known``.
    """

    def count_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        batch_counts = _count_witnesses(
            TokenizedBatch(batch["text"]), batch["label"].to_numpy(), svm
        )
        return batch_counts.append_column(
            "is_known", pc.is_in(batch_counts["word"], pa.array(known, pa.string()))
        )

    schema = "word string, toxic long, clean long, margin double, is_known boolean"
    counts = map_slices(count_batch, texts, schema, LARGE_SLICE_BYTES)
    return (
        counts.where(F.length("word").between(1, _MAX_EXAMPLE_LETTERS))
        .groupBy("word", "is_known")
        .agg(
            F.sum("toxic").alias("toxic"),
            F.sum("clean").alias("clean"),
            F.max("margin").alias("margin"),
        )
    )


def _count_witnesses(
    tokens: TokenizedBatch, labels: np.ndarray, svm: WordSVM | None
) -> pa.RecordBatch:
    vocab_size = len(tokens.distinct)
    margins = svm.margins(tokens.distinct) if svm else np.zeros(vocab_size)
    token_margins = margins[tokens.ids]
    sentence_max = np.repeat(
        np.maximum.reduceat(token_margins, tokens.sentences[:-1]),
        np.diff(tokens.sentences),
    )
    packed_keys = dictionary_encode(
        (offsets_to_segment_ids(tokens.offsets) << 32 | tokens.ids)[
            token_margins == sentence_max
        ]
    )[1].to_numpy()
    counts = np.bincount(
        (packed_keys & 0xFFFFFFFF) * 2 + labels[packed_keys >> 32],
        minlength=2 * vocab_size,
    ).reshape(vocab_size, 2)
    columns = {
        "word": tokens.distinct.cast(pa.string()),
        "toxic": counts[:, 1],
        "clean": counts[:, 0],
    }
    return pa.record_batch({**columns, "margin": margins}).filter(counts.any(axis=1))


def _augment_examples(examples: WordCounts) -> tuple[WordCounts, WordCounts]:
    """Augment high-confidence insults: insert a character to make positives, and halve the word to make negatives."""
    obfuscations, halves = {}, {}
    for word, (toxic, clean) in examples.items():
        if toxic >= _MIN_CONFIDENT_TEXTS * (clean + 1):
            obfuscations |= {
                f"{word[:position]}_{word[position:]}": (toxic, 0)
                for position in range(1, len(word))
            }
            midpoint = len(word) // 2
            halves |= {
                part: (0, toxic)
                for size in (midpoint, midpoint + 1)
                for part in (word[:size], word[-size:])
            }
    return obfuscations, halves


def _refit_svm(
    examples: WordCounts,
    previous_svm: WordSVM,
    landmarks: list[str],
    settings: ToxicitySettings,
) -> tuple[WordSVM, list[str]]:
    """Add the previous model's hardest examples to the landmarks, refit, and return the new SVM and landmarks."""
    obfuscations, halves = _augment_examples(examples)
    examples = halves | examples | obfuscations
    words = list(examples)
    counts = np.array(list(examples.values()), float)
    # Weight each word by the square root of its count so that frequent words do not dominate.
    weights = counts / np.sqrt(counts.sum(axis=1, keepdims=True))
    margins = previous_svm.margins(pa.array(words, pa.string()))
    residuals = weights[:, 0] * np.maximum(1 - margins, 0) - weights[:, 1] * np.maximum(
        1 + margins, 0
    )
    excluded = {*landmarks, *obfuscations}
    hard_examples = [
        words[index]
        for index in np.argsort(-np.abs(residuals), kind="stable")
        if words[index] not in excluded
    ]
    landmarks = landmarks + hard_examples[: settings.landmarks]
    return (
        fit_svm(settings.kernel, landmarks, words, settings.cost * weights),
        landmarks,
    )


def _pool_word_scores(svm: WordSVM, texts: pa.Array) -> np.ndarray:
    """Pool word scores into per-text features: an intercept, the log-scaled sum, the density and the maximum."""
    tokens = TokenizedBatch(texts)
    word_scores = np.clip(svm.margins(tokens.distinct) / _FULL_MARGIN, 0, 1)[tokens.ids]
    hits = np.flatnonzero(word_scores)
    text_ids = np.searchsorted(tokens.offsets, hits, side="right") - 1
    total_scores = np.bincount(text_ids, word_scores[hits], len(texts))
    max_scores = np.zeros(len(texts))
    np.maximum.at(max_scores, text_ids, word_scores[hits])
    per_hundred_words = 100 * total_scores / np.maximum(np.diff(tokens.offsets), 1)
    return np.column_stack(
        [
            np.ones(len(texts)),
            np.log1p(total_scores),
            np.tanh(per_hundred_words),
            max_scores,
        ]
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def _fit_calibration_curve(texts: DataFrame, svm: WordSVM) -> np.ndarray:
    """Fit a logistic regression of the labels on the pooled scores, L2-regularised towards a conservative prior."""

    def pool_batch(batch: pa.Array) -> pa.Array:
        return to_list_array(
            _pool_word_scores(svm, batch).ravel(),
            _POOLED_VALUES * np.arange(len(batch) + 1),
        )

    pooled = apply_arrow_udf(
        pool_batch, F.col("text"), "array<double>", LARGE_SLICE_BYTES
    )
    rows = sorted(texts.select("label", pooled.alias("pooled")).collect())
    labels = np.array([row["label"] for row in rows])
    features = np.reshape([row["pooled"] for row in rows], (-1, _POOLED_VALUES))
    weights = prior = np.array([-4.0, 1.0, 3.0, 3.0])
    # Use an upper bound on the Hessian so that no step can overshoot.
    inverse_hessian = np.linalg.inv(features.T @ features / 4 + np.eye(_POOLED_VALUES))
    for _ in range(1000):
        weights = weights - inverse_hessian @ (
            features.T @ (_sigmoid(features @ weights) - labels) + weights - prior
        )
    return weights
