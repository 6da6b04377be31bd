"""Quality filters with cutoffs calibrated on labelled documents to bound the false rejection rate.

A fixed base rule removes texts that are too short or highly repetitive. The remaining texts are filtered with
per-stratum cutoffs. At the configured confidence level, the false rejection rate stays within the limit in all
strata simultaneously, provided the labelled documents are a random sample of the corpus.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from shelfcast.functions.columns import column
from shelfcast.llm.arrays import (
    to_binary_array,
    count_true,
    dictionary_encode,
    offsets_to_segment_ids,
    segment_sums,
)
from shelfcast.llm.frames import (
    get_consistent_labels,
    join_lookup,
    pack_columns,
    materialize,
    unpack_columns,
)
from shelfcast.llm.risk_control import ViolationCounts, select_certified_limits
from shelfcast.llm.words import WordBatch
from shelfcast.llm.workers import prepare_workers, apply_arrow_udf

SIGNALS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
)

_IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_REPEAT_WINDOW = 3

_CUTOFF_SCHEMA = pa.schema(
    {
        "stratum": pa.string(),
        "cutoffs": pa.map_(pa.string(), pa.float64()),
        "n_holdout": pa.int64(),
        "false_rejection_bound": pa.float64(),
    }
)


@dataclass(frozen=True)
class Rule:
    """Rejects a text when the ratio of two signals exceeds a cutoff selected from the ascending ``candidates``."""

    name: str
    numerator: str
    denominator: str
    candidates: tuple[float, ...]

    def ratio(self) -> Column:
        """Return the ratio to compare with the cutoff, or 0 for a text with no words."""
        return F.coalesce(F.try_divide(self.numerator, self.denominator), F.lit(0.0))

    def level(self) -> Column:
        """Return the number of candidate cutoffs that the ratio exceeds."""
        ratio = self.ratio()
        return F.size(
            F.filter(F.lit(list(self.candidates)), lambda cutoff: ratio > cutoff)
        )


RULES = (
    Rule("symbols", "n_symbols", "n_words", (0.05, 0.1, 0.2, 0.3, 0.5, 0.75, 1.0, 2.0)),
    Rule("capitals", "n_capitals", "word_chars", (0.1, 0.15, 0.2, 0.3, 0.4, 0.5, 0.7)),
    Rule("repeated_lines", "n_dup_lines", "n_lines", (0.1, 0.2, 0.3, 0.4, 0.5, 0.7)),
    Rule(
        "repeated_words",
        "n_repeat_words",
        "n_words",
        (0.1, 0.2, 0.25, 0.3, 0.35, 0.4, 0.45),
    ),
    Rule(
        "long_words", "word_chars", "n_words", (7.0, 8.0, 9.0, 10.0, 12.0, 15.0, 20.0)
    ),
    Rule("short_words", "n_words", "word_chars", (1 / 3.5, 1 / 3, 1 / 2.5, 1 / 2)),
)


@dataclass(frozen=True)
class QualitySettings:
    """Configuration for quality filtering and calibration.

    ``false_rejection_cost`` is the number of bad documents a rule must reject to offset one false rejection.
    """

    stratum: str = "lang"
    max_false_rejection: float = 0.05
    confidence: float = 0.95
    false_rejection_cost: float = 4.0
    min_words: int = 50
    max_repeat_percent: int = 50
    rules: tuple[Rule, ...] = RULES

    def base_failed(self) -> Column:
        """Return whether a text fails the base rule by being too short or too repetitive."""
        is_repetitive = 100 * F.col("n_repeat_words") > self.max_repeat_percent * F.col(
            "n_words"
        )
        return (F.col("n_words") < self.min_words) | is_repetitive


def measure(docs: DataFrame) -> DataFrame:
    """Add the ``SIGNALS`` columns, computed exactly over the full text, overwriting columns of the same names.

    The signals count words, code points in words, the symbols ``#*$%&|<>``, non-blank lines that duplicate an
    earlier line, words in repeated trigrams, non-blank lines, and uppercase ASCII letters. All are 0 for a null or
    empty text.
    """
    signals = apply_arrow_udf(
        _count_signals,
        F.col("text").cast("string"),
        ", ".join(f"{name} long" for name in SIGNALS),
    )
    signals_df = docs.select(pack_columns(docs), signals.alias("signals"))
    return unpack_columns(
        signals_df, {name: F.col("signals")[name] for name in SIGNALS}
    )


def calibrate(
    signals_df: DataFrame,
    labels: DataFrame,
    settings: QualitySettings = QualitySettings(),
) -> DataFrame:
    """Return the ``cutoffs`` by rule, good holdout count (``n_holdout``) and false rejection bound per ``stratum``.

    ``labels`` maps ``doc_id`` to a ``quality`` of 1 (good) or 0 (bad). Null, invalid and conflicting labels are
    dropped, and duplicate rows count once. Null is a valid stratum, and strata without labels are omitted.

    A third of the labelled documents are used to order the cutoffs, and the rest are held out to test them. The
    significance level is Bonferroni-corrected across strata. Each task receives only aggregated counts, at most one
    row per fold and combination of levels.
    """
    level_cols = [f"level_{index}" for index in range(len(settings.rules))]
    levels_df = signals_df.where(~settings.base_failed()).select(
        F.col("doc_id").cast("long"),
        column(settings.stratum).cast("string").alias("stratum"),
        *[rule.level().alias(name) for rule, name in zip(settings.rules, level_cols)],
    )
    labelled_df = levels_df.distinct().join(
        get_consistent_labels(labels, "quality"), "doc_id"
    )
    counts_df = labelled_df.groupBy(
        "stratum",
        (F.pmod(F.xxhash64("doc_id"), F.lit(3)) > 0).alias("held_out"),
        *level_cols,
    ).agg(F.sum("label").alias("good"), F.sum(1 - F.col("label")).alias("bad"))
    counts_df = materialize(counts_df, "quality-cells")
    alpha = (1 - settings.confidence) / max(
        1, counts_df.select("stratum").distinct().count()
    )

    prepare_workers()
    cutoffs_df = counts_df.groupBy("stratum").applyInArrow(
        lambda group: _choose_cutoffs(group, level_cols, settings, alpha),
        from_arrow_schema(_CUTOFF_SCHEMA),
    )
    return materialize(cutoffs_df, "quality-cutoffs")


def apply_cutoffs(
    signals_df: DataFrame,
    cutoffs_df: DataFrame,
    settings: QualitySettings = QualitySettings(),
) -> DataFrame:
    """Add ``base_failed``, ``kept`` and the first ``failed_rule``, overwriting columns of the same names.

    A value equal to its cutoff passes. Strata without cutoffs use only the base rule. Duplicate rows are
    preserved, and empty input produces empty output.
    """
    join_key = F.array(column(settings.stratum).cast("string")).alias("stratum")
    df = signals_df.select(pack_columns(signals_df), *SIGNALS, join_key)
    df = join_lookup(
        df, cutoffs_df.select(F.array("stratum").alias("stratum"), "cutoffs"), "stratum"
    )
    failures = [
        F.when(rule.ratio() > F.col("cutoffs")[rule.name], rule.name)
        for rule in settings.rules
    ]
    base_failed = settings.base_failed()
    failed_rule = F.coalesce(*failures)
    passes_rules = ~base_failed & failed_rule.isNull()
    return unpack_columns(
        df,
        {"base_failed": base_failed, "kept": passes_rules, "failed_rule": failed_rule},
    )


def filter_by_quality(
    docs: DataFrame, labels: DataFrame, settings: QualitySettings = QualitySettings()
) -> DataFrame:
    """Calibrate the rules on ``docs`` and return the passing rows unchanged."""
    signals_df = measure(
        docs.select(pack_columns(docs), "doc_id", "text", column(settings.stratum))
    )
    cutoffs_df = calibrate(signals_df, labels, settings)
    return unpack_columns(
        apply_cutoffs(signals_df, cutoffs_df, settings).where("kept"), {}
    )


def _count_signals(texts: pa.Array) -> pa.Array:
    words = WordBatch.of(texts)
    data = words.data
    text_offsets = words.text_offsets
    n_lines, n_dup_lines = _count_lines(words)
    counts = [
        np.diff(words.offsets),
        segment_sums(words.ends - words.starts, words.offsets)
        - count_true(data >> 6 == 0b10, text_offsets),
        count_true(_IS_SYMBOL.take(data), text_offsets),
        n_dup_lines,
        _count_repeated_words(words),
        n_lines,
        count_true((data >= ord("A")) & (data <= ord("Z")), text_offsets),
    ]
    return pa.StructArray.from_arrays(
        [pa.array(values, pa.int64()) for values in counts], SIGNALS
    )


def _count_lines(words: WordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Count the non-blank lines in each text, and how many of them duplicate an earlier line."""
    line_offsets = np.concatenate([[0], np.flatnonzero(words.data == ord("\n")) + 1])
    offsets = np.searchsorted(line_offsets, words.text_offsets)
    has_word = np.diff(np.searchsorted(words.starts, line_offsets)) > 0
    line_ids, _ = dictionary_encode(
        offsets_to_segment_ids(offsets) << 32
        | dictionary_encode(to_binary_array(words.data, line_offsets))[0]
    )
    # IDs are assigned in order of first occurrence, so the running maximum increases only on a new line.
    is_duplicate = np.diff(np.maximum.accumulate(line_ids), prepend=-1) == 0
    return count_true(has_word, offsets), count_true(has_word & is_duplicate, offsets)


def _count_repeated_words(words: WordBatch) -> np.ndarray:
    """Count the words covered by repeated n-grams in each text. N-grams with a unique prefix are pruned early."""
    word_ids, _ = dictionary_encode(words.spellings())
    text_ids = offsets_to_segment_ids(words.offsets)
    starts = np.flatnonzero(
        text_ids[: 1 - _REPEAT_WINDOW] == text_ids[_REPEAT_WINDOW - 1 :]
    )
    prefix_ids = text_ids[starts]
    for shift in range(_REPEAT_WINDOW):
        prefix_ids, _ = dictionary_encode(
            prefix_ids.astype(np.int64) << 32 | word_ids[starts + shift]
        )
        is_repeated = np.bincount(prefix_ids)[prefix_ids] > 1
        starts = starts[is_repeated]
        prefix_ids = prefix_ids[is_repeated]
    is_covered = np.zeros(len(word_ids), bool)
    is_covered[starts[:, None] + np.arange(_REPEAT_WINDOW)] = True
    return count_true(is_covered, words.offsets)


def _choose_cutoffs(
    group: pa.Table, level_cols: list[str], settings: QualitySettings, alpha: float
) -> pa.Table:
    counts = (
        np.column_stack([group[name] for name in level_cols]),
        group["good"].to_numpy(),
        group["bad"].to_numpy(),
    )
    is_holdout = group["held_out"].to_numpy()
    train, holdout = (
        ViolationCounts(*(values[mask] for values in counts))
        for mask in (~is_holdout, is_holdout)
    )
    max_levels = [len(rule.candidates) for rule in settings.rules]
    limits, upper_bound = select_certified_limits(
        train,
        holdout,
        max_levels,
        settings.false_rejection_cost,
        settings.max_false_rejection,
        alpha,
    )
    active_rules = [
        (rule, limit)
        for rule, limit in zip(settings.rules, limits)
        if limit < len(rule.candidates)
    ]
    cutoffs = [(rule.name, rule.candidates[limit]) for rule, limit in active_rules]
    return pa.table(
        [group["stratum"][:1], [cutoffs], [holdout.good.sum()], [upper_bound]],
        schema=_CUTOFF_SCHEMA,
    )
