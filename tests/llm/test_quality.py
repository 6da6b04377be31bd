"""Tests for quality signals against reference SQL and for the cutoffs' false rejection guarantee."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfcast.llm import queries, queries_sql
from shelfcast.llm.quality import calibrate, apply_cutoffs, measure
from shelfcast.llm.risk_control import (
    ViolationCounts,
    binomial_upper_bound,
    select_certified_limits,
)
from tests.helpers import (
    assert_same_table,
    collect_by_key,
    make_df,
    read_pandas,
    run_sql,
    values,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, text, with_conflicting_columns


def test_sample_signals_match_sql_and_good_documents_are_kept(spark, medium_dir):
    verdicts = queries.quality_verdicts(spark, medium_dir).toArrow()
    assert_same_table(
        verdicts.drop_columns(["kept", "failed_rule"]),
        run_sql(queries_sql.QUALITY_SIGNALS, medium_dir),
    )
    labelled = verdicts.to_pandas().merge(read_pandas(medium_dir, "labels"))
    assert not labelled.query("base_failed")["kept"].any()
    assert labelled.query("quality == 1 and not base_failed")["kept"].mean() >= 0.95


def test_edge_case_signals_match_sql(spark, tmp_path):
    repeats = [
        "a a a",
        "a a a a",
        "a b c A b c",
        "x a b c y a b c",
        "l\n\n \nl\n \nl \nl\r\nl",
        "#*$%&|<>+",
        "b c a b",
    ]
    docs = documents(
        spark,
        [
            *EDGE_CASE_TEXTS,
            *repeats,
            *repeats,
            text(150_000, 0) + " the end is the end is",
        ],
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    expected = run_sql(queries_sql.QUALITY_SIGNALS, tmp_path).drop_columns(
        "base_failed"
    )
    assert_same_table(
        measure(with_conflicting_columns(docs)).select(expected.column_names), expected
    )


@pytest.mark.parametrize(("failures", "trials"), [(0, 10), (1, 2), (3, 100), (70, 900)])
def test_binomial_cdf_at_upper_bound_equals_significance_level(failures, trials):
    rate = binomial_upper_bound(failures, trials, 0.01)
    pmf = [
        math.comb(trials, count) * rate**count * (1 - rate) ** (trials - count)
        for count in range(failures + 1)
    ]
    assert sum(pmf) == pytest.approx(0.01)


def test_binomial_upper_bound_for_degenerate_and_large_samples():
    assert binomial_upper_bound(0, 0, 0.05) == binomial_upper_bound(4, 4, 0.05) == 1
    assert binomial_upper_bound(10**7, 10**9, 0.05) == pytest.approx(
        0.01 + 1.645 * math.sqrt(0.0099 / 1e9), rel=1e-6
    )


def test_certified_cutoffs_rarely_exceed_target_false_rejection_rate():
    # Rejecting levels >= 1 catches more bad documents but drops 6% of good ones. Rejecting levels >= 2 drops 1%.
    rng = np.random.default_rng(0)
    levels = np.arange(3)[:, None]

    def sample_counts(size):
        return ViolationCounts(
            levels,
            rng.multinomial(size, [0.94, 0.05, 0.01]),
            rng.multinomial(size, [0.3, 0.2, 0.5]),
        )

    limits = [
        select_certified_limits(
            sample_counts(200), sample_counts(400), [2], 4, 0.05, 0.05
        )[0][0]
        for _ in range(300)
    ]
    assert limits.count(0) <= 0.05 * 300 < limits.count(1)


def test_calibrates_cutoffs_per_stratum(spark):
    # Symbols indicate low quality in prose and in texts with a null language, but are normal in code.
    sizes = {"en": 400, None: 400, "code": 400, "rare": 20, "unlabelled": 20}
    languages = [lang for lang, size in sizes.items() for _ in range(size)]
    rows = [
        (n, text(60, n).replace(" ", "## " if n % 4 == 0 else " "), lang)
        for n, lang in enumerate(languages)
    ]
    labels = [
        (n, int(n % 4 > 0 or lang == "code"))
        for n, _, lang in rows
        if lang != "unlabelled"
    ]
    labels = make_df(
        spark,
        [*labels, *labels, (1, 0), (2, None), (3, 7), (None, 1)],
        "doc_id long, quality int",
    )
    signals_df = measure(
        with_conflicting_columns(
            make_df(spark, rows + rows[:400], "doc_id long, text string, lang string")
        )
    )

    cutoffs_df = calibrate(signals_df, labels)
    by_stratum = collect_by_key(cutoffs_df, "stratum")
    rules = {stratum: list(row.cutoffs) for stratum, row in by_stratum.items()}
    assert rules == {"en": ["symbols"], None: ["symbols"], "code": [], "rare": []}
    english = by_stratum["en"]
    assert english.n_holdout < 300
    assert english.false_rejection_bound == pytest.approx(
        1 - (0.05 / 4) ** (1 / english.n_holdout)
    )

    rejected_df = apply_cutoffs(signals_df, cutoffs_df).where(~F.col("kept"))
    assert values(rejected_df, "doc_id", "doc_id") == sorted(
        [*range(0, 800, 4), *range(0, 400, 4)]
    )


def test_thresholds_are_inclusive(spark):
    half_repeated = f"{text(15, 0)} {text(30, 1)} {text(15, 0)}"
    texts = [
        text(49, 0),
        text(50, 0),
        half_repeated,
        half_repeated.replace(text(30, 1), text(29, 1)),
    ]
    texts += [text(50, 0) + "#" * 25, text(50, 0) + "#" * 26]
    cutoffs_df = make_df(
        spark, [("en", {"symbols": 0.5})], "stratum string, cutoffs map<string, double>"
    )
    result_df = apply_cutoffs(measure(documents(spark, texts)), cutoffs_df)
    assert values(result_df, "kept", "doc_id") == [
        False,
        True,
        True,
        False,
        True,
        False,
    ]
