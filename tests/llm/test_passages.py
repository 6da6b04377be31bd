"""Tests for passage deduplication, using injected duplicates and brute-force references."""

import random
from itertools import accumulate, product

import numpy as np
import pytest
from hypothesis import settings
from hypothesis import strategies as st

from shelfcast.llm import arrays, passages, queries
from shelfcast.llm.passages import PassageSettings, remove_repeated_passages
from tests.helpers import collect_by_key, read_pandas
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    text,
    with_conflicting_columns,
)

short_sequences = st.lists(st.integers(0, 2), max_size=9)


def test_keeps_duplicate_passages_only_in_first_document(spark, split_groups_above):
    exact = text(50, "exact")
    short = text(49, "short")
    long = generate_words(200, "fuzzy")
    edited = [
        *long[:40],
        "changed",
        *long[41:90],
        "two",
        "more",
        *long[90:150],
        *long[153:],
    ]
    bodies = [
        exact,
        short,
        " ".join(long),
        short,
        " ".join(edited),
        exact.replace("a", "A").replace(" ", "\n"),
    ]
    bodies += [exact] * 80
    contexts = [
        (f"{text(n % 40, n)} 𓀀 {n} ", f" {n} {text(30, 100 + n)}")
        for n in range(len(bodies))
    ]
    texts = [prefix + body + suffix for (prefix, suffix), body in zip(contexts, bodies)]

    split_groups_above(50)
    result = collect_by_key(
        remove_repeated_passages(
            documents(spark, texts), PassageSettings(task_seeds=50)
        ),
        "doc_id",
    )
    assert [result[doc_id].text for doc_id in range(4)] == texts[:4]
    assert [result[doc_id].text for doc_id in range(4, 86)] == [
        prefix + suffix[1:] for prefix, suffix in contexts[4:]
    ]
    start = len(contexts[4][0])
    assert result[4].passages == [(start, start + len(bodies[4]) + 1, 2, 199, 6)]
    assert {
        (row.removed_words, row.passages[0].source_id)
        for row in result.values()
        if row.doc_id > 4
    } == {(50, 0)}


def test_removes_duplicates_when_fragments_appear_in_earlier_documents(
    spark, split_groups_above
):
    footer = generate_words(90, "footer")
    fragments = [" ".join(footer[start : start + 40]) for start in range(0, 60, 10)]
    bodies = [
        *fragments,
        "again " * 19 + "again",
        *[" ".join(footer), "again " * 59 + "again"] * 30,
    ]
    contexts = [
        (f"{text(n % 30, n)} 𓀀 {n} ", f" {n} {text(30, 100 + n)}")
        for n in range(len(bodies))
    ]
    texts = [prefix + body + suffix for (prefix, suffix), body in zip(contexts, bodies)]

    split_groups_above(20)
    result = collect_by_key(remove_repeated_passages(documents(spark, texts)), "doc_id")
    assert [result[doc_id].text for doc_id in range(9)] == texts[:9]
    for doc_id, (prefix, suffix) in list(enumerate(contexts))[9:]:
        source_id, n_words = (7, 90) if doc_id % 2 else (8, 60)
        assert (result[doc_id].text, result[doc_id].removed_words) == (
            prefix + suffix[1:],
            n_words,
        )
        starts, ends, sources, _, edits = zip(*result[doc_id].passages)
        assert (starts[0], max(ends)) == (len(prefix), len(prefix + bodies[doc_id]) + 1)
        assert (min(sources), sum(edits)) == (source_id, 0)


def embed_in_filler_text(words, seed):
    return " ".join(
        [
            *generate_words(20, f"before {seed}"),
            *words,
            *generate_words(20, f"after {seed}"),
        ]
    )


def apply_word_edits(words, positions, label, edit_types="s"):
    """Corrupt test text at the given positions, cycling through `edit_types`: substitute (s), insert (i), delete (d)."""
    words = list(words)
    for n, pos in enumerate(sorted(positions, reverse=True)):
        new_word = f"{label}-{n}"
        words[pos : pos + 1] = {"s": [new_word], "i": [new_word, words[pos]], "d": []}[
            edit_types[n % len(edit_types)]
        ]
    return words


def test_removes_near_duplicates_with_up_to_one_edit_per_five_words(spark):
    rng = random.Random(0)
    cases = [
        (size, range(4, size - 4, step), "s")
        for size in (50, 60, 100)
        for step in (5, 8, 10)
    ]
    for size, step, edit_types in product((50, 60, 100), (20, 10, 5), ("s", "isd") * 5):
        cases.append((size, rng.sample(range(4, size - 4), size // step), edit_types))
    texts = []
    for n, (size, positions, edit_types) in enumerate(cases):
        texts += [
            embed_in_filler_text(generate_words(size, n), 2 * n),
            embed_in_filler_text(
                apply_word_edits(generate_words(size, n), positions, n, edit_types),
                2 * n + 1,
            ),
        ]

    result = collect_by_key(remove_repeated_passages(documents(spark, texts)), "doc_id")
    assert [
        n
        for n, body in enumerate(texts)
        if result[n].text != (embed_in_filler_text([], n) if n % 2 else body)
    ] == []


def test_removes_near_duplicates_when_fragments_appear_in_earlier_documents(spark):
    footer = generate_words(90, "footer")
    notice = generate_words(50, "notice")
    originals = [footer[start : start + 40] for start in range(0, 60, 10)]
    # The first document containing both ends of the notice has different words between them.
    originals += [
        notice[:35],
        notice[15:],
        [*notice[:10], *generate_words(30, "other"), *notice[40:]],
        footer,
        notice,
    ]
    duplicates = [
        apply_word_edits(footer, [45], "a"),
        apply_word_edits(footer, range(6, 85, 7), "b", "isd"),
    ]
    duplicates += [apply_word_edits(notice, [25], "c")]
    texts = [
        embed_in_filler_text(words, n) for n, words in enumerate(originals + duplicates)
    ]

    result = collect_by_key(remove_repeated_passages(documents(spark, texts)), "doc_id")
    assert [result[n].text for n in range(14)] == [
        *texts[:11],
        *(embed_in_filler_text([], n) for n in range(11, 14)),
    ]
    assert [
        [passage.source_id for passage in result[n].passages] for n in range(11, 14)
    ] == [[9], [9], [10]]


def test_removes_duplicates_when_source_has_repeated_lines(spark):
    rng = random.Random(0)
    lines = [generate_words(6, n) for n in range(5)]
    log = [word for line in rng.choices(lines, k=1500) for word in line]
    duplicates = [log[start : start + 60] for start in range(1000, 5000, 401)]
    duplicates += [
        apply_word_edits(log[start : start + 80], [25, 55], start, "si")
        for start in range(5000, 8000, 401)
    ]
    texts = [
        embed_in_filler_text(words, n) for n, words in enumerate([log, *duplicates])
    ]

    result = collect_by_key(remove_repeated_passages(documents(spark, texts)), "doc_id")
    assert [
        n
        for n, body in enumerate(texts)
        if result[n].text != (embed_in_filler_text([], n) if n else body)
    ] == []


def test_removed_spans_overlap_every_duplicate_window_in_boilerplate(spark):
    rng = random.Random(0)
    lines = [generate_words(9 + 3 * n, n) for n in range(7)]
    bodies = [
        [word for line in rng.choices(lines, k=6) for word in line] for _ in range(300)
    ]
    result = collect_by_key(
        remove_repeated_passages(documents(spark, [" ".join(body) for body in bodies])),
        "doc_id",
    )
    first_seen = {}
    for doc_id, body in enumerate(bodies):
        offsets = list(accumulate((len(word) + 1 for word in body[:-1]), initial=0))
        removed = {
            n
            for n, offset in enumerate(offsets)
            for p in result[doc_id].passages
            if p.start <= offset < p.end
        }
        starts = [
            n
            for n in range(len(body) - 49)
            if first_seen.setdefault(tuple(body[n : n + 50]), doc_id) < doc_id
        ]
        assert (
            result[doc_id].removed_words
            == len(removed)
            == len(body) - len(result[doc_id].text.split())
        )
        assert all(removed.intersection(range(start, start + 50)) for start in starts)


def test_deduplicated_sample_documents_share_no_fifty_word_window(spark, medium_dir):
    def find_docs_with_duplicate_ngrams(texts, size):
        first_seen, duplicate_ids = {}, set()
        for doc_id, words in sorted(
            (doc_id, body.lower().split()) for doc_id, body in texts
        ):
            ngrams = (
                tuple(words[start : start + size])
                for start in range(len(words) - size + 1)
            )
            duplicate_ids |= {
                doc_id
                for ngram in ngrams
                if first_seen.setdefault(ngram, doc_id) < doc_id
            }
        return duplicate_ids

    before = read_pandas(medium_dir, "documents")[["doc_id", "text"]].to_numpy()
    after = queries.deduplicated_passages(spark, medium_dir).collect()
    changed_ids = {row.doc_id for row in after if row.removed_words}
    assert not find_docs_with_duplicate_ngrams(
        [(row.doc_id, row.text) for row in after], 50
    )
    assert set() < find_docs_with_duplicate_ngrams(before, 50) <= changed_ids
    assert len(changed_ids - find_docs_with_duplicate_ngrams(before, 12)) <= 0.05 * len(
        changed_ids
    )


def test_handles_edge_case_rows(spark):
    passage = text(60, 0)
    long = text(120_000, 1)
    repetitive = "again " * 5000
    rows = [
        *enumerate(EDGE_CASE_TEXTS * 2),
        (20, f"{passage} {passage}"),
        (20, f"{passage} {passage}"),
        (None, passage),
    ]
    rows += [(21, long), (23, repetitive), (25, "another text under a used id")]
    duplicates = [(22, long), (24, repetitive), (25, passage), (25, passage)]
    ids, texts = zip(*rows, *duplicates)
    docs = with_conflicting_columns(documents(spark, texts, ids)).selectExpr(
        "*", "NULL AS untyped"
    )
    result = remove_repeated_passages(docs).collect()
    expected = [*rows, *[(doc_id, "") for doc_id, _ in duplicates]]
    assert sorted(((row.doc_id, row.text) for row in result), key=repr) == sorted(
        expected, key=repr
    )
    assert {(row["chains"], row["row"], row["a.b"]) for row in result} == {
        ("mine",) * 3
    }


def test_multi_pass_seed_shuffle_matches_single_pass(spark, monkeypatch):
    footer = generate_words(90, "footer")
    bodies = [footer[start : start + 40] for start in range(0, 60, 10)]
    bodies += [
        footer,
        footer,
        apply_word_edits(footer, [45], "a"),
        generate_words(70, "own"),
        generate_words(70, "own"),
    ]
    texts = [
        embed_in_filler_text(words, n) for n, words in enumerate([*bodies, footer])
    ]
    docs = documents(spark, texts, [*range(-3, len(bodies) - 3), None])
    single_pass = collect_by_key(remove_repeated_passages(docs), "doc_id")

    monkeypatch.setattr(passages, "_PASS_BYTES", sum(map(len, texts)) // 2)
    assert collect_by_key(remove_repeated_passages(docs), "doc_id") == single_pass
    assert {
        doc_id: row.removed_words for doc_id, row in single_pass.items() if row.passages
    } == {4: 90, 5: 90, 7: 70}


@pytest.mark.parametrize(("n_edits", "expected"), [(0, True), (10, True), (11, False)])
def test_prefilter_rejects_span_with_too_few_shared_words(n_edits, expected):
    source, span = np.arange(50), np.arange(-30, 80)
    span[45 : 45 + n_edits] = -1
    assert (
        passages._has_enough_shared_words(span, source, PassageSettings()) is expected
    )


def test_repetitive_span_yields_distinct_pairs(spark):
    seed_exprs = (
        "array_repeat(2L, 40) AS left",
        "array_append(array_repeat(8L, 39), 16L) AS right",
    )
    span_df = spark.range(1).selectExpr(
        "id AS serial", "0 AS first", "id AS doc_id", *seed_exprs
    )
    assert sorted(
        row.pair for row in passages._get_distinct_span_pairs(span_df).collect()
    ) == [9, 17]


def test_pair_keys_collapse_runs_of_equal_seeds_without_losing_pairs():
    rng = np.random.default_rng(0)
    seeds = rng.integers(0, 2**62, 30).repeat(rng.integers(1, 60, 30))
    positions = np.cumsum(rng.choice([1, 7], len(seeds), p=[0.98, 0.02]))
    distances = positions - positions[:, None]
    expected = ((seeds[:, None] >> 1) ^ seeds)[(distances >= 36) & (distances <= 116)]
    keys = np.concatenate(
        [
            keys
            for _, keys in passages._iter_pair_keys(positions, seeds, PassageSettings())
        ]
    )
    assert set(keys) == set(expected) and len(keys) < len(expected) / 50


@pytest.fixture
def requests_made(monkeypatch):
    """Record the number of alignment requests in each call to `_align_requests`."""
    align_requests = passages._align_requests
    counts = []

    def spy_align_requests(requests, *args):
        counts.append(requests.count())
        return align_requests(requests, *args)

    monkeypatch.setattr(passages, "_align_requests", spy_align_requests)
    return counts


def test_shared_header_and_footer_do_not_trigger_pairwise_alignment(
    spark, requests_made
):
    header = generate_words(20, "header")
    footer = generate_words(20, "footer")
    bodies = [
        [*header, *(f"own-{n}-{pos}" for pos in range(20)), *footer] for n in range(150)
    ]
    # The edits break every seed in the middle of this duplicate, so only single-word matches identify its source.
    bodies.append(apply_word_edits(bodies[77], range(20, 40, 3), "a"))
    texts = [f"start-{n} {' '.join(body)} end-{n}" for n, body in enumerate(bodies)]

    result = collect_by_key(remove_repeated_passages(documents(spark, texts)), "doc_id")
    assert [
        (n, *passage[2:]) for n, row in result.items() for passage in row.passages
    ] == [(150, 77, 60, 7)]
    assert sum(requests_made) < 3 * len(texts)


def test_candidate_search_stops_once_near_duplicate_is_removed(spark, requests_made):
    header = generate_words(24, "header")
    footer = generate_words(24, "footer")
    bodies = [[*header, *generate_words(40, "other"), *footer]]
    bodies += [
        [*header, *(f"own-{n}-{pos}" for pos in range(4)), *footer] for n in range(250)
    ]
    texts = [f"start-{n} {' '.join(body)} end-{n}" for n, body in enumerate(bodies)]

    result = collect_by_key(remove_repeated_passages(documents(spark, texts)), "doc_id")
    assert [result[n].removed_words for n in range(251)] == [0, 0, *[52] * 249]
    assert sum(requests_made) < 25 * len(texts)


@pytest.mark.parametrize("extremes", [[], [-(2**63), 2**63 - 1]])
def test_stable_argsort_matches_numpy(extremes):
    values = np.append(
        np.random.default_rng(0).integers(-500, 500, 3000), np.array(extremes, np.int64)
    )
    for subset in (values, values[:1], values[:0]):
        assert (
            arrays.stable_argsort(subset).tolist()
            == subset.argsort(kind="stable").tolist()
        )
