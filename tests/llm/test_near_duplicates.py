"""Tests for near-duplicate text and vector detection against a brute-force pairwise reference."""

import random
from collections import Counter

import numpy as np
import pytest

from shelfcast.llm import queries, queries_sql
from shelfcast.llm.components import connected_components
from shelfcast.llm.embeddings import (
    QuantisedVectors,
    cosine_components,
    iter_candidate_pairs,
)
from shelfcast.llm.jaccard import JaccardSettings, jaccard_join
from tests.helpers import assert_same_table, make_df, run_sql
from tests.llm.corpus import (
    brute_force_components,
    documents,
    generate_words,
    text,
    with_conflicting_columns,
)

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def test_near_duplicate_classes_match_reference_sql(spark, medium_dir):
    classes_df = queries.near_duplicate_classes(spark, medium_dir)
    assert_same_table(
        classes_df, run_sql(queries_sql.NEAR_DUPLICATE_CLASSES, medium_dir)
    )


@pytest.mark.parametrize(
    ("threshold", "recall"), [(0.8, 0.9999), (0.5, 0.99), (0.95, 0.9), (1, 0.999)]
)
def test_banding_meets_target_recall_with_minimum_bands(threshold, recall):
    bands, rows_per_band = JaccardSettings(threshold=threshold, recall=recall).banding()
    assert bands * rows_per_band <= 256
    assert (
        (1 - threshold**rows_per_band) ** bands
        <= 1 - recall
        < (1 - threshold**rows_per_band) ** (bands - 1)
    )


def test_banding_rejects_unreachable_recall():
    with pytest.raises(ValueError, match="cannot reach"):
        JaccardSettings(threshold=0.1, max_hashes=8).banding()


def test_splitting_large_near_duplicate_cluster_preserves_all_links(
    spark, split_groups_above
):
    rng = random.Random(0)
    base_words = generate_words(150, 0)
    variants = [
        [word if rng.random() > 0.012 else f"x{i}" for word in base_words]
        for i in range(90)
    ]
    chain_words = generate_words(400, 1)
    word_lists = [
        *variants,
        *[chain_words[start : start + 150] for start in range(0, 200, 10)],
        *[base_words] * 60,
    ]
    ids = rng.sample(range(-500, 500), len(word_lists))
    shingles = [
        {tuple(words[start : start + 5]) for start in range(len(words) - 4)}
        for words in word_lists
    ]
    expected = brute_force_components(
        ids,
        lambda a, b: 5 * len(shingles[a] & shingles[b])
        >= 4 * len(shingles[a] | shingles[b]),
    )

    split_groups_above(50)
    docs_df = documents(spark, [" ".join(words) for words in word_lists], ids)
    actual = jaccard_join(docs_df, JaccardSettings(block_grams=8000)).collect()
    assert {row.doc_id: (row.n_links, row.class_id) for row in actual} == dict(
        zip(ids, expected)
    )
    assert len({n_links for n_links, _ in expected}) > 20


def test_jaccard_join_handles_edge_cases_and_exact_threshold(spark):
    # The first eight of nine words cover four of five shingles, exactly the threshold. Seven words fall below it.
    nine_words = generate_words(9, 2)
    long_text = text(150_000, 3)
    rows = [
        (1, None),
        (2, ""),
        (3, ""),
        (4, " \n"),
        (5, "Two words"),
        (6, "two\tWORDS "),
        (None, "two words"),
    ]
    rows += [
        (7, " ".join(nine_words)),
        (8, " ".join(nine_words[:8])),
        (9, " ".join(nine_words[2:])),
        (10, "same"),
        (10, "same"),
    ]
    rows += [(11, long_text), (12, f"{long_text} end"), (13, long_text[:1000])]
    ids, texts = zip(*rows)
    result_df = jaccard_join(with_conflicting_columns(documents(spark, texts, ids)))
    singletons = [(doc_id, doc_id, 0) for doc_id in (1, 2, 3, 4, None, 9, 13)]
    duplicates = [
        (5, 5, 1),
        (6, 5, 1),
        (7, 7, 1),
        (8, 7, 1),
        (10, 10, 1),
        (10, 10, 1),
        (11, 11, 1),
        (12, 11, 1),
    ]
    assert Counter(map(tuple, result_df.collect())) == Counter(singletons + duplicates)


def test_each_long_chain_forms_one_connected_component(spark, tmp_path):
    nodes = random.Random(4).sample(range(600), 600)
    chains = [nodes[:400], nodes[400:]]
    edges = [
        (max(pair), min(pair)) for chain in chains for pair in zip(chain, chain[1:])
    ]
    roots_df = connected_components(
        make_df(spark, edges, "id long, root long"), str(tmp_path)
    )
    assert dict(roots_df.collect()) == {
        node: min(chain) for chain in chains for node in chain if node != min(chain)
    }


def test_vector_components_match_reference_sql(spark, tmp_path):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(6, 24))[rng.integers(6, size=150)] + 0.25 * rng.normal(
        size=(150, 24)
    )
    make_df(spark, enumerate(points.tolist()), VECTOR_SCHEMA).write.parquet(
        str(tmp_path / "embeddings.parquet")
    )
    components = queries.near_duplicate_vectors(spark, str(tmp_path)).toArrow()
    assert_same_table(components, run_sql(queries_sql.NEAR_DUPLICATE_VECTORS, tmp_path))
    assert len(set(components["n_links"].to_pylist())) > 10


@pytest.mark.parametrize("width", [2, 64, 1500])
def test_candidate_filter_has_no_false_negatives_and_bounded_error(width):
    rng = np.random.default_rng(width)
    points = rng.standard_t(2, size=(1, width)) + 0.3 * rng.standard_t(
        2, size=(300, width)
    )
    unit_vectors = points / np.linalg.norm(points, axis=1, keepdims=True)
    similarities = unit_vectors @ unit_vectors.T
    is_candidate = np.zeros((300, 300), bool)
    threshold = np.median(similarities)
    for rows, columns in iter_candidate_pairs(
        QuantisedVectors.of(unit_vectors), QuantisedVectors.of(unit_vectors), threshold
    ):
        is_candidate[rows, columns] = True
    assert is_candidate[similarities >= threshold].all()
    assert (
        similarities[is_candidate].min()
        > threshold - 5 * QuantisedVectors.of(unit_vectors).errors.max()
    )


def test_cosine_components_match_brute_force_across_tiles_and_near_threshold(spark):
    # Adjacent points on this arc are 1e-9 radians inside or outside the threshold angle.
    angle_steps = np.arccos(0.95) + 1e-9 * np.resize([-1, -1, 1], 18)
    arc = [[np.cos(angle), np.sin(angle), 0, 0] for angle in np.cumsum(angle_steps)]
    cluster = np.array([0, 0, 1, 0]) + 0.15 * np.random.default_rng(1).normal(
        size=(80, 4)
    )
    points = np.vstack([arc, cluster, cluster[:1].repeat(40, axis=0)])
    unit_vectors = points / np.linalg.norm(points, axis=1, keepdims=True)
    ids = random.Random(1).sample(range(1000), len(points))

    actual = cosine_components(
        make_df(spark, zip(ids, points.tolist()), VECTOR_SCHEMA), block_numbers=64
    ).collect()
    expected = brute_force_components(
        ids, lambda a, b: unit_vectors[a] @ unit_vectors[b] >= 0.95
    )
    assert {row.vec_id: (row.n_links, row.component_id) for row in actual} == dict(
        zip(ids, expected)
    )


def test_cosine_components_handle_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [0, 0],
        [1, None],
        [1, None],
        [1, float("nan")],
        [float("inf"), 1],
    ]
    rows = [
        *enumerate(invalid_vectors),
        (None, [1, 1]),
        (10, [1e300, 1e300]),
        (11, [1e-300, 1e-300]),
        (12, [1, 1, 1]),
    ]
    rows += [(13, [1, -1]), (13, [1, -1])]
    result_df = cosine_components(
        with_conflicting_columns(make_df(spark, rows, VECTOR_SCHEMA))
    )
    singletons = [(vec_id, 0, vec_id, True) for vec_id in (*range(8), None, 12)]
    duplicates = [
        (10, 1, 10, True),
        (11, 1, 10, False),
        (13, 1, 13, True),
        (13, 1, 13, True),
    ]
    assert Counter(map(tuple, result_df.collect())) == Counter(singletons + duplicates)
