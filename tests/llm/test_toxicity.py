"""Tests for the string kernel against its definition and for toxicity scoring on unseen texts."""

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from shelfcast.llm import queries, toxicity
from shelfcast.llm.string_kernel import SubsequenceKernel, fit_svm
from shelfcast.llm.toxicity import ToxicitySettings, score_toxicity, train_toxicity
from tests.helpers import make_df, read_pandas, values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    text,
    with_conflicting_columns,
)

LABEL_SCHEMA = "doc_id long, toxic int"
WORDS = ["nitwit", "nitxwit", "twin", "a", "", "größer", "banana"]


def test_kernel_sums_gap_weights_of_shared_subsequences():
    def extract_features(word):
        padded, weights, sum_squares = f"<{word}>", Counter(), 0
        for indices in (
            indices
            for length in (3, 4, 5)
            for indices in combinations(range(len(padded)), length)
        ):
            if (gaps := indices[-1] - indices[0] + 1 - len(indices)) <= 2:
                weights["".join(padded[i] for i in indices)] += 0.7**gaps
                sum_squares += 0.49**gaps
        return Counter(
            {
                feature: weight / math.sqrt(sum_squares)
                for feature, weight in weights.items()
            }
        )

    vectors = [extract_features(word) for word in WORDS]
    expected = [
        [sum(left[feature] * right[feature] for feature in left) for right in vectors]
        for left in vectors
    ]
    assert SubsequenceKernel().matrix(
        pa.array(WORDS), pa.array(WORDS)
    ) == pytest.approx(np.array(expected))


def test_svm_separates_training_examples_with_margin():
    words = [word for word in WORDS if word]
    weights = 1e3 * np.eye(2)[[0, 0, 1, 1, 1, 1]]
    margins = fit_svm(SubsequenceKernel(), words, words, weights).margins(
        pa.array(words)
    )
    assert (margins[:2] > 0.99).all() and (margins[2:] < -0.99).all()


@pytest.fixture(scope="module")
def model(spark):
    """Train a model on synthetic sentences, where every third sentence contains a mild insult."""
    rng = random.Random(0)
    vocabulary = generate_words(400, 0)
    insults = [
        [rng.choice(["nitwit", "blockhead", "dunderhead"])] * (n % 3 == 0)
        for n in range(900)
    ]
    sentences = [
        " ".join(rng.sample(vocabulary, 8) + insult) + "." for insult in insults
    ]
    labels = [(doc_id, len(insult)) for doc_id, insult in enumerate(insults)]
    labels += [
        *labels[:50],
        (0, 0),
        (1, None),
        (None, 1),
        *[(900 + n, 0) for n in range(len(EDGE_CASE_TEXTS))],
    ]
    docs = documents(spark, sentences + EDGE_CASE_TEXTS)
    return train_toxicity(
        with_conflicting_columns(docs.union(docs)), make_df(spark, labels, LABEL_SCHEMA)
    )


@pytest.mark.parametrize(
    "insult",
    [
        "nitwit",
        "NITWIT!!",
        "n.i.t.w.i.t",
        "n i t w i t",
        "ni7twit",
        "nitxwit",
        "blockkhead",
        "dunnderrhead",
    ],
)
def test_detects_obfuscated_insults(model, insult):
    clean, toxic = model.scores(
        pa.array(
            [
                "What a fine knitted hat on your head.",
                f"What an utter {insult} you are.",
            ]
        )
    )
    assert clean.as_py() < 0.1 and toxic.as_py() > 0.7


def test_edge_case_scores_depend_only_on_full_text(spark, model):
    long = f"{text(400, 0)} " * 250
    texts = [
        *EDGE_CASE_TEXTS,
        "you nitwit",
        "you nitwit",
        long,
        long + " blockhead" * 2000,
    ]
    docs = with_conflicting_columns(
        documents(spark, texts, [None] * len(texts))
    ).coalesce(1)
    *edge_cases, first, second, clean, toxic_suffix = [
        row.score for row in score_toxicity(docs, model).collect()
    ]
    assert len(set(edge_cases)) == 1 and 0 < edge_cases[0] < 0.1
    assert first == second > 0.7
    assert clean < 0.7 < toxic_suffix <= 1


def test_scores_are_low_without_toxic_training_examples(spark):
    docs = documents(spark, ["you nitwit", "good day"])
    labels = make_df(spark, [(0, 1), (1, 0)], LABEL_SCHEMA)
    model = train_toxicity(
        docs, labels.where("toxic = 0"), ToxicitySettings(max_texts=1)
    )
    first, second = values(score_toxicity(docs, model), "score", "doc_id")
    assert first == second < 0.1


def test_model_generalizes_to_held_out_documents(spark, medium_dir, monkeypatch):
    train_ids = set()

    def spy_train_toxicity(docs, labels):
        train_ids.update(values(labels, "doc_id", "doc_id"))
        return toxicity.train_toxicity(docs, labels)

    monkeypatch.setattr(queries, "train_toxicity", spy_train_toxicity)
    scores = queries.toxicity_scores(spark, medium_dir).toPandas()
    held_out = scores.query("held_out").merge(read_pandas(medium_dir, "labels"))
    assert train_ids and train_ids.isdisjoint(held_out["doc_id"])
    assert (scores["predicted"] == (scores["score"] >= 0.7)).all()
    assert held_out.query("toxic == 1")["predicted"].mean() > 0.7
    assert held_out.query("toxic == 0")["predicted"].mean() < 0.03
