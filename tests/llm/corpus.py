"""Synthetic documents and helpers for the corpus tests."""

import random

from pyspark.sql import functions as F

from tests.helpers import make_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    "row id digest count size score ids secrets kept n_words stratum label block slices serial _key _part _position "
    "chains found passages removed_words dropped rows layout nodes key vector shard slot length start signals a.b"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "Ünï cödé 𓀀 İß\x00x y",
    "a\vb\fc\r\nd",
    "w" * 3000,
]


def generate_words(n_words, seed):
    """Generate a reproducible sequence of random words that differs for each seed."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghilmnorstuéß", k=rng.randint(2, 9)))
        for _ in range(n_words)
    ]


def text(n_words, seed):
    return " ".join(generate_words(n_words, seed))


def documents(spark, texts, ids=None):
    pairs = zip(range(len(texts)) if ids is None else ids, texts, strict=True)
    return make_df(
        spark,
        [(doc_id, body, "en", "web", len(body or "")) for doc_id, body in pairs],
        DOCUMENT_SCHEMA,
    )


def with_conflicting_columns(df):
    return df.withColumns({name: F.lit("mine") for name in CONFLICTING_COLUMN_NAMES})


def brute_force_components(ids, is_linked):
    """Return (degree, smallest ID in its connected component) for each entry in ``ids`` by comparing all pairs."""
    indices = range(len(ids))
    adjacency = [[j for j in indices if j != i and is_linked(i, j)] for i in indices]
    roots = list(ids)
    while roots != (
        next_roots := [min(roots[j] for j in [i, *adjacency[i]]) for i in indices]
    ):
        roots = next_roots
    return [(len(neighbours), root) for neighbours, root in zip(adjacency, roots)]
