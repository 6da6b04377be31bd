"""Tests for the chained pipeline stages and for every query on empty tables."""

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from shelfcast.llm import queries
from shelfcast.llm.frames import materialize
from shelfcast.session import map_concurrently
from tests.helpers import make_df
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    text,
    with_conflicting_columns,
)

SCHEMAS = {
    "documents": DOCUMENT_SCHEMA,
    "labels": "doc_id long, quality int, toxic int",
    "pages": "page_id long, url string, html string",
    "embeddings": "vec_id long, embedding array<float>, label int",
}

QUERIES = [
    corpus_pipeline.run,
    queries.near_duplicate_classes,
    queries.toxicity_scores,
    queries.quality_verdicts,
    queries.deduplicated_passages,
    queries.sentence_piece_ids,
    queries.secret_findings,
    queries.balanced_shards,
    queries.page_main_texts,
    queries.near_duplicate_vectors,
    queries.packed_sequences,
]


@pytest.fixture(scope="module")
def empty_tables(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    for name, schema in SCHEMAS.items():
        make_df(spark, [], schema).write.parquet(str(data_dir / f"{name}.parquet"))
    return str(data_dir)


def test_queries_return_no_rows_for_empty_input(spark, empty_tables, tokenizer_dir):
    assert map_concurrently(
        spark, lambda query: query(spark, empty_tables).collect(), QUERIES
    ) == [[]] * len(QUERIES)


def test_each_stage_processes_previous_stage_output(spark, empty_tables, tokenizer_dir):
    # The password is a dummy test value.
    original = text(300, 1)
    passage = text(60, 2)
    long = text(50_000, 7)
    clean = [
        (1, original),
        (4, f"{text(80, 3)} {passage}"),
        (8, long),
        (None, text(60, 8)),
    ]
    near_duplicates = [(1, original), (2, original), (3, f"{original} appended")]
    with_passage = (5, f"{passage} {text(80, 4)}")
    passage_only = (6, passage)
    with_secret = (7, f"{text(60, 5)} password=made-up-1")
    expected = [
        [*clean, *near_duplicates, with_passage, passage_only, with_secret],
        [*clean, with_passage, passage_only, with_secret],
        [*clean, (5, text(80, 4)), with_secret],
        [*clean, (5, text(80, 4)), (7, f"{text(60, 5)} [SECRET]")],
    ]
    rows = [
        (doc_id, body, None, None, None)
        for doc_id, body in [*expected[0], *enumerate(EDGE_CASE_TEXTS, start=20)]
    ]
    docs = with_conflicting_columns(make_df(spark, rows, DOCUMENT_SCHEMA))

    for (name, stage), expected_rows in zip(corpus_pipeline.STAGES, expected):
        input_dtypes = docs.dtypes
        docs = materialize(stage(spark, docs, empty_tables), name)
        result = docs.collect()
        assert docs.dtypes == input_dtypes and {
            value for row in result for value in row[5:]
        } == {"mine"}
        assert sorted((row[:2] for row in result), key=repr) == sorted(
            expected_rows, key=repr
        )
    assert all(row.n_chars == len(row.text) for row in result)

    tokenizer = Tokenizer.from_file(str(tokenizer_dir / queries.WORD_TOKENIZER))
    pieces = (
        corpus_pipeline.pack_sequences(spark, docs, empty_tables)
        .orderBy("start")
        .collect()
    )
    for doc_id, body in expected[-1]:
        ids = np.frombuffer(
            b"".join(piece.ids for piece in pieces if piece.doc_id == doc_id), "<u4"
        )
        assert ids.tolist() == [*tokenizer.encode(body).ids, queries.END_OF_DOCUMENT]


def test_intermediate_stages_preserve_null_and_blank_texts(spark, empty_tables):
    rows = [
        (1, None, None, None, None),
        (2, "", "en", "web", 0),
        (3, "", "en", "web", 0),
        (None, " ", None, None, 1),
    ]
    docs = make_df(spark, rows, DOCUMENT_SCHEMA)
    stages = [stage for _, stage in corpus_pipeline.STAGES[1:4]]
    results = map_concurrently(
        spark, lambda stage: stage(spark, docs, empty_tables).collect(), stages
    )
    assert [sorted(map(tuple, result), key=repr) for result in results] == [
        sorted(rows, key=repr)
    ] * 3
