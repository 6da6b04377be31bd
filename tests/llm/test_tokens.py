"""Tests for token IDs and packed sequences against the reference tokenizer libraries."""

import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from shelfcast.llm import queries
from shelfcast.llm.packing import bucket_pieces, split_documents
from shelfcast.llm.sentence_pieces import decode_pieces, encode_pieces, load_model
from shelfcast.llm.word_tokens import WordTokenizer
from tests.helpers import assert_same_table, get_final_plan, read_pandas
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, text, with_conflicting_columns

FRAGMENTS = [*" \n\taeE'.=-!7▁Σé𓀀", "\N{COMBINING ACUTE ACCENT}", "\N{NO-BREAK SPACE}"]
FRAGMENTS += [
    "  ",
    "the",
    "ing",
    "'s",
    "日本",
    "<s>",
    "<|endoftext|>",
    "international",
    "ости",
]
tricky_texts = st.lists(
    st.text() | st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join),
    min_size=1,
)


@pytest.fixture(scope="module")
def piece_path(tokenizer_dir):
    return str(tokenizer_dir / queries.PIECE_MODEL)


@pytest.fixture(scope="module")
def word_path(tokenizer_dir):
    return str(tokenizer_dir / queries.WORD_TOKENIZER)


@pytest.fixture(scope="module")
def processor(piece_path):
    return SentencePieceProcessor(model_file=piece_path)


@pytest.fixture(scope="module", params=[queries.WORD_TOKENIZER, "byte_bpe_50k.json"])
def word_tokenizer(request, tokenizer_dir):
    tokenizer = WordTokenizer(
        (tokenizer_dir / request.param).read_text(encoding="utf-8")
    )
    assert tokenizer.is_wordwise == (request.param == queries.WORD_TOKENIZER)
    return tokenizer


@settings(deadline=None, database=None, max_examples=200)
@given(texts=tricky_texts)
def test_lattice_encoding_matches_sentencepiece(piece_path, processor, texts):
    ids = load_model(piece_path).encode(pa.array(texts))
    assert ids.to_pylist() == processor.encode(texts)
    assert load_model(piece_path).decode(ids).to_pylist() == [
        body.replace("▁", " ") for body in texts
    ]


def test_encodes_full_vocabulary_and_tied_merges(piece_path, processor):
    pieces = [
        processor.id_to_piece(piece_id)
        for piece_id in range(processor.get_piece_size())
    ]
    texts = [
        *pieces,
        *map("".join, zip(pieces, pieces[::-1])),
        *[char * n for char in " a=-." for n in range(70)],
    ]
    assert load_model(piece_path).encode(
        pa.array(texts)
    ).to_pylist() == processor.encode(texts)


def test_encodes_words_longer_than_indexed_window(piece_path, processor):
    texts = [
        "a" * 300_001,
        " " * 1001,
        "ости" * 40_000,
        "".join(random.Random(0).choices("ACGT", k=150_000)),
    ]
    assert load_model(piece_path).encode(
        pa.array(texts)
    ).to_pylist() == processor.encode(texts)


def test_decodes_special_and_invalid_token_ids(piece_path, processor):
    ids = processor.encode("word")
    partial_utf8 = [processor.piece_to_id(piece) for piece in ("<0xE2>", "<0x82>")]
    id_lists = pa.array(
        [
            None,
            [],
            [1, *ids, 2],
            [*ids, *partial_utf8],
            [*ids, 0],
            [*ids, None],
            [*ids, 10**6],
            [*ids, -1],
        ]
    )
    expected = [
        "",
        "",
        "word",
        processor.decode([*ids, *partial_utf8]),
        *[processor.decode([*ids, 0])] * 4,
    ]
    assert load_model(piece_path).decode(id_lists).to_pylist() == expected


def test_edge_case_rows_round_trip_without_shuffle(spark, piece_path, processor):
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, text(100_000, 0)]
    encoded = encode_pieces(
        with_conflicting_columns(documents(spark, texts, [None] * len(texts))),
        piece_path,
    )
    decoded = decode_pieces(encoded, piece_path)
    expected = [(body or "", processor.encode(body or ""), "mine") for body in texts]
    assert decoded.select("text", "ids", "row").collect() == expected
    assert "Exchange" not in get_final_plan(decoded)


def test_sample_documents_round_trip(spark, small_dir, processor):
    encoded = (
        queries.sentence_piece_ids(spark, small_dir)
        .toPandas()
        .merge(read_pandas(small_dir, "documents"))
    )
    assert list(map(list, encoded["ids"])) == processor.encode(encoded["text"].tolist())
    assert (
        encoded["round_trip"].all()
        and (encoded["n_tokens"] == encoded["ids"].map(len)).all()
    )


@settings(deadline=None, database=None, max_examples=200)
@given(texts=tricky_texts)
def test_word_cache_preserves_token_ids(word_tokenizer, texts):
    ids, offsets = word_tokenizer.encode(pa.array(texts))
    expected = [
        word_tokenizer.tokenizer.encode(body, add_special_tokens=False).ids
        for body in texts
    ]
    assert [
        token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
    ] == expected


def expected_pieces(tokenizer_path, rows):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    for doc_id, body in rows:
        ids = np.array(
            [*tokenizer.encode(body or "", add_special_tokens=False).ids, 2], "<u4"
        )
        start = 0
        while start < len(ids):
            length = min(4096, 1 << ((len(ids) - start).bit_length() - 1))
            yield doc_id, start, length, zlib.crc32(
                ids[start : start + length].tobytes()
            ), len(ids)
            start += length


def test_packs_sample_documents_without_padding(spark, small_dir, word_path):
    pieces = queries.packed_sequences(spark, small_dir).orderBy("sequence_id").collect()
    rows = read_pandas(small_dir, "documents")[["doc_id", "text"]].to_numpy()
    assert Counter(piece[:5] for piece in pieces) == Counter(
        expected_pieces(word_path, rows)
    )
    assert [(piece.sequence_id, piece.offset) for piece in pieces] == [
        (n, 0) for n in range(len(pieces))
    ]
    assert [piece.length for piece in pieces] == sorted(
        (piece.length for piece in pieces), reverse=True
    )


def test_packing_edge_case_rows_is_independent_of_partitioning(
    spark, word_path, split_groups_above
):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "a " * 4095, "a " * 4096, text(30_000, 0)]),
        (None, "no id"),
        *[(99, "same")] * 200,
    ]
    docs = with_conflicting_columns(
        documents(spark, [body for _, body in rows], [doc_id for doc_id, _ in rows])
    )
    baseline = bucket_pieces(split_documents(docs.coalesce(1), word_path, 2)).toArrow()
    split_groups_above(50)
    assert_same_table(
        bucket_pieces(split_documents(docs.repartition(3), word_path, 2)), baseline
    )

    pieces = baseline.to_pylist()
    actual = [
        (
            row["doc_id"],
            row["start"],
            row["length"],
            zlib.crc32(row["ids"]),
            row["doc_tokens"],
        )
        for row in pieces
    ]
    assert Counter(actual) == Counter(expected_pieces(word_path, rows))
    assert sorted(row["sequence_id"] for row in pieces) == list(range(len(pieces)))
    with pytest.raises(ValueError, match="power of two"):
        split_documents(docs, word_path, 2, max_length=3000)
