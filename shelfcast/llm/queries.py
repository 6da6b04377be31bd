"""Queries that run each corpus operator on its full table. Each takes ``(spark, data_dir)`` and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm import quality, tables
from shelfcast.llm.credentials import find_secrets
from shelfcast.llm.embeddings import cosine_components
from shelfcast.llm.frames import materialize
from shelfcast.llm.jaccard import jaccard_join
from shelfcast.llm.packing import bucket_pieces, split_documents
from shelfcast.llm.passages import remove_repeated_passages
from shelfcast.llm.sentence_pieces import encode_and_verify
from shelfcast.llm.sharding import assign_shards
from shelfcast.llm.style_tree import extract_main_text
from shelfcast.llm.toxicity import score_toxicity, train_toxicity

PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 2
TOXIC_FROM = 0.7
SHARDS = 40

_STRONG_KINDS = ("assign", "access", "hex")


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path to a tokenizer file in ``folder`` (default: the ``TOKENIZER_DIR`` environment variable)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster, link count and ``kept`` flag at Jaccard similarity >= 0.8 on 5-word shingles."""
    clusters_df = jaccard_join(tables.documents(spark, data_dir))
    return clusters_df.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("class_id")))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the labels of the ``held_out`` third."""
    docs = tables.documents(spark, data_dir)
    is_holdout = (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3
    ).eqNullSafe(1)
    scored_df = score_toxicity(
        docs, train_toxicity(docs, tables.labels(spark, data_dir).where(~is_holdout))
    )
    predicted = (F.col("score") >= TOXIC_FROM).cast("int")
    return scored_df.select(
        "doc_id", is_holdout.alias("held_out"), "score", predicted.alias("predicted")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality signals and filter result, using cutoffs calibrated for its language."""
    signals_df = quality.measure(tables.documents(spark, data_dir)).select(
        "doc_id", "lang", *quality.SIGNALS
    )
    signals_df = materialize(signals_df, "quality-signals")
    results_df = quality.apply_cutoffs(
        signals_df, quality.calibrate(signals_df, tables.labels(spark, data_dir))
    )
    signal_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return results_df.select(
        "doc_id", *signal_cols, "base_failed", "kept", "failed_rule"
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that already appear in an earlier document."""
    return remove_repeated_passages(
        tables.documents(spark, data_dir).select("doc_id", "text")
    )


def sentence_piece_ids(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token IDs and whether they decode to the original text."""
    encoded_df = encode_and_verify(
        tables.documents(spark, data_dir), tokenizer_path(PIECE_MODEL, tokenizer_dir)
    )
    return encoded_df.select(
        "doc_id", "ids", F.size("ids").cast("long").alias("n_tokens"), "round_trip"
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a hash of each document's strong secret matches, and all spans including linked weak ones."""
    secrets_df = find_secrets(tables.documents(spark, data_dir))

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return secrets_df.select(
        "doc_id",
        *[
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in _STRONG_KINDS
        ],
        F.sha2(format_spans(filter_by_kind(*_STRONG_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 40 shards of near-equal byte size. Changing the shard count produces a different tree."""
    sharded_df = assign_shards(tables.documents(spark, data_dir), SHARDS)
    balance_metric = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return sharded_df.select(
        "doc_id", "size", "text_crc32", balance_metric, "shard", "slot", grown_shard
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main content, removing site boilerplate."""
    return extract_main_text(tables.pages(spark, data_dir))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's link count, connected component and ``kept`` flag at cosine similarity >= 0.95."""
    return cosine_components(tables.embeddings(spark, data_dir))


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack document chunks into sequences of up to 4096 tokens, returning their positions and token ID checksums."""
    tokenizer_file = tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    chunks_df = split_documents(
        tables.documents(spark, data_dir), tokenizer_file, END_OF_DOCUMENT
    )
    return bucket_pieces(
        chunks_df.select("doc_id", "start", "length", "ids_crc32", "doc_tokens")
    )
