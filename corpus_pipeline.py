"""Pipeline that filters, deduplicates, redacts and packs raw documents into training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory, and processes the full output of
the previous stage. All stages but the last preserve the input columns, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm import tables
from shelfcast.llm.credentials import redact_secrets
from shelfcast.llm.frames import pack_columns, materialize, unpack_columns
from shelfcast.llm.jaccard import drop_near_duplicates
from shelfcast.llm.packing import bucket_pieces, split_documents
from shelfcast.llm.passages import remove_repeated_passages
from shelfcast.llm.quality import filter_by_quality
from shelfcast.llm.queries import END_OF_DOCUMENT, WORD_TOKENIZER, tokenizer_path


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base rule or the certified thresholds, including all null and empty texts."""
    return filter_by_quality(docs, tables.labels(spark, sf_dir))


def keep_one_per_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the smallest id per near-duplicate group. Rows without an id or words are always kept."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated long passages from all but their first document, and drop documents that lose every word."""
    packed_row = pack_columns(docs).withField("text", F.lit("")).alias("row")
    deduped_df = remove_repeated_passages(docs.select(packed_row, "doc_id", "text"))
    filtered_df = deduped_df.where(
        (F.col("removed_words") == 0) | F.col("text").rlike(r"\S")
    )
    return _recompute_n_chars(unpack_columns(filtered_df, {"text": F.col("text")}))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets and their linked parts with a redaction marker. All rows are kept, and null text stays null."""
    return _recompute_n_chars(redact_secrets(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row of token ``ids`` per training sequence. Null or empty text yields only the end-of-document id."""
    return bucket_pieces(
        split_documents(docs, tokenizer_path(WORD_TOKENIZER), END_OF_DOCUMENT)
    )


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return (
        docs.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else docs
    )


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("ngram_jaccard_join", keep_one_per_class),
    ("substring_dedup", cut_repeated_passages),
    ("secret_scans", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents. Each result is stored under ``spark.checkpoint.dir`` and reread."""
    docs = tables.documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
