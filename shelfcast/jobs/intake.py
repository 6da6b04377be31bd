"""Ingestion jobs that write valid rows to a typed table and quarantine the rest.

Both tables in the output directory are replaced in a single commit, so readers see each input row in
exactly one of them, even after a failed attempt or a rerun.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators.cleaning import ACCEPTED, parse_panel, with_validation_status
from shelfcast.operators.uploads import parse_lines
from shelfcast.session import map_concurrently
from shelfcast.settings import Roles
from shelfcast.sources.scratch import checkpoint
from shelfcast.sources.versions import resolve_committed_path, replacing


class IngestionResult(NamedTuple):
    """The two output tables of an ingestion run. The field names are also their directory names."""

    accepted: DataFrame
    quarantine: DataFrame


def _write_ingestion_result(
    result: IngestionResult, output_dir: str
) -> IngestionResult:
    spark = result.accepted.sparkSession
    with replacing(spark, output_dir) as run_dir:
        map_concurrently(
            spark,
            lambda name: getattr(result, name).write.parquet(f"{run_dir}/{name}"),
            IngestionResult._fields,
        )
    return read_ingestion_result(spark, output_dir)


def read_ingestion_result(spark: SparkSession, output_dir: str) -> IngestionResult:
    """Read the tables from the latest committed ingestion run."""
    run_dir = resolve_committed_path(spark, output_dir)
    return IngestionResult(
        *[spark.read.parquet(f"{run_dir}/{name}") for name in IngestionResult._fields]
    )


def validate_staged(
    raw_df: DataFrame, output_dir: str, roles: Roles = Roles()
) -> IngestionResult:
    """Write a typed panel with one row per series and month, and quarantine other rows unchanged with a ``verdict``."""
    is_accepted = F.col("verdict") == ACCEPTED
    validated_df = checkpoint(with_validation_status(raw_df, roles))
    accepted_df = parse_panel(validated_df.where(is_accepted).drop("verdict"), roles)
    return _write_ingestion_result(
        IngestionResult(accepted_df, validated_df.where(~is_accepted)), output_dir
    )


def ingest_uploads(
    lines: DataFrame, output_dir: str, roles: Roles = Roles()
) -> IngestionResult:
    """Write the typed rows from uploaded CSV files, and quarantine rejected lines and files with a ``reason``."""
    parsed_df = checkpoint(parse_lines(lines, roles))
    accepted_df = parsed_df.where("reason IS NULL").drop("line_text", "reason")
    rejected_df = parsed_df.where("reason IS NOT NULL").select(
        "file_name", "line_no", "line_text", "reason"
    )
    return _write_ingestion_result(
        IngestionResult(accepted_df, rejected_df), output_dir
    )
