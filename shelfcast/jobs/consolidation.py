"""Job that merges all sources into a single CSV panel, which the other jobs read in place."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.columns import column
from shelfcast.operators.cleaning import ACCEPTED, parse_panel, with_validation_status
from shelfcast.operators.consolidation import ORIGINAL, consolidate, validate_uploads
from shelfcast.operators.panel import Panel
from shelfcast.operators.updates import has_missing_key
from shelfcast.session import run_concurrently
from shelfcast.sources.csv import write_csv
from shelfcast.sources.scratch import checkpoint, checkpoint_as_parquet
from shelfcast.sources.versions import replacing

# Parquet tables under the output directory. The leading underscore hides them from readers of the panel.
QUARANTINE, REPAIRS = "_quarantine", "_repairs"


def _to_quarantine_records(df: DataFrame, source: str, reason: Column) -> DataFrame:
    record = F.to_json(F.struct(*map(column, df.columns)))
    return df.select(
        F.lit(source).alias("source"), reason.alias("reason"), record.alias("record")
    )


def run_consolidation(
    history: Panel,
    updates: DataFrame,
    staging: DataFrame,
    upload_lines: DataFrame,
    output_path: str,
) -> DataFrame:
    """Overwrite ``output_path`` with the consolidated panel as CSV, and return it with ``source`` and ``repaired``.

    Every rejected update, row, line and file is quarantined as a JSON ``record`` with its ``source`` and
    ``reason``. The repairs table holds the original values of repaired rows.
    """
    roles, spark = history.roles, history.spark
    staged, uploads = run_concurrently(
        spark,
        lambda: checkpoint(with_validation_status(staging, roles)),
        lambda: checkpoint(validate_uploads(upload_lines, history)),
    )
    is_accepted = F.col("verdict") == ACCEPTED
    is_valid_upload = F.col("reason").isNull()
    accepted_df = parse_panel(staged.where(is_accepted), roles)
    panel = checkpoint_as_parquet(
        consolidate(history, updates, accepted_df, uploads.where(is_valid_upload))
    )
    quarantine_df = (
        _to_quarantine_records(
            updates.where(has_missing_key(roles)).distinct(),
            "history",
            F.lit("missing_key"),
        )
        .unionByName(
            _to_quarantine_records(
                staged.where(~is_accepted), "staging", F.col("verdict")
            )
        )
        .unionByName(
            _to_quarantine_records(
                uploads.where(~is_valid_upload), "upload", F.col("reason")
            )
        )
    )
    with replacing(spark, output_path) as run_dir:
        write_csv(panel.select(*roles.cell, *map(column, history.measures)), run_dir)
        quarantine_df.write.parquet(f"{run_dir}/{QUARANTINE}")
        panel.where("repaired").select(
            *roles.cell, "source", f"{ORIGINAL}.*"
        ).write.parquet(f"{run_dir}/{REPAIRS}")
    return panel.drop(ORIGINAL)
