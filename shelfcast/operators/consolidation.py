"""Merge the history, its update feed, staged stores and uploaded files into one cleaned panel."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.columns import column, alias_columns
from shelfcast.functions.numeric import clamp
from shelfcast.operators.cleaning import first_failed_rule
from shelfcast.operators.groups import Grouping
from shelfcast.operators.panel import Panel
from shelfcast.operators.updates import get_latest_updates
from shelfcast.operators.uploads import parse_lines

ORIGINAL = "original"

_SOURCE_BY_RANK = ("upload", "staging", "history", "history")
_PRECEDENCE_COLUMNS = ("_rank", "_file", "_line")


def validate_uploads(lines: DataFrame, history: Panel) -> DataFrame:
    """Run ``parse_lines`` with all the history's measures, and also set ``reason`` on rows that fail validation."""
    parsed_df = parse_lines(lines, history.roles, history.measures)
    int_cols = [
        name
        for name, dtype in history.rows.dtypes
        if dtype == "int" and name in history.measures
    ]
    int_casts = {
        name: F.when(column(name) % 1 == 0, column(name).try_cast("int"))
        for name in int_cols
    }
    return parsed_df.withColumns(
        {
            **int_casts,
            "reason": F.coalesce("reason", first_failed_rule(parsed_df, history.roles)),
        }
    )


def consolidate(
    history: Panel, updates: DataFrame, staged: DataFrame, uploads: DataFrame
) -> DataFrame:
    """Return one row per series and month, with its ``source``, a ``repaired`` flag and its ``original`` values.

    ``staged`` and ``uploads`` must hold accepted, typed rows. The precedence order is updated history, staging,
    then uploads; among uploads, the last line of the last file is kept. A withdrawn month is excluded even if
    another source has it. Negative prices become null and discounts are clamped to 0-100. All candidate rows
    are deduplicated in a single shuffle.
    """
    roles = history.roles

    def to_candidates(
        df: DataFrame, rank: int, file_name: Column, line_no: Column
    ) -> DataFrame:
        is_withdrawn = F.col("withdrawn") if "withdrawn" in df.columns else F.lit(False)
        precedence_cols = alias_columns(
            {"_rank": F.lit(rank), "_file": file_name, "_line": line_no.cast("bigint")}
        )
        return df.select(
            *roles.cell,
            *precedence_cols,
            *map(column, history.measures),
            is_withdrawn.alias("withdrawn"),
        )

    def deduplicate(df: DataFrame) -> DataFrame:
        payload = F.struct(*map(column, history.measures), "_rank", "withdrawn")
        aggregated_df = df.groupBy(*roles.cell).agg(
            F.max_by(payload, F.struct(*_PRECEDENCE_COLUMNS)).alias("won")
        )
        return aggregated_df.select(*roles.cell, "won.*")

    non_unique_df = to_candidates(
        history.rows, 2, F.lit(""), history.arrival
    ).unionByName(to_candidates(uploads, 0, F.col("file_name"), F.col("line_no")))
    unique_df = to_candidates(
        get_latest_updates(updates, roles), 3, F.lit(""), F.lit(0)
    ).unionByName(to_candidates(staged, 1, F.lit(""), F.lit(0)))
    candidates = (
        Grouping.measure(non_unique_df, roles.keys)
        .shrink(non_unique_df, deduplicate)
        .unionByName(unique_df)
    )
    # Use a window, since aggregating structs would sort all rows both before and after the shuffle.
    next_date = F.lead(F.struct(roles.date)).over(
        Window.partitionBy(*roles.keys).orderBy(roles.date, *_PRECEDENCE_COLUMNS)
    )
    flagged_df = candidates.withColumn(
        "_beaten", next_date.eqNullSafe(F.struct(roles.date))
    )
    source = F.lit(list(_SOURCE_BY_RANK))[F.col("_rank")].alias("source")
    merged_df = flagged_df.where("NOT _beaten AND NOT withdrawn").select(
        *roles.cell, *map(column, history.measures), source
    )

    repairs = {
        name: F.when(column(name) >= 0, column(name))
        for name in (roles.list_price, roles.price)
    }
    repairs[roles.discount] = clamp(column(roles.discount), 0.0, 100.0)
    original = F.struct(*map(column, repairs))
    return merged_df.withColumns(
        {
            **repairs,
            "repaired": original != F.struct(*alias_columns(repairs)),
            ORIGINAL: original,
        }
    )
