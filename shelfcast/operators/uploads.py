"""Parse uploaded CSV files with differing headers from rows of ``file_name``, ``line_no`` and ``line_text``.

Each line is split independently and joined to its file's header metadata, so no file has to fit in
one task. Headers of very large files are broadcast to avoid shuffling their lines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.csv_fields import split_raw_fields, unquote
from shelfcast.functions.parsing import parse_day, parse_number
from shelfcast.operators.cleaning import INDEX_HEADERS
from shelfcast.operators.groups import Grouping
from shelfcast.settings import Roles


def _parse_headers(lines: DataFrame) -> DataFrame:
    header_names = F.transform(split_raw_fields(F.col("line_text")), unquote)
    return lines.where("line_no = 1").select("file_name", header_names.alias("names"))


def _missing_columns(header_names: Column, roles: Roles) -> Column:
    return F.concat_ws(
        ",",
        *[
            F.when(F.array_contains(header_names, c), None).otherwise(c)
            for c in roles.required
        ],
    )


def audit_files(lines: DataFrame, roles: Roles = Roles()) -> DataFrame:
    """Report each file's column count, missing required columns and number of malformed lines."""
    is_data = F.col("line_no") > 1
    field_count = F.array_size(split_raw_fields(F.col("line_text")))
    line_counts = lines.groupBy("file_name", field_count.alias("width")).agg(
        F.count_if(is_data).alias("lines")
    )
    missing_cols = _missing_columns(F.col("names"), roles)
    header_exprs = {
        "n_columns": F.coalesce(F.array_size("names"), F.lit(0)),
        "has_index": F.coalesce(F.get("names", 0).isin(*INDEX_HEADERS), F.lit(False)),
        "missing_columns": missing_cols,
        "accepted": missing_cols == "",
    }
    malformed_count = F.when(F.col("width") == F.col("n_columns"), 0).otherwise(
        F.col("lines")
    )
    return (
        line_counts.join(_parse_headers(lines), "file_name", "left")
        .withColumns(header_exprs)
        .groupBy("file_name", *header_exprs)
        .agg(
            F.sum("lines").alias("n_lines"), F.sum(malformed_count).alias("n_malformed")
        )
    )


def parse_lines(
    lines: DataFrame, roles: Roles = Roles(), extra_numeric_cols: Sequence[str] = ()
) -> DataFrame:
    """Parse each data line into typed panel columns, or return its ``line_text`` and rejection ``reason``.

    If a file lacks a required column, all of its lines are rejected, including the header. Unparseable
    values and columns absent from the header are null.
    """
    numeric_cols = list(
        dict.fromkeys(
            [
                roles.target,
                roles.list_price,
                roles.price,
                roles.discount,
                *extra_numeric_cols,
            ]
        )
    )
    output_cols = [*roles.cell, *numeric_cols, "note"]
    header_metadata = _parse_headers(lines).select(
        "file_name",
        F.array_size("names").alias("n_columns"),
        (_missing_columns(F.col("names"), roles) == "").alias("complete"),
        F.struct(
            *[
                (F.array_position("names", c) - 1).cast("int").alias(c)
                for c in output_cols
            ]
        ).alias("index_of"),
    )
    rejection_reason = (
        F.when(F.col("n_columns").isNull(), "unreadable_header")
        .when(~F.col("complete"), "missing_columns")
        .when(F.col("line_text") == "", "empty_line")
        .when(F.col("fields").isNull(), "bad_quoting")
        .when(F.array_size("fields") != F.col("n_columns"), "wrong_field_count")
    )
    is_valid = F.col("reason").isNull()
    raw_fields_df = (
        Grouping.measure(lines, ["file_name"])
        .attach(lines, header_metadata)
        .where((F.col("line_no") > 1) | ~F.col("complete").eqNullSafe(True))
        .withColumn("fields", split_raw_fields(F.col("line_text")))
        .withColumn("reason", rejection_reason)
        .select(
            "file_name",
            "line_no",
            *[
                F.when(is_valid, F.get("fields", F.col("index_of")[c])).alias(c)
                for c in output_cols
            ],
            F.when(~is_valid, F.col("line_text")).alias("line_text"),
            "reason",
        )
    )
    unquoted_df = raw_fields_df.withColumns(
        {c: F.nullif(unquote(F.col(c)), F.lit("")) for c in output_cols}
    )
    return unquoted_df.withColumns(
        {
            roles.date: parse_day(F.col(roles.date)),
            **{c: parse_number(F.col(c)) for c in numeric_cols},
        }
    )
