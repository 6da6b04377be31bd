"""Parse raw rows into a typed panel and validate them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.columns import column, require_columns
from shelfcast.functions.parsing import (
    finite_or_null,
    is_blank,
    parse_day,
    parse_number,
)
from shelfcast.operators.groups import Grouping, Groups
from shelfcast.settings import Roles

# Column headers that spreadsheet and DataFrame tools use for an exported row index.
INDEX_HEADERS = ("", "Unnamed: 0")

ACCEPTED = "accepted"


def parse_date_column(raw_df: DataFrame, roles: Roles = Roles()) -> Column:
    """Parse the date column. Strings that are not valid YYYY-MM-DD dates become null."""
    date_col = F.col(roles.date)
    return (
        parse_day(date_col)
        if dict(raw_df.dtypes)[roles.date] == "string"
        else date_col.cast("date")
    )


def parse_numeric_column(raw_df: DataFrame, name: str) -> Column:
    """Parse a column as a double. Returns null for unparseable or non-finite values, or if the column is missing."""
    dtype = dict(raw_df.dtypes).get(name)
    if dtype is None:
        return F.lit(None).cast("double")
    return (
        parse_number(column(name))
        if dtype == "string"
        else finite_or_null(column(name).cast("double"))
    )


def parse_measures(raw_df: DataFrame, roles: Roles = Roles()) -> DataFrame:
    """Parse the target as a number and replace NaN with null in every floating-point column."""
    float_cols = [name for name, dtype in raw_df.dtypes if dtype in ("float", "double")]
    return raw_df.withColumns(
        {
            name: parse_numeric_column(raw_df, name)
            for name in [roles.target, *float_cols]
        }
    )


def parse_panel(
    raw_df: DataFrame, roles: Roles = Roles(), strict: bool = False
) -> DataFrame:
    """Parse the date and measure columns, keeping all rows. Unparseable values become null.

    With ``strict``, a missing or unparseable date raises ``ValueError`` instead.
    """
    require_columns(raw_df, roles.required)
    parsed_df = parse_measures(raw_df, roles).withColumn(
        roles.date, parse_date_column(raw_df, roles)
    )
    if strict and (n_invalid := parsed_df.where(F.col(roles.date).isNull()).count()):
        raise ValueError(f"{n_invalid} rows have an unreadable {roles.date}")
    return parsed_df


def preprocess(
    raw_df: DataFrame, roles: Roles = Roles(), strict: bool = False
) -> DataFrame:
    """Like ``parse_panel``, but an unparseable target defaults to 0 and is flagged in ``<target>_defaulted``."""
    parsed_df = parse_panel(raw_df, roles, strict)
    target = F.col(roles.target)
    return parsed_df.withColumns(
        {
            roles.target: F.coalesce(target, F.lit(0.0)),
            f"{roles.target}_defaulted": target.isNull(),
        }
    )


def first_failed_rule(raw_df: DataFrame, roles: Roles = Roles()) -> Column:
    """Return the name of the first validation rule that a row fails, or null if it is valid."""
    parsed_date = parse_date_column(raw_df, roles)
    min_price = F.least(
        parse_numeric_column(raw_df, roles.price),
        parse_numeric_column(raw_df, roles.list_price),
    )
    return (
        F.when(
            F.array_contains(
                F.array(*[is_blank(F.col(key)) for key in roles.keys]), True
            ),
            "missing_key",
        )
        .when(parsed_date.isNull(), "bad_date")
        .when(F.dayofmonth(parsed_date) != 1, "not_month_start")
        .when(parse_numeric_column(raw_df, roles.target).isNull(), "bad_volume")
        .when(min_price < 0, "negative_price")
        .when(
            ~parse_numeric_column(raw_df, roles.discount).between(0, 100),
            "bad_discount",
        )
    )


def with_validation_status(raw_df: DataFrame, roles: Roles = Roles()) -> DataFrame:
    """Add a ``verdict`` column holding the first failed rule, ``superseded`` or ``accepted``.

    For each series and month, the latest valid row by arrival order is accepted.
    """
    require_columns(raw_df, [*roles.required, roles.arrival])
    arrival = F.col(roles.arrival)
    validated_df = raw_df.withColumn("_fault", first_failed_rule(raw_df, roles))

    def add_latest_valid_arrival(df: DataFrame, groups: Groups) -> DataFrame:
        return groups.with_aggregates(
            df, {"_last": F.max(F.when(F.col("_fault").isNull(), arrival))}
        )

    # A valid date has only one string form, so for valid rows, grouping by the raw or parsed date is equivalent.
    with_latest_df = Grouping.measure(raw_df, roles.cell).apply(
        validated_df, add_latest_valid_arrival
    )
    status = F.coalesce(
        "_fault", F.when(arrival < F.col("_last"), "superseded"), F.lit(ACCEPTED)
    )
    return with_latest_df.withColumn("verdict", status).drop("_fault", "_last")
