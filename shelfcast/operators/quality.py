"""Data-quality checks. In ``raw_df``, the date and target columns may still be strings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.columns import (
    explode_records,
    column,
    alias_columns,
    numeric_columns,
    quote_identifier,
    require_columns,
)
from shelfcast.operators.cleaning import (
    parse_panel,
    parse_date_column,
    parse_numeric_column,
)
from shelfcast.settings import Roles

# Discounts above these percentages are suspicious and invalid, respectively.
DISCOUNT_LIMITS = (50, 100)


def price_checks(df: DataFrame, roles: Roles = Roles()) -> dict[str, Column]:
    """Return the failure condition of each price and discount check whose columns exist in a typed DataFrame."""
    conditions = {}
    if roles.price in df.columns:
        conditions["negative_price"] = F.col(roles.price) < 0
        if roles.list_price in df.columns:
            conditions["price_above_regular"] = F.col(roles.price) > F.col(
                roles.list_price
            )
    if roles.discount in df.columns:
        conditions |= {
            f"discount_over_{limit}": F.col(roles.discount) > limit
            for limit in DISCOUNT_LIMITS
        }
    return conditions


def require_non_null_keys(raw_df: DataFrame, roles: Roles = Roles()) -> None:
    """Raise ``ValueError`` if any series key is null."""
    violations = null_counts(raw_df, roles.keys).where("n_null > 0").collect()
    if violations:
        details = ", ".join(
            f"{row.column_name} in {row.n_null} rows" for row in violations
        )
        raise ValueError(f"series keys are null: {details}")


def quality_report(
    raw_df: DataFrame, roles: Roles = Roles(), strict: bool = False
) -> DataFrame:
    """Return the count and share of failing rows for each check, computed in a single scan.

    All rows that share a series and date count as duplicates. With ``strict``, a null key raises an error.
    """
    parsed_df = parse_panel(raw_df, roles)
    if strict:
        require_non_null_keys(raw_df, roles)
    conditions = price_checks(parsed_df, roles)
    group_size = F.col("_size")
    grouped_df = parsed_df.groupBy(*roles.cell).agg(
        F.count("*").alias("_size"),
        *[F.count_if(condition).alias(name) for name, condition in conditions.items()],
    )
    violation_counts = {
        **{
            f"null_{key}": F.when(F.col(key).isNull(), group_size) for key in roles.keys
        },
        "bad_date": F.when(F.col(roles.date).isNull(), group_size),
        "duplicate_key": F.when(group_size > 1, group_size),
        **{name: F.col(name) for name in conditions},
    }
    checks = explode_records(
        {
            "check_name": F.lit(name),
            "n_rows": F.coalesce(F.sum(count), F.lit(0)),
            "n_all": F.sum(group_size),
        }
        for name, count in violation_counts.items()
    )
    return grouped_df.agg(checks).select(
        "check_name", "n_rows", F.try_divide("n_rows", "n_all").alias("share")
    )


def null_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute ``n_null`` and ``n_rows`` for each ``column_name`` in a single scan."""
    null_counts_sql = ", ".join(
        f"count(*) - count({quote_identifier(name)})" for name in columns
    )
    counts_df = df.agg(
        F.expr(f"array({null_counts_sql})").alias("nulls"), F.count("*").alias("n_rows")
    )
    return counts_df.select(
        F.posexplode("nulls").alias("index", "n_null"), "n_rows"
    ).select(
        F.get(F.lit(list(columns)), "index").alias("column_name"), "n_null", "n_rows"
    )


def column_stats(df: DataFrame) -> DataFrame:
    """Profile each column of a typed DataFrame: position, type, non-null count, negative count and numeric minimum."""
    numeric_cols = numeric_columns(df)

    def profile_column(position: int, name: str, dtype: str) -> dict[str, Column]:
        numeric_value = (column(name) if name in numeric_cols else F.lit(None)).cast(
            "double"
        )
        return {
            "position": F.lit(position),
            "column_name": F.lit(name),
            "column_type": F.lit(dtype),
            "n_rows": F.count("*"),
            "n_values": F.count(column(name)),
            "n_negative": F.count_if(numeric_value < 0),
            "min_value": F.min(numeric_value),
        }

    return df.agg(
        explode_records(
            profile_column(pos, *field) for pos, field in enumerate(df.dtypes, start=1)
        )
    )


def missing_values(stats: DataFrame) -> DataFrame:
    """Return the columns in ``column_stats`` that contain nulls, ranked by descending null count."""
    n_missing = F.col("n_rows") - F.col("n_values")
    return stats.where(n_missing > 0).select(
        F.row_number().over(Window.orderBy("n_values", "column_name")).alias("place"),
        "column_name",
        n_missing.alias("missing_n"),
        F.bround(100 * n_missing / F.col("n_rows"), 3).alias("missing_pct"),
    )


def negative_values(stats: DataFrame) -> DataFrame:
    """Return the columns in ``column_stats`` that contain negative values, with the negative count and minimum."""
    return stats.where("n_negative > 0").select(
        "column_name", "n_negative", "min_value"
    )


def duplicate_keys(raw_df: DataFrame, roles: Roles = Roles()) -> DataFrame:
    """Find duplicate (series, date) keys and flag them as ``conflicting`` if their raw target values differ."""
    require_columns(raw_df, [*roles.required, roles.arrival])
    target = F.col(roles.target)
    targets_differ = (F.min(target) != F.max(target)) | (F.count(target) < F.count("*"))
    return (
        raw_df.groupBy(*roles.keys, parse_date_column(raw_df, roles).alias(roles.date))
        .agg(
            F.count("*").alias("n_rows"),
            F.min(roles.arrival).alias(f"first_{roles.arrival}"),
            F.max(roles.arrival).alias(f"last_{roles.arrival}"),
            ((F.count(target) > 0) & targets_differ).alias("conflicting"),
        )
        .where("n_rows > 1")
    )


def invalid_discounts(
    raw_df: DataFrame, roles: Roles = Roles(), k: int = 5
) -> DataFrame:
    """Return the first ``k`` raw rows, in arrival order, with a discount above 100 percent."""
    require_columns(raw_df, [*roles.required, roles.arrival, roles.discount])
    prices = {
        name: parse_numeric_column(raw_df, name)
        for name in (roles.list_price, roles.price)
    }
    return (
        raw_df.where((F.col(roles.discount) > 100) & ~F.isnan(roles.discount))
        .select(roles.arrival, *roles.required, *alias_columns(prices), roles.discount)
        .orderBy(roles.arrival)
        .limit(k)
    )
