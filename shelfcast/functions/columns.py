"""Helpers for quoting, validating and sanitizing column names."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

# Characters that other tools reject in feature names: brackets, braces, colon, comma and space.
_UNSAFE_CHARACTERS = re.compile(r"[\[\]{}:, ]")


def quote_identifier(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Reference a column by its exact name, even if it contains dots or backticks."""
    return F.col(quote_identifier(name))


def any_null(names: Iterable[str]) -> Column:
    """Return true where at least one of the columns is null."""
    return F.expr(
        " OR ".join(f"{quote_identifier(name)} IS NULL" for name in names) or "false"
    )


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each expression in the mapping with its key."""
    return [expression.alias(name) for name, expression in columns.items()]


def explode_records(records: Iterable[Mapping[str, Column]]) -> Column:
    """Explode each input row into one output row per record."""
    return F.inline(F.array(*[F.struct(*alias_columns(record)) for record in records]))


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    """Raise ``ValueError`` listing any required columns missing from ``df``."""
    existing = set(df.columns)
    missing = [name for name in names if name not in existing]
    if missing:
        raise ValueError(f"required columns are missing: {', '.join(missing)}")


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of all integer, decimal and floating-point columns."""
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def sanitize_column_names(names: Sequence[str]) -> list[str]:
    """Replace unsafe characters with underscores. Raise ``ValueError`` if the results collide, ignoring case."""
    sanitized = [_UNSAFE_CHARACTERS.sub("_", name) for name in names]
    name_counts = Counter(name.lower() for name in sanitized)
    collisions = [
        raw for raw, name in zip(names, sanitized) if name_counts[name.lower()] > 1
    ]
    if collisions:
        raise ValueError(f"these columns would share a name: {collisions}")
    return sanitized
