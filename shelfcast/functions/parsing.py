"""Strict parsers for date and number strings. Invalid input becomes null."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_ISO_DAY = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_TIME = r"[ T](?:[01][0-9]|2[0-3])(?::[0-5][0-9]){1,2}(?:\.[0-9]+)?(?:Z|[+-][0-9]{2}(?::?[0-9]{2})?)?"
_ISO_DATE = rf"\A(?!0000)[0-9]{{4}}-[0-9]{{2}}(?:-[0-9]{{2}}(?:{_TIME})?)?\z"
_DECIMAL = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"


def parse_day(text: Column) -> Column:
    """Parse a valid calendar date formatted exactly as YYYY-MM-DD."""
    return F.when(text.rlike(_ISO_DAY), text.try_cast("date"))


def parse_date(text: Column) -> Column:
    """Parse a valid month (YYYY-MM) or date (YYYY-MM-DD, with an optional time)."""
    return F.when(text.rlike(_ISO_DATE), text.try_cast("date"))


def parse_number(text: Column) -> Column:
    """Parse a finite decimal number, allowing a sign, an exponent and surrounding spaces."""
    return F.when(text.rlike(_DECIMAL), finite_or_null(text.try_cast("double")))


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null. Spark orders NaN above infinity."""
    return F.when(F.abs(number) < math.inf, number)


def is_blank(text: Column) -> Column:
    """Return true where the value is null, empty or contains only spaces."""
    return text.isNull() | (F.trim(text.cast("string")) == "")
