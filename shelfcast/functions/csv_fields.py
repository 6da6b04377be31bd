"""Parse individual CSV lines into fields according to RFC 4180.

``from_csv`` requires one schema for all lines and silently repairs malformed quoting. Each uploaded
file has its own header, and malformed quoting must be reported.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
_FIELD = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_LINE = rf"\A{_FIELD}(?:,{_FIELD})*+\z"


def split_raw_fields(line: Column) -> Column:
    """Split a line into fields, preserving quotes. Return null if the line is empty or has malformed quoting."""
    return (
        F.when(line == "", None)
        .when(~line.contains('"'), F.split(line, ",", -1))
        .when(
            line.rlike(_LINE),
            F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(f"({_FIELD}),"), 1),
        )
    )


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes from a well-formed raw field and unescape doubled quotes."""
    inner = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)
