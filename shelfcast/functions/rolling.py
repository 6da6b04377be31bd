"""Rolling statistics computed across a series' lag columns. All arguments are plain column names.

Arithmetic on precomputed lags stays within whole-stage codegen, whereas a sliding window frame would
recompute its aggregate for every row. Each statistic requires a complete window: a null input
propagates through the sums as NaN and is converted back to null. Checking for null after each addition
instead would make the generated code too large for the JVM to compile.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _null_to_nan_sql(value: str) -> str:
    return f"coalesce({value}, double('NaN'))"


def _sum_terms_sql(template: str, values: Sequence[str]) -> str:
    return (
        "("
        + " + ".join(template.format(x=_null_to_nan_sql(value)) for value in values)
        + ")"
    )


def _nan_to_null(sql_expr: str) -> Column:
    return F.expr(f"nanvl({sql_expr}, NULL)")


def mean_of(values: Sequence[str]) -> Column:
    """Return the arithmetic mean across the columns."""
    return _nan_to_null(f"{_sum_terms_sql('{x}', values)} / {len(values)}")


def std_of(values: Sequence[str]) -> Column:
    """Return the population standard deviation across the columns.

    Shifting by the first value avoids catastrophic cancellation and gives exactly 0 when all values are equal.
    """
    offset = f"({{x}} - {_null_to_nan_sql(values[0])})"
    total = _sum_terms_sql(offset, values)
    sum_squares = _sum_terms_sql(f"{offset} * {offset}", values)
    return _nan_to_null(
        f"sqrt({len(values)} * {sum_squares} - {total} * {total}) / {len(values)}"
    )


def count_zeros(values: Sequence[str]) -> Column:
    """Count the values that are exactly 0."""
    return _nan_to_null(
        f"{len(values)} - {_sum_terms_sql('abs(signum({x}))', values)}"
    ).cast("int")


def positive_fraction(values: Sequence[str]) -> Column:
    """Return the fraction of values greater than 0."""
    nonzero_count = _sum_terms_sql("abs(signum({x}))", values)
    sign_sum = _sum_terms_sql("signum({x})", values)
    return _nan_to_null(f"({nonzero_count} + {sign_sum}) / {2 * len(values)}")
