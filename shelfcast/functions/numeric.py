"""Clamping, target transforms and exact percentiles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _identity(value: Column) -> Column:
    return value


# Maps each target transform name to its (forward, inverse) functions.
_TRANSFORMS = {"log1p": (F.log1p, F.expm1), "none": (_identity, _identity)}


def clamp_min(value: Column, lower: float) -> Column:
    """Clamp the value to a lower bound. Unlike ``greatest``, this preserves nulls."""
    return F.when(value < lower, lower).otherwise(value)


def clamp(value: Column, lower: float, upper: float) -> Column:
    """Clamp the value to ``[lower, upper]``, preserving nulls."""
    return F.when(value < lower, lower).when(value > upper, upper).otherwise(value)


def checked_int(count: Column) -> Column:
    """Cast a count to a 32-bit integer, failing the query on overflow regardless of ANSI mode."""
    return (
        F.when(count >= 2**31, F.raise_error("a count does not fit a 32-bit integer"))
        .otherwise(count)
        .cast("int")
    )


def transform_target(label: Column, transform: str) -> Column:
    """Apply the target transform to a training label."""
    forward, _ = _TRANSFORMS[transform]
    return forward(label)


def inverse_transform_prediction(prediction: Column, transform: str) -> Column:
    """Convert a prediction back to the original target scale, floored at 0."""
    _, inverse = _TRANSFORMS[transform]
    return clamp_min(inverse(prediction), 0.0)


def ranked_percentile(
    value: Column, rank: Column, group_size: Column, percent: float
) -> Column:
    """Return an aggregate for the exact, linearly interpolated percentile that buffers no values in memory.

    ``rank`` is the cumulative count of the group's values at or below ``value``; ``group_size`` is the total count.
    """
    position = (group_size - 1) * percent / 100
    lower = F.min(F.when(rank > F.floor(position), value))
    upper = F.min(F.when(rank > F.ceil(position), value))
    return lower + (upper - lower) * F.min(position % 1)
