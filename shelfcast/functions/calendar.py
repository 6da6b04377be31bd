"""Month arithmetic, seasons and calendar features for the model."""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# Seasons of three months each; winter starts in December.
SEASONS = ("winter", "spring", "summer", "fall")

_SECONDS_PER_DAY = 24 * 60 * 60


def day_literal(day: date | None) -> Column:
    """Return a date literal, or a date-typed null if ``day`` is None."""
    return F.lit(day.isoformat() if day else None).cast("date")


def month_index(day: Column, base_year: int = 0) -> Column:
    """Return the number of months since January of ``base_year``."""
    return (F.year(day) - base_year) * 12 + F.month(day) - 1


def months_spanned(start: Column, end: Column) -> Column:
    """Return the number of calendar months from ``start`` to ``end``, inclusive."""
    return month_index(end) - month_index(start) + 1


def season(day: Column) -> Column:
    """Return the season name for a date."""
    return F.get(F.lit(list(SEASONS)), (F.month(day) % 12 / 3).cast("int"))


def to_utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def calendar_inputs(day: Column, base_year: int) -> dict[str, Column]:
    """Build calendar features: a cyclical month encoding, the quarter, and a time index shared by all series."""
    angle = F.month(day) * math.tau / 12
    return {
        "month_sin": F.sin(angle),
        "month_cos": F.cos(angle),
        "quarter": F.quarter(day),
        "time_idx": month_index(day, base_year),
    }
