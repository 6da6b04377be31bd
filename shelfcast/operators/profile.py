"""The series profile: scale, variability, activity and age, fitted on training months only.

The profile spans all training months, so it leaks future information into training rows. Holdout
rows and forecasts have no such leakage.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.calendar import day_literal
from shelfcast.functions.columns import alias_columns
from shelfcast.functions.numeric import checked_int
from shelfcast.operators.groups import POSITION, Groups
from shelfcast.operators.panel import Panel

PROFILE_COLUMNS = (
    "series_mean_train",
    "series_std_train",
    "series_nonzero_rate_train",
    "series_age_train",
)


def _train_aggregates(panel: Panel, is_train: Column) -> dict[str, Column]:
    volume = F.when(is_train, panel.target)
    return {
        "_train_rows": F.sum(F.when(is_train, 1)),
        "_train_values": F.count(volume),
        "_train_mean": F.avg(volume),
        "_train_std": F.stddev_pop(volume),
        "_train_sales": F.count_if(volume > 0),
        "_first_sale": F.min(F.when(volume > 0, F.col(POSITION))),
    }


def _profile_columns() -> dict[str, Column]:
    n_rows = F.col("_train_rows")
    mean = F.col("_train_mean")
    std = F.when(F.col("_train_values") == n_rows, F.col("_train_std"))
    nonzero_rate = F.col("_train_sales") / n_rows
    age = checked_int(n_rows - F.coalesce("_first_sale", F.lit(1)) + 1)
    return dict(zip(PROFILE_COLUMNS, (mean, std, nonzero_rate, age)))


def fit_profile(panel: Panel, train_end: date | None) -> DataFrame:
    """Compute one profile row for each series with data on or before ``train_end``.

    The standard deviation is null if any training volume in the series is null. Age is the number of
    rows from the first sale onward, or of all rows if there are no sales.
    """

    def aggregate_series(rows: DataFrame, series: Groups) -> DataFrame:
        numbered = series.running_totals(rows, panel.order, {})
        return numbered.groupBy(*panel.keys).agg(
            *alias_columns(_train_aggregates(panel, F.lit(True)))
        )

    train_rows = panel.rows.where(panel.day <= day_literal(train_end)).select(
        *panel.ids, panel.target
    )
    return panel.series.apply(train_rows, aggregate_series).select(
        *panel.keys, *alias_columns(_profile_columns())
    )


def with_series_profile(
    panel: Panel, numbered: DataFrame, series: Groups, train_end: date | None
) -> DataFrame:
    """Add the ``fit_profile`` columns to rows that have ``POSITION``, reusing the shuffle that numbered them."""
    aggregates = _train_aggregates(panel, panel.day <= day_literal(train_end))
    return (
        series.with_aggregates(numbered, aggregates, panel.order)
        .withColumns(_profile_columns())
        .drop(*aggregates)
    )


def extract_profile(last_rows: DataFrame, keys: list[str]) -> DataFrame:
    """Extract the ``fit_profile`` result from ``with_series_profile`` output reduced to one row per series."""
    return last_rows.select(*keys, *PROFILE_COLUMNS).where(
        "series_age_train IS NOT NULL"
    )
