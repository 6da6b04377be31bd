"""Panel data: monthly rows of many time series, with cached calendar and skew statistics."""

from __future__ import annotations

from calendar import monthrange
from collections.abc import Sequence
from copy import copy
from datetime import date
from decimal import Decimal
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from shelfcast.functions.calendar import day_literal
from shelfcast.functions.columns import column, require_columns
from shelfcast.operators.groups import Grouping
from shelfcast.session import run_concurrently
from shelfcast.settings import Roles


def _month_number(day: date) -> int:
    return day.year * 12 + day.month - 1


class Panel:
    """A DataFrame with column roles. Dates are of date type, and missing numbers are null, not NaN.

    ``shelfcast.operators.cleaning.parse_panel`` converts raw rows to that form. The calendar and the
    series sizes each require a scan of a few columns, so they are computed lazily and cached.
    """

    def __init__(self, rows: DataFrame, roles: Roles = Roles()) -> None:
        require_columns(rows, roles.required)
        self.rows = rows
        self.roles = roles
        self.keys = list(roles.keys)
        self._arrival = [roles.arrival] if roles.arrival in rows.columns else []

    @property
    def spark(self) -> SparkSession:
        return self.rows.sparkSession

    @property
    def day(self) -> Column:
        return F.col(self.roles.date)

    @property
    def target(self) -> Column:
        return F.col(self.roles.target)

    @property
    def order(self) -> list[str]:
        """The sort columns within a series."""
        return [self.roles.date, *self._arrival]

    @property
    def arrival(self) -> Column:
        """The arrival order within a month; constant if there is no arrival column (no duplicate months)."""
        return F.col(self.roles.arrival) if self._arrival else F.lit(0)

    @property
    def sequence(self) -> Column:
        """``order`` as one numeric sort key. Aggregating by a struct instead would force a sort of all rows."""
        return F.unix_date(self.day) * F.lit(Decimal(2**64)) + self.arrival

    @property
    def ids(self) -> list[str]:
        """The columns that identify a row."""
        return [*self._arrival, *self.roles.cell]

    @property
    def measures(self) -> list[str]:
        """The target and covariate columns."""
        return [name for name in self.rows.columns if name not in self.ids]

    @property
    def by_month(self) -> WindowSpec:
        """A per-series window ordered by date. Meant for ``current()`` panels, where the calendar bounds its size."""
        return Window.partitionBy(*self.keys).orderBy(self.roles.date)

    @cached_property
    def calendar(self) -> list[date]:
        """The sorted distinct dates. Safe to collect, as they scale with the date range, not the row count."""
        days = self.rows.select(self.roles.date).distinct().collect()
        return sorted(day for (day,) in days if day is not None)

    @cached_property
    def series(self) -> Grouping:
        """The grouping by series. Only duplicate months can make a series too large for one task."""
        return (
            Grouping.measure(self.rows, self.keys)
            if self._arrival
            else Grouping(tuple(self.keys))
        )

    @cached_property
    def stores(self) -> Grouping:
        """The grouping by store."""
        return Grouping.measure(self.rows, [self.roles.store])

    def measure(self) -> Panel:
        """Precompute ``calendar`` and ``series`` concurrently, for jobs that need both."""
        run_concurrently(self.spark, lambda: self.calendar, lambda: self.series)
        return self

    @property
    def first_date(self) -> date | None:
        return self.calendar[0] if self.calendar else None

    @property
    def last_date(self) -> date | None:
        return self.calendar[-1] if self.calendar else None

    @property
    def base_year(self) -> int:
        """The year that the time index counts from."""
        return self.first_date.year if self.first_date else 0

    @property
    def all_months(self) -> list[date]:
        """The first day of every month from the earliest to the latest date, including months with no rows."""
        if not self.calendar:
            return []
        month_numbers = range(
            _month_number(self.first_date), _month_number(self.last_date) + 1
        )
        return [date(number // 12, number % 12 + 1, 1) for number in month_numbers]

    def months_before_end(self, months: int) -> date | None:
        """Return the latest date minus ``months`` calendar months."""
        if self.last_date is None:
            return None
        year, month = divmod(_month_number(self.last_date) - months, 12)
        return date(
            year, month + 1, min(self.last_date.day, monthrange(year, month + 1)[1])
        )

    def where(self, condition: Column) -> Panel:
        """Return a new panel with the rows that match ``condition``."""
        return Panel(self.rows.where(condition), self.roles)

    def keeping(self, covariates: Sequence[str]) -> Panel:
        """Return a panel with only the identifiers, target and given covariates, reusing cached statistics."""
        projected = copy(self)
        projected.rows = self.rows.select(
            *self.ids, self.target, *map(column, covariates)
        )
        return projected

    def until(self, cutoff: date | None) -> Panel:
        """Return a panel with the rows dated on or before ``cutoff``, reusing this panel's statistics."""
        filtered = self.where(self.day <= day_literal(cutoff))
        filtered.calendar = [day for day in self.calendar if cutoff and day <= cutoff]
        filtered.series = self.series
        return filtered

    def current(self, by: Grouping | None = None) -> Panel:
        """Deduplicate by series and month, keeping the latest arrival. Deduplication drops rows with a null date.

        If ``by`` (``series`` or ``stores``) is given, the result is partitioned by that grouping, so downstream
        windows and aggregates within its groups need no extra shuffle.
        """
        if not self._arrival:
            return self
        rows = self.rows.where(self.day.isNotNull())
        return Panel(
            self._latest_within(rows, by) if by else self._latest_by_aggregation(rows),
            self.roles,
        )

    def contenders(self) -> DataFrame:
        """Return the candidate rows for ``current``, deduplicating only hot series. For callers that shuffle anyway."""
        if not self._arrival:
            return self.rows
        rows = self.series.shrink(
            self.rows.where(self.day.isNotNull()), self._latest_by_aggregation
        )
        return rows.select(*self.ids, *map(column, self.measures))

    def _latest_within(self, rows: DataFrame, grouping: Grouping) -> DataFrame:
        if grouping.hot and grouping.keys != self.roles.keys:
            # Deduplication shrinks a hot series to normal size, but a hot store must stay split across partitions.
            unskewed = self._latest_by_sorting(
                rows.where(~grouping.is_hot), grouping.keys
            )
            return unskewed.unionByName(
                self._latest_by_aggregation(rows.where(grouping.is_hot))
            )
        return self._latest_by_sorting(
            grouping.shrink(rows, self._latest_by_aggregation), grouping.keys
        )

    def _latest_by_aggregation(self, rows: DataFrame) -> DataFrame:
        latest_values = [
            F.max_by(column(name), self.roles.arrival).alias(name)
            for name in self.measures
        ]
        return rows.groupBy(*self.roles.cell).agg(*latest_values)

    def _latest_by_sorting(
        self, rows: DataFrame, partition_keys: Sequence[str]
    ) -> DataFrame:
        next_date = F.lead(self.day).over(
            Window.partitionBy(*self.keys).orderBy(*self.order)
        )
        flagged = rows.repartition(*partition_keys).withColumn(
            "_superseded", next_date.eqNullSafe(self.day)
        )
        return flagged.where(~F.col("_superseded")).select(
            *self.roles.cell, *map(column, self.measures)
        )

    def in_order(self) -> DataFrame:
        """Return all rows sorted by series, date and arrival order."""
        return self.rows.orderBy(*self.keys, *self.order)
