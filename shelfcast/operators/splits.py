"""Time-based panel splits. Split boundaries are literals, so filters on them are pushed down to the scan."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.calendar import day_literal
from shelfcast.functions.metrics import total
from shelfcast.operators.panel import Panel
from shelfcast.settings import TrainingSettings

TRAIN = "train"
VAL = "val"
TEST = "test"
SET_ASIDE = "set_aside"


@dataclass(frozen=True)
class DateSplit:
    """The last forecast origin of each split, or None if the calendar is too short to include that split."""

    train_end: date | None
    val_end: date | None
    test_end: date | None

    @classmethod
    def of(
        cls,
        calendar: Sequence[date],
        horizon: int = 4,
        val_size: int = 4,
        test_size: int = 4,
    ) -> DateSplit:
        """Split the sorted dates from the end: reserve ``horizon`` dates, then assign test, validation and train."""
        if min(horizon, val_size, test_size) < 0:
            raise ValueError("split sizes cannot be negative")

        def get_date_from_end(offset: int) -> date | None:
            return calendar[-offset - 1] if offset < len(calendar) else None

        val_offset = horizon + test_size
        return cls(
            get_date_from_end(val_offset + val_size),
            get_date_from_end(val_offset),
            get_date_from_end(horizon),
        )

    @classmethod
    def for_training(
        cls, panel: Panel, settings: TrainingSettings = TrainingSettings()
    ) -> DateSplit:
        """Build the split for a training run, so that every test origin has a label at the longest horizon."""
        return cls.of(
            panel.calendar,
            max(settings.horizons),
            settings.val_size,
            settings.test_size,
        )

    def require_train(self) -> DateSplit:
        """Return this split, or raise ``ValueError`` if it has no training dates."""
        if self.train_end is None:
            raise ValueError("the panel has too few dates: no train date is left")
        return self

    def label(self, date_col: Column) -> Column:
        """Map a date column to its split name."""
        return (
            F.when(date_col <= day_literal(self.train_end), TRAIN)
            .when(date_col <= day_literal(self.val_end), VAL)
            .when(date_col <= day_literal(self.test_end), TEST)
            .otherwise(SET_ASIDE)
        )


def temporal_split(
    panel: Panel, horizon: int = 4, val_size: int = 4, test_size: int = 4
) -> DataFrame:
    """Add a ``split`` column to the panel's rows. Raises ``ValueError`` if no training dates remain."""
    split = DateSplit.of(panel.calendar, horizon, val_size, test_size).require_train()
    return panel.rows.withColumn("split", split.label(panel.day))


def holdout_conditions(panel: Panel, months: int) -> dict[str, Column]:
    """Return the train and test predicates for holding out the last ``months`` calendar months."""
    cutoff = day_literal(panel.months_before_end(months))
    return {TRAIN: panel.day <= cutoff, TEST: panel.day > cutoff}


def cutoff_report(panel: Panel, holdout_months: Sequence[int] = (4, 8)) -> DataFrame:
    """Summarise the train and test splits for each holdout cutoff in a single pass over the panel."""
    split_aggs = [
        F.struct(
            F.lit(months).alias("holdout_months"),
            F.lit(split).alias("split"),
            day_literal(panel.months_before_end(months)).alias("cutoff"),
            F.count_if(in_split).alias("n_rows"),
            (F.count_if(in_split) == F.count("*")).alias("only_here"),
            F.min(F.when(in_split, panel.day)).alias("first_date"),
            F.max(F.when(in_split, panel.day)).alias("last_date"),
            total(F.when(in_split, panel.target)).alias("total_volume"),
        )
        for months in holdout_months
        for split, in_split in holdout_conditions(panel, months).items()
    ]
    per_series_df = (
        panel.rows.groupBy(*panel.keys)
        .agg(F.array(*split_aggs).alias("sides"))
        .select(F.inline("sides"))
    )
    return (
        per_series_df.where("n_rows > 0")
        .groupBy("holdout_months", "split", "cutoff")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.count("*").alias("n_series"),
            F.count_if("only_here").alias("n_series_only_here"),
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
            F.sum("total_volume").alias("total_volume"),
        )
    )
