"""Naive baseline forecasts for benchmarking models.

``last_value`` forward-fills the latest non-null volume, regardless of its age. ``seasonal_naive`` uses
the volume from the same calendar month of the previous year.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.calendar import day_literal, month_index
from shelfcast.functions.columns import explode_records
from shelfcast.functions.metrics import (
    accuracy_metrics,
    scorecard_metrics,
    share,
    total,
)
from shelfcast.operators.panel import Panel
from shelfcast.operators.splits import TEST, TRAIN, holdout_conditions

BASELINES = ("last_value", "seasonal_naive")
SEASON_MONTHS = 12


def _last_non_null_target(panel: Panel) -> Column:
    return F.max_by(
        panel.target, F.when(panel.target.isNotNull(), panel.sequence)
    ).alias("last_value")


def last_values(panel: Panel) -> DataFrame:
    """Return the latest non-null target of each series as ``last_value``."""
    return panel.rows.groupBy(*panel.keys).agg(_last_non_null_target(panel))


def baseline_predictions(panel: Panel, holdout_months: int = 4) -> DataFrame:
    """Return the holdout rows with their horizon and both baseline predictions, using data up to the cutoff.

    The history is aggregated to one row per series before it is joined to the holdout rows.
    """
    split_conditions = holdout_conditions(panel, holdout_months)
    cutoff = day_literal(panel.months_before_end(holdout_months))
    prior_year_values = [
        F.max_by(
            panel.target,
            F.when(
                panel.day == F.add_months(cutoff, horizon - SEASON_MONTHS),
                panel.arrival,
            ),
        )
        for horizon in range(1, holdout_months + 1)
    ]
    series_baselines = (
        panel.rows.where(split_conditions[TRAIN])
        .groupBy(*panel.keys)
        .agg(
            _last_non_null_target(panel),
            F.array(*prior_year_values).alias("year_earlier"),
        )
    )
    holdout = panel.where(split_conditions[TEST])
    horizon = month_index(panel.day) - month_index(cutoff)
    return holdout.series.attach(holdout.rows, series_baselines).select(
        *panel.ids,
        horizon.alias("horizon"),
        panel.target,
        "last_value",
        F.get("year_earlier", horizon - 1).alias("seasonal_naive"),
    )


def zero_filled_predictions(sales: Panel, holdout_months: int = 4) -> DataFrame:
    """Like ``baseline_predictions``, but for monthly totals where a missing month means zero sales.

    Only the months that the baselines need are zero-filled, in a single aggregation per series.
    """
    months = sales.all_months
    holdout_start = max(len(months) - holdout_months, 0)

    def sum_month_sales(index: int) -> Column:
        if index < 0:
            return F.lit(None).cast("double")
        return total(F.when(sales.day == day_literal(months[index]), sales.target))

    holdout_records = [
        {
            sales.roles.date: day_literal(months[index]),
            sales.roles.target: sum_month_sales(index),
            "last_value": sum_month_sales(holdout_start - 1),
            "seasonal_naive": sum_month_sales(index - SEASON_MONTHS),
        }
        for index in range(holdout_start, len(months))
    ]
    if not holdout_records:
        return sales.rows.select(
            *sales.roles.required,
            *[sum_month_sales(-1).alias(name) for name in BASELINES],
        ).limit(0)
    return sales.rows.groupBy(*sales.keys).agg(explode_records(holdout_records))


def score_baselines(
    predictions: DataFrame, actual: Column, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute coverage and error metrics for each baseline, optionally grouped by ``group_cols``."""
    scorecards = [
        F.struct(
            F.lit(model).alias("model"),
            F.count("*").alias("n_test_rows"),
            share(F.count(model)).alias("coverage"),
            *scorecard_metrics(actual, F.col(model)),
        )
        for model in BASELINES
    ]
    return predictions.groupBy(*group_cols).agg(F.inline(F.array(*scorecards)))


def baseline_comparison(panel: Panel, holdout_months: int = 4) -> DataFrame:
    """Evaluate both baselines on the last ``holdout_months`` months of a panel."""
    return score_baselines(baseline_predictions(panel, holdout_months), panel.target)


def rolling_origin_backtest(
    panel: Panel, horizons: Sequence[int] = (1, 2, 3, 4)
) -> DataFrame:
    """Backtest both baselines per horizon, from every forecast origin with at least a year of history.

    Each actual's predictions are computed in one window pass, so the cost does not grow with the number of origins.
    """
    series_window = Window.partitionBy(*panel.keys).orderBy("_month")
    last_value_cols = {
        f"_carried_{horizon}": F.last(panel.target, ignorenulls=True).over(
            series_window.rangeBetween(Window.unboundedPreceding, -horizon)
        )
        for horizon in horizons
    }
    seasonal_naive = F.max(panel.target).over(
        series_window.rangeBetween(-SEASON_MONTHS, -SEASON_MONTHS)
    )
    scores = [
        F.struct(
            F.add_months(panel.day, -horizon).alias("origin_date"),
            F.lit(horizon).alias("horizon"),
            F.lit(model).alias("model"),
            *accuracy_metrics(panel.target, F.col(prediction_col)),
        )
        for horizon in horizons
        for model, prediction_col in zip(
            BASELINES, (f"_carried_{horizon}", "_seasonal")
        )
    ]
    first_origin = F.add_months(day_literal(panel.first_date), SEASON_MONTHS - 1)
    last_origin = day_literal(panel.months_before_end(max(horizons)))
    return (
        panel.current(panel.series)
        .rows.withColumn("_month", month_index(panel.day))
        .withColumns({**last_value_cols, "_seasonal": seasonal_naive})
        .groupBy(panel.day)
        .agg(F.inline(F.array(*scores)))
        .where(
            F.col("origin_date").between(first_origin, last_origin)
            & (F.col("n_pairs") > 0)
        )
        .drop(panel.roles.date)
    )
