"""Forecast accuracy metrics as aggregate expressions.

Error metrics use only rows that have both an actual and a prediction, and return null if there
are none.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Added to denominators to avoid division by zero.
EPSILON = 1e-9


def _absolute_error(actual: Column, predicted: Column) -> Column:
    return F.abs(predicted - actual)


def _sum_scored_demand(actual: Column, predicted: Column) -> Column:
    return F.sum(F.when(predicted.isNotNull(), F.abs(actual)))


def share(count: Column) -> Column:
    """Return an aggregated count as a fraction of the group's row count."""
    return F.try_divide(count, F.count("*"))


def total(value: Column) -> Column:
    """Return the sum of the non-null values, or 0 if there are none."""
    return F.coalesce(F.sum(value), F.lit(0.0))


def mae(actual: Column, predicted: Column) -> Column:
    """Return the mean absolute error."""
    return F.avg(_absolute_error(actual, predicted))


def rmse(actual: Column, predicted: Column) -> Column:
    """Return the root mean squared error."""
    error = predicted - actual
    return F.sqrt(F.avg(error * error))


def bias(actual: Column, predicted: Column) -> Column:
    """Return the mean error; positive values indicate over-forecasting."""
    return F.avg(predicted - actual)


def wape_from_totals(absolute_error: Column, demand: Column) -> Column:
    """Divide total absolute error by total demand, falling back to the total error when demand is 0."""
    return absolute_error / F.when(demand == 0, 1.0).otherwise(demand)


def wape(actual: Column, predicted: Column) -> Column:
    """Return the weighted absolute percentage error, or the total absolute error if all actuals are 0."""
    return wape_from_totals(
        F.sum(_absolute_error(actual, predicted)), _sum_scored_demand(actual, predicted)
    )


def wape_epsilon(actual: Column, predicted: Column, epsilon: float = EPSILON) -> Column:
    """Return WAPE with ``epsilon`` added to the denominator, heavily penalizing errors against all-zero actuals."""
    return F.sum(_absolute_error(actual, predicted)) / (
        _sum_scored_demand(actual, predicted) + epsilon
    )


def smape(actual: Column, predicted: Column, epsilon: float = EPSILON) -> Column:
    """Return the symmetric mean absolute percentage error, from 0 to 2. Rows where both values are 0 score 0."""
    return F.avg(
        2
        * _absolute_error(actual, predicted)
        / (F.abs(actual) + F.abs(predicted) + epsilon)
    )


def accuracy_metrics(actual: Column, predicted: Column) -> list[Column]:
    """Return the ``n_pairs``, ``mae`` and ``wape`` aggregates."""
    return [
        F.count(predicted - actual).alias("n_pairs"),
        mae(actual, predicted).alias("mae"),
        wape(actual, predicted).alias("wape"),
    ]


def scorecard_metrics(actual: Column, predicted: Column) -> list[Column]:
    """Return the ``mae``, ``rmse``, ``smape`` and epsilon-adjusted ``wape`` aggregates."""
    return [
        mae(actual, predicted).alias("mae"),
        rmse(actual, predicted).alias("rmse"),
        smape(actual, predicted).alias("smape"),
        wape_epsilon(actual, predicted).alias("wape"),
    ]
