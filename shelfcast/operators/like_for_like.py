"""A demand index that is not distorted by series starting, ending or pausing.

Fits ln(volume) = series fixed effect + month effect by least squares. Demeaning each series removes
its fixed effect (the within estimator) and leaves one normal equation per month. Spark sums those
equations over all series, so the size of the system solved on the driver depends only on the calendar.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.operators.panel import Panel

_INDEX_SCHEMA = pa.schema(
    [("date", pa.date32()), ("n_series", pa.int64()), ("demand_index", pa.float64())]
)


def _build_normal_equations(panel: Panel) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return monthly series counts, monthly sums of demeaned log volumes, and the month coupling matrix."""
    epoch_days = np.array(panel.calendar, dtype="datetime64[D]").astype(np.int64)
    n_months = len(epoch_days)

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((n_months, n_months + 2))
        for batch in batches:
            sales = batch["sales"]
            series_idx = np.repeat(
                np.arange(len(sales)), sales.value_lengths().to_numpy()
            )
            sale_days, log_volume = (
                field.to_numpy() for field in sales.flatten().flatten()
            )
            month_idx = np.searchsorted(epoch_days, sale_days)
            incidence = np.zeros((len(sales), n_months))
            incidence[series_idx, month_idx] = 1
            series_lengths = incidence.sum(axis=1)
            series_means = (
                np.bincount(series_idx, log_volume, len(sales)) / series_lengths
            )
            sums[:, 0] += incidence.sum(axis=0)
            sums[:, 1] += np.bincount(
                month_idx, log_volume - series_means[series_idx], n_months
            )
            sums[:, 2:] += incidence.T @ (incidence / series_lengths[:, None])
        nonzero_idx = np.flatnonzero(sums)
        yield pa.record_batch(
            {"cell": nonzero_idx, "amount": sums.ravel()[nonzero_idx]}
        )

    sale = F.struct(
        F.unix_date(panel.day).alias("day"), F.log(panel.target).alias("log_volume")
    )
    totals = (
        panel.current(panel.series)
        .rows.where(panel.target > 0)
        .groupBy(*panel.keys)
        .agg(F.collect_list(sale).alias("sales"))
        .select("sales")
        .mapInArrow(compute_partial_sums, "cell bigint, amount double")
        .groupBy("cell")
        .agg(F.sum("amount").alias("amount"))
        .toArrow()
    )
    equations = np.zeros((n_months, n_months + 2))
    equations.flat[totals["cell"].to_numpy()] = totals["amount"].to_numpy()
    return equations[:, 0], equations[:, 1], equations[:, 2:]


def _find_connected_months(start: int, coupling: np.ndarray) -> np.ndarray:
    """Return the indices of the other months reachable from ``start`` through shared series."""
    visited = np.arange(len(coupling)) == start
    while (
        (expanded := visited | (coupling[visited] > 0).any(axis=0)) != visited
    ).any():
        visited = expanded
    return np.setdiff1d(np.flatnonzero(visited), [start])


def like_for_like_trend(panel: Panel) -> DataFrame:
    """Return the series count and demand index for each month with sales, using the first as the base month.

    The index is null for months that are not reachable from the base month through shared series.
    """
    n_series, demeaned_sums, coupling = _build_normal_equations(panel)
    active_months = np.flatnonzero(n_series)
    month_effects = np.full(len(n_series), np.nan)
    if len(active_months):
        connected_months = _find_connected_months(active_months[0], coupling)
        normal_matrix = (np.diag(n_series) - coupling)[
            np.ix_(connected_months, connected_months)
        ]
        month_effects[active_months[0]] = 0.0
        month_effects[connected_months] = np.linalg.solve(
            normal_matrix, demeaned_sums[connected_months]
        )
    columns = [
        [panel.calendar[month_idx] for month_idx in active_months],
        n_series[active_months].astype(np.int64),
        pa.array(np.exp(month_effects[active_months]), from_pandas=True),
    ]
    return panel.spark.createDataFrame(pa.table(columns, schema=_INDEX_SCHEMA))
