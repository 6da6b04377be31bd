"""Test monitoring and demand queries on small tables against hand-calculated results."""

import math
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfcast.plans import accuracy, demand, exploration, maintenance
from shelfcast.sources.tables import (
    FORECAST_SCHEMA,
    PANEL_SCHEMA,
    RUN_SCHEMA,
    table_path,
)
from tests.helpers import month


def series(agency, sku, volumes, start=0, **covariates):
    """Build panel rows for one series over consecutive months."""
    return [
        {"agency": agency, "sku": sku, "date": month(start + offset), "volume": volume}
        | {name: values[offset] for name, values in covariates.items()}
        for offset, volume in enumerate(volumes)
    ]


@pytest.fixture
def result_of(spark, tmp_path):
    """Return a function that runs a query on the given panel rows, forecasts and model runs.

    Forecasts are (run, agency, sku, month, horizon, y_pred) tuples.
    """

    def write_table(name, schema, rows):
        spark_schema = StructType.fromDDL(schema)
        records = [
            row if isinstance(row, dict) else dict(zip(spark_schema.names, row))
            for row in rows
        ]
        pq.write_table(
            pa.Table.from_pylist(records, to_arrow_schema(spark_schema)),
            table_path(tmp_path, name),
        )

    def run_query(query, panel=(), forecasts=(), runs=()):
        write_table(
            "demand_panel",
            PANEL_SCHEMA,
            [{"row_id": row_id, **row} for row_id, row in enumerate(panel)],
        )
        write_table(
            "issued_forecasts",
            FORECAST_SCHEMA,
            [(*row[:3], month(row[3]), *row[4:]) for row in forecasts],
        )
        write_table("model_runs", RUN_SCHEMA, runs)
        rows = query(spark, str(tmp_path)).collect()
        return sorted(
            tuple(round(v, 6) if isinstance(v, float) else v for v in row)
            for row in rows
        )

    return run_query


# One month of data. The errors are +2 and -4 in store S1, and +6 in S2, where the initial volume of 99 was corrected.
ONE_MONTH_ACTUALS = (
    series("S1", "A", [10])
    + series("S1", "B", [20])
    + series("S2", "A", [99])
    + series("S2", "A", [10])
)
ONE_MONTH_FORECASTS = [
    (1, "S1", "A", 0, 1, 12),
    (1, "S1", "B", 0, 1, 16),
    *[(1, "S2", "A", 0, 1, 16)] * 2,
]


def test_errors_cancel_at_higher_aggregation_levels(result_of):
    assert result_of(
        accuracy.accuracy_by_level, ONE_MONTH_ACTUALS, ONE_MONTH_FORECASTS
    ) == [
        ("product", 1, 2, 6, 0.3),
        ("series", 1, 3, 4, 0.3),
        ("store", 1, 2, 4, 0.2),
        ("total", 1, 1, 4, 0.1),
    ]


def test_worst_stores_are_ranked_with_share_of_product_error(result_of):
    assert result_of(
        accuracy.worst_stores_per_product, ONE_MONTH_ACTUALS, ONE_MONTH_FORECASTS
    ) == [
        ("A", 1, "S2", 1, 6, 0.75),
        ("A", 2, "S1", 1, 2, 0.25),
        ("B", 1, "S1", 1, 4, 1),
    ]


def test_scorecard_uses_latest_run_and_counts_actuals_without_forecasts(result_of):
    panel = (
        series("S1", "A", [10])
        + series("S1", "B", [20])
        + series("S1", "C", [5])
        + series("S1", "D", [5])
    )
    forecasts = [(1, "S1", "A", 0, 1, 99), (2, "S1", "A", 0, 1, 15)]
    forecasts += [(1, "S1", "B", 0, 1, 5), (2, "S1", "B", 0, 1, None)]
    rmse = round(math.sqrt((5**2 + 15**2) / 2), 6)
    smape = (10 / 25 + 30 / 25) / 2
    scorecard = result_of(accuracy.forecast_scorecard, panel, forecasts)
    assert scorecard == [(month(0), 1, 4, 0.5, 10, rmse, smape, 0.666667)]


def test_errors_by_segment(result_of):
    panel = (
        series("S1", "A", [4] * 13)
        + series("S1", "B", [0] + [8] * 12)
        + series("S1", "C", [0] * 13)
    )
    forecasts = [
        (1, "S1", "A", 12, 1, 5),
        (1, "S1", "A", 11, 1, 1),
        (1, "S1", "B", 12, 1, 6),
        (1, "S1", "C", 12, 1, 3),
    ]
    assert result_of(accuracy.accuracy_by_segment, panel, forecasts) == [
        ("dormant", 1, 1, 1, 3, 3, 3),
        ("intermittent", 1, 1, 1, 2, -2, 0.25),
        ("regular", 1, 1, 2, 2, -1, 0.5),
    ]


def test_run_is_compared_with_both_baselines_on_same_months(result_of):
    # The last known volume as of two months earlier is 14, and the prior-year volume is 5.
    # Month 11 has no prior-year value.
    panel = series("S1", "A", [5, 1, 1, 1, 1, 1, 1, 1, 1, 14, None, 1, 20])
    forecasts = [(1, "S1", "A", 12, 2, 22), (1, "S1", "A", 11, 2, 50)]
    assert result_of(accuracy.forecasts_vs_baselines, panel, forecasts) == [
        (1, 2, 1, 0.1, 0.3, 0.75)
    ]


def test_backtest_on_sixteen_months_has_one_origin(result_of):
    # Volume rises by 1 per month, so the last-value error equals the horizon and the seasonal naive error is 12.
    assert result_of(
        accuracy.rolling_origin_backtest, series("S1", "A", range(16))
    ) == [
        (month(11), horizon, model, 1, error, round(error / (11 + horizon), 6))
        for horizon in (1, 2, 3, 4)
        for model, error in (("last_value", horizon), ("seasonal_naive", 12))
    ]


def test_only_persistent_bias_is_reported(result_of):
    errors = {
        "over": [2, 2, 2, 2, 2, -2],
        "always_over": [1, 2, 3, 1, 2, 3],
        "under": [-4, -4, -4, -4, -4, 0],
    }
    panel = [row for sku in errors for row in series("S1", sku, [10] * 6)]
    forecasts = [
        (1, "S1", sku, offset, 1, 10 + error)
        for sku in errors
        for offset, error in enumerate(errors[sku])
    ]
    assert result_of(accuracy.biased_series, panel, forecasts) == [
        ("S1", "always_over", 6, 2, 6),
        ("S1", "under", 6, -3.333333, -6),
    ]


def test_revisions_are_measured_against_previous_run(result_of):
    forecasts = [
        (1, "S1", "A", 0, 2, 20),
        (2, "S1", "A", 0, 1, 12),
        (1, "S1", "A", 1, 3, 20),
        (2, "S1", "A", 1, 2, 22),
    ]
    assert result_of(
        accuracy.forecast_revisions, series("S1", "A", [10]), forecasts
    ) == [(2, 2, 0.25, 1, 1, 0.2)]


def test_prediction_intervals_use_past_residuals_per_horizon(result_of):
    # The residuals are ln(1) and ln(1024), so their 10th and 90th percentiles are ln(2) and ln(512).
    forecasts = [
        (1, "S1", "A", 0, 1, 0),
        (1, "S1", "A", 1, 1, 0),
        (2, "S1", "A", 2, 1, 9),
        (2, "S1", "A", 3, 2, 9),
    ]
    assert result_of(
        accuracy.forecast_intervals, series("S1", "A", [0, 1023]), forecasts
    ) == [
        (2, "S1", "A", month(2), 1, 9, 19, 5119),
        (2, "S1", "A", month(3), 2, 9, None, None),
    ]


def test_covariate_shift_is_max_distance_between_cdfs(result_of):
    # All earlier volumes are at most 4, compared with 25% of the recent volumes.
    shifts = result_of(
        demand.covariate_shift, series("S1", "A", [1, 2, 3, 4] + [2] * 3 + [6] * 9)
    )
    assert shifts[-1] == ("volume", 4, 12, 2.5, 5, 0.75)
    assert [row[1:] for row in shifts[:-1]] == [(0, 0, None, None, None)] * 5


def test_covariate_shift_returns_all_six_measures_for_empty_panel(result_of):
    assert [row[1:] for row in result_of(demand.covariate_shift)] == [
        (0, 0, None, None, None)
    ] * 6


def test_uplift_compares_promoted_and_non_promoted_months_within_series(result_of):
    # The quartiles of S1 are 10 and 20, so its threshold is 50. S2 has no non-promoted month to use as a baseline.
    panel = series(
        "S1", "A", [8, 10, 12, 20, 60], discount_in_percent=[0, None, 0, 5, 50]
    )
    panel += series("S2", "A", [1000], discount_in_percent=[5])
    assert result_of(demand.promotion_effect, panel) == [("A", 3, 3, 1, 0, 4)]


def test_winsorization_cap_is_computed_without_last_eight_months(result_of):
    # The quartiles of 1 to 5 are 2 and 4, so the cap is 10.
    rows = result_of(
        demand.winsorize_series,
        series("S1", "A", [1, 2, 3, 4, 5, 10, 11, 900, None, -3, 1, 1, 1]),
    )
    assert {row[5] for row in rows} == {10}
    assert [row[6:] for row in rows[5:10]] == [
        (10, False),
        (10, True),
        (10, True),
        (None, False),
        (-3, False),
    ]


def test_assortment_depth_effect_is_within_series_slope(result_of):
    # When two other products are sold, ln(1 + volume) of A falls from 3 to 2.
    panel = (
        series("S1", "A", [math.expm1(3), math.expm1(2)])
        + series("S1", "B", [0, 5])
        + series("S1", "C", [0, 5])
    )
    assert result_of(demand.assortment_depth_effect, panel) == [
        ("A", 1, 2, 1, -0.5),
        ("B", 1, 1, 2, None),
        ("C", 1, 1, 2, None),
    ]


def test_missing_months_are_grouped_into_spans(result_of):
    panel = (
        series("S1", "A", [1] * 8)
        + series("S1", "B", [1], start=2)
        + series("S1", "B", [None], start=6)
    )
    assert result_of(exploration.missing_month_spans, panel) == [
        ("S1", "B", "early_end", month(7), month(7), 1),
        ("S1", "B", "late_start", month(0), month(1), 2),
        ("S1", "B", "pause", month(3), month(5), 3),
    ]


def test_runs_are_validated_against_manifests(result_of):
    # The manifest of run 2 is intentionally truncated JSON.
    finished_at = datetime(2020, 1, 5)
    runs = [
        (1, finished_at, '{"horizons": [1, 2, 2]}'),
        (2, None, '{"horizons": [1'),
        (3, finished_at, None),
    ]
    forecasts = [
        (1, "S1", "A", 0, 1, 5),
        *[(1, "S1", "A", 1, 2, 5)] * 3,
        (2, "S1", "A", 0, 1, 5),
    ]
    forecasts += [
        (1, "S1", "B", 0, 1, 5),
        (1, "S1", "B", 1, 2, None),
        (9, "S1", "A", 0, 1, 5),
    ]
    assert result_of(maintenance.run_manifest_audit, [], forecasts, runs) == [
        (1, True, True, "none", 2, 4, 2, 2, 1),
        (2, False, False, None, None, 1, 0, 1, None),
        (3, True, False, None, None, 0, 0, 0, None),
    ]
