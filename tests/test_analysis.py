"""Tests for splits, baselines, metrics and descriptive statistics on inputs small enough to check by hand."""

from datetime import date

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfcast import BoosterSettings, FeatureSettings, Panel, TrainingSettings
from shelfcast.functions import metrics
from shelfcast.operators import (
    baselines,
    completion,
    distribution,
    series,
    spikes,
    splits,
)
from shelfcast.operators.intermittent import intermittent_forecast
from shelfcast.sources.tables import demand_panel, order_lines
from tests.helpers import (
    GOLDEN_VOLUMES,
    assert_same_table,
    collect_by_key,
    make_df,
    month,
    make_panel,
    values,
)


def count_rows_by_split(df):
    return dict(df.groupBy("split").count().collect())


def test_temporal_split_sizes(spark):
    panel = make_panel(spark, {"A": [1] * 60})
    assert count_rows_by_split(splits.temporal_split(panel)) == {
        "train": 48,
        "val": 4,
        "test": 4,
        "set_aside": 4,
    }
    assert count_rows_by_split(
        splits.temporal_split(panel, horizon=0, val_size=2, test_size=0)
    ) == {"train": 58, "val": 2}


def test_temporal_split_raises_without_train_dates(spark):
    with pytest.raises(ValueError, match="no train date"):
        splits.temporal_split(make_panel(spark, {"A": [1] * 12}))


@given(
    st.sets(st.integers(0, 80)), st.integers(0, 6), st.integers(0, 6), st.integers(0, 6)
)
def test_split_boundaries_count_dates_not_months(
    month_offsets, horizon, val_size, test_size
):
    calendar = [month(offset) for offset in sorted(month_offsets)]
    split = splits.DateSplit.of(calendar, horizon, val_size, test_size)
    end_dates = (split.test_end, split.val_end, split.train_end)
    n_after = [sum(day > (end or date.min) for day in calendar) for end in end_dates]
    assert n_after == [
        min(n, len(calendar))
        for n in (horizon, horizon + test_size, horizon + test_size + val_size)
    ]


def test_baseline_comparison_metrics(spark):
    scores = collect_by_key(
        baselines.baseline_comparison(make_panel(spark, {"A": GOLDEN_VOLUMES["A"]})),
        "model",
    )
    assert list(scores["last_value"][1:]) == pytest.approx(
        [4, 1, 2.75, 3.840573, 1.5, 1.0]
    )
    assert list(scores["seasonal_naive"][1:]) == pytest.approx(
        [4, 1, 4.0, 4.582576, 2.0, 1.454545]
    )


def test_last_value_ignores_nulls(spark):
    predictions = baselines.baseline_predictions(
        make_panel(spark, {"A": [4, 7, None, 1, 1, 1, 1]})
    )
    assert predictions.select("last_value", "seasonal_naive").distinct().collect() == [
        (7, None)
    ]


@pytest.mark.parametrize("last_day", ["2020-03-31", "2021-12-31"])
def test_sparse_baselines_match_zero_filled_panel(spark, awkward_dir, last_day):
    sales = completion.aggregate_monthly_sales(
        order_lines(spark, awkward_dir).where(F.col("date") <= last_day)
    )
    actual_df = baselines.zero_filled_predictions(sales)
    expected_df = baselines.baseline_predictions(
        Panel(completion.zero_fill_missing_months(sales))
    )
    assert_same_table(actual_df, expected_df.select(*actual_df.columns))


def test_wape_variants_differ_for_zero_demand(spark):
    y_true, y_pred = F.col("y"), F.col("p")
    df = make_df(spark, [(0, 1), (0, 2), (5, None)], "y double, p double")
    assert list(
        df.agg(
            metrics.wape(y_true, y_pred), metrics.wape_epsilon(y_true, y_pred)
        ).first()
    ) == pytest.approx([3, 3e9])


def test_zero_runs_and_spikes(spark):
    panel = make_panel(spark, GOLDEN_VOLUMES)
    assert values(series.compute_intermittency(panel), "max_zero_streak", "sku") == [
        3,
        18,
        0,
        0,
    ]
    stats = (
        spikes.spike_stats(panel)
        .orderBy("sku")
        .select("iqr", "median_volume", "n_spikes")
    )
    assert stats.collect() == [(4.75, 0.5, 0), (0, 0, 0), (2.5, 11.5, 1), (0, 5, 0)]


def test_series_length_over_long_date_range(spark):
    rows = [
        ("S1", "A", month(offset), 1.0) for offset in (0, 0, 63, 64, 128, 128, 4000)
    ] + [("S1", "B", None, 1.0)]
    panel = Panel(
        make_df(spark, rows, "agency string, sku string, date date, volume double")
    )
    assert series.lengths(panel).orderBy("sku").select(
        "n_rows", "n_months"
    ).collect() == [(7, 5), (1, 0)]


def test_histogram_widens_range_for_constant_values(spark):
    bins = distribution.histogram(spark.range(3), F.lit(60), 4).orderBy("bin").collect()
    assert bins == [
        (1, 59.5, 59.75, 0),
        (2, 59.75, 60, 0),
        (3, 60, 60.25, 3),
        (4, 60.25, 60.5, 0),
    ]


def test_fill_month_gaps_is_idempotent(spark, awkward_dir):
    filled_df = completion.fill_month_gaps(demand_panel(spark, awkward_dir)).drop(
        "added"
    )
    assert_same_table(
        completion.fill_month_gaps(Panel(filled_df)),
        filled_df.withColumn("added", F.lit(False)),
    )


def test_intermittent_smoothing(spark):
    rows = collect_by_key(
        intermittent_forecast(
            make_panel(spark, {"A": [0, 10, 0, None, 20], "B": [0, -1], "C": [3, 4]})
        ),
        "sku",
    )
    assert list(rows["A"][3:]) == pytest.approx([0.91, 11, 10.01])
    assert rows["B"][3:] == (0, None, 0)
    assert "C" not in rows


@pytest.mark.parametrize(
    ("kind", "setting"),
    [
        (TrainingSettings, {"target_transform": "sqrt"}),
        (TrainingSettings, {"horizons": (1, 1)}),
        (TrainingSettings, {"horizons": (0,)}),
        (FeatureSettings, {"lags": (-1,)}),
        (FeatureSettings, {"rolling_stats": ("median",)}),
        (BoosterSettings, {"trees": 0}),
    ],
)
def test_rejects_invalid_settings(kind, setting):
    with pytest.raises(ValueError, match=next(iter(setting))):
        kind(**setting)
