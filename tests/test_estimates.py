"""Tests that compare results with no SQL equivalent against brute-force implementations."""

import numpy as np
import pandas as pd
import pytest

from shelfcast.jobs.summaries import update_key_counts
from shelfcast.operators.like_for_like import like_for_like_trend
from shelfcast.plans import demand, exploration
from shelfcast.sources.tables import demand_panel
from tests.helpers import assert_same_table, month, make_panel, read_pandas, values


@pytest.fixture(params=["small_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_demand_index_matches_least_squares_solution(spark, data_dir):
    rows = read_pandas(data_dir, "demand_panel").sort_values("row_id")
    sales = rows.drop_duplicates(["agency", "sku", "date"], keep="last").query(
        "volume > 0"
    )
    date_dummies = pd.get_dummies(sales["date"]).iloc[:, 1:]
    design = np.hstack(
        [date_dummies, pd.get_dummies(sales.groupby(["agency", "sku"]).ngroup())]
    ).astype(float)
    effects = np.linalg.lstsq(design, np.log(sales["volume"]))[0][
        : date_dummies.shape[1]
    ]

    trend = demand.like_for_like_trend(spark, data_dir)
    assert values(trend, "demand_index", "date") == pytest.approx(
        [1, *np.exp(effects)], rel=1e-8
    )
    assert values(trend, "n_series", "date") == sales.groupby("date").size().tolist()


def test_demand_index_is_null_for_dates_disconnected_from_base_period(spark):
    panel = make_panel(
        spark, {"A": [2, 4, 0, 0, 0], "B": [0, 10, 30, 0, 0], "C": [0, 0, 0, 5, 6]}
    )
    assert values(like_for_like_trend(panel), "demand_index", "date") == pytest.approx(
        [1, 2, 6, None, None]
    )


def test_approx_percentiles_are_within_rank_tolerance(spark, data_dir):
    non_null = read_pandas(data_dir, "demand_panel").dropna(subset="volume")
    groups = {
        ("product", sku): rows["volume"] for sku, rows in non_null.groupby("sku")
    } | {("all", "*"): non_null["volume"]}
    estimates = exploration.approx_volume_percentiles(spark, data_dir).collect()
    assert len(estimates) == 9 * len(groups)
    for row in estimates:
        volumes = groups[row.scope, row.sku].to_numpy()
        rank = len(volumes) * row.pct / 100
        tolerance = len(volumes) / 1000 + 1
        assert row.n_values == len(volumes) and row.estimate in volumes
        assert (volumes < row.estimate).sum() <= rank + tolerance
        assert (volumes <= row.estimate).sum() >= rank - tolerance


def test_approx_key_cardinality_is_within_tolerance(spark, data_dir):
    rows = read_pandas(data_dir, "demand_panel")
    estimates = exploration.approx_key_cardinality(spark, data_dir).collect()
    assert sorted(row.date for row in estimates) == sorted(set(rows["date"]))
    for row in estimates:
        sales = rows[
            rows["date"].between(month(-11, row.date), row.date) & (rows["volume"] > 0)
        ]
        exact_counts = [
            len(sales.drop_duplicates(keys))
            for keys in ("agency", "sku", ["agency", "sku"])
        ]
        assert row.n_rows == len(sales)
        assert [row.n_stores, row.n_products, row.n_series] == pytest.approx(
            exact_counts, rel=0.05, abs=2
        )


def test_incremental_key_counts_match_full_recompute(spark, awkward_dir, tmp_path):
    panel = demand_panel(spark, awkward_dir)
    update_key_counts(panel.where(panel.day < panel.last_date), tmp_path / "stepwise")
    incremental_df = update_key_counts(
        panel.where(panel.day == panel.last_date), tmp_path / "stepwise"
    )
    assert_same_table(incremental_df, update_key_counts(panel, tmp_path / "at-once"))
