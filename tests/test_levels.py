"""Tests for the accuracy of forecasts aggregated to store, product and total level."""

import re

from shelfcast.operators.accuracy import accuracy_by_level
from shelfcast.sources.tables import FORECAST_SCHEMA
from tests.helpers import get_final_plan, make_df, month, make_panel


def test_series_level_is_scored_without_grouping_by_series(spark):
    forecasts = make_df(
        spark,
        [(1, "S1", "A", month(0), 1, 5), (1, "S1", "B", month(0), 1, 5)] * 2,
        FORECAST_SCHEMA,
    )
    scores = accuracy_by_level(forecasts, make_panel(spark, {"A": [2], "B": [6]}))
    per_sku = (1, 2, 2.0, 0.5)
    rollup = (1, 1, 2.0, 0.25)
    assert sorted(scores.collect()) == [
        ("product", *per_sku),
        ("series", *per_sku),
        ("store", *rollup),
        ("total", *rollup),
    ]
    assert re.search("Expand .*", get_final_plan(scores))[0].count("y_pred") == 3 + 1
