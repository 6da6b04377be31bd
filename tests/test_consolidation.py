"""Tests for per-month source precedence and the consolidation query plan."""

import pytest

from shelfcast.operators.consolidation import consolidate
from tests.helpers import get_final_plan, make_panel


@pytest.mark.parametrize("max_rows", [2, 1000])
def test_aggregates_history_before_shuffle_only_when_skewed(
    spark, split_groups_above, max_rows
):
    split_groups_above(max_rows)
    covariates = dict.fromkeys(
        ["price_regular", "price_actual", "discount_in_percent"], [1] * 4
    )
    history, staged, uploads = (
        make_panel(spark, {"A": [n] * n}, **covariates) for n in (2, 3, 4)
    )
    withdrawal_exprs = [
        "*",
        "1 AS update_id",
        "timestamp(date) AS reported_at",
        "true AS withdrawn",
    ]
    uploads_df = uploads.rows.selectExpr(
        "*", "'a.csv' AS file_name", "row_id AS line_no"
    )
    result_df = consolidate(
        history,
        history.rows.where("row_id = 0").selectExpr(*withdrawal_exprs),
        staged.rows,
        uploads_df,
    )
    assert result_df.orderBy("date").select("source", "volume").collect() == [
        ("history", 2),
        ("staging", 3),
        ("upload", 4),
    ]
    assert ("max_by" in get_final_plan(result_df)) == (max_rows == 2)
