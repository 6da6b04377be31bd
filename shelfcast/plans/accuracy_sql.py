"""DuckDB reference SQL for the accuracy queries."""

from shelfcast.plans.common_sql import (
    CURRENT_PANEL,
    FIRST_DATE,
    LAST_DATE,
    LONGEST_ZERO_RUNS,
    SEGMENT,
    plus_months,
    scorecard,
    wape,
)
from shelfcast.plans.demand_sql import PANEL_FROM_ORDER_LINES

_ACTUALS = (
    f"(SELECT agency, sku, date, volume FROM {CURRENT_PANEL} WHERE volume IS NOT NULL)"
)
_FORECASTS = "(SELECT DISTINCT *, forecast_date AS date FROM issued_forecasts WHERE y_pred IS NOT NULL)"
_PAIRS = f"(SELECT * FROM {_FORECASTS} JOIN {_ACTUALS} USING (agency, sku, date))"
_ERRORS = f"avg(abs(y_pred - volume)) AS mae, {wape('volume', 'y_pred')} AS wape"
_UNPIVOT_MODELS = (
    "UNPIVOT INCLUDE NULLS (prediction FOR model IN (last_value, seasonal_naive))"
)
_CUTOFF = plus_months(LAST_DATE, -4)


def _series_join_condition(left: str, right: str) -> str:
    return f"{left}.agency = {right}.agency AND {left}.sku = {right}.sku"


BASELINE_PREDICTIONS = f"""
WITH carried AS (
    SELECT agency, sku, last(volume ORDER BY date, row_id) AS volume
    FROM demand_panel WHERE date <= {_CUTOFF} AND volume IS NOT NULL GROUP BY ALL
)
SELECT test.row_id, test.agency, test.sku, test.date, date_diff('month', {_CUTOFF}, test.date)::INT AS horizon,
       test.volume, carried.volume AS last_value, seasonal.volume AS seasonal_naive
FROM demand_panel AS test
LEFT JOIN carried ON {_series_join_condition("test", "carried")}
LEFT JOIN {CURRENT_PANEL} AS seasonal
  ON {_series_join_condition("test", "seasonal")} AND seasonal.date = {plus_months("test.date", -12)}
WHERE test.date > {_CUTOFF}
"""

BASELINE_COMPARISON = " UNION ALL ".join(
    f"SELECT '{model}' AS model, count(*) AS n_test_rows, {scorecard('volume', model)} FROM ({BASELINE_PREDICTIONS})"
    for model in ("last_value", "seasonal_naive")
)

ORDER_LINES_BASELINES = f"""
WITH predictions AS (
    SELECT sku, volume, nth_value(volume, 5) OVER newest_first AS last_value,
           lead(volume, 12) OVER newest_first AS seasonal_naive
    FROM ({PANEL_FROM_ORDER_LINES})
    WINDOW newest_first AS (
        PARTITION BY agency, sku ORDER BY date DESC ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING
    )
    QUALIFY row_number() OVER newest_first <= 4
)
SELECT sku, model, count(*) AS n_test_rows, {scorecard("volume", "prediction")}
FROM predictions {_UNPIVOT_MODELS} GROUP BY sku, model
"""

ROLLING_ORIGIN_BACKTEST = f"""
WITH actuals AS {_ACTUALS},
targets AS (
    SELECT *, {plus_months("date", "-horizon")} AS origin_date
    FROM (SELECT *, unnest([1, 2, 3, 4]) AS horizon FROM actuals)
),
predictions AS (
    SELECT origin_date, horizon, targets.volume, carried.volume AS last_value, seasonal.volume AS seasonal_naive
    FROM targets
    ASOF LEFT JOIN actuals AS carried ON {_series_join_condition("targets", "carried")} AND carried.date <= origin_date
    LEFT JOIN actuals AS seasonal
      ON {_series_join_condition("targets", "seasonal")} AND seasonal.date = {plus_months("targets.date", -12)}
    WHERE origin_date BETWEEN {plus_months(FIRST_DATE, 11)} AND {_CUTOFF}
)
SELECT origin_date, horizon, model, count(*) AS n_pairs, {_ERRORS}
FROM predictions UNPIVOT (y_pred FOR model IN (last_value, seasonal_naive)) GROUP BY origin_date, horizon, model
"""

HORIZON_METRICS = f"""
WITH per_horizon AS (
    SELECT run_id, horizon::VARCHAR AS horizon, count(*) AS n_pairs, {_ERRORS} FROM {_PAIRS} GROUP BY 1, 2
)
SELECT * FROM per_horizon
UNION ALL
SELECT run_id, 'overall', sum(n_pairs)::BIGINT, avg(mae), avg(wape) FROM per_horizon GROUP BY run_id
"""

FORECAST_SCORECARD = f"""
WITH newest AS (SELECT agency, sku, date, horizon, arg_max(y_pred, run_id) AS y_pred FROM {_FORECASTS} GROUP BY ALL)
SELECT date AS forecast_date, horizon, count(*) AS n_actuals, {scorecard("volume", "y_pred")}
FROM {_ACTUALS}
JOIN (SELECT DISTINCT forecast_date AS date, horizon FROM issued_forecasts) USING (date)
LEFT JOIN newest USING (agency, sku, date, horizon)
GROUP BY date, horizon
"""

FORECASTS_VS_BASELINES = f"""
WITH actuals AS {_ACTUALS}, pairs AS (SELECT *, {plus_months("date", "-horizon")} AS origin FROM {_PAIRS})
SELECT run_id, horizon, count(*) AS n_pairs, {wape("pairs.volume", "y_pred")} AS model_wape,
       {wape("pairs.volume", "carried.volume")} AS last_value_wape,
       {wape("pairs.volume", "seasonal.volume")} AS seasonal_wape
FROM pairs
ASOF JOIN actuals AS carried ON {_series_join_condition("pairs", "carried")} AND carried.date <= origin
JOIN actuals AS seasonal ON {_series_join_condition("pairs", "seasonal")} AND seasonal.date = {plus_months("pairs.date", -12)}
GROUP BY run_id, horizon
"""

ACCURACY_BY_SEGMENT = f"""
SELECT {SEGMENT} AS segment, horizon, count(DISTINCT (agency, sku)) AS n_series, count(*) AS n_pairs,
       avg(abs(y_pred - volume)) AS mae, avg(y_pred - volume) AS bias, {wape("volume", "y_pred")} AS wape
FROM {_PAIRS} LEFT JOIN {LONGEST_ZERO_RUNS} USING (agency, sku) GROUP BY 1, 2
"""

_TOTALS_BY_GRAIN = " UNION ALL ".join(
    f"""SELECT '{grain}' AS grain, horizon, sum(y_pred) AS y_pred, sum(volume) AS volume
    FROM pairs GROUP BY {", ".join(["run_id", "date", "horizon", *keys])}"""
    for grain, keys in {
        "series": ["agency", "sku"],
        "store": ["agency"],
        "product": ["sku"],
        "total": [],
    }.items()
)
ACCURACY_BY_LEVEL = f"""
WITH pairs AS {_PAIRS}
SELECT grain, horizon, count(*) AS n_cells, {_ERRORS} FROM ({_TOTALS_BY_GRAIN}) GROUP BY grain, horizon
"""

WORST_STORES_PER_PRODUCT = f"""
SELECT sku, row_number() OVER (PARTITION BY sku ORDER BY abs_error DESC, agency)::INT AS place, agency, n_pairs,
       abs_error, abs_error / nullif(sum(abs_error) OVER (PARTITION BY sku), 0) AS error_share
FROM (
    SELECT sku, agency, count(*) AS n_pairs, round(sum(abs(y_pred - volume)), 4) AS abs_error
    FROM {_PAIRS} GROUP BY ALL
)
QUALIFY place <= 5
"""

BIASED_SERIES = f"""
SELECT agency, sku, count(*) AS n_months, avg(y_pred - volume) AS bias,
       round(sum(y_pred - volume) / nullif(avg(abs(y_pred - volume)), 0), 6) AS tracking_signal
FROM (SELECT * FROM {_PAIRS} QUALIFY run_id = max(run_id) OVER (PARTITION BY agency, sku, date))
GROUP BY agency, sku HAVING abs(tracking_signal) > 4
"""

FORECAST_REVISIONS = f"""
WITH revised AS (
    SELECT later.*, earlier.y_pred AS y_earlier
    FROM {_FORECASTS} AS later ASOF JOIN {_FORECASTS} AS earlier
      ON {_series_join_condition("later", "earlier")} AND later.date = earlier.date AND later.run_id > earlier.run_id
),
moves AS (
    SELECT run_id, count(*) AS n_revised, {wape("y_earlier", "y_pred")} AS relative_change FROM revised GROUP BY run_id
),
errors AS (
    SELECT run_id, count(*) AS n_known, {wape("volume", "y_earlier")} AS wape_before,
           {wape("volume", "y_pred")} AS wape_after
    FROM revised JOIN {_ACTUALS} USING (agency, sku, date) GROUP BY run_id
)
SELECT moves.*, coalesce(n_known, 0) AS n_pairs, wape_before, wape_after FROM moves LEFT JOIN errors USING (run_id)
"""

FORECAST_INTERVALS = f"""
WITH spread AS (
    SELECT horizon, quantile_cont(ln(1 + volume) - ln(1 + y_pred), [0.1, 0.9]) AS q
    FROM {_PAIRS} WHERE y_pred >= 0 AND volume >= 0 GROUP BY horizon
)
SELECT run_id, agency, sku, forecast_date, horizon, y_pred,
       if(q IS NULL, NULL, greatest((1 + y_pred) * exp(q[1]) - 1, 0)) AS y_low,
       if(q IS NULL, NULL, greatest((1 + y_pred) * exp(q[2]) - 1, 0)) AS y_high
FROM {_FORECASTS} LEFT JOIN spread USING (horizon)
WHERE y_pred >= 0 AND forecast_date > {LAST_DATE}
"""
