"""Reference SQL for the expected results of the feature queries."""

from shelfcast.plans.common_sql import (
    COVARIATES,
    CURRENT_PANEL,
    FIRST_DATE,
    LAST_DATE,
    SERIES_ORDER,
    TRAIN_END,
    nth_last_date,
    plus_months,
)


def _rolling_aggregate(agg_expr: str, value_expr: str, window_size: int) -> str:
    frame = f"(series ROWS BETWEEN {window_size} PRECEDING AND 1 PRECEDING)"
    return f"if(count({value_expr}) OVER {frame} = {window_size}, {agg_expr} OVER {frame}, NULL)"


_IDS = "row_id, agency, sku, date"
_DISCOUNT = "if(discount_in_percent IS NULL, NULL, least(greatest(discount_in_percent, 0), 100))"
_CYCLICAL_MONTH = "sin(2 * pi() * month(date) / 12) AS month_sin, cos(2 * pi() * month(date) / 12) AS month_cos"
_TIME_INDEX = (
    f"(12 * (year(date) - year({FIRST_DATE})) + month(date) - 1)::INT AS time_idx"
)
_LABELS = ", ".join(f"lead(volume, {h}) OVER series AS y_h{h}" for h in (1, 2, 3, 4))
_LAGS = ", ".join(
    f"lag(volume, {k}) OVER series AS lag_{k}" for k in (1, 2, 3, 4, 6, 12)
)
_ROLLING = ", ".join(
    f"{_rolling_aggregate(f'{agg_func}(volume)', 'volume', window_size)} AS roll_{name}_{window_size}"
    for window_size in (3, 6, 12)
    for name, agg_func in (("mean", "avg"), ("std", "stddev_pop"))
)
_INTERMITTENCE = f"""
    (coalesce(lag(volume) OVER series, 0) = 0)::INT AS is_zero_lag1,
    {_rolling_aggregate("sum((volume = 0)::INT)", "volume", 3)}::INT AS zeros_last_3,
    {_rolling_aggregate("avg((volume > 0)::INT)", "volume", 12)} AS nonzero_rate_12,
    CASE WHEN lag(volume) OVER series IS NOT NULL AND lag(sale_place) OVER series IS NOT NULL
         THEN least(place - 1 - lag(sale_place) OVER series, 24) END::INT AS time_since_last_sale
"""
_PRICES = f"""
    lag(price_actual) OVER series AS price_lag1,
    {_rolling_aggregate("avg(price_actual)", "price_actual", 3)} AS price_roll_mean_3,
    (coalesce(lag({_DISCOUNT}) OVER series, 0) > 0)::INT AS has_discount_lag1,
    {_rolling_aggregate(f"avg({_DISCOUNT})", _DISCOUNT, 3)} AS discount_roll_mean_3
"""
_NUMBERED = f"""(
    SELECT *, max(if(volume > 0, place, NULL)) OVER ({SERIES_ORDER}) AS sale_place
    FROM (SELECT *, row_number() OVER ({SERIES_ORDER}) AS place FROM demand_panel)
)"""


def _profile(train_end: str) -> str:
    return f"""
    SELECT agency, sku,
           avg(volume) AS series_mean_train,
           if(count(volume) = count(*), stddev_pop(volume), NULL) AS series_std_train,
           count(*) FILTER (volume > 0) / count(*) AS series_nonzero_rate_train,
           coalesce(nullif(count(sale_place), 0), count(*))::INT AS series_age_train
    FROM {_NUMBERED} WHERE date <= {train_end} GROUP BY ALL
    """


def _features(train_end: str) -> str:
    return f"""
    SELECT * FROM (
        SELECT {_IDS}, price_regular, price_actual, {_DISCOUNT} AS discount_in_percent, holiday_days, mean_temp,
               {_CYCLICAL_MONTH}, quarter(date)::INT AS quarter, {_TIME_INDEX},
               {_LAGS}, {_ROLLING}, {_INTERMITTENCE}, {_PRICES}
        FROM {_NUMBERED} WINDOW series AS ({SERIES_ORDER})
    ) LEFT JOIN ({_profile(train_end)}) USING (agency, sku)
    """


CALENDAR_FEATURES = f"""
SELECT {_IDS}, year(date)::INT AS year, month(date)::INT AS month, quarter(date)::INT AS quarter,
       {_CYCLICAL_MONTH}, {_TIME_INDEX},
       CASE WHEN month(date) IN (12, 1, 2) THEN 'winter' WHEN month(date) <= 5 THEN 'spring'
            WHEN month(date) <= 8 THEN 'summer' ELSE 'fall' END AS season
FROM demand_panel
"""

LAG_ROLLING_FEATURES = f"SELECT {_IDS}, {_LAGS}, {_ROLLING} FROM demand_panel WINDOW series AS ({SERIES_ORDER})"

INTERMITTENCE_FEATURES = f"SELECT {_IDS}, {_INTERMITTENCE} FROM {_NUMBERED} WINDOW series AS ({SERIES_ORDER})"

PRICE_DISCOUNT_FEATURES = f"""
SELECT {_IDS}, {_DISCOUNT} AS discount_in_percent, {_PRICES} FROM demand_panel WINDOW series AS ({SERIES_ORDER})
"""

_ALIGNED = " AND ".join(
    f"lead(date, {h}) OVER series = {plus_months('date', h)}" for h in (1, 2, 3, 4)
)
HORIZON_TARGETS = f"""
SELECT {_IDS}, {_LABELS}, coalesce({_ALIGNED}, false) AS aligned
FROM demand_panel WINDOW series AS ({SERIES_ORDER})
"""

SERIES_PROFILE = _profile(TRAIN_END)

BUILD_FEATURES = _features(TRAIN_END)

STORE_LEVEL_FEATURES = f"""
SELECT agency, date, volume, lag_1, lag_12, roll_mean_6, roll_std_6, y_h1, y_h2, y_h3, y_h4
FROM (
    SELECT *, {_LAGS}, {_ROLLING}, {_LABELS}
    FROM (SELECT agency, date, coalesce(sum(volume), 0) AS volume FROM {CURRENT_PANEL} GROUP BY ALL)
    WINDOW series AS (PARTITION BY agency ORDER BY date)
)
"""

TEMPORAL_SPLIT = f"""
SELECT {_IDS}, volume,
       coalesce(['set_aside', 'test', 'val'][(dense_rank() OVER (ORDER BY date DESC) + 3) // 4], 'train') AS split
FROM demand_panel
"""

CUTOFF_SPLIT = f"""
WITH cut AS (
    SELECT *, {plus_months(LAST_DATE, "-holdout_months")} AS cutoff
    FROM (SELECT *, unnest([4, 8]) AS holdout_months FROM demand_panel)
),
sides AS (SELECT *, if(date <= cutoff, 'train', 'test') AS split FROM cut)
SELECT holdout_months, split, cutoff, count(*) AS n_rows, count(DISTINCT (agency, sku)) AS n_series,
       count(DISTINCT (agency, sku)) FILTER (n_sides = 1) AS n_series_only_here,
       min(date) AS first_date, max(date) AS last_date, coalesce(sum(volume), 0) AS total_volume
FROM (SELECT *, count(DISTINCT split) OVER (PARTITION BY holdout_months, agency, sku) AS n_sides FROM sides)
GROUP BY ALL
"""

TRAINING_TABLE = f"""
WITH complete AS (SELECT * FROM ({BUILD_FEATURES}) WHERE COLUMNS(*) IS NOT NULL),
labels AS (
    SELECT row_id, {_LABELS}, lead(date, 4) OVER series AS last_label_date
    FROM demand_panel WINDOW series AS ({SERIES_ORDER})
)
SELECT {_IDS}, if(date <= {TRAIN_END}, 'train', 'test') AS split, complete.* EXCLUDE ({_IDS}),
       y_h1, y_h2, y_h3, y_h4,
       ln(1 + y_h1) AS fit_h1, ln(1 + y_h2) AS fit_h2, ln(1 + y_h3) AS fit_h3, ln(1 + y_h4) AS fit_h4
FROM complete JOIN labels USING (row_id)
WHERE y_h1 > -1 AND y_h2 > -1 AND y_h3 > -1 AND y_h4 > -1 AND date <= {nth_last_date(5)}
  AND (date > {TRAIN_END} OR last_label_date <= {TRAIN_END})
"""

ORIGIN_FEATURES = f"""
SELECT * FROM (SELECT * FROM ({BUILD_FEATURES}) QUALIFY lead(row_id) OVER ({SERIES_ORDER}) IS NULL)
WHERE COLUMNS(*) IS NOT NULL
"""

SKIPPED_SERIES = f"""
WITH aged AS (
    SELECT *, date <= {TRAIN_END} AS is_train,
           row_number() OVER (PARTITION BY agency, sku ORDER BY date DESC, row_id DESC) - 1 AS age
    FROM demand_panel
)
SELECT agency, sku, max(date) AS origin_date, count(*) AS n_rows,
       CASE WHEN count(*) FILTER (is_train) = 0 THEN 'not_in_profile'
            WHEN count(*) < 13 THEN 'short_history'
            WHEN count(*) FILTER (age > 0 AND volume > 0) = 0 THEN 'never_sold'
            WHEN bool_or(volume IS NULL AND (is_train OR age BETWEEN 1 AND 12)) THEN 'null_volume'
            WHEN bool_or(age = 0 AND list_count([{COVARIATES}]) < 5)
              OR bool_or(age <= 3 AND price_actual + discount_in_percent IS NULL) THEN 'null_covariate'
       END AS reason
FROM aged GROUP BY agency, sku HAVING reason IS NOT NULL
"""

_CHECK_CUTOFF = plus_months(LAST_DATE, -8)
FEATURE_CHECK_JOB = f"""
WITH flags AS (
    SELECT COLUMNS(* EXCLUDE ({_IDS})) IS NULL FROM ({_features(_CHECK_CUTOFF)}) WHERE date <= {_CHECK_CUTOFF}
),
rates AS (
    SELECT feature, count(*) FILTER (is_null) AS n_null, avg(is_null::INT) AS null_rate
    FROM (UNPIVOT flags ON COLUMNS(*) INTO NAME feature VALUE is_null) GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY n_null DESC, feature)::INT AS place, * FROM rates QUALIFY place <= 10
"""
