"""Reference SQL for the expected results of the streaming queries after all input is processed."""

from shelfcast.plans.common_sql import (
    COVARIATES,
    CURRENT_PANEL,
    LATEST_UPDATES,
    quartiles,
    wape,
)

STREAM_PANEL_UPSERT = f"""
SELECT agency, sku, date, update_id, timezone('UTC', reported_at) AS reported_at, volume, {COVARIATES}, n_versions
FROM {LATEST_UPDATES} WHERE NOT withdrawn
"""

STREAM_MONTHLY_TOTALS = f"""
SELECT sku, date, count(*) AS n_stores, coalesce(sum(volume), 0) AS total_volume, avg(volume) AS mean_volume
FROM {LATEST_UPDATES} WHERE NOT withdrawn GROUP BY ALL
"""

STREAM_QUALITY_MONITOR = """
SELECT timezone('UTC', received_at)::DATE AS received_day, sum(copies)::BIGINT AS n_deliveries,
       count(*) AS n_updates,
       count(*) FILTER (epoch_us(received_at) - epoch_us(reported_at) > 24 * 3600 * 1e6) AS n_late,
       count(*) FILTER (agency IS NULL OR sku IS NULL OR date IS NULL) AS n_null_key,
       count(*) FILTER (withdrawn) AS n_withdrawn,
       count(*) FILTER (NOT withdrawn AND volume IS NULL) AS n_null_volume,
       count(*) FILTER (NOT withdrawn AND price_actual < 0) AS n_negative_price,
       count(*) FILTER (NOT withdrawn AND price_actual > price_regular) AS n_price_above_regular,
       count(*) FILTER (NOT withdrawn AND discount_in_percent > 100) AS n_discount_over_100
FROM (SELECT *, count(*) AS copies FROM panel_updates GROUP BY ALL)
GROUP BY ALL
"""

STREAM_FORECAST_ACCURACY = f"""
SELECT run_id, horizon, count(*) AS n_pairs, avg(abs(y_pred - volume)) AS mae, {wape("volume", "y_pred")} AS wape
FROM (SELECT DISTINCT *, forecast_date AS date FROM issued_forecasts)
JOIN {LATEST_UPDATES} USING (agency, sku, date)
WHERE NOT withdrawn AND volume IS NOT NULL AND y_pred IS NOT NULL
GROUP BY run_id, horizon
"""

STREAM_SPIKE_ALERTS = f"""
SELECT DISTINCT update_id, agency, sku, date, timezone('UTC', reported_at) AS reported_at, volume, thresh
FROM panel_updates JOIN {quartiles()} USING (agency, sku)
WHERE NOT withdrawn AND date IS NOT NULL AND volume > cap
"""

STREAM_SERIES_STATE = f"""
SELECT *, zero_streak >= 12 AS dormant_now
FROM (
    SELECT agency, sku, count(*) AS n_months, max(date) AS last_date, max(volume) FILTER (age = 0) AS last_volume,
           if(count(volume) FILTER (age < 12) = 12, avg(volume) FILTER (age < 12), NULL) AS mean_last_12,
           max(date) FILTER (volume > 0) AS last_sale_date,
           coalesce(min(age) FILTER (volume IS DISTINCT FROM 0), count(*))::INT AS zero_streak
    FROM (SELECT *, row_number() OVER (PARTITION BY agency, sku ORDER BY date DESC) - 1 AS age FROM {CURRENT_PANEL})
    GROUP BY agency, sku
)
"""
