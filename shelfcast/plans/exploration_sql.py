"""DuckDB reference SQL for the exploration queries."""

from shelfcast.plans.common_sql import (
    FIRST_DATE,
    LAST_DATE,
    LONGEST_ZERO_RUNS,
    plus_months,
    quartiles,
)

_CALENDAR_MONTHS = f"(date_diff('month', {FIRST_DATE}, {LAST_DATE}) + 1)"
_PERCENTILES = ", ".join(
    f"quantile_cont(x, {p / 100}) AS p{p:02d}"
    for p in (1, 5, 10, 25, 50, 75, 90, 95, 99)
)
_SUMMARY = f"""
    avg(x) AS mean_value, stddev_samp(x) AS std_value, min(x) AS min_value, {_PERCENTILES}, max(x) AS max_value
"""


def _histogram(values_sql: str, n_bins: int, count_alias: str) -> str:
    return f"""
    WITH observed AS ({values_sql}),
    bins AS (
        SELECT min(x) - if(min(x) = max(x), 0.5, 0) AS low, max(x) + if(min(x) = max(x), 0.5, 0) AS high,
               unnest(range(1, {n_bins} + 1))::INT AS bin
        FROM observed HAVING count(x) > 0
    )
    SELECT bin, low + (bin - 1) * (high - low) / {n_bins} AS lower_edge,
           low + bin * (high - low) / {n_bins} AS upper_edge, count(x) AS {count_alias}
    FROM bins LEFT JOIN observed
      ON (x - low) * {n_bins} >= (bin - 1) * (high - low) AND ((x - low) * {n_bins} < bin * (high - low) OR bin = {n_bins})
    GROUP BY bin, low, high
    """


PANEL_PREVIEW = "SELECT * FROM demand_panel ORDER BY agency, sku, date, row_id LIMIT 5"

SERIES_COVERAGE = f"""
SELECT *, {_CALENDAR_MONTHS} - n_months AS n_missing_months,
       date_diff('month', first_date, last_date) + 1 - n_months AS n_inner_missing
FROM (
    SELECT agency, sku, min(date) AS first_date, max(date) AS last_date, count(*) AS n_rows,
           count(DISTINCT date) AS n_months
    FROM demand_panel GROUP BY ALL
)
"""

MISSING_MONTH_SPANS = f"""
WITH expected AS (
    SELECT agency, sku, step, {plus_months(FIRST_DATE, "step::INT")} AS date
    FROM (SELECT *, unnest(range({_CALENDAR_MONTHS})) AS step FROM (SELECT DISTINCT agency, sku FROM demand_panel))
),
absent AS (
    SELECT *, step - row_number() OVER (PARTITION BY agency, sku ORDER BY step) AS island
    FROM expected ANTI JOIN demand_panel USING (agency, sku, date)
)
SELECT agency, sku,
       CASE WHEN min(step) = 0 THEN 'late_start' WHEN max(date) = {LAST_DATE} THEN 'early_end' ELSE 'pause' END AS kind,
       min(date) AS first_missing, max(date) AS last_missing, count(*)::INT AS n_months
FROM absent GROUP BY agency, sku, island
"""

SERIES_INTERMITTENCY = f"""
SELECT agency, sku, n_rows, zero_rate, coalesce(streak, 0) AS max_zero_streak, streak_start, streak_end
FROM (
    SELECT agency, sku, count(*) AS n_rows, count(*) FILTER (volume = 0) / count(*) AS zero_rate
    FROM demand_panel GROUP BY ALL
) LEFT JOIN {LONGEST_ZERO_RUNS} USING (agency, sku)
"""

_STRUCTURE = f"""(
    SELECT n_months::DOUBLE AS n_months, n_missing_months::DOUBLE AS n_missing_months, zero_rate,
           max_zero_streak::DOUBLE AS max_zero_streak
    FROM ({SERIES_COVERAGE}) JOIN ({SERIES_INTERMITTENCY}) USING (agency, sku)
)"""

SERIES_SUMMARY = f"""
SELECT measure, count(*) AS n_series, {_SUMMARY}
FROM (UNPIVOT {_STRUCTURE} ON COLUMNS(*) INTO NAME measure VALUE x) GROUP BY measure
"""

_FINDINGS = f"""(
    SELECT count(*) FILTER (n_months < 4) AS shorter_than_4,
           count(*) FILTER (n_months < 8) AS shorter_than_8,
           count(*) FILTER (n_months < 12) AS shorter_than_12,
           count(*) FILTER (n_missing_months > 0) AS has_missing_month,
           count(*) FILTER (max_zero_streak >= 12) AS dormant_12,
           count(*) FILTER (max_zero_streak >= 24) AS dormant_24,
           count(*) AS n_all
    FROM {_STRUCTURE}
)"""

SERIES_THRESHOLD_COUNTS = f"""
SELECT finding, n_series, n_series / nullif(n_all, 0) AS share
FROM (UNPIVOT {_FINDINGS} ON COLUMNS(* EXCLUDE n_all) INTO NAME finding VALUE n_series)
"""

SERIES_LENGTH_HISTOGRAM = _histogram(
    "SELECT count(DISTINCT date)::DOUBLE AS x FROM demand_panel GROUP BY agency, sku",
    20,
    "n_series",
)

LOG_VOLUME_HISTOGRAM = _histogram(
    "SELECT ln(1 + volume) AS x FROM demand_panel WHERE volume > -1", 60, "n_rows"
)

VOLUME_DISTRIBUTION = f"""
SELECT count(x) AS n_values, {_SUMMARY},
       if(min(x) < max(x), avg(centred ** 3) / avg(centred ** 2) ** 1.5, NULL) AS skewness,
       count(*) FILTER (x = 0) / nullif(count(*), 0) AS zero_rate
FROM (SELECT volume AS x, volume - avg(volume) OVER () AS centred FROM demand_panel)
"""

SPIKE_STATS = f"""
SELECT agency, sku, iqr, thresh, count(*) FILTER (volume > cap) AS n_spikes, max(volume) AS max_volume,
       quantile_cont(volume, 0.5) AS median_volume
FROM demand_panel JOIN {quartiles()} USING (agency, sku) GROUP BY ALL
"""

SPIKE_SUMMARY = f"""
SELECT count(*) FILTER (n_spikes > 0) AS spiky_series, coalesce(sum(n_spikes), 0)::BIGINT AS spike_points
FROM ({SPIKE_STATS})
"""

TOP_SPIKY_SERIES = f"""
SELECT row_number() OVER (ORDER BY n_spikes DESC, max_volume DESC, agency, sku)::INT AS place,
       agency, sku, n_spikes, max_volume, thresh
FROM ({SPIKE_STATS}) WHERE max_volume IS NOT NULL QUALIFY place <= 10
"""

MONTHLY_TREND = """
SELECT date, count(*) AS n_rows, coalesce(sum(volume), 0) AS total_volume, avg(volume) AS mean_volume
FROM demand_panel GROUP BY date
"""

MONTH_SEASONALITY = """
SELECT month(date)::INT AS month, count(volume) AS n_values, avg(volume) AS mean_volume
FROM demand_panel GROUP BY ALL
"""

SEASON_TOTALS = """
SELECT place, season, if(count(date) > 0, coalesce(sum(volume), 0), NULL) AS total_volume
FROM (
    VALUES (1, 'winter', [12, 1, 2]), (2, 'spring', [3, 4, 5]), (3, 'summer', [6, 7, 8]), (4, 'fall', [9, 10, 11])
) AS seasons(place, season, months)
LEFT JOIN demand_panel ON list_contains(months, month(date))
GROUP BY place, season
"""


def _top_series_history(condition: str, k: int, total_alias: str) -> str:
    return f"""
    SELECT place, sold AS {total_alias}, row_id, agency, sku, date, volume
    FROM demand_panel JOIN (
        SELECT *, row_number() OVER (ORDER BY sold DESC, agency, sku)::INT AS place
        FROM (SELECT agency, sku, coalesce(sum(volume), 0) AS sold FROM demand_panel WHERE {condition} GROUP BY ALL)
    ) USING (agency, sku)
    WHERE place <= {k}
    """


TOP_SERIES_HISTORY = _top_series_history("true", 6, "total_volume")

_TOP_PRODUCT = "(SELECT sku FROM demand_panel GROUP BY sku ORDER BY coalesce(sum(volume), 0) DESC, sku LIMIT 1)"
TOP_PRODUCT_STORE_HISTORY = _top_series_history(
    f"sku = {_TOP_PRODUCT}", 5, "store_total"
)

EXPLORATION_JOB = f"""
WITH findings AS {_FINDINGS}, volumes AS ({VOLUME_DISTRIBUTION}), spikes AS ({SPIKE_SUMMARY})
SELECT count(*) AS n_rows, count(DISTINCT agency) AS n_stores, count(DISTINCT sku) AS n_products,
       count(DISTINCT (agency, sku)) AS n_series, count(DISTINCT date) AS n_dates,
       min(date) AS first_date, max(date) AS last_date,
       (SELECT has_missing_month FROM findings) AS series_with_gaps,
       (SELECT zero_rate FROM volumes) AS zero_rate,
       (SELECT skewness FROM volumes) AS skewness,
       (SELECT dormant_12 FROM findings) AS dormant_12,
       (SELECT dormant_24 FROM findings) AS dormant_24,
       (SELECT spiky_series FROM spikes) AS spiky_series,
       (SELECT spike_points FROM spikes) AS spike_points,
       count(*) FILTER (copies > 1) AS duplicate_rows,
       count(*) FILTER (price_actual < 0) AS negative_prices,
       count(*) FILTER (discount_in_percent > 100) AS discounts_over_100
FROM (SELECT *, count(*) OVER (PARTITION BY agency, sku, date) AS copies FROM demand_panel)
"""
