"""DuckDB reference SQL for the demand queries."""

from shelfcast.plans.common_sql import (
    COVARIATES,
    CURRENT_PANEL,
    LAST_DATE,
    LONGEST_ZERO_RUNS,
    SEGMENT,
    TRAIN_END,
    plus_months,
    quartiles,
)


def _series_month_grid(table: str) -> str:
    months = (
        f"(SELECT generate_series(min(date), max(date), INTERVAL 1 MONTH) FROM {table})"
    )
    return f"(SELECT *, unnest({months})::DATE AS date FROM (SELECT DISTINCT agency, sku FROM {table}))"


PANEL_FROM_ORDER_LINES = f"""
WITH sold AS (
    SELECT l_suppkey AS agency, p_type AS sku, date_trunc('month', l_shipdate)::DATE AS date, count(*) AS n,
           sum(l_quantity) FILTER (NOT isnan(l_quantity)) AS quantity,
           max(l_discount) FILTER (NOT isnan(l_discount)) AS discount
    FROM lineitem JOIN part ON l_partkey = p_partkey
    WHERE l_suppkey IS NOT NULL AND l_shipdate IS NOT NULL AND p_type IS NOT NULL
    GROUP BY ALL
)
SELECT agency, sku, date, coalesce(n, 0) AS n_lines, coalesce(quantity, 0) AS volume,
       coalesce(100 * discount, 0) AS discount_in_percent
FROM {_series_month_grid("sold")} LEFT JOIN sold USING (agency, sku, date)
"""

FILL_MONTH_GAPS = f"""
WITH months AS (
    SELECT *, row_id IS NULL AS added,
           last_value(price_regular IGNORE NULLS) OVER (PARTITION BY agency, sku ORDER BY date) AS carried
    FROM {_series_month_grid("demand_panel")} LEFT JOIN {CURRENT_PANEL} USING (agency, sku, date)
)
SELECT agency, sku, date, if(added, 0, volume) AS volume, if(added, carried, price_regular) AS price_regular,
       if(added, carried, price_actual) AS price_actual,
       if(added, 0, discount_in_percent) AS discount_in_percent, added
FROM months
"""

WINSORIZE_SERIES = f"""
SELECT row_id, agency, sku, date, volume, cap, if(volume > cap, cap, volume) AS volume_winsorized,
       coalesce(volume > cap, false) AS capped
FROM demand_panel LEFT JOIN {quartiles(f"date <= {TRAIN_END}")} USING (agency, sku)
"""

DEMAND_SEGMENTS = f"""
SELECT agency, sku, {SEGMENT} AS segment, count(sale) AS n_sales,
       count(*) / nullif(count(sale), 0) AS rows_per_sale, avg(sale) AS mean_sale,
       stddev_pop(sale) / avg(sale) AS sale_cv, max(date) FILTER (volume > 0) AS last_sale_date
FROM (SELECT *, if(volume > 0, volume, NULL) AS sale FROM demand_panel)
LEFT JOIN {LONGEST_ZERO_RUNS} USING (agency, sku)
GROUP BY ALL
"""

INTERMITTENT_DEMAND_FORECAST = f"""
WITH known AS (
    SELECT *, bool_or(volume > 0) OVER (PARTITION BY agency, sku ORDER BY date) AS started
    FROM {CURRENT_PANEL} WHERE volume IS NOT NULL
),
histories AS (
    SELECT agency, sku, max(date) AS origin_date,
           list((volume > 0)::DOUBLE ORDER BY date) FILTER (started) AS outcomes,
           list(volume ORDER BY date) FILTER (volume > 0) AS sales
    FROM known GROUP BY ALL HAVING bool_or(volume = 0)
)
SELECT *, coalesce(p_sale * sale_size, 0) AS y_pred
FROM (
    SELECT agency, sku, origin_date,
           coalesce(list_reduce(outcomes, lambda level, x: 0.9 * level + 0.1 * x), 0) AS p_sale,
           list_reduce(sales, lambda level, x: 0.9 * level + 0.1 * x) AS sale_size
    FROM histories
)
"""

STORE_ASSORTMENT = f"""
WITH months AS (
    SELECT agency, date, list(sku) AS listed, count(*) FILTER (volume > 0) AS n_selling,
           coalesce(sum(volume), 0) AS total_volume,
           first(sku ORDER BY volume DESC, sku) FILTER (volume > 0) AS top_sku,
           max(volume) / sum(volume) FILTER (volume > 0) AS top_share
    FROM {CURRENT_PANEL} GROUP BY ALL
)
SELECT this.agency, this.date, len(this.listed) AS n_listed, this.n_selling, this.total_volume,
       this.top_sku, this.top_share,
       if(earlier.listed IS NULL, NULL, len(this.listed) - len(list_intersect(this.listed, earlier.listed)))
           AS n_added,
       len(earlier.listed) - len(list_intersect(this.listed, earlier.listed)) AS n_dropped
FROM months AS this
LEFT JOIN months AS earlier ON earlier.agency = this.agency AND earlier.date = {plus_months("this.date", -1)}
"""

ASSORTMENT_DEPTH_EFFECT = f"""
WITH sales AS (
    SELECT agency, sku, ln(1 + volume) AS y, count(*) OVER (PARTITION BY agency, date) - 1 AS x
    FROM {CURRENT_PANEL} WHERE volume > 0
),
centred AS (
    SELECT *, x - avg(x) OVER series AS dx, y - avg(y) OVER series AS dy
    FROM sales WINDOW series AS (PARTITION BY agency, sku)
)
SELECT sku, count(DISTINCT agency) AS n_stores, count(*) AS n_rows, avg(x) AS mean_depth,
       sum(dx * dy) / nullif(sum(dx * dx), 0) AS slope
FROM centred GROUP BY sku
"""

PROMOTION_EFFECT = f"""
WITH flagged AS (
    SELECT agency, sku, volume, coalesce(discount_in_percent > 0, false) AS promoted, volume > cap AS spike
    FROM demand_panel JOIN {quartiles()} USING (agency, sku) WHERE volume IS NOT NULL
),
based AS (SELECT *, avg(volume) FILTER (NOT promoted) OVER (PARTITION BY agency, sku) AS base FROM flagged)
SELECT sku, count(*) FILTER (promoted) AS n_promoted, count(*) FILTER (NOT promoted) AS n_plain,
       count(*) FILTER (promoted AND spike) AS promoted_spikes,
       count(*) FILTER (NOT promoted AND spike) AS plain_spikes,
       CASE WHEN sum(base) FILTER (promoted) > 0
            THEN sum(volume) FILTER (promoted AND base IS NOT NULL) / sum(base) FILTER (promoted) END AS uplift
FROM based GROUP BY sku
"""

COVARIATE_SHIFT = f"""
WITH measures AS (
    SELECT date > {plus_months(LAST_DATE, -12)} AS recent, COLUMNS(* EXCLUDE date)::DOUBLE
    FROM (SELECT date, volume, {COVARIATES} FROM demand_panel UNION ALL BY NAME SELECT NULL AS date)
),
cumulative AS (
    SELECT *,
           count(x) FILTER (recent) OVER up_to / nullif(count(x) FILTER (recent) OVER whole, 0) AS recent_share,
           count(x) FILTER (NOT recent) OVER up_to / nullif(count(x) FILTER (NOT recent) OVER whole, 0) AS share
    FROM measures UNPIVOT INCLUDE NULLS (x FOR column_name IN (volume, {COVARIATES}))
    WINDOW whole AS (PARTITION BY column_name), up_to AS (PARTITION BY column_name ORDER BY x)
)
SELECT column_name, count(x) FILTER (NOT recent) AS n_earlier, count(x) FILTER (recent) AS n_recent,
       avg(x) FILTER (NOT recent) AS mean_earlier, avg(x) FILTER (recent) AS mean_recent,
       max(abs(recent_share - share)) AS max_cdf_gap
FROM cumulative GROUP BY ALL
"""
