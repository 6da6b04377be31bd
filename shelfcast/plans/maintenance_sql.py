"""Reference SQL for the expected results of the maintenance queries."""

from shelfcast.plans import quality_sql
from shelfcast.plans.common_sql import (
    COVARIATES,
    CURRENT_PANEL,
    LATEST_UPDATES,
    try_parse_number,
)

PANEL_CSV_EXPORT = "SELECT * FROM demand_panel"

PANEL_UPSERT = f"""
WITH panel AS {CURRENT_PANEL}, winners AS {LATEST_UPDATES}
SELECT agency, sku, date, volume, {COVARIATES}, 'kept' AS status
FROM panel ANTI JOIN winners USING (agency, sku, date)
UNION ALL
SELECT agency, sku, date, volume, {COVARIATES}, if(row_id IS NULL, 'inserted', 'replaced')
FROM winners LEFT JOIN (SELECT agency, sku, date, row_id FROM panel) USING (agency, sku, date)
WHERE NOT withdrawn
"""

PANEL_VERSION_HISTORY = f"""
WITH updates AS (
    SELECT DISTINCT * FROM panel_updates WHERE agency IS NOT NULL AND sku IS NOT NULL AND date IS NOT NULL
),
versions AS (
    SELECT * EXCLUDE row_id, false AS withdrawn FROM {CURRENT_PANEL}
    UNION ALL BY NAME
    SELECT * FROM updates own WHERE NOT EXISTS (
        SELECT * FROM updates other
        WHERE other.agency = own.agency AND other.sku = own.sku AND other.date = own.date
          AND other.received_at <= own.received_at
          AND (other.reported_at, other.update_id) > (own.reported_at, own.update_id)
    )
)
SELECT agency, sku, date, (row_number() OVER in_time)::INT AS version, update_id, received_at AS valid_from,
       lead(received_at) OVER in_time AS valid_to, withdrawn,
       {", ".join(f"if(withdrawn, NULL, {name}) AS {name}" for name in ("volume", *COVARIATES.split(", ")))}
FROM versions WINDOW in_time AS (PARTITION BY agency, sku, date ORDER BY received_at NULLS FIRST)
"""

CONSOLIDATE_PANEL = f"""
WITH {quality_sql.SPLIT_LINES},
further_cells AS (
    SELECT file_name, line_no, {try_parse_number(quality_sql.cell("holiday_days"))} AS days,
           {try_parse_number(quality_sql.cell("mean_temp"))} AS mean_temp
    FROM lines
),
candidates AS (
    SELECT *, 'history' AS source FROM ({PANEL_UPSERT})
    UNION ALL BY NAME
    SELECT *, 'staging' AS source FROM {quality_sql.TYPED_STAGING}
    WHERE row_id IN (SELECT row_id FROM ({quality_sql.VALIDATE_AND_QUARANTINE}) WHERE verdict = 'accepted')
    UNION ALL BY NAME
    SELECT *, if(days = floor(days), try_cast(days AS INT), NULL) AS holiday_days, 'upload' AS source
    FROM ({quality_sql.CSV_INGEST}) JOIN further_cells USING (file_name, line_no)
    WHERE ({quality_sql.REJECTION_REASON}) IS NULL
),
winners AS (
    SELECT * FROM candidates ANTI JOIN (FROM {LATEST_UPDATES} WHERE withdrawn) USING (agency, sku, date)
    QUALIFY row_number() OVER (PARTITION BY agency, sku, date ORDER BY source, file_name DESC, line_no DESC) = 1
)
SELECT agency, sku, date, volume, if(price_regular < 0, NULL, price_regular) AS price_regular,
       if(price_actual < 0, NULL, price_actual) AS price_actual,
       if(discount_in_percent < 0, 0, if(discount_in_percent > 100, 100, discount_in_percent)) AS discount_in_percent,
       holiday_days, mean_temp, source,
       (price_regular < 0 OR price_actual < 0 OR discount_in_percent NOT BETWEEN 0 AND 100) IS TRUE AS repaired
FROM winners
"""

_LAGS = (1, 2, 3, 4, 6, 12)


def _lag_table(source: str) -> str:
    lags = ", ".join(
        f"lag(volume, {k}) OVER (PARTITION BY agency, sku ORDER BY date) AS lag_{k}"
        for k in _LAGS
    )
    return f"(SELECT agency, sku, date, volume, {lags} FROM {source})"


INCREMENTAL_FEATURE_REFRESH = f"""
WITH stale AS {_lag_table(CURRENT_PANEL)}, fresh AS {_lag_table(f"({PANEL_UPSERT})")}
SELECT agency, sku, date, coalesce(known, 'insert') AS change_type, changed.* EXCLUDE (agency, sku, date)
FROM (SELECT * FROM fresh EXCEPT SELECT * FROM stale) AS changed
LEFT JOIN (SELECT agency, sku, date, 'update' AS known FROM stale) USING (agency, sku, date)
UNION ALL BY NAME
SELECT agency, sku, date, 'delete' AS change_type FROM stale ANTI JOIN fresh USING (agency, sku, date)
"""

PUBLISH_FORECASTS = """
SELECT agency, sku, forecast_date, run_id, horizon, y_pred, lead(y_pred) OVER newest_first AS previous_y_pred,
       count(*) OVER (PARTITION BY agency, sku, forecast_date) AS n_versions
FROM (SELECT DISTINCT * FROM issued_forecasts) JOIN model_runs USING (run_id)
WHERE y_pred IS NOT NULL AND finished_at IS NOT NULL
WINDOW newest_first AS (PARTITION BY agency, sku, forecast_date ORDER BY finished_at DESC, run_id DESC)
QUALIFY row_number() OVER newest_first = 1
"""

RUN_MANIFEST_AUDIT = """
WITH parsed AS (SELECT *, try_cast(metadata_json AS JSON) AS manifest FROM model_runs),
manifests AS (
    SELECT run_id, finished_at IS NOT NULL AS finished,
           coalesce(json_type(manifest, '$.horizons') = 'ARRAY'
                    AND list_has_all(['BIGINT', 'UBIGINT'], json_type(manifest, '$.horizons[*]')), false) AS readable,
           if(readable, coalesce(manifest ->> '$.target_transform', 'none'), NULL) AS target_transform,
           if(readable, list_distinct(try_cast(json_extract(manifest, '$.horizons') AS BIGINT[])), NULL) AS horizons
    FROM parsed
),
series AS (
    SELECT run_id, agency, sku, count(DISTINCT forecast_date) AS n_distinct, count(*) AS n_written,
           coalesce(list(horizon) FILTER (y_pred IS NOT NULL), []) AS delivered
    FROM issued_forecasts GROUP BY ALL
)
SELECT run_id, finished, readable, target_transform, len(horizons)::INT AS n_horizons,
       coalesce(sum(n_distinct), 0)::BIGINT AS n_forecasts,
       coalesce(sum(n_written - n_distinct), 0)::BIGINT AS n_repeats,
       count(agency) AS n_series,
       if(readable, count(*) FILTER (NOT list_has_all(delivered, horizons)), NULL) AS n_incomplete_series
FROM manifests LEFT JOIN series USING (run_id)
GROUP BY run_id, finished, readable, target_transform, horizons
"""
