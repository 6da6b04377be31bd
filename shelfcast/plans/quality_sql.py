"""Reference SQL for the expected results of the data quality and ingestion queries."""

from shelfcast.plans.common_sql import COVARIATES, try_parse_date, try_parse_number

_WITHOUT_NAN = ", ".join(
    f"if(isnan({name}), NULL, {name}) AS {name}"
    for name in ("price_regular", "price_actual", "discount_in_percent", "mean_temp")
)
TYPED_STAGING = f"""(
    SELECT * REPLACE ({try_parse_date("date")} AS date, {try_parse_number("volume")} AS volume, {_WITHOUT_NAN})
    FROM panel_staging
)"""

PANEL_OVERVIEW = f"""
SELECT count(*) AS n_rows, (SELECT count(*) - 1 FROM (DESCRIBE panel_staging))::INT AS n_columns,
       count(DISTINCT agency) AS n_stores, count(DISTINCT sku) AS n_products,
       count(DISTINCT (agency, sku)) FILTER (agency IS NOT NULL AND sku IS NOT NULL) AS n_series,
       min(date) AS first_date, max(date) AS last_date, count(DISTINCT date) AS n_dates,
       count(*) FILTER (day(date) = 1) / nullif(count(*), 0) AS month_start_ratio
FROM {TYPED_STAGING}
"""

COLUMN_TYPES = f"""
SELECT position, column_name, column_type, n_values
FROM (
    SELECT row_number() OVER ()::INT AS position, column_name,
           CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' ELSE lower(column_type) END
               AS column_type
    FROM (DESCRIBE SELECT * FROM {TYPED_STAGING})
)
JOIN (UNPIVOT (SELECT count(COLUMNS(*)) FROM {TYPED_STAGING}) ON COLUMNS(*) INTO NAME column_name VALUE n_values)
USING (column_name)
"""

DATE_GAPS = f"""
SELECT date, lag(date) OVER (ORDER BY date) AS previous_date, (date - previous_date)::INT AS gap_days, n_rows
FROM (SELECT date, count(*) AS n_rows FROM {TYPED_STAGING} WHERE date IS NOT NULL GROUP BY date)
QUALIFY previous_date IS NOT NULL
"""

DATE_GAP_SUMMARY = f"""
SELECT count(x) AS n_values, avg(x) AS mean_value, stddev_samp(x) AS std_value, min(x) AS min_value,
       quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, max(x) AS max_value
FROM (SELECT gap_days::DOUBLE AS x FROM ({DATE_GAPS}))
"""

QUALITY_REPORT = f"""
WITH counts AS (
    SELECT count(*) FILTER (agency IS NULL) AS null_agency,
           count(*) FILTER (sku IS NULL) AS null_sku,
           count(*) FILTER (date IS NULL) AS bad_date,
           count(*) FILTER (copies > 1) AS duplicate_key,
           count(*) FILTER (price_actual < 0) AS negative_price,
           count(*) FILTER (price_actual > price_regular) AS price_above_regular,
           count(*) FILTER (discount_in_percent > 50) AS discount_over_50,
           count(*) FILTER (discount_in_percent > 100) AS discount_over_100,
           count(*) AS n_all
    FROM (SELECT *, count(*) OVER (PARTITION BY agency, sku, date) AS copies FROM {TYPED_STAGING})
)
SELECT check_name, n_rows, n_rows / nullif(n_all, 0) AS share
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE n_all) INTO NAME check_name VALUE n_rows)
"""

MISSING_VALUES = f"""
WITH flags AS (SELECT COLUMNS(* EXCLUDE row_id) IS NULL FROM {TYPED_STAGING}),
counts AS (
    SELECT column_name, count(*) FILTER (missing) AS missing_n, count(*) AS n_all
    FROM (UNPIVOT flags ON COLUMNS(*) INTO NAME column_name VALUE missing) GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY missing_n DESC, column_name)::INT AS place, column_name, missing_n,
       round_even(100000 * missing_n / n_all, 0) / 1000 AS missing_pct
FROM counts WHERE missing_n > 0
"""

DUPLICATE_KEYS = f"""
SELECT agency, sku, {try_parse_date("date")} AS date, count(*) AS n_rows, min(row_id) AS first_row_id,
       max(row_id) AS last_row_id, count(DISTINCT [volume]) > 1 AS conflicting
FROM panel_staging GROUP BY 1, 2, 3 HAVING count(*) > 1
"""

NEGATIVE_VALUES = f"""
WITH numbers AS (SELECT COLUMNS(*)::DOUBLE FROM (SELECT volume, {COVARIATES} FROM {TYPED_STAGING}))
SELECT column_name, count(*) AS n_negative, min(x) AS min_value
FROM (UNPIVOT numbers ON COLUMNS(*) INTO NAME column_name VALUE x) WHERE x < 0 GROUP BY ALL
"""

INVALID_DISCOUNT_SAMPLE = f"""
SELECT row_id, agency, sku, date, volume, price_regular, price_actual, discount_in_percent
FROM (SELECT * REPLACE ({_WITHOUT_NAN}) FROM panel_staging)
WHERE discount_in_percent > 100 ORDER BY row_id LIMIT 5
"""

PREPROCESS_PANEL = f"""
SELECT * REPLACE (coalesce(volume, 0) AS volume), volume IS NULL AS volume_defaulted FROM {TYPED_STAGING}
"""

REJECTION_REASON = """
CASE WHEN coalesce(trim(agency, ' '), '') = '' OR coalesce(trim(sku, ' '), '') = '' THEN 'missing_key'
     WHEN date IS NULL THEN 'bad_date'
     WHEN day(date) <> 1 THEN 'not_month_start'
     WHEN volume IS NULL THEN 'bad_volume'
     WHEN price_actual < 0 OR price_regular < 0 THEN 'negative_price'
     WHEN discount_in_percent < 0 OR discount_in_percent > 100 THEN 'bad_discount'
END"""

VALIDATE_AND_QUARANTINE = f"""
WITH checked AS (SELECT *, {REJECTION_REASON} AS fault FROM {TYPED_STAGING})
SELECT row_id, agency, sku, date, volume,
       CASE WHEN fault IS NOT NULL THEN fault
            WHEN row_id < max(row_id) OVER (PARTITION BY agency, sku, date, fault) THEN 'superseded'
            ELSE 'accepted' END AS verdict
FROM checked
"""

_CSV_FIELD_PATTERN = '"(?:[^"]|"")*"|[^",]*'
SPLIT_LINES = f"""
split AS (
    SELECT file_name, line_no,
           CASE WHEN line_text <> '' AND regexp_full_match(line_text || ',', '(?:(?:{_CSV_FIELD_PATTERN}),)+')
                THEN [if(cell[1] = '"', replace(cell[2:-3], '""', '"'), cell[1:-2])
                      FOR cell IN regexp_extract_all(line_text || ',', '(?:{_CSV_FIELD_PATTERN}),')]
           END AS cells
    FROM panel_csv_lines
),
lines AS (
    SELECT *, coalesce(any_value(cells) FILTER (line_no = 1) OVER (PARTITION BY file_name), []) AS names
    FROM split
)
"""


def cell(column_name: str) -> str:
    return f"nullif(cells[list_position(names, '{column_name}')], '')"


CSV_INGEST = f"""
WITH {SPLIT_LINES}
SELECT file_name, line_no, {cell("agency")} AS agency, {cell("sku")} AS sku,
       {try_parse_date(cell("date"))} AS date,
       {try_parse_number(cell("volume"))} AS volume,
       {try_parse_number(cell("price_regular"))} AS price_regular,
       {try_parse_number(cell("price_actual"))} AS price_actual,
       {try_parse_number(cell("discount_in_percent"))} AS discount_in_percent,
       {cell("note")} AS note
FROM lines
WHERE line_no > 1 AND len(cells) = len(names) AND list_has_all(names, ['agency', 'sku', 'date', 'volume'])
"""

CSV_FILE_AUDIT = f"""
WITH {SPLIT_LINES},
files AS (
    SELECT file_name, names, count(*) FILTER (line_no > 1) AS n_lines,
           count(*) FILTER (line_no > 1 AND len(cells) IS DISTINCT FROM len(names)) AS n_malformed
    FROM lines GROUP BY ALL
)
SELECT file_name, len(names)::INT AS n_columns, coalesce(names[1] IN ('', 'Unnamed: 0'), false) AS has_index,
       coalesce(array_to_string(absent, ','), '') AS missing_columns, len(absent) = 0 AS accepted,
       n_lines, n_malformed
FROM (SELECT *, [n FOR n IN ['agency', 'sku', 'date', 'volume'] IF NOT list_contains(names, n)] AS absent FROM files)
"""
