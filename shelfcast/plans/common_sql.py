"""Shared SQL fragments for the DuckDB reference queries."""

SERIES_ORDER = "PARTITION BY agency, sku ORDER BY date, row_id"
COVARIATES = "price_regular, price_actual, discount_in_percent, holiday_days, mean_temp"

FIRST_DATE = "(SELECT min(date) FROM demand_panel)"
LAST_DATE = "(SELECT max(date) FROM demand_panel)"

CURRENT_PANEL = """(
    SELECT * FROM demand_panel
    QUALIFY row_number() OVER (PARTITION BY agency, sku, date ORDER BY row_id DESC) = 1
)"""

LATEST_UPDATES = """(
    SELECT *, count(*) OVER (PARTITION BY agency, sku, date) AS n_versions
    FROM (SELECT DISTINCT * FROM panel_updates)
    WHERE agency IS NOT NULL AND sku IS NOT NULL AND date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY agency, sku, date ORDER BY reported_at DESC, update_id DESC) = 1
)"""

# The longest run of consecutive zeros per series. Series without zeros are omitted.
LONGEST_ZERO_RUNS = f"""(
    SELECT agency, sku, count(*)::INT AS streak, min(date) AS streak_start, max(date) AS streak_end
    FROM (
        SELECT *, place - row_number() OVER ({SERIES_ORDER}) AS island
        FROM (SELECT *, row_number() OVER ({SERIES_ORDER}) AS place FROM demand_panel)
        WHERE volume = 0
    )
    GROUP BY agency, sku, island
    QUALIFY row_number() OVER (PARTITION BY agency, sku ORDER BY count(*) DESC, island) = 1
)"""

SEGMENT = "CASE WHEN streak >= 12 THEN 'dormant' WHEN streak > 0 THEN 'intermittent' ELSE 'regular' END"


def nth_last_date(n: int) -> str:
    """Return SQL for the panel's ``n``-th most recent distinct date."""
    return f"(SELECT DISTINCT date FROM demand_panel ORDER BY date DESC LIMIT 1 OFFSET {n - 1})"


TRAIN_END = nth_last_date(9)


def plus_months(date_expr: str, months: int | str) -> str:
    """Return SQL that adds calendar months to a date."""
    return f"({date_expr} + to_months({months}))::DATE"


def quartiles(condition: str = "true") -> str:
    """Return SQL for each series' ``iqr``, spike threshold ``thresh`` and ``cap`` (null if the IQR is zero)."""
    return f"""(
        SELECT agency, sku, q3 - q1 AS iqr, q3 + 3 * (q3 - q1) AS thresh, if(q3 > q1, thresh, NULL) AS cap
        FROM (
            SELECT agency, sku, quantile_cont(volume, 0.25) AS q1, quantile_cont(volume, 0.75) AS q3
            FROM demand_panel WHERE {condition} GROUP BY ALL
        )
    )"""


def try_parse_date(text: str) -> str:
    """Return SQL that parses ``text`` as a YYYY-MM-DD date, yielding null if it is invalid."""
    format_check = (
        rf"regexp_full_match({text}, '\d\d\d\d-\d\d-\d\d') AND {text} >= '0001'"
    )
    return f"if({format_check}, try_cast({text} AS DATE), NULL)"


def try_parse_number(text: str) -> str:
    """Return SQL that parses ``text`` as a double, yielding null unless it is a finite decimal number."""
    format_check = (
        rf"regexp_full_match({text}, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')"
    )
    value = f"try_cast(trim({text}) AS DOUBLE)"
    return f"if({format_check} AND isfinite({value}), {value}, NULL)"


def wape(actual: str, predicted: str) -> str:
    """Return SQL for WAPE (total absolute error / total absolute demand). Assumes both values are non-null."""
    return (
        f"sum(abs({predicted} - {actual})) / coalesce(nullif(sum(abs({actual})), 0), 1)"
    )


def scorecard(actual: str, predicted: str) -> str:
    """Return SQL for coverage, MAE, RMSE, sMAPE and WAPE. Either value may be null."""
    abs_error = f"abs({predicted} - {actual})"
    return f"""
        count({predicted}) / nullif(count(*), 0) AS coverage,
        avg({abs_error}) AS mae,
        sqrt(avg({abs_error} ** 2)) AS rmse,
        avg(2 * {abs_error} / (abs({actual}) + abs({predicted}) + 1e-9)) AS smape,
        sum({abs_error}) / (sum(abs({actual})) FILTER ({predicted} IS NOT NULL) + 1e-9) AS wape
    """
