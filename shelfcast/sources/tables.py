"""Readers for the input tables in a data directory, each stored as a ``<name>.parquet`` file or directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators.groups import Grouping
from shelfcast.operators.panel import Panel

COVARIATE_TYPES = {
    "price_regular": "double",
    "price_actual": "double",
    "discount_in_percent": "double",
    "holiday_days": "int",
    "mean_temp": "double",
}
_MEASURES = ", ".join(
    f"{name} {dtype}" for name, dtype in {"volume": "double", **COVARIATE_TYPES}.items()
)

PANEL_SCHEMA = f"row_id bigint, agency string, sku string, date date, {_MEASURES}"
UPDATE_SCHEMA = (
    "update_id bigint, reported_at timestamp, received_at timestamp, withdrawn boolean, "
    f"agency string, sku string, date date, {_MEASURES}"
)
FORECAST_SCHEMA = "run_id bigint, agency string, sku string, forecast_date date, horizon int, y_pred double"
RUN_SCHEMA = "run_id bigint, finished_at timestamp, metadata_json string"
CSV_LINE_SCHEMA = "file_name string, line_no bigint, line_text string"


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in the data directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def _read(
    spark: SparkSession, data_dir: str, name: str, schema: str | None = None
) -> DataFrame:
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(table_path(data_dir, name))


def demand_panel(spark: SparkSession, data_dir: str) -> Panel:
    """Read the monthly demand history per store and product. A month may have duplicate rows."""
    return Panel(_read(spark, data_dir, "demand_panel", PANEL_SCHEMA))


def panel_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the unvalidated history with its source schema; date and volume are still strings."""
    return _read(spark, data_dir, "panel_staging")


def panel_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the uploaded CSV files, one row per line; line 1 of each file is its header."""
    return _read(spark, data_dir, "panel_csv_lines", CSV_LINE_SCHEMA)


def panel_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the update feed: new months, corrections and withdrawals, each delivered at least once."""
    return _read(spark, data_dir, "panel_updates", UPDATE_SCHEMA)


def issued_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the published production forecasts: one value per run, series and month, possibly duplicated."""
    return _read(spark, data_dir, "issued_forecasts", FORECAST_SCHEMA)


def model_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read one row per production run, with its manifest as a JSON string."""
    return _read(spark, data_dir, "model_runs", RUN_SCHEMA)


def order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read shipped order lines with the panel's column names, mapping suppliers to stores and part types to SKUs."""
    parts = _read(spark, data_dir, "part").select(
        F.col("p_partkey").alias("l_partkey"), "p_type"
    )
    line_items = _read(spark, data_dir, "lineitem")
    joined = Grouping.measure(line_items, ["l_partkey"]).attach(line_items, parts)
    return joined.where("p_type IS NOT NULL").select(
        F.col("l_suppkey").alias("agency"),
        F.col("p_type").alias("sku"),
        F.col("l_shipdate").cast("date").alias("date"),
        F.col("l_quantity").alias("volume"),
        (F.col("l_discount") * 100).alias("discount_in_percent"),
    )
