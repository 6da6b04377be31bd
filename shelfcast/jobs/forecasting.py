"""Job that forecasts the next months of every series from its history and saved model artifacts."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from shelfcast.functions.columns import quote_identifier
from shelfcast.models.forecaster import Forecaster
from shelfcast.operators.panel import Panel
from shelfcast.operators.samples import require_scorable, get_skipped_series
from shelfcast.settings import Roles
from shelfcast.sources.artifacts import load_forecaster
from shelfcast.sources.csv import read_csv, write_csv
from shelfcast.sources.panels import open_panel
from shelfcast.sources.versions import resolve_committed_path, replacing

logger = logging.getLogger(__name__)

# The leading underscore hides this subdirectory from readers of the forecasts.
SKIPPED_SERIES = "_skipped_series"


def load_latest_forecaster(spark: SparkSession, artifacts_dir: str) -> Forecaster:
    """Load the forecaster from the latest committed training run in ``artifacts_dir``."""
    return load_forecaster(spark, resolve_committed_path(spark, artifacts_dir))


def forecast_and_write(
    panel: Panel, forecaster: Forecaster, output_path: str
) -> DataFrame:
    """Overwrite ``output_path`` with CSV forecasts, list skipped series in a subdirectory, and return the forecasts.

    Fails if no series can be scored, leaving the previous output intact.
    """
    origins = require_scorable(forecaster.origins(panel))
    forecasts = forecaster.forecast(origins)
    with replacing(panel.spark, output_path) as run_dir:
        write_csv(forecasts, run_dir)
        write_csv(get_skipped_series(origins), f"{run_dir}/{SKIPPED_SERIES}")
    logger.info(
        "Stored the forecasts in %s; %d series were skipped",
        output_path,
        get_skipped_series(origins).count(),
    )
    return read_csv(panel.spark, output_path, forecasts.schema)


def run_forecast(
    spark: SparkSession,
    data_path: str,
    artifacts_dir: str,
    output_path: str,
    *,
    multiline: bool = False,
) -> DataFrame:
    """Run ``forecast_and_write`` on a full CSV or Parquet history, using the latest artifacts in ``artifacts_dir``."""
    forecaster = load_latest_forecaster(spark, artifacts_dir)
    with open_panel(spark, data_path, forecaster.roles, multiline=multiline) as panel:
        return forecast_and_write(panel, forecaster, output_path)


def read_forecasts(
    spark: SparkSession, output_path: str, roles: Roles = Roles()
) -> DataFrame:
    """Read the forecasts from the latest committed run in ``output_path``."""
    key_ddl = "".join(f"{quote_identifier(key)} string, " for key in roles.keys)
    return read_csv(
        spark,
        resolve_committed_path(spark, output_path),
        f"{key_ddl}forecast_date date, horizon int, y_pred double",
    )
