"""The central table of current forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators.publishing import current_forecasts, forecast_versions
from shelfcast.settings import Roles
from shelfcast.sources.keyed import KeyedTable


class PublishedForecasts:
    """Forecast table with one row per series and month. The most recently finished run takes precedence."""

    def __init__(self, spark: SparkSession, root: str, roles: Roles = Roles()) -> None:
        self.roles = roles
        self.table = KeyedTable(
            spark, root, [*roles.keys, "forecast_date"], period="forecast_date"
        )

    def publish(self, forecasts: DataFrame, runs: DataFrame) -> None:
        """Upsert forecasts from finished runs, skipping those from unfinished or unknown runs."""
        existing = self.table.matching(forecasts) if self.table.exists() else None
        self.table.upsert(forecast_versions(forecasts, runs, existing, self.roles))

    def read(self) -> DataFrame:
        """Return the current forecasts along with the previous values they replaced."""
        return current_forecasts(self.table.read(), self.roles)
