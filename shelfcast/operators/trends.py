"""Panel-wide trend and seasonality, and the sales history of the best sellers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.calendar import SEASONS, season
from shelfcast.functions.columns import explode_records
from shelfcast.functions.metrics import total
from shelfcast.operators.panel import Panel
from shelfcast.operators.ranking import top_k


def date_totals(panel: Panel) -> DataFrame:
    """Compute the row count, non-null target count and target sum per ``date``. Null dates form their own group."""
    return panel.rows.groupBy(panel.day.alias("date")).agg(
        F.count("*").alias("n_rows"),
        F.count(panel.target).alias("n_values"),
        total(panel.target).alias("total_volume"),
    )


def monthly_trend(by_date: DataFrame) -> DataFrame:
    """Return the row count and the total and mean target per date from ``date_totals``."""
    mean = F.try_divide("total_volume", "n_values").alias("mean_volume")
    return by_date.where("date IS NOT NULL").select(
        "date", "n_rows", "total_volume", mean
    )


def month_seasonality(by_date: DataFrame) -> DataFrame:
    """Compute the mean target for each month of the year from ``date_totals``."""
    mean = F.try_divide(F.sum("total_volume"), F.sum("n_values")).alias("mean_volume")
    by_month = by_date.where("date IS NOT NULL").groupBy(F.month("date").alias("month"))
    return by_month.agg(F.sum("n_values").alias("n_values"), mean)


def season_totals(by_date: DataFrame) -> DataFrame:
    """Sum the target for each of the four seasons from ``date_totals``. A season with no rows has a null total."""
    return by_date.withColumn("season", season(F.col("date"))).agg(
        explode_records(
            {
                "place": F.lit(position),
                "season": F.lit(name),
                "total_volume": F.sum(
                    F.when(F.col("season") == name, F.col("total_volume"))
                ),
            }
            for position, name in enumerate(SEASONS, start=1)
        )
    )


def top_by_volume(
    panel: Panel, keys: list[str], k: int, total_name: str = "total_volume"
) -> DataFrame:
    """Return the top ``k`` values of ``keys`` by total target, breaking ties by ascending key."""
    totals_df = panel.rows.groupBy(*keys).agg(total(panel.target).alias(total_name))
    return top_k(totals_df, k, F.desc(total_name), *keys)


def top_series_history(
    panel: Panel, k: int = 6, total_name: str = "total_volume"
) -> DataFrame:
    """Return all rows of the ``k`` best-selling series."""
    top_series_df = F.broadcast(top_by_volume(panel, panel.keys, k, total_name))
    return panel.rows.join(top_series_df, panel.keys).select(
        "place", total_name, *panel.ids, panel.target
    )


def top_product_store_history(panel: Panel, k: int = 5) -> DataFrame:
    """Return the rows of the best-selling product in its top ``k`` stores by volume."""
    product_col = panel.roles.product
    # Collect the product ID so it can be pushed down as a literal filter to both subsequent scans.
    top_product_ids = [
        row[product_col] for row in top_by_volume(panel, [product_col], 1).collect()
    ]
    return top_series_history(
        panel.where(F.col(product_col).isin(top_product_ids)), k, "store_total"
    )
