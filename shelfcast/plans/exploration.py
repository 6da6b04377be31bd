"""Exploratory queries on a panel's series structure, distribution, spikes and seasonality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.jobs.exploration import run_exploration
from shelfcast.jobs.summaries import update_key_counts
from shelfcast.operators import (
    completion,
    distribution,
    overview,
    series,
    sketches,
    spikes,
    trends,
)
from shelfcast.sources.csv import csv_export
from shelfcast.sources.scratch import new_scratch_path
from shelfcast.sources.tables import demand_panel


def exploration_job(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Run the exploration job on the panel's CSV export, write its reports and return the summary metrics."""
    report_dir = store_dir or new_scratch_path(spark, "exploration")
    with csv_export(demand_panel(spark, data_dir).rows) as export:
        return run_exploration(
            spark, export.path, report_dir, multiline=export.multiline
        )


def panel_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five rows, ordered by series and date."""
    return overview.preview(demand_panel(spark, data_dir))


def series_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' length and number of missing months within the panel's date range."""
    return series.coverage(demand_panel(spark, data_dir))


def missing_month_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each series' gaps as late starts, pauses or early ends, so the data can be requested from stores."""
    return completion.missing_spans(demand_panel(spark, data_dir).measure())


def series_intermittency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' zero rate and the length and dates of its longest zero run."""
    return series.compute_intermittency(demand_panel(spark, data_dir))


def series_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the distribution of length, missing months, zero rate and longest zero run across series."""
    return series.structure_summary(
        series.structure(demand_panel(spark, data_dir).measure())
    )


def series_threshold_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the series that are too short, have missing months or are dormant."""
    return series.threshold_counts(
        series.structure(demand_panel(spark, data_dir).measure())
    )


def series_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 20-bin histogram of series length in months."""
    return series.length_histogram(series.lengths(demand_panel(spark, data_dir)))


def volume_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact moments, percentiles, skewness and zero rate of volume."""
    panel = demand_panel(spark, data_dir)
    return distribution.describe(panel.rows, panel.target)


def log_volume_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 60-bin histogram of log-transformed volume."""
    return distribution.log_target_histogram(demand_panel(spark, data_dir))


def approx_volume_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate volume percentiles, overall and per product."""
    return sketches.approx_percentiles(demand_panel(spark, data_dir))


def approx_key_cardinality(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Estimate, per month, the distinct counts of stores, products and series with sales in the trailing year."""
    return update_key_counts(
        demand_panel(spark, data_dir),
        store_dir or new_scratch_path(spark, "key-sketches"),
    )


def spike_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' spike threshold and the number of volumes above it."""
    return spikes.spike_stats(demand_panel(spark, data_dir))


def spike_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of series with spikes and the total spike count."""
    return spikes.spike_summary(spikes.spike_stats(demand_panel(spark, data_dir)))


def top_spiky_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten series with the most spikes."""
    panel = demand_panel(spark, data_dir)
    return spikes.spikiest(spikes.spike_stats(panel), panel.keys)


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total and mean volume per month."""
    return trends.monthly_trend(trends.date_totals(demand_panel(spark, data_dir)))


def month_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean volume by month of the year."""
    return trends.month_seasonality(trends.date_totals(demand_panel(spark, data_dir)))


def season_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total volume for winter, spring, summer and fall."""
    return trends.season_totals(trends.date_totals(demand_panel(spark, data_dir)))


def top_series_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full history of the six best-selling series."""
    return trends.top_series_history(demand_panel(spark, data_dir))


def top_product_store_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best-selling product's history in its top five stores by volume."""
    return trends.top_product_store_history(demand_panel(spark, data_dir))
