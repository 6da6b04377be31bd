"""Monitor the accuracy of published forecasts against actuals.

``forecasts`` has the series keys, ``run_id``, ``forecast_date``, ``horizon`` and ``y_pred``; duplicate
rows count once. A month's actual is its latest volume by arrival order. Both sides are deduplicated
before joining, so duplicates cause neither fan-out nor skew.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shelfcast.functions.calendar import day_literal, month_index
from shelfcast.functions.columns import any_null, alias_columns
from shelfcast.functions.metrics import (
    accuracy_metrics,
    bias,
    wape_from_totals,
    mae,
    scorecard_metrics,
    wape,
)
from shelfcast.functions.numeric import inverse_transform_prediction
from shelfcast.operators.baselines import SEASON_MONTHS
from shelfcast.operators.distribution import describe_groups
from shelfcast.operators.groups import broadcast_if_small
from shelfcast.operators.panel import Panel
from shelfcast.operators.series import segment_series
from shelfcast.session import run_concurrently
from shelfcast.sources.scratch import checkpoint


def actuals_between(panel: Panel, start_date: Column, end_date: Column) -> DataFrame:
    """Return the non-null volumes in an inclusive date range, as ``y_true`` by series and ``forecast_date``."""
    actuals = (
        panel.where(panel.day.between(start_date, end_date))
        .current()
        .rows.where(panel.target.isNotNull())
    )
    return actuals.select(
        *panel.keys, panel.day.alias("forecast_date"), panel.target.alias("y_true")
    )


def _build_forecast_panel(forecasts: DataFrame, panel: Panel) -> Panel:
    """Build a panel of non-null forecasts, using ``run_id`` as the arrival order, and compute its statistics."""
    roles = replace(
        panel.roles, date="forecast_date", target="y_pred", arrival="run_id"
    )
    return Panel(forecasts.where("y_pred IS NOT NULL"), roles).measure()


def _get_actuals_for_forecasts(panel: Panel, forecast_panel: Panel) -> DataFrame:
    """Return actuals for the forecast date range only, so the scan can skip most of the history."""
    return actuals_between(
        panel,
        day_literal(forecast_panel.first_date),
        day_literal(forecast_panel.last_date),
    )


def _run_order_window(forecast_panel: Panel) -> WindowSpec:
    return Window.partitionBy(*forecast_panel.roles.cell).orderBy("run_id")


def _deduplicate_forecasts(
    forecast_panel: Panel, join_keys: Sequence[str]
) -> DataFrame:
    """Drop duplicate forecasts, reusing the shuffle and sort that a join on ``join_keys`` already requires."""
    partitioned_df = forecast_panel.series.shrink(
        forecast_panel.rows, lambda df: df.distinct()
    ).repartition(*join_keys)
    is_duplicate = (
        F.lag("run_id")
        .over(_run_order_window(forecast_panel))
        .eqNullSafe(F.col("run_id"))
    )
    return (
        partitioned_df.withColumn("_is_copy", is_duplicate)
        .where("NOT _is_copy")
        .drop("_is_copy")
    )


def join_with_actuals(forecasts: DataFrame, panel: Panel) -> DataFrame:
    """Inner join deduplicated, non-null forecasts with their actuals (``y_true``)."""
    forecast_panel = _build_forecast_panel(forecasts, panel)
    return _deduplicate_forecasts(forecast_panel, forecast_panel.roles.cell).join(
        _get_actuals_for_forecasts(panel, forecast_panel), forecast_panel.roles.cell
    )


def horizon_metrics(pairs: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute pair count, MAE and WAPE per group and horizon, plus an ``overall`` row of unweighted mean errors."""
    per_horizon = pairs.groupBy(
        *group_cols, F.col("horizon").cast("string").alias("step")
    ).agg(*accuracy_metrics(F.col("y_true"), F.col("y_pred")))
    return (
        per_horizon.groupingSets(
            [[*group_cols, "step"], list(group_cols)], *group_cols, "step"
        )
        .agg(
            F.sum("n_pairs").alias("n_pairs"),
            F.avg("mae").alias("mae"),
            F.avg("wape").alias("wape"),
        )
        .select(
            *group_cols,
            F.coalesce("step", F.lit("overall")).alias("horizon"),
            "n_pairs",
            "mae",
            "wape",
        )
    )


def forecast_scorecard(forecasts: DataFrame, panel: Panel) -> DataFrame:
    """Compute the share of actuals with a forecast, and the latest forecasts' errors, per month and horizon."""
    group_cols = ["forecast_date", "horizon"]
    date_range = forecasts.agg(F.min("forecast_date"), F.max("forecast_date")).first()
    actuals = actuals_between(panel, *map(day_literal, date_range))
    latest_forecasts = forecasts.groupBy(*panel.keys, *group_cols).agg(
        F.max_by("y_pred", F.when(F.col("y_pred").isNotNull(), F.col("run_id"))).alias(
            "y_pred"
        )
    )
    y_true, y_pred = F.col("y_true"), F.col("y_pred")
    scores = (
        latest_forecasts.join(actuals, [*panel.keys, "forecast_date"], "left")
        .groupBy(*group_cols)
        .agg(
            F.count(y_pred - y_true).alias("n_covered"),
            *scorecard_metrics(y_true, y_pred),
        )
    )
    actual_counts = actuals.groupBy("forecast_date").agg(
        F.count("*").alias("n_actuals")
    )
    coverage = (F.col("n_covered") / F.col("n_actuals")).alias("coverage")
    return scores.join(actual_counts, "forecast_date").select(
        *group_cols, "n_actuals", coverage, "mae", "rmse", "smape", "wape"
    )


def forecasts_vs_baselines(forecasts: DataFrame, panel: Panel) -> DataFrame:
    """Compare the WAPE of the forecasts and both baselines on the same months, per run and horizon."""
    forecast_panel, _ = run_concurrently(
        panel.spark,
        lambda: _build_forecast_panel(forecasts, panel),
        lambda: panel.series,
    )
    # One month-to-volume map per series serves all three lookups. Its size is bounded by the number of months.
    map_entry = F.struct(
        month_index(panel.day).alias("month"), panel.target.alias("volume")
    )
    histories = (
        panel.current(panel.series)
        .rows.where(panel.target.isNotNull())
        .groupBy(*panel.keys)
        .agg(F.map_from_entries(F.collect_list(map_entry)).alias("volumes"))
    )
    month = F.col("month")
    origin = month - F.col("horizon")
    # Fallback only: most series have a volume at the forecast origin and skip this search.
    latest_prior_month = F.array_max(
        F.filter(F.map_keys("volumes"), lambda month_key: month_key < origin)
    )
    predictions = {
        "model": F.col("y_pred"),
        "last_value": F.coalesce(
            F.try_element_at("volumes", origin),
            F.try_element_at("volumes", latest_prior_month),
        ),
        "seasonal": F.try_element_at("volumes", month - SEASON_MONTHS),
    }
    y_true = F.when(~any_null(predictions), F.col("y_true"))
    return (
        _deduplicate_forecasts(forecast_panel, panel.keys)
        .withColumn("month", month_index(forecast_panel.day))
        .join(histories, panel.keys)
        .withColumns({**predictions, "y_true": F.try_element_at("volumes", month)})
        .groupBy("run_id", "horizon")
        .agg(
            F.count(y_true).alias("n_pairs"),
            *[wape(y_true, F.col(p)).alias(f"{p}_wape") for p in predictions],
        )
        .where("n_pairs > 0")
    )


def accuracy_by_segment(forecasts: DataFrame, panel: Panel) -> DataFrame:
    """Compute error metrics per horizon for regular, intermittent and dormant series."""
    y_true, y_pred = F.col("y_true"), F.col("y_pred")
    return (
        join_with_actuals(forecasts, panel)
        .join(segment_series(panel).select(*panel.keys, "segment"), panel.keys)
        .groupBy("segment", "horizon")
        .agg(
            F.count_distinct(*panel.keys).alias("n_series"),
            F.count("*").alias("n_pairs"),
            mae(y_true, y_pred).alias("mae"),
            bias(y_true, y_pred).alias("bias"),
            wape(y_true, y_pred).alias("wape"),
        )
    )


def accuracy_by_level(forecasts: DataFrame, panel: Panel) -> DataFrame:
    """Compute error metrics per horizon at the series, store, product and total grains.

    Joined rows are already at series grain, so their errors are summed in the total grouping set.
    This avoids keeping aggregation state for every forecast-actual pair.
    """
    store = panel.roles.store
    product = panel.roles.product
    group_cols = ["run_id", "forecast_date", "horizon"]
    y_true, y_pred = F.col("y_true"), F.col("y_pred")

    def build_stats(
        grain: Column, n_cells: Column, error: Column, demand: Column
    ) -> Column:
        return F.struct(
            *alias_columns(
                {
                    "grain": grain,
                    "n_cells": n_cells.cast("bigint"),
                    "error": error,
                    "demand": demand,
                }
            )
        )

    grain = (
        F.when(F.grouping(store) == 0, "store")
        .when(F.grouping(product) == 0, "product")
        .otherwise("total")
    )
    rollup_stats = build_stats(
        grain, F.lit(1), F.abs(F.sum(y_pred) - F.sum(y_true)), F.abs(F.sum(y_true))
    )
    series_stats = build_stats(
        F.lit("series"),
        F.count("*"),
        F.sum(F.abs(y_pred - y_true)),
        F.sum(F.abs(y_true)),
    )
    stats_array = F.when(
        F.col("summed.grain") == "total", F.array("summed", "single")
    ).otherwise(F.array("summed"))
    stats_df = (
        join_with_actuals(forecasts, panel)
        .groupingSets(
            [[*group_cols, store], [*group_cols, product], group_cols],
            *group_cols,
            *dict.fromkeys([store, product]),
        )
        .agg(rollup_stats.alias("summed"), series_stats.alias("single"))
        .select("horizon", F.inline(stats_array))
    )
    return stats_df.groupBy("grain", "horizon").agg(
        F.sum("n_cells").alias("n_cells"),
        (F.sum("error") / F.sum("n_cells")).alias("mae"),
        wape_from_totals(F.sum("error"), F.sum("demand")).alias("wape"),
    )


def worst_stores_per_product(
    forecasts: DataFrame, panel: Panel, k: int = 5
) -> DataFrame:
    """Return each product's top ``k`` stores by total absolute error, with their share of the product's error.

    A product may be sold in every store. Spark limits each task to ``k`` rows per product before the
    ranking shuffle, and the product totals use an aggregation rather than a window.
    """
    store = panel.roles.store
    product = panel.roles.product
    errors = (
        join_with_actuals(forecasts, panel)
        .groupBy(product, store)
        .agg(
            F.count("*").alias("n_pairs"),
            F.round(F.sum(F.abs(F.col("y_pred") - F.col("y_true"))), 4).alias(
                "abs_error"
            ),
        )
    )
    rank = F.row_number().over(
        Window.partitionBy(product).orderBy(F.desc("abs_error"), store)
    )
    product_totals = errors.groupBy(product).agg(
        F.sum("abs_error").alias("product_error")
    )
    error_share = F.try_divide("abs_error", "product_error").alias("error_share")
    return (
        errors.withColumn("place", rank)
        .where(F.col("place") <= k)
        .join(product_totals, product)
        .select(product, "place", store, "n_pairs", "abs_error", error_share)
    )


def biased_series(
    forecasts: DataFrame, panel: Panel, threshold: float = 4.0
) -> DataFrame:
    """Return the series whose latest forecasts are consistently too high or too low.

    ``tracking_signal`` is the total error divided by the mean absolute error. Positive and negative
    errors cancel out, so only a persistent bias pushes its magnitude above ``threshold``.
    """
    error = F.col("y_pred") - F.col("y_true")
    forecast_panel = _build_forecast_panel(forecasts, panel)
    return (
        forecast_panel.current()
        .rows.join(
            _get_actuals_for_forecasts(panel, forecast_panel), forecast_panel.roles.cell
        )
        .groupBy(*panel.keys)
        .agg(
            F.count("*").alias("n_months"),
            F.avg(error).alias("bias"),
            F.round(F.try_divide(F.sum(error), F.avg(F.abs(error))), 6).alias(
                "tracking_signal"
            ),
        )
        .where(F.abs("tracking_signal") > threshold)
    )


def forecast_revisions(forecasts: DataFrame, panel: Panel) -> DataFrame:
    """Measure how much each run revised the previous run's forecasts, and the WAPE before and after.

    ``relative_change`` is the total absolute revision divided by the total previous forecast. Both WAPEs
    cover only revised forecasts that have an actual.
    """
    forecast_panel = _build_forecast_panel(forecasts, panel)
    y_true = F.col("y_true")
    y_pred = F.col("y_pred")
    prev_pred = F.col("earlier")
    return (
        _deduplicate_forecasts(forecast_panel, forecast_panel.roles.cell)
        .withColumn("earlier", F.lag("y_pred").over(_run_order_window(forecast_panel)))
        .where(prev_pred.isNotNull())
        .join(
            _get_actuals_for_forecasts(panel, forecast_panel),
            forecast_panel.roles.cell,
            "left",
        )
        .groupBy("run_id")
        .agg(
            F.count("*").alias("n_revised"),
            wape(prev_pred, y_pred).alias("relative_change"),
            F.count(y_true).alias("n_pairs"),
            wape(y_true, prev_pred).alias("wape_before"),
            wape(y_true, y_pred).alias("wape_after"),
        )
    )


def forecast_intervals(
    forecasts: DataFrame, panel: Panel, percentiles: tuple[int, int] = (10, 90)
) -> DataFrame:
    """Return the forecasts for future months with prediction interval bounds ``y_low`` and ``y_high``.

    Bounds come from past log-scale residuals at the same horizon, so larger forecasts get wider intervals.
    """
    valid_forecasts = forecasts.where("y_pred >= 0")
    pairs = join_with_actuals(valid_forecasts, panel).where("y_true >= 0")
    residual_stats = checkpoint(
        describe_groups(
            pairs, ["horizon"], F.log1p("y_true") - F.log1p("y_pred"), percentiles
        )
    )
    bounds = [
        inverse_transform_prediction(
            F.log1p("y_pred") + F.col(f"p{percent:02d}"), "log1p"
        ).alias(name)
        for name, percent in zip(("y_low", "y_high"), percentiles)
    ]
    future_forecasts = valid_forecasts.where(
        F.col("forecast_date") > day_literal(panel.last_date)
    ).distinct()
    return future_forecasts.join(
        broadcast_if_small(residual_stats), "horizon", "left"
    ).select(*forecasts.columns, *bounds)
