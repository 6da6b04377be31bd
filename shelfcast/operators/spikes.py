"""Spike detection using the interquartile range (IQR) rule, with winsorization and promotion analysis.

A spike is a volume above ``q3 + 3 * (q3 - q1)`` for its series. A series with an IQR of zero
has no spikes.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.calendar import day_literal
from shelfcast.operators.groups import Groups
from shelfcast.operators.panel import Panel
from shelfcast.operators.ranking import top_k

# Spike threshold, in interquartile ranges above the upper quartile.
IQR_MULTIPLE = 3


def _with_thresholds(df: DataFrame, groups: Groups, volume: Column) -> DataFrame:
    """Add ``_median``, ``_iqr``, ``_thresh`` and ``_cap`` (the threshold if the IQR is positive, otherwise null)."""
    iqr = F.col("_q3") - F.col("_q1")
    threshold = F.col("_q3") + IQR_MULTIPLE * iqr
    quartiles_df = groups.with_percentiles(
        df, volume, {"_q1": 25, "_median": 50, "_q3": 75}
    )
    return quartiles_df.withColumns(
        {"_iqr": iqr, "_thresh": threshold, "_cap": F.when(iqr > 0, threshold)}
    )


def spike_stats(panel: Panel) -> DataFrame:
    """Compute the IQR, spike threshold, spike count, maximum and median of each series."""

    def aggregate_series(df: DataFrame, groups: Groups) -> DataFrame:
        return (
            _with_thresholds(df, groups, panel.target)
            .groupBy(*panel.keys)
            .agg(
                F.max("_iqr").alias("iqr"),
                F.max("_thresh").alias("thresh"),
                F.count_if(panel.target > F.col("_cap")).alias("n_spikes"),
                F.max(panel.target).alias("max_volume"),
                F.max("_median").alias("median_volume"),
            )
        )

    return panel.series.apply(
        panel.rows.select(*panel.keys, panel.target), aggregate_series
    )


def spike_thresholds(panel: Panel) -> DataFrame:
    """Return the spike threshold (``thresh``) of each series with a positive IQR."""
    return spike_stats(panel).where("iqr > 0").select(*panel.keys, "thresh")


def spike_summary(stats: DataFrame) -> DataFrame:
    """Aggregate ``spike_stats`` into one row: the number of series with spikes and the total spike count."""
    return stats.agg(
        F.count_if(F.col("n_spikes") > 0).alias("spiky_series"),
        F.coalesce(F.sum("n_spikes"), F.lit(0)).alias("spike_points"),
    )


def spikiest(stats: DataFrame, keys: list[str], k: int = 10) -> DataFrame:
    """Return the top ``k`` series in ``spike_stats`` by spike count, then by maximum volume."""
    candidates_df = stats.where("max_volume IS NOT NULL").select(
        *keys, "n_spikes", "max_volume", "thresh"
    )
    return top_k(candidates_df, k, F.desc("n_spikes"), F.desc("max_volume"), *keys)


def winsorize(panel: Panel, train_end: date | None) -> DataFrame:
    """Cap each row's target at its series' spike threshold, computed from data up to ``train_end``."""
    train_target = F.when(panel.day <= day_literal(train_end), panel.target)
    thresholds_df = panel.series.apply(
        panel.rows.select(*panel.ids, panel.target),
        lambda df, groups: _with_thresholds(df, groups, train_target),
    )
    cap = F.col("_cap")
    is_capped = F.coalesce(panel.target > cap, F.lit(False))
    return thresholds_df.select(
        *panel.ids,
        panel.target,
        cap.alias("cap"),
        F.when(is_capped, cap)
        .otherwise(panel.target)
        .alias(f"{panel.roles.target}_winsorized"),
        is_capped.alias("capped"),
    )


def promotion_effect(panel: Panel) -> DataFrame:
    """Compute each product's row and spike counts with and without a discount, and its promotional ``uplift``.

    Promoted volume is compared with the non-promoted baseline of the same series, to control for store size.
    """
    is_promoted = F.coalesce(F.col(panel.roles.discount) > 0, F.lit(False))
    is_spike = panel.target > F.col("_cap")
    conditions = {
        "n_promoted": is_promoted,
        "n_plain": ~is_promoted,
        "promoted_spikes": is_promoted & is_spike,
        "plain_spikes": ~is_promoted & is_spike,
    }

    def aggregate_series(df: DataFrame, groups: Groups) -> DataFrame:
        return (
            _with_thresholds(df, groups, panel.target)
            .groupBy(*panel.keys)
            .agg(
                *[
                    F.count_if(condition).alias(name)
                    for name, condition in conditions.items()
                ],
                F.sum(F.when(is_promoted, panel.target)).alias("promoted_volume"),
                F.avg(F.when(~is_promoted, panel.target)).alias("base"),
            )
        )

    non_null_df = panel.rows.where(panel.target.isNotNull()).select(
        *panel.keys, panel.target, panel.roles.discount
    )
    actual = F.sum(F.when(F.col("base").isNotNull(), F.col("promoted_volume")))
    expected = F.sum(F.col("base") * F.col("n_promoted"))
    return (
        panel.series.apply(non_null_df, aggregate_series)
        .groupBy(panel.roles.product)
        .agg(
            *[F.sum(name).alias(name) for name in conditions],
            F.when(expected > 0, actual / expected).alias("uplift"),
        )
    )
