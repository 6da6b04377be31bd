"""Store-level totals, assortment metrics, and the effect of assortment depth on product sales."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.metrics import total
from shelfcast.operators.panel import Panel


def aggregate_to_stores(panel: Panel) -> Panel:
    """Aggregate the panel to one series per store by summing its products' current volumes."""
    roles = panel.roles
    current_df = panel.current(panel.stores).rows
    totals = current_df.groupBy(roles.store, roles.date).agg(
        total(panel.target).alias(roles.target)
    )
    return Panel(totals, replace(roles, keys=(roles.store,)))


def store_assortment(panel: Panel) -> DataFrame:
    """Return the top seller and the counts of listed, selling, added and dropped products per store and month.

    The added and dropped counts are null if the store has no rows in the previous calendar month.
    """
    roles = panel.roles
    prev_month = F.add_months(panel.day, -1)
    has_sale = panel.target > 0
    sort_key = F.struct(
        (-panel.target).alias("negated_volume"), F.col(roles.product).alias("product")
    )
    monthly_stats = (
        panel.current(panel.stores)
        .rows.withColumn(
            "_carried_over", F.lag(panel.day).over(panel.by_month) == prev_month
        )
        .groupBy(roles.store, roles.date)
        .agg(
            F.count("*").alias("n_listed"),
            F.count_if(has_sale).alias("n_selling"),
            total(panel.target).alias("total_volume"),
            F.min(F.when(has_sale, sort_key)).alias("leader"),
            F.sum(F.when(has_sale, panel.target)).alias("sold"),
            F.count_if("_carried_over").alias("n_carried_over"),
        )
    )
    store_window = Window.partitionBy(roles.store).orderBy(roles.date)
    n_retained = F.when(
        F.lag(panel.day).over(store_window) == prev_month, F.col("n_carried_over")
    )
    return monthly_stats.select(
        roles.store,
        roles.date,
        "n_listed",
        "n_selling",
        "total_volume",
        F.col("leader.product").alias(f"top_{roles.product}"),
        (-F.col("leader.negated_volume") / F.col("sold")).alias("top_share"),
        (F.col("n_listed") - n_retained).alias("n_added"),
        (F.lag("n_listed").over(store_window) - n_retained).alias("n_dropped"),
    )


def depth_effect(panel: Panel) -> DataFrame:
    """Estimate each product's regression slope of ln(1 + volume) on the number of other products the store sells.

    Uses within-series variation only (fixed effects). The slope is null if depth never varies within a series.
    """
    roles = panel.roles
    sales = (
        panel.current(panel.stores).rows.where(panel.target > 0).select(*roles.required)
    )
    sales_with_counts = panel.stores.refined(panel.rows, roles.date).apply(
        sales, lambda df, groups: groups.with_aggregates(df, {"_selling": F.count("*")})
    )
    depth = F.col("_selling") - 1
    has_variance = F.min(depth) < F.max(depth)
    series_stats = sales_with_counts.groupBy(*panel.keys).agg(
        F.count("*").alias("size"),
        F.sum(depth.cast("double")).alias("depth"),
        F.when(
            has_variance, F.covar_pop(F.log1p(panel.target), depth) * F.count("*")
        ).alias("covariation"),
        F.when(has_variance, F.var_pop(depth) * F.count("*")).alias("variation"),
    )
    return series_stats.groupBy(roles.product).agg(
        F.count("*").alias("n_stores"),
        F.sum("size").alias("n_rows"),
        (F.sum("depth") / F.sum("size")).alias("mean_depth"),
        (F.sum("covariation") / F.sum("variation")).alias("slope"),
    )
