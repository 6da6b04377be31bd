"""Approximate statistics from mergeable sketches, for when exact computation is too expensive."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.operators.distribution import PERCENTS
from shelfcast.operators.panel import Panel

# 2**14 HyperLogLog registers give a standard error below one percent.
_SKETCH_BITS = 14
_SKETCHED_KEYS = ("stores", "products", "series")


def approx_percentiles(
    panel: Panel, percents: Sequence[int] = PERCENTS, accuracy: int = 5000
) -> DataFrame:
    """Estimate target percentiles overall and per product, with a relative rank error up to about ``1 / accuracy``."""
    product_col = panel.roles.product
    is_overall = F.grouping(product_col) == 1
    return (
        panel.rows.where(panel.target.isNotNull())
        .rollup(product_col)
        .agg(
            is_overall.alias("overall"),
            F.count("*").alias("n_values"),
            F.percentile_approx(
                panel.target, [p / 100 for p in percents], accuracy
            ).alias("estimates"),
        )
        .select("*", F.posexplode("estimates").alias("index", "estimate"))
        .select(
            F.when(F.col("overall"), "all").otherwise("product").alias("scope"),
            F.when(F.col("overall"), "*")
            .otherwise(F.col(product_col).cast("string"))
            .alias(product_col),
            F.get(F.lit(list(percents)), "index").alias("pct"),
            "n_values",
            "estimate",
        )
    )


def monthly_key_sketches(panel: Panel) -> DataFrame:
    """Count the rows with a sale per ``date`` and build HyperLogLog sketches of their stores, products and series."""
    roles = panel.roles
    is_sale = panel.target > 0
    # Hash the keys first, since the sketch ignores empty strings and accepts only one column.
    sketches = [
        F.hll_sketch_agg(F.when(is_sale, F.xxhash64(*keys)), _SKETCH_BITS).alias(name)
        for name, keys in zip(
            _SKETCHED_KEYS, ([roles.store], [roles.product], roles.keys)
        )
    ]
    return panel.rows.groupBy(panel.day.alias("date")).agg(
        F.count_if(is_sale).alias("n_rows"), *sketches
    )


def trailing_key_counts(sketches_df: DataFrame, months: int = 12) -> DataFrame:
    """Merge ``monthly_key_sketches`` into row and approximate distinct counts over a trailing ``months`` window."""
    return (
        sketches_df.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(months - 1)))
        )
        .groupBy(F.add_months("date", "age").alias("date"))
        .agg(
            F.min("age").alias("newest"),
            F.sum("n_rows").alias("n_rows"),
            *[
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(f"n_{name}")
                for name in _SKETCHED_KEYS
            ],
        )
        .where("newest = 0")
        .drop("newest")
    )
