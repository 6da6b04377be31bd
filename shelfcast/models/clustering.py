"""Cluster stores by their seasonal demand profile."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.operators.panel import Panel
from shelfcast.session import map_concurrently
from shelfcast.sources.scratch import checkpoint

_MONTHS = range(1, 13)


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def seasonal_profiles(panel: Panel) -> DataFrame:
    """Return mean sales by calendar month, normalised to sum to 1, for each store with sales in all twelve months."""
    store, means = panel.roles.store, F.col("means")
    monthly_means = [
        F.avg(F.when(F.month(panel.day) == month, panel.target)) for month in _MONTHS
    ]
    return (
        panel.rows.where(panel.target > 0)
        .groupBy(store)
        .agg(F.array(*monthly_means).alias("means"))
        .withColumn("year", _array_sum(means))
        .where("year IS NOT NULL")
        .select(
            store,
            F.array_position(means, F.array_max(means)).cast("int").alias("peak_month"),
            (F.array_max(means) / F.col("year")).alias("peak_share"),
            F.transform(means, lambda mean: mean / F.col("year")).alias("profile"),
        )
    )


def cluster_stores(
    panel: Panel, k: int = 4, n_init: int = 3, seed: int = 42
) -> DataFrame:
    """Return each store's peak month, k-means ``cluster`` (1 to ``k``) and distance to the cluster centroid.

    Keeps the best of ``n_init`` runs, since a single run can converge to a poor local optimum.
    """
    profiles = checkpoint(seasonal_profiles(panel)).withColumn(
        "features", array_to_vector(F.col("profile"))
    )
    store_cols = [panel.roles.store, "peak_month", "peak_share"]
    if profiles.isEmpty():
        return profiles.select(
            *store_cols, F.lit(1).alias("cluster"), F.lit(0.0).alias("distance")
        )

    def fit_kmeans(seed_offset: int) -> KMeansModel:
        # The block solver fails when there are fewer distinct profiles than clusters.
        return KMeans(
            k=k, seed=seed + seed_offset, maxIter=100, tol=1e-6, solver="row"
        ).fit(profiles)

    def get_sort_key(model: KMeansModel) -> tuple[int, float]:
        return (
            -sum(size > 0 for size in model.summary.clusterSizes),
            model.summary.trainingCost,
        )

    best_model = min(
        map_concurrently(panel.spark, fit_kmeans, range(n_init)), key=get_sort_key
    )
    centroid = F.get(
        F.lit([centre.tolist() for centre in best_model.clusterCenters()]), "prediction"
    )
    distance = F.sqrt(
        _array_sum(F.zip_with("profile", centroid, lambda x, y: (x - y) ** 2))
    )
    cluster = F.col("prediction") + 1
    return best_model.transform(profiles).select(
        *store_cols, cluster.alias("cluster"), distance.alias("distance")
    )
