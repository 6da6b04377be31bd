"""Tests for store clustering and for store and product embeddings."""

import math

import numpy as np
import pandas as pd
import pytest

from shelfcast import Panel
from shelfcast.models.clustering import cluster_stores
from shelfcast.operators.features import build_features
from shelfcast.plans import modelling
from shelfcast.sources.scratch import checkpoint
from tests.helpers import make_df, month, read_pandas, values


def make_seasonal_stores(spark, peak_months):
    """Build a panel with one store per peak month, each with slightly higher volume than the previous one."""
    rows = [
        (
            f"S{index}",
            "A",
            month(step),
            (100 + index) * (2 + math.cos(math.tau * (step + 1 - peak) / 12)),
        )
        for index, peak in enumerate(peak_months)
        for step in range(24)
    ]
    return Panel(
        make_df(spark, rows, "agency string, sku string, date date, volume double")
    )


@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir"])
def test_stores_are_assigned_to_nearest_centroid(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    sales = read_pandas(data_dir, "demand_panel").query("volume > 0")
    monthly_means = sales.pivot_table(
        "volume", "agency", pd.to_datetime(sales["date"]).dt.month
    ).dropna()
    profiles = monthly_means.div(monthly_means.sum(axis=1), axis=0)

    clusters = (
        modelling.store_clusters(spark, data_dir)
        .toPandas()
        .set_index("agency")
        .sort_index()
    )
    centroids = profiles.groupby(clusters["cluster"]).mean()
    distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert clusters.index.tolist() == profiles.index.tolist()
    assert centroids.index.tolist() == [1, 2, 3, 4]
    assert clusters["peak_month"].tolist() == monthly_means.idxmax(axis=1).tolist()
    assert clusters["distance"].tolist() == pytest.approx(
        distances.min(axis=1), abs=1e-5
    )
    assert (clusters["distance"] ** 2).sum() < 0.7 * (
        (profiles - profiles.mean()) ** 2
    ).to_numpy().sum()


@pytest.mark.parametrize("peak_months", [[], [6], [1, 4, 7, 10]])
def test_small_inputs_get_one_cluster_per_store(spark, peak_months):
    clusters = cluster_stores(make_seasonal_stores(spark, peak_months))
    assert values(clusters, "peak_month", "agency") == peak_months
    assert values(clusters, "cluster", "cluster") == list(
        range(1, len(peak_months) + 1)
    )


def test_every_store_and_product_has_finite_embedding(spark, awkward_dir):
    panel_df = read_pandas(awkward_dir, "demand_panel")
    embeddings = modelling.series_embeddings(spark, awkward_dir).toPandas()
    entities = embeddings.groupby("entity_type")["entity_id"].agg(sorted).to_dict()
    assert entities == {
        "store": sorted(set(panel_df["agency"])),
        "product": sorted(set(panel_df["sku"])),
    }
    assert np.isfinite(embeddings.filter(like="dim_")).all(axis=None)
