"""Group similar rows into duplicate classes (connected components) without materializing all linked pairs.

Each task compares one tile of rows and emits, per row, only its link count and the smallest id reachable within
the tile. The resulting star graphs are then merged across tiles.
"""

from __future__ import annotations

from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.columns import explode_records
from shelfcast.llm.frames import join_lookup, materialize
from shelfcast.operators.groups import Grouping

LINK_COUNTS_SCHEMA = "digest binary, id long, links long, root long"


class LinkAccumulator:
    """Link counts and union-find state for one tile with ``digest``, ``id`` and ``copies`` columns."""

    def __init__(self, tile: pa.Table) -> None:
        self.tile = tile
        self.copies = tile["copies"].to_numpy()
        self.ids, self.nodes = np.unique(tile["id"].to_numpy(), return_inverse=True)
        self.roots = np.arange(len(self.ids))
        self.links = np.zeros(len(tile), np.int64)

    def add(self, left: np.ndarray, right: np.ndarray) -> None:
        """Record links between rows, given their indices in the tile. Each pair must be added at most once."""
        np.add.at(self.links, left, self.copies[right])
        np.add.at(self.links, right, self.copies[left])
        left, right = self.nodes[left], self.nodes[right]
        while len(left):
            left, right = self.roots[left], self.roots[right]
            needs_merge = left != right
            left = left[needs_merge]
            right = right[needs_merge]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while (self.roots[self.roots] != self.roots).any():
                self.roots = self.roots[self.roots]

    def table(self) -> pa.Table:
        """Return the rows with at least one link, using ``LINK_COUNTS_SCHEMA``."""
        columns = {"links": self.links, "root": self.ids[self.roots[self.nodes]]}
        return pa.table(
            {"digest": self.tile["digest"], "id": self.tile["id"], **columns}
        ).filter(self.links > 0)


def connected_components(edges: DataFrame, scratch_dir: str) -> DataFrame:
    """Map each ``id`` to ``root``, the smallest id in its component. The roots themselves are omitted.

    Each edge points from an ``id`` to a smaller ``root``. Every iteration hooks a node's parents onto the smallest
    one, then applies pointer jumping to halve long chains. Each iteration is materialized in ``scratch_dir``.
    """
    for iteration in count():
        edges = materialize(edges.distinct(), f"components-{iteration}", scratch_dir)
        if _is_star_forest(edges):
            return edges
        min_root = F.min("root").over(Window.partitionBy("id"))
        hooked = edges.withColumn("lowest", min_root).selectExpr(
            "if(root = lowest, id, root) AS id", "lowest AS root"
        )
        parents = (
            edges.groupBy("id")
            .agg(F.min("root").alias("above"))
            .withColumnRenamed("id", "root")
        )
        with_grandparents = Grouping.measure(edges, ["root"]).attach(hooked, parents)
        edges = with_grandparents.select(
            "id", F.coalesce("above", "root").alias("root")
        )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has at most one parent and no parent has a parent of its own."""
    nodes = explode_records(
        [
            {"node": F.col("id"), "is_root": F.lit(0)},
            {"node": F.col("root"), "is_root": F.lit(1)},
        ]
    )
    role_counts = (
        edges.select(nodes)
        .groupBy("node")
        .agg(F.expr("count_if(is_root = 0) + max(is_root) AS roles"))
    )
    return role_counts.where("roles > 1").count() == 0


def deduplicate_members(members: DataFrame, *feature_cols: str) -> DataFrame:
    """Return one row per non-null ``digest`` with its smallest ``id``, number of ``copies`` and shared features."""
    feature_aggs = [F.any_value(name).alias(name) for name in feature_cols]
    valid_members = members.where("digest IS NOT NULL")
    return valid_members.groupBy("digest").agg(
        F.min("id").alias("id"), F.count("*").alias("copies"), *feature_aggs
    )


def assign_duplicate_classes(
    members: DataFrame, deduped: DataFrame, link_counts: DataFrame, scratch_dir: str
) -> DataFrame:
    """Return the ``id``, ``n_links`` and ``class_id`` of each member.

    Exact duplicates are linked to each other. A member with a null ``digest`` forms a singleton class.
    """
    link_counts = materialize(link_counts, "tallies", scratch_dir)
    roots = connected_components(
        link_counts.where("root < id").select("id", "root"), scratch_dir
    )
    duplicates = deduped.where("copies > 1").selectExpr(
        "digest", "id", "copies - 1 AS links"
    )
    totals = (
        link_counts.drop("root")
        .unionByName(duplicates)
        .groupBy("digest", "id")
        .agg(F.sum("links").alias("links"))
    )
    classes = join_lookup(totals, roots, "id").select(
        "digest", "links", F.coalesce("root", "id").alias("root")
    )
    return join_lookup(members, materialize(classes, "classes"), "digest").select(
        "id",
        F.coalesce("links", F.lit(0)).alias("n_links"),
        F.coalesce("root", "id").alias("class_id"),
    )
