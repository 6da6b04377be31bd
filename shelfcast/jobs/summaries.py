"""Persisted monthly sketches for computing trailing counts without rescanning historical rows."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfcast.operators.panel import Panel
from shelfcast.operators.sketches import monthly_key_sketches, trailing_key_counts
from shelfcast.sources.keyed import KeyedTable


def update_key_counts(panel: Panel, root: str) -> DataFrame:
    """Upsert the sketches for a panel of complete months and return trailing counts for all stored months."""
    sketch_table = KeyedTable(panel.spark, root, ["date"])
    sketch_table.upsert(monthly_key_sketches(panel))
    return trailing_key_counts(sketch_table.read())
