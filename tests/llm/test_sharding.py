"""Tests that shards are balanced, clustered by metadata and independent of input partitioning."""

import re
import zlib

import pandas as pd

from shelfcast.llm import queries
from shelfcast.llm.sharding import assign_shards, write_shards
from tests.helpers import assert_same_table, get_final_plan, make_df, read_pandas
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    with_conflicting_columns,
)


def has_contiguous_slots(shards):
    return all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in shards.groupby("shard")["slot"]
    )


def test_sample_documents_are_balanced_across_forty_shards(spark, medium_dir):
    sharded_df = queries.balanced_shards(spark, medium_dir)
    assert not re.search("Python|Arrow", get_final_plan(sharded_df))
    rows = sharded_df.toPandas().merge(
        read_pandas(medium_dir, "documents"), how="outer", validate="1:1"
    )
    encoded = rows["text"].str.encode("utf-8")
    assert (rows["size"] == encoded.map(len) + 16).all() and (
        rows["text_crc32"] == encoded.map(zlib.crc32)
    ).all()

    sizes = rows.groupby("shard")["size"].sum()
    assert sizes.index.tolist() == list(range(40)) and has_contiguous_slots(rows)
    assert (sizes - sizes.mean()).abs().max() <= rows["size"].max()
    stats_by_text = rows.groupby("text").agg(
        size=("size", "sum"), shards=("shard", "nunique")
    )
    assert (
        stats_by_text[stats_by_text["size"] <= rows["size"].max()]["shards"] == 1
    ).all()


def test_grid_is_partitioned_into_square_shards_of_target_size(spark):
    columns = (
        "id AS doc_id",
        "lpad(id, 4, '0') AS text",
        "id % 32 AS x",
        "id div 32 * 1e6 AS y",
    )
    grid_df = spark.range(1024).selectExpr(*columns)
    rows = assign_shards(
        grid_df, target_bytes=64 * 20, dimensions=["x", "y"], keep=["x", "y"]
    ).toPandas()
    assert (
        rows.groupby("shard")[["x", "y"]].nunique().to_numpy().tolist() == [[8, 8]] * 16
    )


def test_hot_key_and_nulls_are_sharded_evenly_regardless_of_partitioning(
    spark, split_groups_above
):
    rows = [(7, "same", "en", "hot", 4)] * 300 + [
        (None, f"{n:04d}", None, None, None) for n in range(300)
    ]
    docs = with_conflicting_columns(make_df(spark, rows, DOCUMENT_SCHEMA))
    baseline = assign_shards(docs, 5).toArrow()
    assert baseline.to_pandas().groupby("shard").size().tolist() == [
        120
    ] * 5 and has_contiguous_slots(baseline.to_pandas())
    split_groups_above(50)
    assert_same_table(assign_shards(docs.repartition(3), 5), baseline)


def test_writes_all_rows_when_shards_outnumber_rows(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS, "long " * 200_000]
    write_shards(
        with_conflicting_columns(documents(spark, texts)),
        str(tmp_path / "shards"),
        shards=12,
    )
    rows = (
        pd.read_parquet(tmp_path / "shards")
        .astype({"shard": int})
        .sort_values("doc_id")
    )
    assert rows["text"].tolist() == texts and set(rows["serial"]) == {"mine"}
    assert rows[["size", "text_crc32"]].to_numpy()[:2].tolist() == [[16, 0], [16, 0]]
    assert rows["shard"].between(0, 11).all() and has_contiguous_slots(rows)
