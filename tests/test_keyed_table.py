"""Tests for KeyedTable upsert correctness and the I/O cost of small batches."""

import re
from pathlib import Path

from shelfcast.sources import keyed
from shelfcast.sources.keyed import DELETED, KeyedTable
from tests.helpers import get_final_plan, make_df, month


def test_upsert_inserts_updates_and_deletes(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, ["key"])
    expected = {}
    for changes in [
        {1: "a", 2: "b"},
        {2: "c", 3: "d"},
        {1: None, 3: "e"},
        {9: None},
        {2: None, 3: None},
        {1: "f"},
    ]:
        rows = [(key, value, value is None) for key, value in changes.items()]
        table.upsert(make_df(spark, rows, f"key int, value string, {DELETED} boolean"))
        expected = {key: value for key, value in (expected | changes).items() if value}
        assert dict(table.read().collect()) == expected
    assert len(table.superseded()) == 4
    assert not any(
        path in file
        for path in table.superseded()
        for file in table.read().inputFiles()
    )


def test_upsert_ignores_replayed_batch_number(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, ["id"])
    table.upsert(spark.range(1), number=5)
    table.upsert(spark.range(9), number=5)
    assert table.read().count() == 1


def test_small_batches_do_not_read_or_rewrite_other_month_partitions(spark, tmp_path):
    schema = "store int, date date, volume int"
    expected = {(store, month(step)): 0 for store in range(10) for step in range(4)}
    table = KeyedTable(spark, tmp_path, ["store", "date"], period="date")
    table.upsert(
        make_df(spark, [(*key, volume) for key, volume in expected.items()], schema)
    )

    # Temporarily corrupt the other months' files so that any attempt to read them fails.
    other_files = {
        path: path.read_bytes()
        for path in tmp_path.rglob("*.parquet")
        if str(month(3)) not in str(path)
    }
    for path in other_files:
        path.write_bytes(b"not Parquet")
    for batch in range(1, 19):
        expected[batch, month(3)] = batch
        changes_df = make_df(spark, [(batch, month(3), batch)], schema)
        table.upsert(changes_df)
    assert table.matching(changes_df).collect() == changes_df.collect()
    assert table.during([month(3)]).count() == 19
    for path, content in other_files.items():
        path.write_bytes(content)

    df = table.read()
    assert {(row.store, row.date): row.volume for row in df.collect()} == expected
    assert len(other_files) == 3 and {path.name for path in other_files} <= {
        Path(file).name for file in df.inputFiles()
    }
    assert len(list(tmp_path.rglob("*.parquet"))) == 4 + 18
    assert not re.search("Exchange|Join", get_final_plan(df))


def test_partition_count_grows_with_table_size(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, ["id"], partition_bytes=20_000)
    table.upsert(spark.range(10).selectExpr("id", "md5(string(id)) AS value"))
    assert len(table.read().inputFiles()) == 1
    table.upsert(spark.range(5000).selectExpr("id", "md5(string(id)) AS value"))
    files_before = set(table.read().inputFiles())

    update_df = spark.range(1).selectExpr("7 AS id", "'new' AS value")
    assert len(files_before) > 5 and len(table.around(update_df).inputFiles()) == 1
    table.upsert(update_df)
    assert len(files_before - set(table.read().inputFiles())) == 1
    assert table.read().count() == 5000 and table.matching(update_df).collect() == [
        (7, "new")
    ]


def test_initial_load_and_upsert_each_use_one_shuffle_and_no_join(
    spark, tmp_path, monkeypatch
):
    original_write = KeyedTable._write_placed
    plans = []

    def capture_plan(table, df, *args):
        plans.append(get_final_plan(df))
        return original_write(table, df, *args)

    monkeypatch.setattr(KeyedTable, "_write_placed", capture_plan)
    table = KeyedTable(spark, tmp_path, ["key"])
    table.open_with(
        spark.range(6).selectExpr("id", "id % 2 AS key", "id AS value"), 6, "id"
    )
    table.upsert(make_df(spark, [(1, 10), (2, 20)], "key bigint, value bigint"))
    assert sorted(table.read().collect()) == [(0, 4), (1, 10), (2, 20)]
    assert [re.findall("Exchange|Join", plan) for plan in plans] == [["Exchange"]] * 2


def test_key_lookup_prefilters_large_table_before_join(spark, tmp_path, monkeypatch):
    original_prefilter = keyed.likely_matches
    candidate_dfs = []

    def capture_candidates(*args):
        candidate_dfs.append(original_prefilter(*args))
        return candidate_dfs[-1]

    table = KeyedTable(spark, tmp_path, ["id"])
    table.upsert(spark.range(20_000))
    monkeypatch.setattr(keyed, "_SLICE_BYTES", 1000)
    monkeypatch.setattr(keyed, "likely_matches", capture_candidates)
    keys_df = spark.range(-100, 20_000, 100).selectExpr("int(nullif(id, 0)) AS id")
    assert sorted(table.matching(keys_df.union(keys_df)).collect()) == [
        (key,) for key in range(100, 20_000, 100)
    ]
    assert candidate_dfs[0].count() < 1000
