"""Tests for CSV and Parquet sources, table replacement and scratch storage."""

from pathlib import Path

import pandas as pd
import pytest

from shelfcast.plans.maintenance import panel_csv_export
from shelfcast.sources import files, scratch
from shelfcast.sources.panels import open_panel
from shelfcast.sources.tables import demand_panel, table_path
from shelfcast.sources.versions import ARCHIVE_DIR, read_table, replace_table
from tests.helpers import Interrupted, assert_same_table, month, stopping_before_commit


def test_parquet_history_is_read_in_place(spark, awkward_dir):
    with open_panel(spark, table_path(awkward_dir, "demand_panel")) as panel:
        assert_same_table(panel.rows, demand_panel(spark, awkward_dir).rows)
    with pytest.raises(ValueError, match="unreadable date"):
        open_panel(spark, table_path(awkward_dir, "panel_staging"))


def test_csv_export_round_trips_through_open_panel(spark, small_dir, tmp_path):
    for _ in range(2):
        panel_csv_export(spark, small_dir, store_dir=str(tmp_path / "export"))
    with open_panel(spark, tmp_path / "export") as panel:
        assert_same_table(panel.rows, demand_panel(spark, small_dir).rows)


def test_table_replacement_is_visible_only_after_commit(spark, tmp_path):
    root = tmp_path / "numbers"
    with pytest.raises(FileNotFoundError):
        read_table(spark, root)
    replace_table(spark.range(1), root)
    with stopping_before_commit("numbers"):
        replace_table(spark.range(2), root)
    assert read_table(spark, root).count() == 1
    replace_table(spark.range(3), root)
    assert read_table(spark, root).count() == 3


def test_external_readers_see_only_latest_version(spark, tmp_path):
    root = tmp_path / "numbers"
    replace_table(spark.range(5), root)
    replace_table(spark.range(10, 12), root)
    assert sorted(pd.read_parquet(root)["id"]) == [10, 11]
    assert (
        spark.read.parquet(str(root)).count()
        == spark.read.parquet(str(root), recursiveFileLookup=True).count()
        == 2
    )
    (archived_path,) = (tmp_path / ARCHIVE_DIR / "numbers").iterdir()
    assert spark.read.parquet(str(archived_path)).count() == 5


def test_replace_table_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError):
            replace_table(spark.range(1), path)
    assert [path.read_text() for path in tmp_path.iterdir()] == ["keep me"]


def test_table_is_readable_after_interrupt_between_moves(spark, tmp_path, monkeypatch):
    root = tmp_path / "numbers"
    original_move = files.move
    replace_table(spark.range(1), root)

    def interrupt_final_move(session, source, target):
        if target == str(root):
            raise Interrupted
        original_move(session, source, target)

    monkeypatch.setattr(files, "move", interrupt_final_move)
    with pytest.raises(Interrupted):
        replace_table(spark.range(2), root)
    assert read_table(spark, root).count() == 2


def test_scratch_storage_uses_session_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get(scratch.CHECKPOINT_SETTING))
    checkpoints_before = set(checkpoint_dir.rglob("rdd-*"))
    df = scratch.checkpoint(spark.range(3))
    assert set(checkpoint_dir.rglob("rdd-*")) - checkpoints_before and df.count() == 3
    with scratch.temporary_folder(spark, "own") as temp_dir:
        assert Path(temp_dir).parent == checkpoint_dir and Path(temp_dir).exists()
    assert checkpoint_dir.exists() and not Path(temp_dir).exists()
