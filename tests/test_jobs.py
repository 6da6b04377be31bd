"""End-to-end tests for the training, forecast, exploration and monthly jobs."""

import json
from dataclasses import replace

import pytest
from shelfcast.cli import main
from shelfcast.jobs.exploration import read_report, run_exploration
from shelfcast.jobs.forecasting import (
    SKIPPED_SERIES,
)
from shelfcast.operators.updates import apply_updates
from shelfcast.plans import exploration_sql
from shelfcast.settings import QUICK_BOOSTER, TrainingSettings
from shelfcast.sources.files import list_names
from shelfcast.sources.versions import VersionedFolder
from tests.helpers import assert_same_table, collect_by_key, month, run_sql

SINGLE_TREE_SETTINGS = TrainingSettings(
    horizons=(2,), booster=replace(QUICK_BOOSTER, trees=1, leaves=8)
)


# Synthetic, deliberately corrupted CSV lines.
CORRUPT_LINES = {
    "S1,A,2020-02-01,12,5": "more or fewer fields",
    "S1,A,2020-02-01": "more or fewer fields",
    "S1,A,2020,1": "unreadable date",
    "S1,A,2020-03-01 garbage,1": "unreadable date",
}


def test_exploration_reports_corrupt_lines(spark, tmp_path):
    path = tmp_path / "history.csv"
    path.write_text(
        "\n".join(["agency,sku,date,volume", "S1,A,2020-01-01,3 cases", *CORRUPT_LINES])
    )
    assert run_exploration(spark, path, tmp_path / "reports").first().n_rows == 3
    error_counts = dict(
        spark.read.parquet(str(tmp_path / "reports" / "file_faults")).collect()
    )
    assert error_counts == {
        "malformed_lines": 2,
        "unreadable_date": 2,
        "unreadable_volume": 1,
    }


def test_exploration_reports_bad_dates_but_rejects_null_keys(spark, tmp_path):
    path = tmp_path / "history.csv"
    path.write_text("agency,sku,date,volume\nS1,A,2020-01-01,1\nS1,A,soon,2\nS1,B,,3\n")
    summary = run_exploration(spark, path, tmp_path / "reports").first()
    assert (
        summary.n_rows,
        summary.n_series,
        summary.n_dates,
        summary.series_with_gaps,
    ) == (3, 2, 1, 1)
    assert (
        collect_by_key(
            read_report(spark, tmp_path / "reports", "quality_report"), "check_name"
        )["bad_date"].n_rows
        == 2
    )

    path.write_text("agency,sku,date,volume\nS1,,2020-01-01,1\n")
    with pytest.raises(ValueError, match="sku in 1 rows"):
        run_exploration(spark, path, tmp_path / "reports")


def test_cli_runs_predefined_query(spark, small_dir, tmp_path, capsys):
    main(
        [
            "query",
            "season_totals",
            "--data-dir",
            small_dir,
            "--output-path",
            str(tmp_path / "seasons"),
        ]
    )
    assert "winter" in capsys.readouterr().out
    assert_same_table(
        spark.read.parquet(str(tmp_path / "seasons")),
        run_sql(exploration_sql.SEASON_TOTALS, small_dir),
    )


def test_stateful_query_resumes_from_store_dir(spark, awkward_dir, tmp_path):
    options = ["--data-dir", awkward_dir, "--store-dir", str(tmp_path)]
    for _ in range(2):
        main(["query", "stream_quality_monitor", *options])
    assert len(list(VersionedFolder(spark, tmp_path / "days").versions())) == 1
    with pytest.raises(SystemExit, match="takes no --store-dir"):
        main(["query", "season_totals", *options])
