"""Tests for validating and ingesting raw rows."""

import pytest

from shelfcast.jobs.intake import ingest_uploads, read_ingestion_result, validate_staged
from shelfcast.operators import cleaning, quality
from shelfcast.sources.tables import CSV_LINE_SCHEMA, panel_staging
from tests.helpers import (
    assert_same_table,
    make_df,
    month,
    stopping_before_commit,
    values,
)

RAW_SCHEMA = "row_id bigint, agency string, sku string, date string, volume string"


def test_unparseable_volumes_default_to_zero(spark):
    # Synthetic volume strings, some deliberately unparseable.
    volumes = ["3.5", "oops", "NaN", None, " -2e1 "]
    raw_df = make_df(
        spark,
        [
            (row_id, "S1", "A", "2020-01-01", text)
            for row_id, text in enumerate(volumes)
        ],
        RAW_SCHEMA,
    )
    cleaned_df = cleaning.preprocess(raw_df, strict=True)
    assert values(cleaned_df, "volume") == [3.5, 0, 0, 0, -20]
    assert values(cleaned_df, "volume_defaulted") == [False, True, True, True, False]


def test_strict_mode_raises_on_invalid_input(spark):
    raw_df = make_df(spark, [(1, None, "A", "2020-02-30", "1")], RAW_SCHEMA)
    with pytest.raises(ValueError, match="1 rows have an unreadable date"):
        cleaning.preprocess(raw_df, strict=True)
    with pytest.raises(ValueError, match="agency in 1 rows"):
        quality.quality_report(raw_df, strict=True)
    with pytest.raises(ValueError, match="missing: agency, date"):
        cleaning.preprocess(raw_df.drop("agency", "date"))


def test_quality_report_skips_checks_for_missing_columns(spark):
    raw_df = make_df(
        spark,
        [(row_id, "S1", "A", "2020-01-01", "1") for row_id in range(3)],
        RAW_SCHEMA,
    )
    counts = dict(
        quality.quality_report(raw_df).select("check_name", "n_rows").collect()
    )
    assert counts == {
        "null_agency": 0,
        "null_sku": 0,
        "bad_date": 0,
        "duplicate_key": 3,
    }


def test_staged_rows_appear_exactly_once_after_interrupted_rerun(
    spark, awkward_dir, tmp_path
):
    raw_df = panel_staging(spark, awkward_dir)
    output_dir = tmp_path / "validated"
    validate_staged(raw_df, output_dir)
    with stopping_before_commit("validated"):
        validate_staged(raw_df, output_dir)
    accepted_df, quarantine_df = read_ingestion_result(spark, output_dir)

    assert_same_table(
        accepted_df.select("row_id").union(quarantine_df.select("row_id")),
        raw_df.select("row_id"),
    )
    assert_same_table(
        quarantine_df.drop("verdict"), raw_df.join(quarantine_df, "row_id", "left_semi")
    )
    assert (
        accepted_df.groupBy("agency", "sku", "date")
        .count()
        .where("count > 1")
        .isEmpty()
    )
    assert {("date", "date"), ("volume", "double")} <= set(accepted_df.dtypes)


def test_upload_ingestion_is_idempotent_and_records_quarantine_reasons(spark, tmp_path):
    # Synthetic files with deliberate errors.
    uploads = {
        "good": [
            "sku,agency,volume,date",
            '"A, ""x""",S1,2,2020-01-01',
            "",
            'A"x,S1,2,2020-01-01',
            "A,S1",
        ],
        "narrow": ["agency,sku", "S1,A"],
        "broken": ['"agency,sku,date,volume'],
    }
    lines = [
        (name, line_no, text)
        for name, texts in uploads.items()
        for line_no, text in enumerate(texts, start=1)
    ]
    for _ in range(2):
        ingest_uploads(make_df(spark, lines, CSV_LINE_SCHEMA), tmp_path)
    accepted_df, quarantine_df = read_ingestion_result(spark, tmp_path)

    assert accepted_df.select("agency", "sku", "date", "volume").collect() == [
        ("S1", 'A, "x"', month(0), 2)
    ]
    assert sorted(quarantine_df.drop("line_text").collect()) == [
        ("broken", 1, "unreadable_header"),
        ("good", 3, "empty_line"),
        ("good", 4, "bad_quoting"),
        ("good", 5, "wrong_field_count"),
        ("narrow", 1, "missing_columns"),
        ("narrow", 2, "missing_columns"),
    ]
