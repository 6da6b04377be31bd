"""Generate small test tables covering edge cases and data quality issues.

All data is synthetic, including the corrupted text. The panel is skewed: one series holds a third of its rows.
"""

import json
import math
import random
from datetime import datetime, timedelta, timezone

import pyarrow as pa
import pyarrow.parquet as pq

from tests.helpers import month

STORES = ["A", "a", "A ", " A", "", "Ä", "#1", "\U0001f6d2", "Ａ"]
PRODUCTS = ["P", 'P "big", red', "two\nlines", "back\\slash", "NA", "007"]
MONTHS = [offset for offset in range(2, 42) if offset not in (17, 36)]

DATE_STRINGS = [
    "2021-02-30",
    "2021-1-01",
    "20210101",
    "2021-03",
    " 2021-03-01",
    "2021-03-01\n",
    "0000-01-01",
    "",
    None,
]
NUMBER_STRINGS = [
    "1.",
    ".5",
    "+2",
    "-0",
    " 3 ",
    "1e2",
    "-4E-1",
    "1e999",
    "NaN",
    "Infinity",
    "1,5",
    "5d",
    "0x1p3",
    "\t1",
]
MANIFESTS = [
    json.dumps({"horizons": [1, 2, 3, 4], "target_transform": "log1p"}, indent=2),
    '{"horizons": [2, 2, 1], "target_transform": null}',
    '{"horizons": []}',
    '{"horizons": [1, 30]} ',
    '{"horizons": [1.5]}',
    '{"horizons": ["1"]}',
    '{"horizons": [1, null]}',
    '{"horizons": "[1]"}',
    '{"horizons": [1]} and more',
    '{"horizons": [1]}, {"horizons": [1]}',
    "{'horizons': [1]}",
    '[{"horizons": [1]}]',
    '{"horizons": [1], "cut',
    "{}",
    "",
    None,
]

_KEYS = [("agency", pa.string()), ("sku", pa.string())]
_COVARIATES = [
    ("price_regular", pa.float64()),
    ("price_actual", pa.float64()),
    ("discount_in_percent", pa.float64()),
    ("holiday_days", pa.int32()),
    ("mean_temp", pa.float64()),
]
_MONTH = [*_KEYS, ("date", pa.date32()), ("volume", pa.float64()), *_COVARIATES]
_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_BASE_TIMESTAMP = datetime(2024, 1, 1, tzinfo=timezone.utc)


def _write(output_dir, table_name, fields, rows):
    schema = pa.schema(fields)
    records = [dict(zip(schema.names, row)) for row in rows]
    pq.write_table(
        pa.Table.from_pylist(records, schema), output_dir / f"{table_name}.parquet"
    )


def _maybe_replace(rng, value, probability=0.03, replacements=(None,)):
    return rng.choice(replacements) if rng.random() < probability else value


def _covariates(rng, probability=0.02, missing_values=(None,)):
    price = rng.choice([0.1, 9.9, 20.0])
    return [
        _maybe_replace(rng, price, probability, (-1.0, *missing_values)),
        _maybe_replace(
            rng, price * rng.choice([1, 1, 0.8, 1.1, -1]), probability, missing_values
        ),
        _maybe_replace(
            rng,
            rng.choice([0.0, 0.0, 0.0, 20.0, 50.0, 100.0, 120.0, -5.0]),
            probability,
            missing_values,
        ),
        _maybe_replace(rng, rng.randrange(3), probability),
        _maybe_replace(
            rng, rng.uniform(-5, 30), probability, (-0.0, 0.0, *missing_values)
        ),
    ]


def _demand_panel(rng):
    demand_patterns = [
        lambda offset: rng.randrange(40, 80) / 4 * rng.choice([1] * 15 + [9]),
        lambda offset: rng.choice([0.0, 0.0, -0.0, 2.5, 7.0, -0.5]),
        lambda offset: rng.choice([0.0, 1.0, 3.25, 8.0, 8.0, -1.0, -3.0, None]),
        lambda offset: 6.0 if offset < 5 else 0.0,
        lambda offset: 0.0,
        lambda offset: 0.1,
        lambda offset: None,
    ]
    month_ranges = [
        MONTHS,
        MONTHS,
        MONTHS[:20],
        MONTHS[-6:],
        MONTHS,
        MONTHS[::2],
        MONTHS[9:10],
        MONTHS,
    ]
    records = []
    for i, key in enumerate(
        (store, product) for store in STORES for product in PRODUCTS
    ):
        for offset in month_ranges[i % len(month_ranges)]:
            copies = _maybe_replace(rng, 1, 0.04, (2, 3))
            records += [
                (*key, month(offset), demand_patterns[i % len(demand_patterns)](offset))
                for _ in range(copies)
            ]
    for index in range(len(records) // 2):
        volume = (
            0.0
            if 200 < index < 400
            else rng.choice([0.0, rng.randrange(4000) / 4, rng.randrange(40) / 4])
        )
        records.append(
            (
                "A",
                "P",
                month(_maybe_replace(rng, 10 if index < 600 else 40, 0.1, MONTHS)),
                volume,
            )
        )
    rows = [
        (7 * index - 500, *record, *_covariates(rng))
        for index, record in enumerate(records)
    ]
    rng.shuffle(rows)
    return rows


def _staged_cells(rng):
    date_str = (
        month(rng.randrange(3))
        .replace(day=_maybe_replace(rng, 1, 0.1, (15, 28)))
        .isoformat()
    )
    return [
        _maybe_replace(rng, "A", 0.4, (*STORES, " ", "\t", None)),
        _maybe_replace(rng, "P", 0.4, (*PRODUCTS, "  ", None)),
        _maybe_replace(rng, date_str, 0.2, DATE_STRINGS),
        _maybe_replace(rng, "2.5", 0.4, (*NUMBER_STRINGS, "", None)),
        *_covariates(rng, 0.1, (None, math.nan)),
        _maybe_replace(
            rng, None, 0.2, ("", 'said "so", twice', 'long, "note" ' * 2000)
        ),
    ]


def _csv_field(rng, value):
    text = "" if value is None else str(value).replace("\n", " ")
    return (
        '"' + text.replace('"', '""') + '"'
        if '"' in text or "," in text or rng.random() < 0.05
        else text
    )


def _csv_lines(rng):
    column_names = [name for name, _ in _MONTH] + ["note"]
    headers = [
        ["", *column_names],
        ["Unnamed: 0", "volume", "date", "sku", "agency", "volume"],
        ["note", "agency", "sku", "date", "volume", "a, b"],
        ["agency", "SKU", "date ", "volume"],
    ]
    for file_index in range(12):
        header = headers[file_index % len(headers)]
        header_line = ",".join(_csv_field(rng, name) for name in header)
        lines = (
            {1: {8: "", 9: header_line + '"'}.get(file_index, header_line)}
            if file_index != 10
            else {}
        )
        for line_no in range(2, 2 if file_index == 4 else 40):
            record = dict(zip(column_names, _staged_cells(rng)))
            line = ",".join(
                _csv_field(rng, record.pop(name, line_no)) for name in header
            )
            malformed_lines = (
                "",
                " ",
                header_line,
                line + ",",
                line[:9],
                f'"x"y{line}',
                line + '"',
            )
            lines[line_no] = _maybe_replace(rng, line, 0.2, malformed_lines)
        yield from (
            (f"uploads/{file_index}.csv", line_no, text)
            for line_no, text in lines.items()
        )


def _updates(rng):
    rows = []
    for update_id in range(500):
        reported_at = _BASE_TIMESTAMP + timedelta(hours=12 * rng.randrange(6))
        delay = rng.choice(
            [
                timedelta(0),
                timedelta(hours=24),
                timedelta(hours=24, microseconds=1),
                timedelta(days=9),
            ]
        )
        valid_key = [
            rng.choice([*STORES[:3], "new"]),
            rng.choice(PRODUCTS[:3]),
            month(rng.choice([2, 17, *range(38, 45)])),
        ]
        volume = rng.choice([0.0, 0.1, 12.5, 5000.0, -2.0, None])
        key = [_maybe_replace(rng, value) for value in valid_key]
        rows.append(
            (
                update_id,
                reported_at,
                reported_at + delay,
                rng.random() < 0.2,
                *key,
                volume,
                *_covariates(rng),
            )
        )
    rows += rng.sample(rows, 50) + [rows[0]] * 250
    rng.shuffle(rows)
    return rows


def _forecasts(rng):
    rows = []
    for run_id in (0, 1, 2, 3, 4, 5, 99):
        for key in rng.sample(
            [(store, product) for store in [*STORES, "new"] for product in PRODUCTS], 45
        ):
            origin = rng.choice([34, 36, 38, 41])
            for horizon in rng.sample([1, 2, 3, 4, 30], 4):
                y_pred = _maybe_replace(
                    rng, rng.randrange(2000) / 100, 0.15, (None, 0.0, -1.5)
                )
                rows.append((run_id, *key, month(origin + horizon), horizon, y_pred))
    return rows + rng.sample(rows, 60) + [rows[0]] * 600


def write_edge_case_tables(output_dir, seed=7):
    rng = random.Random(seed)
    _write(
        output_dir,
        "demand_panel",
        [("row_id", pa.int64()), *_MONTH],
        _demand_panel(rng),
    )

    string_fields = [(name, pa.string()) for name in ("date", "volume")]
    staging_fields = [
        ("row_id", pa.int64()),
        *_KEYS,
        *string_fields,
        *_COVARIATES,
        ("note", pa.string()),
    ]
    _write(
        output_dir,
        "panel_staging",
        staging_fields,
        [(900 - index, *_staged_cells(rng)) for index in range(900)],
    )

    line_fields = [
        ("file_name", pa.string()),
        ("line_no", pa.int64()),
        ("line_text", pa.string()),
    ]
    _write(output_dir, "panel_csv_lines", line_fields, _csv_lines(rng))

    metadata_fields = [
        ("update_id", pa.int64()),
        ("reported_at", _TIMESTAMP_TYPE),
        ("received_at", _TIMESTAMP_TYPE),
    ]
    _write(
        output_dir,
        "panel_updates",
        [*metadata_fields, ("withdrawn", pa.bool_()), *_MONTH],
        _updates(rng),
    )

    forecast_fields = [
        ("forecast_date", pa.date32()),
        ("horizon", pa.int32()),
        ("y_pred", pa.float64()),
    ]
    _write(
        output_dir,
        "issued_forecasts",
        [("run_id", pa.int64()), *_KEYS, *forecast_fields],
        _forecasts(rng),
    )

    finished_at_by_run = {0: _BASE_TIMESTAMP + timedelta(days=3), 3: None}
    runs = [
        (run_id, finished_at_by_run.get(run_id, _BASE_TIMESTAMP), text)
        for run_id, text in enumerate(MANIFESTS)
    ]
    run_fields = [
        ("run_id", pa.int64()),
        ("finished_at", _TIMESTAMP_TYPE),
        ("metadata_json", pa.string()),
    ]
    _write(output_dir, "model_runs", run_fields, runs)

    _write(
        output_dir,
        "part",
        [("p_partkey", pa.int64()), ("p_type", pa.string())],
        enumerate(["T", "t", "T ", "T", None]),
    )
    key_fields = [(name, pa.int64()) for name in ("l_partkey", "l_suppkey")]
    measure_fields = [(name, pa.float64()) for name in ("l_quantity", "l_discount")]
    order_lines = [
        (
            _maybe_replace(rng, rng.randrange(6)),
            _maybe_replace(rng, rng.randrange(4)),
            rng.choice([1.0, 5.0, 20.0, -2.0, None, math.nan]),
            rng.choice([0.0, 0.07, -0.02, None, math.nan]),
            _maybe_replace(
                rng, datetime(2020, 1, 31, 23) + timedelta(days=rng.randrange(390))
            ),
        )
        for _ in range(300)
    ]
    _write(
        output_dir,
        "lineitem",
        [*key_fields, *measure_fields, ("l_shipdate", pa.timestamp("us"))],
        order_lines + order_lines[:20],
    )
