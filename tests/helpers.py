"""Building small panels, comparing tables, and stopping jobs midway."""

import importlib.util
import math
from contextlib import contextmanager
from datetime import date
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfcast import BoosterSettings, Panel
from shelfcast.sources import files
from shelfcast.sources.versions import COMMIT_MARKER

# Eighteen months of a sporadic, a dormant, a spiky and a nearly constant series.
GOLDEN_VOLUMES = {
    "A": [0, 0, 5, 0, 0, 0, 8, 2, 0, 4, 6, 0, 10, 0, 0, 3, 7, 1],
    "B": [0] * 18,
    "C": [10, 11, 12, 13] * 4 + [10, 100],
    "D": [5] * 17 + [500],
}

# For tests of which rows a job gives and where it stores them, to which accuracy does not matter.
SMALL_BOOSTER = BoosterSettings(
    trees=3,
    learning_rate=0.5,
    leaves=16,
    column_fraction=0.33,
    min_leaf_rows=100,
    bins=64,
)


def month(offset, start=date(2020, 1, 1)):
    year, index = divmod(start.year * 12 + start.month - 1 + offset, 12)
    return date(year, index + 1, 1)


def make_df(spark, rows, schema):
    """A DataFrame from tuples, passed as Arrow so that no Python worker has to start."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def make_panel(spark, volumes_by_sku, **covariates):
    """One store whose products have the given volumes from January 2020 on, and share the covariates."""
    cells = [
        (sku, step, v)
        for sku, volumes in volumes_by_sku.items()
        for step, v in enumerate(volumes)
    ]
    rows = [
        (
            row_id,
            "S1",
            sku,
            month(step),
            volume,
            *[values[step] for values in covariates.values()],
        )
        for row_id, (sku, step, volume) in enumerate(cells)
    ]
    extra = "".join(f", `{name}` double" for name in covariates)
    return Panel(
        make_df(
            spark,
            rows,
            f"row_id bigint, agency string, sku string, date date, volume double{extra}",
        )
    )


def values(rows, name, order="row_id"):
    return [row[name] for row in rows.orderBy(order).collect()]


def collect_by_key(rows, *keys):
    return {
        row[keys[0]] if len(keys) == 1 else tuple(row[key] for key in keys): row
        for row in rows.collect()
    }


def get_reference_sql(query):
    """The statement of a ready-made query's expected result, if it has one."""
    module = f"{query.__module__}_sql"
    return importlib.util.find_spec(module) and getattr(
        importlib.import_module(module), query.__name__.upper(), None
    )


def read_pandas(data_dir, name):
    return run_sql(f"SELECT * FROM {name}", data_dir).to_pandas()


def run_sql(sql, data_dir):
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            source = path / "*.parquet" if path.is_dir() else path
            connection.sql(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{source}', can_have_nan = true)"
            )
        return connection.sql(sql).to_arrow_table()


def _normalize_table(table):
    table = table if isinstance(table, pa.Table) else table.toArrow()
    types = [
        pa.timestamp("us") if pa.types.is_timestamp(kind) else kind
        for kind in table.schema.types
    ]
    table = table.cast(pa.schema(list(zip(table.column_names, types))))
    exact_first = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in exact_first])


def _values_equal(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_same_table(actual, expected):
    """Equal names, types and rows in any order. Either side may be a DataFrame or an Arrow table."""
    actual = _normalize_table(actual)
    expected = _normalize_table(expected)
    assert actual.schema == expected.schema
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        for index, pair in enumerate(
            zip(actual[name].to_pylist(), expected[name].to_pylist())
        ):
            assert _values_equal(*pair), (
                name,
                actual.slice(index, 1).to_pylist(),
                expected.slice(index, 1).to_pylist(),
            )


def get_final_plan(rows):
    """The text of the physical plan that adaptive execution ended up with."""
    rows.collect()
    return (
        rows._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


class Interrupted(Exception):
    """Stands for a job that is stopped from outside."""


@contextmanager
def stopping_before_commit(folder_name):
    """Stop the next write to the versioned output of that name, after its data is written but not its marker."""
    write_text = files.write_text

    def stop_or_write(spark, path, text):
        if (
            Path(path).name == COMMIT_MARKER
            and Path(path).parents[1].name == folder_name
        ):
            raise Interrupted(path)
        write_text(spark, path, text)

    with patch.object(files, "write_text", stop_or_write), pytest.raises(
        Exception
    ) as stop:
        yield
    assert Interrupted.__name__ in stop.exconly()
