"""Helpers for running vectorised Python on the executors over size-bounded slices of Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from shelfcast.llm.arrays import counts_to_offsets
from shelfcast.sources.shipping import ship_library

# A slice needs about 20x its size in memory. Large slices suit functions that process each distinct word once.
SMALL_SLICE_BYTES = 1 << 19
LARGE_SLICE_BYTES = 1 << 22

# Spark's default limit lets each task hold several off-heap copies of a much larger batch.
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

Batch = TypeVar("Batch", pa.Array, pa.RecordBatch)


def prepare_workers() -> None:
    """Make the library importable on the executors, and cap the Arrow batch size unless it is already configured."""
    spark = SparkSession.active()
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, LARGE_SLICE_BYTES)
    ship_library(spark)


def slices(values: pa.Array, slice_size: int) -> Iterator[slice]:
    """Return consecutive slices of whole rows, each covering about ``slice_size`` bytes of text or list elements."""
    length_func = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    offsets = counts_to_offsets(length_func(values).fill_null(0).to_numpy())
    num_slices = max(1, round(offsets[-1] / slice_size))
    starts = np.flatnonzero(
        np.diff(offsets[:-1] * num_slices // (offsets[-1] + 1), prepend=-1)
    ).tolist()
    return (slice(start, stop) for start, stop in pairwise([*starts, len(values)]))


def _get_payload_column(batch: Batch, name: str) -> pa.Array:
    if isinstance(batch, pa.RecordBatch):
        return batch[name]
    return batch.field(name) if isinstance(batch, pa.StructArray) else batch


def _process_slices(
    func: Callable[[Batch], Batch],
    batches: Iterator[Batch],
    slice_size: int,
    bulk: str = "text",
) -> Iterator[Batch]:
    """Apply ``func`` to each slice of a task's batches, then release unused memory so the idle worker holds none."""
    pa.set_memory_pool(pa.system_memory_pool())
    for batch in batches:
        for rows in slices(_get_payload_column(batch, bulk), slice_size):
            yield func(batch[rows])
    pa.system_memory_pool().release_unused()


def apply_arrow_udf(
    func: Callable[[pa.Array], pa.Array],
    column: Column,
    result_type: DataType | str,
    slice_size: int = SMALL_SLICE_BYTES,
) -> Column:
    """Apply ``func`` as an Arrow UDF, in slices of about ``slice_size`` bytes of text or list elements.

    ``column`` must contain strings, lists, or structs with a ``text`` field.
    """

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _process_slices(func, batches, slice_size)

    prepare_workers()
    # Mark the UDF as nondeterministic, or predicate pushdown of a filter on its result would evaluate it twice.
    return F.arrow_udf(process_batches, result_type).asNondeterministic()(column)


def map_slices(
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    df: DataFrame,
    schema: StructType | str,
    slice_size: int = SMALL_SLICE_BYTES,
    bulk: str = "text",
) -> DataFrame:
    """Apply ``func`` via ``mapInArrow`` to slices with about ``slice_size`` bytes in the column named by ``bulk``."""
    prepare_workers()
    return df.mapInArrow(
        lambda batches: _process_slices(func, batches, slice_size, bulk), schema
    )
