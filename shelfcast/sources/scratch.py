"""Intermediate results that survive the loss of executors, kept under ``spark.checkpoint.dir``."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from shelfcast.sources.files import resolve_hadoop_path, write_parquet

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# A task holds a whole row group in memory, and a file can only be split across tasks at row group boundaries.
_ROW_GROUP_BYTES = 1 << 23


@cache
def _get_local_temp_dir() -> str:
    temp_dir = tempfile.mkdtemp(prefix="shelfcast-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. It must be configured unless Spark runs in local mode."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if configured_dir:
        return configured_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    return _get_local_temp_dir()


def enable_checkpoints(spark: SparkSession) -> None:
    """Set a checkpoint directory if needed, so ``checkpoint()`` and iterative MLlib algorithms can truncate lineage."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_checkpoint_dir(spark))


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize the rows to avoid recomputation in a plan that reads them several times."""
    enable_checkpoints(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_as_parquet(rows: DataFrame, *, dictionaries: bool = True) -> DataFrame:
    """Checkpoint a large table as Parquet, which uses far less disk than ``checkpoint`` and allows column pruning.

    For computed numeric data, ``dictionaries=False`` writes much faster and the output is only slightly larger.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "rows")
    options = {
        "parquet.block.size": _ROW_GROUP_BYTES,
        "parquet.enable.dictionary": dictionaries,
    }
    rows.write.options(**options).parquet(path, compression="zstd")
    return spark.read.schema(rows.schema).parquet(path)


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the checkpoint directory, for results that outlive the call that writes them."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"


@contextmanager
def temporary_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Create a temporary directory under the checkpoint directory and delete it on exit."""
    path = new_scratch_path(spark, label)
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    try:
        yield path
    finally:
        fs.delete(hadoop_path, True)


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Yield a Parquet copy of the rows, deleted on exit, so that each pass reads only the columns it needs."""
    with temporary_folder(rows.sparkSession, "staged") as staging_dir:
        yield write_parquet(rows, f"{staging_dir}/rows")
