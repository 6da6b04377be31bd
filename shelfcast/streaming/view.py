"""Shared file source, checkpointing and trigger handling for streaming views."""

from __future__ import annotations

import re
from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from shelfcast.settings import Roles
from shelfcast.sources.files import resolve_hadoop_path
from shelfcast.sources.scratch import temporary_folder


def file_stream(
    spark: SparkSession,
    path: str,
    schema: str,
    *,
    batch_bytes: int = 2**33,
    batch_files: int | None = None,
) -> DataFrame:
    """Read a directory of Parquet files as a stream. A single file produces one micro-batch.

    Each micro-batch is limited to roughly ``batch_bytes``, or to ``batch_files`` files if specified.
    """
    path = str(path)
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if file_system.getFileStatus(hadoop_path).isFile():
        # The file source requires a directory or glob, so use a glob that matches only this file.
        path = re.sub(r"[^/]+$", r"{\g<0>}", path)
    rate_limit = (
        {"maxFilesPerTrigger": batch_files}
        if batch_files
        else {"maxBytesPerTrigger": batch_bytes}
    )
    return spark.readStream.schema(schema).options(**rate_limit).parquet(path)


class StreamingView(ABC):
    """A materialised view updated from a stream, with its tables and checkpoint stored under ``root``.

    Writes are idempotent, so replaying a micro-batch after a restart has no effect.
    """

    def __init__(self, spark: SparkSession, root: str, roles: Roles = Roles()) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.roles = roles

    @abstractmethod
    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Build the stream writer, leaving the checkpoint location and trigger unset."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the view as of the last completed micro-batch."""

    def follow(
        self, stream_df: DataFrame, interval: str = "1 minute"
    ) -> StreamingQuery:
        """Keep the view up to date until the returned query is stopped."""
        return self._checkpointed(stream_df).trigger(processingTime=interval).start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last run, then stop and return the result."""
        self._checkpointed(stream_df).trigger(
            availableNow=True
        ).start().awaitTermination()
        return self.read()

    @contextmanager
    def _staged(self, batch_df: DataFrame) -> Iterator[DataFrame]:
        """Materialise a stateful micro-batch exactly once and read it back through this view's session.

        Spark's state store requires every batch to be evaluated, even a replay whose writes are skipped.
        Adaptive query execution is disabled in the batch's session, so skewed joins would not be split there.
        """
        with temporary_folder(self.spark, "batch") as staging_dir:
            batch_df.write.parquet(f"{staging_dir}/rows")
            yield self.spark.read.schema(batch_df.schema).parquet(f"{staging_dir}/rows")

    def _checkpointed(self, stream_df: DataFrame) -> DataStreamWriter:
        return self._writer(stream_df).option(
            "checkpointLocation", f"{self.root}/checkpoint"
        )
