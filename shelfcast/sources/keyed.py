"""A partitioned Parquet table with copy-on-write upserts that rewrite only the affected partitions."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict, dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfcast.functions.columns import any_null
from shelfcast.operators.screening import likely_matches
from shelfcast.session import min_partition_args
from shelfcast.sources import files
from shelfcast.sources.scratch import temporary_folder
from shelfcast.sources.versions import CHANGES, VersionedFolder

DELETED = "_deleted"

_PARTITION = "_partition"
_SLICE = "_slice"
_MANIFEST = "manifest.json"

# Kept small: rows take about 20x their Parquet size during a sort, and several slices can hash to the same task.
_SLICE_BYTES = 1 << 22

# Estimated Parquet size of one value. Only used to choose the initial layout of a new table.
_VALUE_BYTES = 1.5


@dataclass(frozen=True)
class _Manifest:
    """A table snapshot that records each partition's ``folder`` and approximate size in ``bytes``."""

    schema: dict
    buckets: int
    partitions: dict[str, dict]


def _get_partition_period(partition: str) -> str:
    return partition.rpartition("_")[0]


class KeyedTable:
    """A table with one row per key. Keys must not be null.

    Rows are partitioned by the optional ``period`` date column and by a hash of ``spread_by`` (the keys by
    default). Neither may change for a given key. Upserts are copy-on-write at the partition level, so a read
    is a plain scan. When the average partition size reaches twice ``partition_bytes``, all rows are redistributed
    over more buckets, so a growing table is fully rewritten only when it doubles in size.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        keys: Sequence[str],
        *,
        period: str | None = None,
        spread_by: Sequence[str] | None = None,
        partition_bytes: int = 2**27,
    ) -> None:
        self.spark = spark
        self.folder = VersionedFolder(spark, root)
        self.keys = list(keys)
        self.period = [period] if period else []
        self.spread_by = list(spread_by or keys)
        self.partition_bytes = partition_bytes

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self.folder.latest() is not None

    def read(self) -> DataFrame:
        """Read the current snapshot."""
        manifest = self._manifest()
        return self._scan(manifest, manifest.partitions)

    def during(self, periods: Iterable[date]) -> DataFrame:
        """Read the current rows for the given periods."""
        manifest = self._manifest()
        requested = set(map(str, periods))
        return self._scan(
            manifest,
            [
                name
                for name in manifest.partitions
                if _get_partition_period(name) in requested
            ],
        )

    def around(self, lookup_df: DataFrame) -> DataFrame:
        """Read all current rows from the partitions that the rows of ``lookup_df`` map to."""
        manifest = self._manifest()
        return self._scan(manifest, self._touched(lookup_df, manifest.buckets))

    def matching(
        self, lookup_df: DataFrame, by: Sequence[str] | None = None
    ) -> DataFrame:
        """Semi-join the table with ``lookup_df`` on ``by`` (default: the keys), which must determine the partition."""
        by = list(by or self.keys)
        manifest = self._manifest()
        partition_names = self._touched(lookup_df, manifest.buckets)
        df = self._scan(manifest, partition_names)
        if (
            sum(
                entry["bytes"]
                for name, entry in manifest.partitions.items()
                if name in partition_names
            )
            > _SLICE_BYTES
        ):
            df = likely_matches(df, lookup_df, by)
        return df.join(lookup_df.select(*by).distinct(), by, "left_semi")

    def open_with(
        self,
        rows: DataFrame,
        n_rows: int,
        arrival: str | None = None,
        transform: Callable[
            [DataFrame, list[str]], DataFrame
        ] = lambda rows, partition_cols: rows,
    ) -> None:
        """Write an initial load of about ``n_rows`` rows as version 0. Does nothing if the table already exists.

        Duplicate keys are allowed if the rows have an ``arrival`` column: the row with the highest value is kept
        and the column is dropped. ``transform`` maps the deduplicated rows to the rows to store. It also receives
        the partitioning columns, which it must preserve; windows partitioned by those first need no extra shuffle.
        """
        if self.folder.has_reached(0):
            return
        n_bytes = (
            n_rows
            * len(transform(rows.drop(*filter(None, [arrival])), []).columns)
            * _VALUE_BYTES
        )
        n_periods = (
            (rows.select(*self.period).distinct().count() or 1) if self.period else 1
        )
        n_buckets = int(n_bytes / n_periods / self.partition_bytes) + 1
        rows, key_window = self._gather(
            rows, n_buckets, n_bytes, n_bytes / n_periods / n_buckets
        )
        if arrival in rows.columns:
            row_number = F.row_number().over(key_window.orderBy(F.desc(arrival)))
            rows = (
                rows.withColumn("_place", row_number)
                .where("_place = 1")
                .drop("_place", arrival)
            )
        rows = transform(rows, [_PARTITION, _SLICE])
        with self.folder.new_version(0, CHANGES) as path:
            self._finish(
                self._write_placed(rows.drop(_SLICE), n_buckets, f"{path}/rows"), path
            )

    def upsert(self, changes: DataFrame, number: int | None = None) -> None:
        """Insert or replace rows by key; a row whose optional ``_deleted`` column is true deletes its key.

        Keys must be unique in ``changes``. Does nothing if version ``number`` has already been applied.
        """
        if number is not None and self.folder.has_reached(number):
            return
        with self.folder.new_version(number, CHANGES) as path:
            if self.exists():
                manifest = self._merge(changes, self._manifest(), f"{path}/rows")
            else:
                manifest = self._write(_drop_deleted(changes), 1, f"{path}/rows")
            self._finish(manifest, path)

    def superseded(self) -> list[str]:
        """List the partition directories that the table no longer references. The table owner may delete them."""
        referenced = {
            f"{self.folder.root}/{entry['folder']}"
            for entry in self._manifest().partitions.values()
        }
        paths = [
            f"{version.path}/{subdir}"
            for version in self.folder.versions()
            for subdir in ("rows", "spread")
        ]
        return sorted(
            {
                f"{path}/{name}"
                for path in paths
                for name in self._partition_folders(path)
            }
            - referenced
        )

    def _manifest(self) -> _Manifest:
        return _Manifest(
            **files.read_json(self.spark, f"{self.folder.current_path()}/{_MANIFEST}")
        )

    def _finish(self, manifest: _Manifest, path: str) -> None:
        if (n_buckets := self._buckets_for(manifest)) > manifest.buckets:
            manifest = self._write(
                self._scan(manifest, manifest.partitions), n_buckets, f"{path}/spread"
            )
        files.write_json(self.spark, f"{path}/{_MANIFEST}", asdict(manifest))

    def _buckets_for(self, manifest: _Manifest) -> int:
        n_periods = len(set(map(_get_partition_period, manifest.partitions))) or 1
        n_required = (
            sum(entry["bytes"] for entry in manifest.partitions.values())
            / n_periods
            / self.partition_bytes
        )
        return (
            math.ceil(n_required)
            if n_required >= 2 * manifest.buckets
            else manifest.buckets
        )

    def _bucket(self, n_buckets: int) -> Column:
        return F.pmod(
            F.xxhash64(*[F.col(name).cast("string") for name in self.spread_by]),
            F.lit(n_buckets),
        )

    def _partition(self, n_buckets: int) -> Column:
        return F.concat_ws(
            "_",
            *[F.col(name).cast("date") for name in self.period],
            self._bucket(n_buckets),
        )

    def _touched(self, rows: DataFrame, n_buckets: int) -> set[str]:
        if n_buckets == 1 and not self.period:
            return {"0"}
        return {
            name
            for (name,) in rows.select(self._partition(n_buckets)).distinct().collect()
        }

    def _partition_folders(self, path: str) -> list[str]:
        return [
            name
            for name in files.list_names(self.spark, path)
            if name.startswith(f"{_PARTITION}=")
        ]

    def _scan(self, manifest: _Manifest, partition_names: Iterable[str]) -> DataFrame:
        entries = filter(None, map(manifest.partitions.get, sorted(partition_names)))
        reader = self.spark.read.schema(StructType.fromJson(manifest.schema))
        return reader.parquet(
            *[f"{self.folder.root}/{entry['folder']}" for entry in entries]
        )

    def _gather(
        self, rows: DataFrame, n_buckets: int, n_bytes: float, max_bytes: float
    ) -> tuple[DataFrame, WindowSpec]:
        """Repartition the rows by slice and return them with a key window that shares the write's shuffle and sort.

        ``n_bytes`` is the total size of the partitions, and ``max_bytes`` is the size of the largest one.
        """
        n_slices = int(max_bytes / _SLICE_BYTES) + 1
        n_tasks = math.ceil(n_bytes / _SLICE_BYTES)
        slice_index = F.pmod(
            F.hash(*(self.keys if self.period else self.spread_by)), F.lit(n_slices)
        )
        sliced = rows.withColumn(
            _SLICE, self._bucket(n_buckets) * n_slices + slice_index
        )
        repartitioned = sliced.repartition(
            *min_partition_args(self.spark, n_tasks), *self.period, _SLICE
        )
        key_window = Window.partitionBy(
            *dict.fromkeys([_PARTITION, _SLICE, *self.keys, *self.period])
        )
        return (
            repartitioned.withColumn(_PARTITION, self._partition(n_buckets)),
            key_window,
        )

    def _merge(self, changes: DataFrame, manifest: _Manifest, path: str) -> _Manifest:
        """Rewrite the partitions affected by the changes in a single shuffle, leaving all others in place."""
        with temporary_folder(self.spark, "changes") as staging_dir:
            changes = files.write_parquet(changes, f"{staging_dir}/rows")
            affected = self._touched(changes, manifest.buckets)
            sizes = [
                entry["bytes"]
                for name, entry in manifest.partitions.items()
                if name in affected
            ]
            added_bytes = files.total_bytes(self.spark, staging_dir)
            max_bytes = max(sizes, default=0) + added_bytes / max(len(affected), 1)

            existing = self._scan(manifest, affected).withColumn(
                "_is_stored", F.lit(True)
            )
            if DELETED in changes.columns:
                existing = existing.withColumn(DELETED, F.lit(False))
            combined = changes.withColumn("_is_stored", F.lit(False)).unionByName(
                existing
            )
            combined, key_window = self._gather(
                combined, manifest.buckets, sum(sizes) + added_bytes, max_bytes
            )
            ranked = combined.withColumn(
                "_place", F.rank().over(key_window.orderBy("_is_stored"))
            )
            merged = ranked.where((F.col("_place") == 1) | any_null(self.keys)).drop(
                "_place", "_is_stored", _SLICE
            )
            new_manifest = self._write_placed(
                _drop_deleted(merged), manifest.buckets, path
            )
        unchanged = {
            name: entry
            for name, entry in manifest.partitions.items()
            if name not in affected
        }
        return replace(new_manifest, partitions=unchanged | new_manifest.partitions)

    def _write(self, rows: DataFrame, n_buckets: int, path: str) -> _Manifest:
        partitioned_df = rows.withColumn(_PARTITION, self._partition(n_buckets))
        return self._write_placed(
            partitioned_df.hint("rebalance", _PARTITION), n_buckets, path
        )

    def _write_placed(
        self, partitioned_df: DataFrame, n_buckets: int, path: str
    ) -> _Manifest:
        partitioned_df.write.partitionBy(_PARTITION).parquet(path)
        dir_names = self._partition_folders(path)
        rel_path = path.removeprefix(f"{self.folder.root}/")
        avg_bytes = files.total_bytes(self.spark, path) // max(len(dir_names), 1)
        entries = {
            name.partition("=")[2]: {"folder": f"{rel_path}/{name}", "bytes": avg_bytes}
            for name in dir_names
        }
        return _Manifest(
            partitioned_df.drop(_PARTITION).schema.jsonValue(), n_buckets, entries
        )


def _drop_deleted(changes: DataFrame) -> DataFrame:
    return (
        changes.where(~F.col(DELETED)).drop(DELETED)
        if DELETED in changes.columns
        else changes
    )
