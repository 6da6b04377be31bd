"""Versioned outputs that are committed atomically and never overwritten or deleted.

Overwriting a directory deletes it first, so a job that fails midway would leave nothing to read. Instead,
every write goes to a new numbered directory and is committed only once its marker file exists. ``replacing``
then moves it to the requested output path. Each output supports only one writer at a time.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from shelfcast.sources import files

COMMIT_MARKER = "_COMPLETE"
ARCHIVE_DIR = "_replaced"
FULL, CHANGES = "full", "changes"

_VERSION_FOLDER_PATTERN = re.compile(rf"v(\d{{10}})-({FULL}|{CHANGES})-[0-9a-f]+")


@dataclass(frozen=True)
class Version:
    """A single write: either a ``full`` snapshot or the ``changes`` since the previous version."""

    number: int
    kind: str
    path: str


class VersionedFolder:
    """A directory of numbered, immutable versions. Versions are never moved, so it is safe to read at any time."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/")

    def versions(self) -> Iterator[Version]:
        """Yield the committed versions, newest first."""
        for name in sorted(files.list_names(self.spark, self.root), reverse=True):
            match = _VERSION_FOLDER_PATTERN.fullmatch(name)
            if match and files.exists(
                self.spark, f"{self.root}/{name}/{COMMIT_MARKER}"
            ):
                yield Version(int(match[1]), match[2], f"{self.root}/{name}")

    def latest(self) -> Version | None:
        """Return the latest committed version, or ``None`` if there is none."""
        return next(self.versions(), None)

    def has_reached(self, version_number: int) -> bool:
        """Return whether the given version or a later one has been committed."""
        latest = self.latest()
        return latest is not None and version_number <= latest.number

    def current_path(self) -> str:
        """Return the path of the latest committed version."""
        latest = self.latest()
        if latest is None:
            raise FileNotFoundError(f"no finished output under {self.root}")
        return latest.path

    @contextmanager
    def new_version(
        self, version_number: int | None = None, kind: str = FULL
    ) -> Iterator[str]:
        """Yield a path to write to, and commit it as a new version if the block exits without an error."""
        if version_number is None:
            latest = self.latest()
            version_number = latest.number + 1 if latest else 0
        path = f"{self.root}/v{version_number:010d}-{kind}-{uuid.uuid4().hex[:12]}"
        yield path
        files.write_text(self.spark, f"{path}/{COMMIT_MARKER}", "")

    def write(self, df: DataFrame, version_number: int | None = None) -> None:
        """Write the DataFrame as a new Parquet version."""
        with self.new_version(version_number) as path:
            df.write.parquet(path)

    def read(self) -> DataFrame:
        """Read the latest version committed by ``write``."""
        return self.spark.read.parquet(self.current_path())


def get_archive(spark: SparkSession, path: str) -> VersionedFolder:
    """Return the ``_replaced/<name>`` directory next to an output, which holds its staged and previous versions."""
    fs, hadoop_path = files.resolve_hadoop_path(spark, str(path))
    hadoop_path = fs.makeQualified(hadoop_path)
    return VersionedFolder(
        spark,
        f"{hadoop_path.getParent().toString().rstrip('/')}/{ARCHIVE_DIR}/{hadoop_path.getName()}",
    )


def is_committed(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` holds an output committed by ``replacing``."""
    return files.exists(spark, f"{path}/{COMMIT_MARKER}")


@contextmanager
def replacing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging directory that replaces ``path`` if the block exits without an error.

    Readers of ``path`` then see only the new output. The old one is moved to the archive, where its owner can keep
    or delete it. A non-empty path that is not a committed output is rejected and left unchanged.
    """
    path = str(path).rstrip("/")
    if files.list_names(spark, path) and not is_committed(spark, path):
        raise FileExistsError(f"{path} is neither empty nor an earlier output")
    archive = get_archive(spark, path)
    with archive.new_version() as staging_dir:
        yield staging_dir
    if files.exists(spark, path):
        files.move(
            spark,
            path,
            f"{archive.root}/until-{datetime.now(timezone.utc):%Y%m%dT%H%M%S.%f}",
        )
    files.move(spark, staging_dir, path)


def resolve_committed_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` if committed, else the committed version staged by an interrupted job. Fails if neither exists."""
    if is_committed(spark, path):
        return str(path).rstrip("/")
    staged_version = get_archive(spark, path).latest()
    if staged_version is None:
        raise FileNotFoundError(f"no finished output at {path}")
    return staged_version.path


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Replace the Parquet table at ``path`` with ``df`` and return a DataFrame that reads from it."""
    with replacing(df.sparkSession, path) as staging_dir:
        df.write.parquet(staging_dir)
    return df.sparkSession.read.schema(df.schema).parquet(str(path))


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a table written with ``replace_table``."""
    return spark.read.parquet(resolve_committed_path(spark, path))
