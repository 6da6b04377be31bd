"""Distribute the library so that executors can import it."""

from __future__ import annotations

import io
import zipfile
from pathlib import Path
from threading import Lock

from pyspark.sql import SparkSession

from shelfcast.sources.files import write_bytes
from shelfcast.sources.scratch import new_scratch_path

_shipped_app_ids: set[str] = set()
_shipping_lock = Lock()


def ship_library(spark: SparkSession) -> None:
    """Ship the zipped package to the executors once per application, unless it was already submitted as an archive."""
    package_dir = Path(__file__).resolve().parents[1]
    app_id = spark.sparkContext.applicationId
    with _shipping_lock:
        if app_id in _shipped_app_ids or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for source_file in package_dir.rglob("*.py"):
                archive.writestr(
                    source_file.relative_to(package_dir.parent).as_posix(),
                    source_file.read_bytes(),
                )
        zip_path = f"{new_scratch_path(spark, package_dir.name)}.zip"
        write_bytes(spark, zip_path, buffer.getvalue())
        spark.sparkContext.addPyFile(zip_path)
        _shipped_app_ids.add(app_id)
