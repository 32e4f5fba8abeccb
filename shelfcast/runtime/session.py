"""Helpers to build a session, run actions concurrently and ship this package to the executors."""

import io
import threading
import zipfile
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from shelfcast.runtime import files
from shelfcast.runtime.scratch import new_scratch_path

T = TypeVar("T")

_ship_lock = threading.Lock()
_shipped_app_ids: set[str] = set()


def build_session(app_name: str = "shelfcast") -> SparkSession.Builder:
    """Return a builder with the recommended settings; ``spark-submit`` supplies the rest."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )


def run_in_parallel(
    spark: SparkSession, actions: Iterable[Callable[[], T]], max_workers: int = 8
) -> list[T]:
    """Run independent actions concurrently and return their results in input order.

    The threads inherit the caller's job group and scheduler pool.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python tasks, once per application."""
    sc = spark.sparkContext
    package_dir = Path(__file__).resolve().parents[1]
    with _ship_lock:
        # A package imported from an archive was already distributed through --py-files.
        if sc.applicationId in _shipped_app_ids or not package_dir.is_dir():
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for module in sorted(package_dir.rglob("*.py")):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        zip_path = (
            f"{new_scratch_path(spark, 'package')}/{package_dir.name}-modules.zip"
        )
        files.write_bytes(spark, zip_path, zip_buffer.getvalue())
        sc.addPyFile(zip_path)
        _shipped_app_ids.add(sc.applicationId)
