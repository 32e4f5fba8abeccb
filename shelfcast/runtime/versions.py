"""Versioned folders. Each write adds a version, so an interruption never corrupts existing data.

Each version has a numbered subfolder and is committed by writing its metadata file after its
data. Earlier versions are retained for active readers and for rollback.
"""

from collections.abc import Callable
from typing import Any

from pyspark.sql import SparkSession

from shelfcast.runtime import files

_VERSION_PREFIX = "version-"
_METADATA_FILE = "record.json"


def add_version(
    spark: SparkSession, path: str, write_fn: Callable[[str], dict[str, Any]]
) -> None:
    """Write a new version with ``write_fn``, then commit it by saving the returned metadata."""
    version_names = _names(spark, path)
    next_version = (
        int(version_names[-1].removeprefix(_VERSION_PREFIX)) + 1 if version_names else 0
    )
    folder = f"{path}/{_VERSION_PREFIX}{next_version:012d}"
    files.write_json(spark, f"{folder}/{_METADATA_FILE}", write_fn(folder))


def get_current_version(spark: SparkSession, path: str) -> tuple[str, dict[str, Any]]:
    """Return the folder and metadata of the latest committed version."""
    for name in reversed(_names(spark, path)):
        if (
            metadata := files.read_json(spark, f"{path}/{name}/{_METADATA_FILE}")
        ) is not None:
            return f"{path}/{name}", metadata
    raise FileNotFoundError(f"nothing complete is saved in {path}")


def _names(spark: SparkSession, path: str) -> list[str]:
    return [
        name
        for name in files.list_folder(spark, path)
        if name.startswith(_VERSION_PREFIX)
    ]
