"""Versioned tables: each update is written as a new version folder.

``<table>/v=000001-<id>``, ``<table>/v=000002-<id>``, ... Readers take the
highest version number that finished writing (it holds Spark's
``_SUCCESS`` marker); among finished folders of the same number, which
hold the same data, the smallest name. An update never overwrites the
version it reads from, so a failed update leaves the previous version
intact, and nothing is deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tallyframe.session import child_path, file_system


def _versions(spark: SparkSession, table: str) -> list[tuple[int, str, bool]]:
    """``(number, folder, finished)`` of every version folder, in order."""
    fs, root = file_system(spark, table)
    if not fs.exists(root):
        return []
    found = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        number = name[2:].split("-", 1)[0]
        if status.isDirectory() and name.startswith("v=") and number.isdigit():
            done = fs.exists(child_path(spark, status.getPath(), "_SUCCESS"))
            found.append((int(number), status.getPath().toString(), done))
    return sorted(found)


def current_version(spark: SparkSession, table: str, before: int | None = None) -> str | None:
    """Folder of the newest finished version (below ``before`` if given)."""
    done = [(n, folder) for n, folder, ok in _versions(spark, table) if ok and (before is None or n < before)]
    if not done:
        return None
    top = done[-1][0]
    return min(folder for n, folder in done if n == top)


def read_current(spark: SparkSession, table: str, before: int | None = None) -> DataFrame | None:
    """The newest finished version as a DataFrame, or None for a new table."""
    folder = current_version(spark, table, before)
    return spark.read.parquet(folder) if folder else None


def write_version(df: DataFrame, table: str, number: int | None = None) -> str:
    """Write ``df`` as a version of ``table`` (the next number by default)."""
    if number is None:
        versions = _versions(df.sparkSession, table)
        number = (versions[-1][0] if versions else 0) + 1
    folder = f"{table}/v={number:06d}-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(folder)
    return folder
