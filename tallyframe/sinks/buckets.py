"""Bucketed ``key TAB value`` outputs, each bucket sorted by key bytes.

Two layouts:

* folders (default): ``<path>/bucket=N/part-*`` written with
  ``partitionBy``. Rows are range-partitioned on ``(bucket, key)`` first, so
  a large bucket (the default bucket collects every unlisted key) is spread
  over several tasks and files, and its part files in name order hold
  ascending key ranges. Readers can prune buckets by folder.
* flat: bucket ``n`` goes to the ``n``-th part file of exactly ``buckets``
  files, like a job with one writer task per bucket. Each bucket is then written
  by a single task, which is the point of that layout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.operators.routing import place_by_bucket
from tallyframe.sinks.text import (
    OVERWRITE,
    _check_mode,
    checked_kv_line,
    parse_kv_columns,
    read_written_text,
    refuse_own_input,
)


def _bucket_lines(df: DataFrame, key: str, value: str, bucket: str) -> DataFrame:
    """``(bucket, key, line)`` with keys checked for null, TAB, CR and LF."""
    k, v = F.col(key), F.col(value)
    return df.select(F.col(bucket).alias("bucket"), k.alias("key"), checked_kv_line(k, v).alias("line"))


def write_bucket_folders(
    df: DataFrame,
    path: str,
    key: str = "key",
    value: str = "total",
    bucket: str = "bucket",
    mode: str = OVERWRITE,
) -> None:
    """Write ``key TAB value`` lines into one folder per bucket, key-sorted.

    Overwrite replaces the whole output, whatever the session's partition
    overwrite mode, so no bucket of an earlier run survives.
    """
    mode = _check_mode(mode)
    if mode == OVERWRITE:
        refuse_own_input(df, path)
    (
        _bucket_lines(df, key, value, bucket)
        .repartitionByRange("bucket", "key")
        .sortWithinPartitions("bucket", "key")
        .select("bucket", "line")
        .write.mode(mode)
        .option("partitionOverwriteMode", "static")
        .partitionBy("bucket")
        .text(path)
    )


def read_bucket_folders(spark: SparkSession, path: str, key: str = "key", value: str = "total") -> DataFrame:
    """Read a folder-per-bucket output back as ``(bucket, key, value)``."""
    folder = F.regexp_extract("file", "/bucket=([0-9]+)/[^/]*$", 1)
    raw = read_written_text(spark, path, recursive=True).select(folder.cast("int").alias("bucket"), "line")
    return parse_with_bucket(raw, key, value)


def parse_with_bucket(lines: DataFrame, key: str, value: str) -> DataFrame:
    """Parse ``(bucket, line)`` rows of ``key TAB value`` text."""
    return parse_kv_columns(lines, key, value, signed=True, keep=("bucket",))


def write_bucket_files(
    df: DataFrame,
    path: str,
    buckets: int,
    key: str = "key",
    value: str = "total",
    bucket: str = "bucket",
    mode: str = OVERWRITE,
) -> None:
    """Write bucket ``n`` as part file ``n`` of ``buckets``, sorted by key.

    Buckets outside ``0..buckets-1`` fail the job before anything is
    written; an empty bucket writes no file.
    """
    mode = _check_mode(mode)
    if mode == OVERWRITE:
        refuse_own_input(df, path)
    placed = place_by_bucket(_bucket_lines(df, key, value, bucket), buckets, "bucket")
    placed.sortWithinPartitions("key").select("line").write.mode(mode).text(path)


def read_bucket_files(spark: SparkSession, path: str, key: str = "key", value: str = "total") -> DataFrame:
    """Read a flat bucket output back; the bucket is the part file number."""
    number = F.regexp_extract("file", "/part-([0-9]+)[^/]*$", 1)
    raw = read_written_text(spark, path).select(number.cast("int").alias("bucket"), "line")
    return parse_with_bucket(raw, key, value)
