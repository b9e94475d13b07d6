"""Batch-keyed output tables for streaming jobs.

A streaming job writes what each micro-batch produced into a folder of its
own, ``<table>/batch_id=N/attempt=<id>``. A batch that is replayed after a
failure (Spark replays the last uncommitted batch with the same data)
writes a new attempt folder instead of touching the earlier one; readers
take exactly one finished attempt per batch (the one with Spark's
``_SUCCESS`` marker and the smallest name), so the table is exactly-once
together with the checkpoint, and nothing is ever deleted.

Readers resolve the batches:

* an update log (rows of keys whose value changed in a batch) is read as
  the value from the latest batch per key;
* a delta log (partial counts per batch) is read as the sum per key.

A long-running stream adds a folder per batch, so reading gets slower over
time. :func:`compact_log` writes the resolved table up to the newest
committed batch as a snapshot (``<table>/_snapshot/upto=N-<id>``); readers
then combine the newest finished snapshot with the batches after it.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyframe.session import child_path, file_system

BATCH_COLUMN = "batch_id"


def _finished_children(spark: SparkSession, folder: str, prefix: str) -> list[tuple[str, str]]:
    """``(name, full path)`` of child folders named ``prefix...`` that hold ``_SUCCESS``."""
    fs, root = file_system(spark, folder)
    if not fs.exists(root):
        return []
    found = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix):
            if fs.exists(child_path(spark, status.getPath(), "_SUCCESS")):
                found.append((name, status.getPath().toString()))
    return sorted(found)


def write_batch(df: DataFrame, batch_id: int, table: str) -> str:
    """Write one micro-batch's rows as a new attempt of batch ``batch_id``."""
    folder = f"{table}/{BATCH_COLUMN}={batch_id}/attempt={uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(folder)
    return folder


def committed_batches(spark: SparkSession, table: str) -> dict[int, str]:
    """Batch id -> the folder of its chosen finished attempt."""
    fs, root = file_system(spark, table)
    if not fs.exists(root):
        return {}
    chosen = {}
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(f"{BATCH_COLUMN}="):
            attempts = _finished_children(spark, status.getPath().toString(), "attempt=")
            if attempts:
                chosen[int(name.split("=", 1)[1])] = attempts[0][1]
    return chosen


def _latest_snapshot(spark: SparkSession, table: str) -> tuple[int, str] | None:
    snapshots = _finished_children(spark, f"{table}/_snapshot", "upto=")
    if not snapshots:
        return None
    upto = max(int(name[5:].split("-", 1)[0]) for name, _ in snapshots)
    folder = min(path for name, path in snapshots if int(name[5:].split("-", 1)[0]) == upto)
    return upto, folder


def read_log(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """The committed batches of a batch-keyed table, with ``batch_id``.

    When a snapshot exists, its rows stand for every batch up to its
    number (and carry that number); only later batches are read besides.
    """
    snapshot = _latest_snapshot(spark, table)
    upto = snapshot[0] if snapshot else -1
    folders = [f for b, f in sorted(committed_batches(spark, table).items()) if b > upto]
    parts = []
    if snapshot:
        parts.append(spark.read.schema(schema).parquet(snapshot[1]).withColumn(BATCH_COLUMN, F.lit(upto).cast("bigint")))
    if folders:
        rows = spark.read.schema(schema).parquet(*folders)
        batch = F.regexp_extract(F.col("_metadata.file_path"), f"{BATCH_COLUMN}=([0-9]+)/", 1).cast("bigint")
        parts.append(rows.withColumn(BATCH_COLUMN, batch))
    if not parts:
        return spark.createDataFrame([], f"{schema}, {BATCH_COLUMN} bigint")
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def compact_log(spark: SparkSession, table: str, schema: str, resolve) -> str | None:
    """Snapshot the resolved table up to the newest committed batch.

    ``resolve`` turns the log (with ``batch_id``) into the current table
    with the columns of ``schema``, e.g. the latest value or the sum per
    key. Returns the snapshot folder, or None when there is nothing to
    compact. Batch folders are kept; readers just stop reading them.
    """
    batches = committed_batches(spark, table)
    if not batches:
        return None
    upto = max(batches)
    current = resolve(read_log(spark, table, schema).where(F.col(BATCH_COLUMN) <= upto))
    folder = f"{table}/_snapshot/upto={upto}-{uuid.uuid4().hex}"
    current.select(*StructType.fromDDL(schema).names).write.mode("errorifexists").parquet(folder)
    return folder


def latest_per_key(log: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """The values written by the latest batch for every key of an update log.

    A key appears at most once per batch, so taking each value column from
    the row with the greatest batch id keeps the columns of one row
    together; one ``max_by`` per column keeps fixed-width buffers and a
    hash aggregation with a map-side combine.
    """
    latest = [F.max_by(F.col(v), F.col(BATCH_COLUMN)).alias(v) for v in values]
    return log.groupBy(*keys).agg(*latest)
