"""Stored files as tables: line scans, whole-file scans and decoding.

Two shapes of input are supported:

* files in storage, read with Spark's own ``text`` and ``binaryFile``
  sources (:func:`read_text_files`, :func:`read_whole_files`);
* a table of whole files with ``path`` and ``content`` columns, such as a
  ``binaryFile`` scan or a Parquet table of captured files
  (:func:`data_files`, :func:`decoded_files`, :func:`file_lines`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.functions.files import (
    gunzip,
    is_gzip_path,
    is_hidden_path,
    text_lines_of,
    utf8_text,
)


def read_text_files(spark: SparkSession, path: str, recursive: bool = True) -> DataFrame:
    """One row per line of the text files at ``path``: ``(path, line)``.

    Spark's line reader ends lines at LF, CRLF or CR, decompresses ``.gz``
    files and skips names starting with ``_`` or ``.``; blank lines are kept.
    Files in subfolders are read too, unless ``recursive`` is off.
    """
    return spark.read.option("recursiveFileLookup", str(recursive).lower()).text(path).select(
        F.col("_metadata.file_path").alias("path"), F.col("value").alias("line")
    )


def read_whole_files(spark: SparkSession, path: str, recursive: bool = False) -> DataFrame:
    """One row per stored data file: ``(path, modification_time, length, content)``.

    Hidden files, directories and zero-byte files are not returned; bytes
    are kept exactly, gzip files are not decompressed.
    """
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", str(recursive).lower())
        .load(path)
        .select(
            "path",
            F.col("modificationTime").alias("modification_time"),
            "length",
            "content",
        )
    )


def file_inventory_of(spark: SparkSession, path: str, recursive: bool = False) -> DataFrame:
    """``(path, length, modification_time)`` of the data files at ``path``.

    A ``binaryFile`` scan that selects no content: the source then lists the
    files without opening them, so this is a cheap table of a folder to
    filter and aggregate. Hidden and zero-byte files are not listed.
    """
    return read_whole_files(spark, path, recursive).select("path", "length", "modification_time")


def data_files(files: DataFrame, path: str = "path", content: str = "content") -> DataFrame:
    """Keep non-empty files whose name and folders do not start with _ or ."""
    return files.where(~is_hidden_path(path) & (F.octet_length(content) > 0))


def decoded_files(files: DataFrame, path: str = "path", content: str = "content", keep: Sequence[str] = ()) -> DataFrame:
    """``(path, text)`` and the columns ``keep`` for every readable file, decoded
    as UTF-8 text.

    One scan: gzip files are decompressed by an Arrow-batched pandas UDF
    whose argument is null for every other file, so only gzip bytes are
    sent to Python; the bytes of all other files never leave the JVM.
    Empty and hidden files are skipped.
    """
    readable = data_files(files, path, content)
    gz_bytes = F.when(is_gzip_path(path), F.col(content))
    raw = F.coalesce(gunzip(gz_bytes), F.col(content))
    return readable.select(F.col(path).alias("path"), *keep, utf8_text(raw).alias("text"))


def file_lines(files: DataFrame, path: str = "path", content: str = "content", keep: Sequence[str] = ()) -> DataFrame:
    """``(path, *keep, line_no, line)``: one row per line of every readable file.

    ``line_no`` counts from 1 within the file; blank and white-space-only
    lines are rows and white space inside lines is kept.
    """
    return decoded_files(files, path, content, keep).select(
        "path",
        *keep,
        F.posexplode(text_lines_of("text")).alias("pos", "line"),
    ).select("path", *keep, (F.col("pos") + 1).cast("bigint").alias("line_no"), "line")


WHOLE_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def stream_whole_files(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Files landing in a folder as a stream, one row per new data file.

    The file source records the files it has read in the query checkpoint,
    so every file is read exactly once across restarts; ``latestFirst`` is
    off, so older files are read first. ``max_files_per_trigger`` bounds a
    micro-batch, so a backlog is worked off in several batches.
    """
    reader = spark.readStream.format("binaryFile").schema(WHOLE_FILE_SCHEMA).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return (
        reader.load(path)
        .select("path", F.col("modificationTime").alias("modification_time"), "length", "content")
    )
