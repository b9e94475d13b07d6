"""Whole stored files: fingerprints, duplicate detection and line counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.functions.files import is_hidden_path, line_count
from tallyframe.functions.text import word_count_of
from tallyframe.sources.files import data_files, decoded_files


def file_checksums(files: DataFrame) -> DataFrame:
    """``(path, length, md5)`` of every data file; gzip files are hashed as
    stored, not decompressed."""
    return data_files(files).select(
        "path",
        F.octet_length("content").cast("bigint").alias("length"),
        F.md5("content").alias("md5"),
    )


def duplicate_file_groups(files: DataFrame, length: str | None = "length") -> DataFrame:
    """Groups of at least two data files with identical bytes.

    Only a file whose size another file shares can have a copy. When the
    table has a ``length`` column, sizes are counted first from that column
    alone (the content is not read for it), and only files of a shared size
    are hashed. Files are then grouped by MD5 digest and length: only the digest
    and the path travel through the shuffle, never the content, and a group
    of many copies is reduced to one partial row per task.
    """
    candidates = files
    if length is not None and length in files.columns:
        listed = files.where((F.col(length) > 0) & ~is_hidden_path("path"))
        shared = listed.groupBy(F.col(length).alias("__size")).count().where("count >= 2").select("__size")
        candidates = files.join(shared, F.col(length) == F.col("__size"), "left_semi")
    return (
        file_checksums(candidates)
        .groupBy("md5", "length")
        .agg(F.count(F.lit(1)).alias("files"), F.min("path").alias("first_path"))
        .where(F.col("files") >= 2)
        .select("md5", "files", "length", "first_path")
    )


def line_count_by_file(files: DataFrame) -> DataFrame:
    """``(path, lines, words)`` for every readable text file.

    Lines and words are counted with regular expressions over the decoded
    text, so a large file is never turned into arrays of lines or tokens.
    """
    return decoded_files(files).select(
        "path", line_count("text").alias("lines"), word_count_of("text").alias("words")
    )
