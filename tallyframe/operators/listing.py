"""File-system listings as tables: inventories and storage usage reports.

A listing has one row per entry with ``path``, ``is_dir``, ``length``,
``replication``, ``block_size``, ``modification_time``, ``owner`` and
``permission``. Every report is one grouped aggregation; the hot directory
that holds a tenth of all entries reaches the shuffle as one partial row per
task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.functions.files import is_hidden_path, parent_directory
from tallyframe.operators.counting import top_by_count


def stored_bytes() -> F.Column:
    """Bytes on disk after replication: length times replication."""
    return F.col("length") * F.col("replication").cast("bigint")


def files_only(listing: DataFrame) -> DataFrame:
    """Entries that are not directories, hidden and empty files included."""
    return listing.where(~F.col("is_dir"))


def data_files(listing: DataFrame) -> DataFrame:
    """Non-directory entries with bytes and no path component starting with
    '_' or '.': no markers, .crc side files or _temporary output."""
    return listing.where(~F.col("is_dir") & (F.col("length") > 0) & ~is_hidden_path("path"))


def file_inventory(listing: DataFrame) -> DataFrame:
    """``(path, length, replication)`` of every data file."""
    return data_files(listing).select("path", "length", "replication")


def directory_usage(listing: DataFrame) -> DataFrame:
    """Per directory: files directly in it, their bytes before and after
    replication, and how many are smaller than their block size."""
    return (
        files_only(listing)
        .groupBy(parent_directory("path").alias("directory"))
        .agg(
            F.count(F.lit(1)).alias("files"),
            F.sum("length").alias("bytes"),
            F.sum(stored_bytes()).alias("stored_bytes"),
            F.count(F.when(F.col("length") < F.col("block_size"), 1)).alias("small_files"),
        )
    )


def replication_summary(listing: DataFrame) -> DataFrame:
    """Per replication factor: file count, bytes and stored bytes."""
    return (
        files_only(listing)
        .groupBy("replication")
        .agg(
            F.count(F.lit(1)).alias("files"),
            F.sum("length").alias("bytes"),
            F.sum(stored_bytes()).alias("stored_bytes"),
        )
    )


def owner_usage(listing: DataFrame) -> DataFrame:
    """Per owner: file and directory counts, bytes and stored bytes of files."""
    is_file = ~F.col("is_dir")
    return listing.groupBy("owner").agg(
        F.count(F.when(is_file, 1)).alias("files"),
        F.count(F.when(F.col("is_dir"), 1)).alias("dirs"),
        F.coalesce(F.sum(F.when(is_file, F.col("length"))), F.lit(0)).cast("bigint").alias("bytes"),
        F.coalesce(F.sum(F.when(is_file, stored_bytes())), F.lit(0)).cast("bigint").alias("stored_bytes"),
    )


def largest_files(listing: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` largest data files, ties by ascending path bytes, ranked 1..k."""
    return top_by_count(file_inventory(listing), k, item="path", cnt="length").select(
        "rank", "path", "length"
    )
