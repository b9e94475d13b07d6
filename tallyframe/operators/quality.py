"""Input quality reports: late files and files read more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def utc_day(ts: str) -> F.Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(ts)) / F.lit(86_400_000_000)).cast("int"))


def folder_date(path: str = "path") -> F.Column:
    """The business date of a file from a ``/YYYY-MM-DD/`` folder in its path."""
    text = F.regexp_extract(F.col(path), "/([0-9]{4}-[0-9]{2}-[0-9]{2})/", 1)
    return F.when(text != "", F.try_to_date(text, "yyyy-MM-dd"))


def late_files(lines: DataFrame, file_time: str = "file_time") -> DataFrame:
    """Files modified on a later UTC day than their folder's business date.

    One row per late path: ``folder_date``, the latest ``file_time`` seen,
    ``days_late`` and the number of ``lines`` read from it.
    """
    per_file = lines.groupBy("path").agg(
        F.max(file_time).alias("file_time"), F.count(F.lit(1)).alias("lines")
    )
    dated = per_file.select(
        "path",
        folder_date("path").alias("folder_date"),
        "file_time",
        F.datediff(utc_day("file_time"), folder_date("path")).alias("days_late"),
        "lines",
    )
    return dated.where(F.col("days_late") > 0)


def late_deliveries(inbox: DataFrame) -> DataFrame:
    """Deliveries that landed on a later UTC day than their folder's date.

    One row per late delivery: ``delivery_id``, ``path``, ``folder_date``,
    ``arrived`` (the latest arrival of its rows), ``days_late`` and the
    number of ``lines`` delivered.
    """
    per_delivery = inbox.groupBy("delivery_id", "path").agg(
        F.max("arrived").alias("arrived"), F.count(F.lit(1)).alias("lines")
    )
    return per_delivery.select(
        "delivery_id",
        "path",
        folder_date("path").alias("folder_date"),
        "arrived",
        F.datediff(utc_day("arrived"), folder_date("path")).alias("days_late"),
        "lines",
    ).where(F.col("days_late") > 0)


def repeated_rows_by_file(lines: DataFrame, key: str = "offset") -> DataFrame:
    """Files whose rows occur more than once (a file listed by two inputs).

    Rows with equal ``(path, key)`` are copies; per path: ``rows`` read,
    ``distinct_rows`` and ``repeated_rows`` (the extra copies).
    """
    copies = lines.groupBy("path", key).agg(F.count(F.lit(1)).alias("n"))
    return (
        copies.groupBy("path")
        .agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
        .select("path", "rows", "distinct_rows", (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows"))
        .where(F.col("repeated_rows") > 0)
    )
