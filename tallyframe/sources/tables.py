"""Named Parquet tables in a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyframe.session import table_path


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet``; filters and projections applied
    later reach the Parquet scan."""
    return spark.read.parquet(table_path(base_dir, name))
