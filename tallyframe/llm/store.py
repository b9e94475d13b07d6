"""Intermediate tables in the session's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyframe.session import fresh_folder


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet to a fresh shared folder and read it back.

    Cuts the lineage like a checkpoint: a lost executor costs the rows it was
    working on, never the steps before. Row ids given by
    ``monotonically_increasing_id`` are stable in what this returns.
    """
    path = fresh_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
