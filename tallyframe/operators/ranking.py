"""Dense 0-based positions within groups, computed by many tasks.

A window ``row_number() over (partition by group order by key)`` sends every
row of a group to one task, so a group holding most of the rows (the
default bucket, say) is ranked by a single task. Here the rows are instead
range-partitioned on ``(group, key)`` and sorted inside each partition;
each partition then holds a contiguous slice of the global order. Per
partition and group, the first row number and the row count are collected:
at most ``partitions + groups`` small rows, a size bound that does not grow
with the data, so that table is broadcast. A running sum over it gives
each slice the number of rows of its group in earlier partitions, and a
row's position is that offset plus its place in the slice.

Partition ids and row numbers are physical, so the tagged rows are written
once with a reliable ``checkpoint`` (to the session's checkpoint folder)
and both the slice counts and the final join read those same rows: adaptive
re-planning or a recomputed partition cannot renumber one side only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.session import shared_root

_ROW_BITS = (1 << 33) - 1


def rank_within_groups(df: DataFrame, group: str, key: str, pos: str = "pos") -> DataFrame:
    """Add ``pos``: the 0-based rank of each row within its ``group`` by ``key``.

    ``key`` must be unique within a group (ties would make the order, and so
    the ranks, depend on shuffle timing). The result is range-partitioned on
    ``(group, key)`` and sorted within partitions.
    """
    ordered = df.repartitionByRange(group, key).sortWithinPartitions(group, key)
    shared_root(df.sparkSession)
    tagged = ordered.select(
        "*",
        F.spark_partition_id().alias("__part"),
        F.monotonically_increasing_id().bitwiseAND(F.lit(_ROW_BITS)).alias("__row"),
    ).checkpoint()
    slices = tagged.groupBy("__part", group).agg(
        F.min("__row").alias("__first"), F.count(F.lit(1)).alias("__rows")
    )
    before = Window.partitionBy(group).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = slices.select(
        "__part", group, "__first", F.coalesce(F.sum("__rows").over(before), F.lit(0)).alias("__offset")
    )
    ranked = tagged.join(F.broadcast(offsets), ["__part", group])
    return ranked.withColumn(
        pos, (F.col("__row") - F.col("__first") + F.col("__offset")).cast("int")
    ).drop("__part", "__row", "__first", "__offset")


def running_total(df: DataFrame, group: str, key: str, amount: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``amount`` over the rows of the same ``group`` with
    a smaller ``key``, which must be unique within the group.

    Like the ranks above it is computed slice by slice, so no task sees a whole
    large group.
    """
    shared_root(df.sparkSession)
    tagged = df.repartitionByRange(group, key).withColumn("__part", F.spark_partition_id()).checkpoint()
    sums = tagged.groupBy("__part", group).agg(F.sum(amount).alias("__sum"))
    earlier = Window.partitionBy(group).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select("__part", group, F.coalesce(F.sum("__sum").over(earlier), F.lit(0)).alias("__offset"))
    inside = Window.partitionBy("__part", group).orderBy(key).rowsBetween(Window.unboundedPreceding, -1)
    total = F.coalesce(F.sum(amount).over(inside), F.lit(0)) + F.col("__offset")
    return tagged.join(offsets, ["__part", group]).withColumn(name, total).drop("__part", "__offset")
