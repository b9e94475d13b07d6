"""Routing keys to output buckets and laying buckets out as partitions.

Routing always happens after aggregation: totals are computed per key
first, so the default bucket, which collects every unlisted key, receives
one row per key instead of every line of those keys.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.functions.columns import guard
from tallyframe.operators.ranking import running_total

# The fixed routes of the four-bucket key totals job: exact, case-sensitive
# keys and their buckets; every other key goes to bucket 3.
FIXED_ROUTES = {"xiaomi": 0, "huawei": 1, "iphone7": 2}
FIXED_DEFAULT_BUCKET = 3
FIXED_BUCKETS = 4


def bucket_of(key: str | Column, routes: Mapping[str, int] = FIXED_ROUTES, default: int = FIXED_DEFAULT_BUCKET) -> Column:
    """Bucket of a key under an exact route list with a default bucket."""
    k = F.col(key) if isinstance(key, str) else key
    expr = None
    for route_key, bucket in routes.items():
        cond = k == F.lit(route_key)
        expr = F.when(cond, F.lit(bucket)) if expr is None else expr.when(cond, F.lit(bucket))
    return (F.lit(default) if expr is None else expr.otherwise(F.lit(default))).cast("int")


def route_by_key(
    df: DataFrame,
    key: str = "key",
    routes: Mapping[str, int] = FIXED_ROUTES,
    default: int = FIXED_DEFAULT_BUCKET,
) -> DataFrame:
    """Add ``bucket`` by an exact route list; unlisted keys take ``default``."""
    return df.withColumn("bucket", bucket_of(key, routes, default))


def route_by_table(df: DataFrame, routes: DataFrame, key: str = "key") -> DataFrame:
    """Add ``bucket`` from a route table ``(key, bucket)``.

    Listed keys take their bucket; any other key takes one plus the largest
    listed bucket. The route table is validated (unique non-null keys,
    non-negative buckets); Spark picks the join by the sizes it measures.
    """
    stats = routes.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct("key").alias("keys"),
        F.count(F.when(F.col("key").isNull() | F.col("bucket").isNull() | (F.col("bucket") < 0), 1)).alias("bad"),
        F.max("bucket").alias("top"),
    ).first()
    if stats["bad"] or stats["keys"] != stats["n"]:
        raise ValueError("route table needs unique non-null keys and non-negative buckets")
    default = (stats["top"] if stats["top"] is not None else -1) + 1
    table = routes.select(F.col("key").alias("__route_key"), F.col("bucket").cast("int").alias("__route_bucket"))
    joined = df.join(table, df[key] == table["__route_key"], "left")
    return joined.withColumn(
        "bucket", F.coalesce(F.col("__route_bucket"), F.lit(default)).cast("int")
    ).drop("__route_key", "__route_bucket")


def place_by_bucket(df: DataFrame, buckets: int, bucket: str = "bucket") -> DataFrame:
    """Put every row of bucket ``n`` into partition ``n`` of ``buckets``.

    Buckets are checked to lie in ``0..buckets-1`` first, because a direct
    partition-id shuffle would silently wrap other values.
    """
    b = F.col(bucket)
    checked = df.withColumn(
        bucket,
        guard(
            b,
            b.isNotNull() & (b >= 0) & (b < buckets),
            F.concat(F.lit(f"bucket outside 0..{buckets - 1}: "), F.coalesce(b.cast("string"), F.lit("null"))),
        ),
    )
    return checked.repartitionById(buckets, F.col(bucket))


def rank_within_partition() -> Column:
    """0-based row position inside the current partition.

    ``monotonically_increasing_id`` puts the partition id in the upper bits
    and the row's position in the lower 33 bits.
    """
    return (F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))).cast("int")


def balanced_routes(counts: DataFrame, buckets: int = FIXED_BUCKETS, lines: str = "lines") -> DataFrame:
    """``(key, bucket, lines)``: a route table that spreads the keys of ``(key,
    lines)`` over ``buckets`` buckets of similar size.

    The keys are laid end to end, and each goes to the bucket in whose share of
    all lines it begins. A bucket then holds at most its share and the lines of
    one key more. Neighbouring keys stay together.
    """
    total = counts.agg(F.sum(lines)).first()[0] or 0
    placed = running_total(counts.withColumn("__all", F.lit(0)), "__all", "key", lines, "__before")
    bucket = F.floor(F.col("__before") * buckets / F.lit(max(total, 1))).cast("int")
    return placed.select("key", F.least(bucket, F.lit(buckets - 1)).alias("bucket"), lines)
