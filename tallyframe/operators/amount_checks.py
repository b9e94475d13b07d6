"""Checks of keyed amounts: percentiles, single amounts that stand out, and keys
that are probably misspelt."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.operators.quality import utc_day
from tallyframe.operators.ranking import running_total

#: Accuracy of the stored summaries: ranks are off by about 0.3% of the amounts.
SKETCH_SIZE = 1000
SUMMARY_SCHEMA = "day date, key string, lines bigint, summary binary"


def write_daily_summaries(amounts: DataFrame, path: str, time: str = "file_time") -> None:
    """Write one summary of the amounts of each UTC day and key to the new
    folder ``path``, from ``(key, value)`` and a time.

    A summary is a quantile sketch. Its size is bounded, and it is built and
    merged in parts, so a key that holds much of a day is no task's burden.
    """
    days = amounts.select(utc_day(time).alias("day"), "key", "value").groupBy("day", "key")
    sketch = F.kll_sketch_agg_bigint("value", SKETCH_SIZE)
    days.agg(F.count(F.lit(1)).alias("lines"), sketch.alias("summary")).repartitionByRange("day", "key").sortWithinPartitions("day", "key").write.parquet(path)


def percentiles_from_summaries(spark: SparkSession, path: str, period, ranks: dict[str, float]) -> DataFrame:
    """``(period, key, lines, ...)`` with a column for each rank, from stored
    summaries alone. ``period`` turns the column ``day`` into any coarser one; its
    name is that of the result's first column."""
    stored = spark.read.schema(SUMMARY_SCHEMA).parquet(path)
    merged = stored.groupBy(period, "key").agg(F.sum("lines").alias("lines"), F.kll_merge_agg_bigint("summary", SKETCH_SIZE).alias("summary"))
    answers = [F.kll_sketch_get_quantile_bigint("summary", F.lit(float(rank))).alias(name) for name, rank in ranks.items()]
    return merged.select(*merged.columns[:3], *answers)


def suspicious_amounts(amounts: DataFrame, times: int = 1000) -> DataFrame:
    """``(path, offset, key, amount, usual_size)``: amounts whose size is more than
    ``times`` the median size of their key, from ``(path, offset, key, value)``.

    The size is the value without its sign; of an even number of sizes the lower
    middle one is the median. It is exact: equal sizes are counted first and then
    added up over many tasks, so a very frequent key needs no task of its own.
    """
    # Sizes are kept negative, since that of the smallest 64-bit integer has no positive one.
    sized = amounts.withColumn("size", F.when(F.col("value") > 0, -F.col("value")).otherwise(F.col("value")))
    counts = sized.groupBy("key", "size").agg(F.count(F.lit(1)).alias("n"))
    totals = counts.groupBy("key").agg(F.sum("n").alias("all"))
    middle = F.floor(F.col("all") / 2)  # amounts larger than the median, at most
    usual = (
        running_total(counts, "key", "size", "n", "larger").join(totals, "key")
        .where((F.col("larger") <= middle) & (middle < F.col("larger") + F.col("n")))
        .select("key", F.col("size").alias("usual"))
    )
    beyond = F.col("size").cast("decimal(38,0)") < F.col("usual").cast("decimal(38,0)") * times
    return sized.join(usual, "key").where(beyond).select(
        "path", "offset", "key", F.col("value").alias("amount"), (-F.col("usual")).alias("usual_size")
    )


def _shortened(text) -> F.Column:
    """The text and all that deleting one or two characters makes of it."""
    fewer = lambda t: F.when(
        F.length(t) > 0, F.transform(F.sequence(F.lit(1), F.length(t)), lambda k: F.concat(F.substring(t, F.lit(1), k - 1), F.substring(t, k + 1, F.length(t))))
    ).otherwise(F.array().cast("array<string>"))
    once = F.array_distinct(fewer(text))
    return F.array_distinct(F.concat(F.array(text), once, F.flatten(F.transform(once, fewer))))


def mistyped_keys(totals: DataFrame, routes: DataFrame) -> DataFrame:
    """``(key, route_key, distance, ...)``: unlisted keys of ``totals`` that one or
    two edits, or none but for the case of A to Z, turn into a listed one.

    Strings two edits apart have a form in common after at most two deletions
    from each. Keys and routes meet in those forms, and only pairs that meet are
    compared, so the work grows with the keys and not with keys times routes.
    """
    lower = lambda c: F.translate(c, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    longest = routes.agg(F.max(F.length("key"))).first()[0] or 0
    listed = routes.select(F.col("key").alias("route_key"), lower("key").alias("route_text")).distinct()
    unlisted = totals.join(routes.select("key"), "key", "left_anti").withColumn("text", lower("key")).where(F.length("text") <= longest + 2)
    meeting = unlisted.select("key", "text", F.explode(_shortened(F.col("text"))).alias("form")).join(
        listed.select("route_key", "route_text", F.explode(_shortened(F.col("route_text"))).alias("form")), "form"
    )
    pairs = meeting.select("key", "text", "route_key", "route_text").distinct().withColumn("distance", F.levenshtein("text", "route_text", 2))
    return pairs.where("distance >= 0").select("key", "route_key", "distance").join(totals, "key")
