"""Delivered amount files: validation, quarantine and re-delivery handling.

An inbox row is one line of one delivery of one file. A file may be
delivered again under a new ``delivery_id``; only the latest delivery of a
path counts (greatest ``arrived``, ties by greater ``delivery_id``). A
retried upload repeats rows exactly; rows with equal ``(delivery_id,
offset)`` count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.operators.keyed import LONG_MAX, LONG_MIN, checked_long, classify_key_value, exact_sum
from tallyframe.operators.quality import utc_day

DELIVERY_COLUMNS = ("delivery_id", "arrived", "path", "offset")
FILE_TOTAL_KEYS = ["path", "delivery_id", "arrived", "key"]


def delivery_version() -> Column:
    """Orders deliveries of one path: later ``arrived`` wins, then greater id."""
    return F.struct(F.col("arrived").alias("arrived"), F.col("delivery_id").alias("delivery_id"))


def classify_deliveries(inbox: DataFrame) -> DataFrame:
    """Inbox rows with ``key``, ``value`` and ``reason`` (null when valid)."""
    return classify_key_value(inbox, "line", keep=DELIVERY_COLUMNS)


def quarantined(classified: DataFrame) -> DataFrame:
    """Rows that do not parse: delivery_id, path, offset, line, reason."""
    return classified.where(F.col("reason").isNotNull()).select(
        "delivery_id", "path", "offset", "line", "reason"
    )


def malformed_by_file(classified: DataFrame) -> DataFrame:
    """Bad lines per delivery, path and reason."""
    return (
        quarantined(classified)
        .groupBy("delivery_id", "path", "reason")
        .agg(F.count(F.lit(1)).alias("bad_lines"))
    )


def deliveries_of(inbox: DataFrame) -> DataFrame:
    """Distinct ``(path, delivery_id, arrived)``: one row per delivery.

    Grouping on those columns alone is a hash aggregation with a map-side
    combine, so the lines of a delivery shrink to one row per task before
    any shuffle.
    """
    return inbox.select("path", "delivery_id", "arrived").distinct()


def latest_versions(inbox: DataFrame) -> DataFrame:
    """``(path, delivery_id)`` of the latest delivery of every path.

    The pick (``max_by`` over ``(arrived, delivery_id)``) runs on the
    distinct deliveries, a table with one row per delivery rather than per
    line; a plain ``max`` would let the optimizer drop that pre-reduction,
    since ``max`` ignores duplicates, and sort the lines instead.
    """
    return (
        deliveries_of(inbox)
        .groupBy("path")
        .agg(F.max_by("delivery_id", delivery_version()).alias("delivery_id"))
    )


def unique_rows(inbox: DataFrame) -> DataFrame:
    """Inbox rows with repeated ``(delivery_id, offset)`` rows counted once.

    Rows with equal ``(delivery_id, offset)`` are identical copies, so a
    distinct over the row's columns removes exactly those repeats; it is a
    hash aggregation on the columns (no sort), shuffled on a key with no hot
    value.
    """
    return inbox.select("delivery_id", "arrived", "path", "offset", "line").distinct()


def latest_file_totals(inbox: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per-file key totals and quarantined lines of each path's latest delivery.

    Lines are parsed where they are read, so only key and amount travel when
    rows repeated within a delivery are dropped. They are totalled per
    ``(path, delivery, key)`` before the latest delivery of every path is
    picked: that join sees per-file totals, never lines.
    """
    latest = latest_versions(inbox)
    classified = classify_deliveries(inbox)
    valid = classified.where(F.col("reason").isNull()).select(*DELIVERY_COLUMNS, "key", "value").distinct()
    totals = file_key_totals(valid).unionByName(delivery_marks(inbox))
    kept_totals = totals.join(latest, ["path", "delivery_id"], "left_semi")
    kept_bad = quarantined(classified).distinct().join(latest, ["path", "delivery_id"], "left_semi")
    return kept_totals, kept_bad


def file_key_totals(classified_valid: DataFrame) -> DataFrame:
    """Per-file key totals ``(path, delivery_id, arrived, key, lines, total)``.

    Totals are exact decimals; whether they fit 64 bits is checked only for
    the deliveries that count in the end.
    """
    return classified_valid.groupBy(*FILE_TOTAL_KEYS).agg(
        F.count(F.lit(1)).alias("lines"), exact_sum("value").cast("decimal(38,0)").alias("total")
    )


def delivery_marks(inbox: DataFrame) -> DataFrame:
    """One row without a key for each delivery, in the shape of per-file totals.

    A delivery without a valid line is known by it, and so replaces the
    earlier deliveries of its path.
    """
    return deliveries_of(inbox).select(
        "path", "delivery_id", "arrived", F.lit(None).cast("string").alias("key"),
        F.lit(0).cast("bigint").alias("lines"), F.lit(0).cast("decimal(38,0)").alias("total"),
    )


def keep_latest_versions(file_totals: DataFrame) -> DataFrame:
    """Upsert semantics over a table of per-file totals: keep, for every
    path, only the rows of its latest ``(arrived, delivery_id)`` version."""
    latest = latest_versions(file_totals)
    return file_totals.join(latest, ["path", "delivery_id"], "left_semi")


def _add_up(totals: DataFrame, keys: list[str]) -> DataFrame:
    """Sum ``lines`` and exact ``total`` of a totals table per ``keys``."""
    return totals.groupBy(*keys).agg(
        F.sum("lines").cast("bigint").alias("lines"),
        F.sum(F.col("total").cast("decimal(28,0)")).cast("decimal(38,0)").alias("total"),
    )


def upsert_file_totals(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge new per-file totals into a stored per-file totals table.

    A path present in ``updates`` with a later version replaces its stored
    rows; rows of the same version (one delivery split over several
    batches) add up; older versions are dropped.
    """
    columns = FILE_TOTAL_KEYS + ["lines", "total"]
    return resolve_file_totals(stored.select(*columns).unionByName(updates.select(*columns)))


def resolve_file_totals(parts: DataFrame) -> DataFrame:
    """The current per-file totals from those of any number of batches."""
    return keep_latest_versions(_add_up(parts, FILE_TOTAL_KEYS))


def totals_from_file_totals(file_totals: DataFrame) -> DataFrame:
    """Key totals ``(key, lines, total)`` from a per-file totals table."""
    totals = _add_up(file_totals.where(F.col("key").isNotNull()), ["key"])
    return totals.select("key", "lines", checked_long("total").alias("total"))


def redelivered_files(inbox: DataFrame) -> DataFrame:
    """Paths with at least two distinct deliveries, with arrival range and
    the latest delivery id."""
    return (
        deliveries_of(inbox)
        .groupBy("path")
        .agg(
            F.count_distinct("delivery_id").alias("deliveries"),
            F.min("arrived").alias("first_arrived"),
            F.max("arrived").alias("last_arrived"),
            F.max_by("delivery_id", delivery_version()).alias("latest_delivery_id"),
        )
        .where(F.col("deliveries") >= 2)
        .select("path", "deliveries", "first_arrived", "last_arrived", "latest_delivery_id")
    )


def key_totals_history(inbox: DataFrame) -> DataFrame:
    """``(day, key, lines, total)`` for each UTC day on which a key's lines or
    total changed.

    At a day's end every path counts with its latest delivery so far. That
    delivery adds its totals on its own day and takes them back on the day of
    the one that replaces it, so a key's figures are a running sum of changes,
    one for each day and key. A delivery without a valid line replaces the
    earlier one too.
    """
    per_day = (
        deliveries_of(inbox)
        .groupBy("path", utc_day("arrived").alias("day"))
        .agg(F.max_by("delivery_id", delivery_version()).alias("delivery_id"))
    )
    replaced = F.lead("day").over(Window.partitionBy("path").orderBy("day"))
    counting = per_day.withColumn("replaced", replaced)
    valid = classify_deliveries(inbox).where(F.col("reason").isNull()).select(*DELIVERY_COLUMNS, "key", "value").distinct()
    totals = file_key_totals(valid).join(counting, ["path", "delivery_id"])
    added = totals.select("day", "key", "lines", "total")
    taken = totals.where(F.col("replaced").isNotNull()).select(
        F.col("replaced").alias("day"), "key", (-F.col("lines")).alias("lines"), (-F.col("total")).alias("total")
    )
    changes = _add_up(added.unionByName(taken), ["day", "key"]).where("lines <> 0 OR total <> 0")
    so_far = Window.partitionBy("key").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return changes.select(
        "day", "key", F.sum("lines").over(so_far).alias("lines"),
        F.sum(F.col("total").cast("decimal(28,0)")).over(so_far).alias("total"),
    ).select("day", "key", "lines", checked_long("total").alias("total"))


def whole_delivery_totals(inbox: DataFrame) -> DataFrame:
    """``(delivery_id, path, key, lines, bad_lines, total)`` of every delivery;
    malformed lines count under the key null."""
    classified = classify_deliveries(inbox).select(
        *DELIVERY_COLUMNS, F.when(F.col("reason").isNull(), F.col("key")).alias("key"), "value", "reason"
    )
    return classified.distinct().groupBy("delivery_id", "path", "key").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count("reason").alias("bad_lines"),
        exact_sum("value").cast("decimal(38,0)").alias("total"),
    )


def load_log(delivery_totals: DataFrame) -> DataFrame:
    """``(delivery_id, path, loaded, lines, total)``: a delivery is loaded if all
    its lines parse and their sum fits 64 bits; a refused one has no total."""
    summed = delivery_totals.groupBy("delivery_id", "path").agg(
        F.sum("lines").alias("lines"),
        F.sum("bad_lines").alias("bad_lines"),
        F.sum(F.col("total").cast("decimal(28,0)")).alias("total"),
    )
    loaded = (F.col("bad_lines") == 0) & F.col("total").between(LONG_MIN, LONG_MAX)
    return summed.withColumn("loaded", loaded).select(
        "delivery_id", "path", "loaded", "lines", F.when(F.col("loaded"), F.col("total").cast("bigint")).alias("total")
    )
