"""Mix sources to target weights by weighted fair queueing.

Every source hands out its documents in a shuffled order that a hash fixes, and
starts anew when it is through. A document's virtual finish time is the number of
words its source has handed out with it, divided by the source's weight. All
documents are sorted by that time, and the mix ends where the budget of words is
reached. Any beginning of the mix therefore keeps the weights, too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.llm.store import saved
from tallyframe.operators.ranking import running_total

SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]"
#: Longest part of a document that is queued as one, so that a very long one
#: does not take its source far from the target.
PACKET_WORDS = 250
#: Words of a source whose order one task works out.
SLICE_WORDS = 1_000_000


def word_total(text: str | Column) -> Column:
    """Number of words in a text; null has none."""
    return F.size(F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE + "+"), "")).cast("long")


def _turn(id_col: str, source_col: str, text_col: str) -> Column:
    """Place of a document in its source's shuffled order."""
    return F.xxhash64(F.lit(20), id_col, source_col, text_col)


def _key(source_col: str) -> Column:
    """The source as a join key in which null is a value."""
    return F.coalesce(F.concat(F.lit("="), F.col(source_col).cast("string")), F.lit(""))


def source_targets(sources: DataFrame, weights: tuple[float, ...], max_repeats: int) -> DataFrame:
    """Add each source's ``number``, ``weight`` and ``target`` to ``(key, source,
    source_size)``.

    Weights go to the sources by code point, null last, and start anew when
    they run out. A target stops at ``max_repeats`` times the source's size;
    what that leaves over is shared by weight among the others.
    """
    numbered = sources.withColumn("number", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    weighted = numbered.withColumn(
        "weight", F.element_at(F.array(*map(F.lit, map(float, weights))), (F.col("number") % len(weights) + 1).cast("int"))
    ).withColumn("most", F.col("source_size") * F.lit(float(max_repeats)))
    earlier = Window.orderBy(F.col("most") / F.col("weight"), "key").rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy()
    # If all before this source stop at their most, the others get this much for a weight of 1.
    level = (F.sum("source_size").over(every) - F.coalesce(F.sum("most").over(earlier), F.lit(0.0))) / (
        F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))
    )
    levels = weighted.withColumn("level", level).withColumn(
        "level", F.min(F.when(F.col("level") * F.col("weight") <= F.col("most"), F.struct(F.col("most") / F.col("weight"), "level"))).over(every)["level"]
    )
    return levels.select("key", "number", "weight", "source_size", F.least("most", F.col("level") * F.col("weight")).alias("target"))


def _in_slices(rows: DataFrame, sources: DataFrame) -> DataFrame:
    """Join ``rows`` to their sources and add ``slice``, the part of the source's
    order in which each of them stands."""
    place = F.floor((F.col("turn") / F.lit(2.0**64) + 0.5) * F.col("slices"))
    return rows.join(sources, "key").withColumn("slice", F.least(place, F.col("slices") - 1))


def queued(rows: DataFrame, sources: DataFrame, slices: DataFrame) -> DataFrame:
    """Add ``before`` to rows with ``key``, ``turn`` and ``size``: the words that
    their source hands out ahead of them in its first pass."""
    ahead = Window.partitionBy("key", "slice").orderBy("turn").rowsBetween(Window.unboundedPreceding, -1)
    return (
        _in_slices(rows, sources).join(slices, ["key", "slice"])
        .withColumn("before", F.col("slice_before") + F.coalesce(F.sum("size").over(ahead), F.lit(0)))
        .drop("slice", "slices", "slice_before")
    )


def words_until_budget(queue: DataFrame, max_repeats: int) -> DataFrame:
    """``(key, share)``: the words that each source has handed out when all of
    them together reach the budget, the size of all documents.

    By the time at which the last source reaches its target, the budget is spent
    but for one packet of each source, so later packets are never sorted.
    """
    sources = queue.select("key", "weight", "source_size", "target").distinct()
    budget, latest, lightest = sources.agg(F.sum("source_size"), F.max(F.col("target") / F.col("weight")), F.min("weight")).first()
    copies = queue.where("size > 0").withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(max_repeats - 1))))
    first = F.col("copy") * F.col("source_size") + F.col("before")
    end = (latest or 0) + 2 * PACKET_WORDS / (lightest or 1)
    packets = (
        copies.where(first / F.col("weight") <= end)
        .withColumn("at", F.explode(F.sequence(F.lit(0).cast("long"), F.col("size") - 1, F.lit(PACKET_WORDS).cast("long"))))
        .withColumn("words", F.least(F.lit(PACKET_WORDS), F.col("size") - F.col("at")))
        .withColumn("finish", (first + F.col("at") + F.col("words")) / F.col("weight"))
        .where(F.col("finish") <= end)
        .select("key", F.struct("finish", "number").alias("place"), "words", F.lit(0).alias("mix"))
    )
    sent = running_total(packets, "mix", "place", "words", "sent").where(F.col("sent") < (budget or 0))
    return sent.groupBy("key").agg(F.sum(F.least(F.col("words"), (budget or 0) - F.col("sent"))).alias("share"))


def _taken(copy: int | Column) -> Column:
    """Words that the mix takes of one copy of a document."""
    left = F.coalesce("share", F.lit(0)) - copy * F.col("source_size") - F.col("before")
    return F.greatest(F.lit(0), F.least("size", left)).cast("long")


def _plan(docs: DataFrame, id_col: str, text_col: str, source_col: str, weights: tuple[float, ...], max_repeats: int):
    """The queue of all documents without their texts, and the tables of sources,
    slices and shares that place any document in it."""
    sizes = saved(
        docs.select(
            F.col(id_col).alias("id"), F.col(source_col).cast("string").alias("source"), _key(source_col).alias("key"),
            word_total(text_col).alias("size"), _turn(id_col, source_col, text_col).alias("turn"),
        ),
        "sizes",
    )
    totals = sizes.groupBy("key").agg(F.min("source").alias("source"), F.sum("size").alias("source_size"))
    count = F.floor(F.col("source_size") / SLICE_WORDS) + 1
    sources = saved(source_targets(totals, weights, max_repeats).withColumn("slices", count), "sources")
    ahead = Window.partitionBy("key").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    inside = _in_slices(sizes, sources).groupBy("key", "slice").agg(F.sum("size").alias("inside"))
    slices = saved(inside.select("key", "slice", F.coalesce(F.sum("inside").over(ahead), F.lit(0)).alias("slice_before")), "slices")
    queue = saved(queued(sizes.drop("source"), sources, slices), "queue")
    return queue, sources, slices, saved(words_until_budget(queue, max_repeats), "shares")


def mix_sizes(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
    weights: tuple[float, ...] = (1, 2, 3), max_repeats: int = 3,
) -> DataFrame:
    """What the mix takes of each document: one row for each row of ``docs`` with
    id, ``size`` in words, ``source_size``, ``target`` and ``taken``, the words
    that the mix takes with repeats. The budget is the size of all documents.

    Defined results: null and blank texts have size 0 and nothing is taken of
    them; null is a source of its own; repeated rows are queued one after the
    other; an empty table gives an empty one. Ids may be null or repeat.
    Weights are above 0.
    """
    queue, _, _, shares = _plan(docs, id_col, text_col, source_col, weights, max_repeats)
    taken = sum((_taken(copy) for copy in range(1, max_repeats)), _taken(0))
    return queue.join(shares, "key", "left").select(F.col("id").alias(id_col), "size", "source_size", "target", taken.alias("taken"))


def mixed(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
    weights: tuple[float, ...] = (1, 2, 3), max_repeats: int = 3,
) -> DataFrame:
    """The mix itself, in its order: documents repeated or left out as their
    source's target asks, with all columns of ``docs``, whatever their names.

    The text at which a source ends is cut after the last word taken. Null and
    blank texts are left out; an empty table gives an empty one.
    """
    _, sources, slices, shares = _plan(docs, id_col, text_col, source_col, weights, max_repeats)
    rows = docs.select(
        F.struct("*").alias("doc"), _key(source_col).alias("key"), word_total(text_col).alias("size"),
        _turn(id_col, source_col, text_col).alias("turn"),
    ).where("size > 0")
    copies = (
        queued(rows, sources, slices).join(shares, "key")
        .withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(max_repeats - 1))))
        .withColumn("taken", _taken(F.col("copy"))).where("taken > 0")
    )
    pieces = F.split(F.col("doc")[text_col], f"(?<={WORD})(?={SPACE})", -1)
    cut = F.array_join(F.slice(pieces, 1, F.col("taken").cast("int")), "")
    text = F.when(F.col("taken") < F.col("size"), cut).otherwise(F.col("doc")[text_col])
    finish = (F.col("copy") * F.col("source_size") + F.col("before") + F.col("taken")) / F.col("weight")
    ordered = copies.select("doc", text.alias("text"), finish.alias("finish"), "number").repartitionByRange("finish", "number")
    return ordered.sortWithinPartitions("finish", "number").select(
        *(F.col("text").alias(c) if c == text_col else F.col("doc")[c].alias(c) for c in docs.columns)
    )
