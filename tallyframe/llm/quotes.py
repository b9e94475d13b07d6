"""Rebuild conversations from messages that quote each other.

Quoted lines start with one ``>`` for each level. All that a message quotes on
one level is a passage. It is looked up, by the hash of its normalised text,
among the texts that older messages wrote themselves, and the latest of those
is quoted; an excerpt is looked up line by line. The source of a reply's
outermost quote is its parent. Parents make trees, and each tree is one
conversation, returned in reply order and without the quotes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.llm.store import saved

LINE_ENDS = "\r\n|\n|\r"
MARKS = r"^[\s>]*>"
#: A line that introduces a quote, such as "On Monday Ann wrote:".
INTRODUCTION = r"(?i)\bwrote:\s*$"


def own_text(text: Column) -> Column:
    """The text without quoted lines and the lines that introduce them."""
    lines = F.split(text, LINE_ENDS, -1)
    own = lambda line, k: ~line.rlike(MARKS) & ~(
        line.rlike(INTRODUCTION) & F.coalesce(F.get(lines, k + 1).rlike(MARKS), F.lit(False))
    )
    return F.trim(F.array_join(F.filter(lines, own), "\n"), F.lit(" \n"))


def _passages(held: DataFrame, text: Column) -> DataFrame:
    """``(scope, passage, age, level, whole, size)``: the hash of what each
    message has on each level, whole and by line. Level 0 is its own text."""
    level = lambda line: F.length(F.regexp_replace(F.regexp_extract(line, MARKS, 0), r"\s", ""))
    plain = lambda line: F.trim(F.regexp_replace(F.lower(F.regexp_replace(line, MARKS, "")), r"\s+", " "))
    lines = held.select("scope", "age", F.transform(F.split(text, LINE_ENDS, -1), lambda x: F.struct(level(x).alias("level"), plain(x).alias("plain"))).alias("lines"))
    introduces = lambda x, k: x["plain"].rlike(INTRODUCTION) & F.coalesce(F.get("lines", k + 1)["level"] > x["level"], F.lit(False))
    lines = lines.select("scope", "age", F.filter("lines", lambda x, k: (x["plain"] != "") & ~introduces(x, k)).alias("lines"))
    on = lambda n: F.array_join(F.transform(F.filter("lines", lambda x: x["level"] == n), lambda x: x["plain"]), " ")
    entry = lambda n, plain, whole: F.struct(
        F.xxhash64(F.lit(whole), plain).alias("passage"), n.alias("level"), F.lit(whole).alias("whole"), F.length(plain).alias("size")
    )
    wholes = F.transform(F.array_distinct(F.transform("lines", lambda x: x["level"])), lambda n: entry(n, on(n), True))
    singles = F.transform("lines", lambda x: entry(x["level"], x["plain"], False))
    return lines.select("scope", "age", F.explode(F.concat(wholes, singles)).alias("p")).select("scope", "age", "p.*")


def _with_sources(passages: DataFrame) -> DataFrame:
    """The quoted passages with ``source``, the age of the latest older message
    that wrote them.

    Sorted over all tasks, so that a line that very many messages wrote does
    not meet in one: each slice of the order looks back within itself, and what
    it finds nothing for continues the last text written in the slices before.
    """
    # Finding the ranges reads the passages once more.
    rows = saved(saved(passages, "passages").repartitionByRange("scope", "passage", "age").withColumn("slice", F.spark_partition_id()), "passages")
    written = F.when(F.col("level") == 0, F.struct("scope", "passage", "age"))
    before = Window.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    last = rows.groupBy("slice").agg(F.max(written).alias("last")).select("slice", F.max("last").over(before).alias("last"))
    # A message's quotes come before its own text, which it does not quote.
    back = Window.partitionBy("scope", "passage", "slice").orderBy("age", F.desc("level")).rowsBetween(Window.unboundedPreceding, -1)
    within = F.last(F.when(F.col("level") == 0, F.col("age")), ignorenulls=True).over(back)
    continued = F.when((F.col("last.scope") == F.col("scope")) & (F.col("last.passage") == F.col("passage")), F.col("last.age"))
    return (
        rows.withColumn("within", within).where("level > 0").join(F.broadcast(last), "slice")
        .withColumn("source", F.coalesce("within", continued)).where("source is not null")
    )


def _roots(parents: DataFrame) -> DataFrame:
    """``(row, root, depth)`` for every row that has a parent. Each round
    doubles the steps taken, so long threads need few rounds, and only rows
    that have not reached their root take part in the next."""
    names = ["row", "root", "depth"]
    going, done = saved(parents.select("row", F.col("parent").alias("root"), F.lit(1).alias("depth")), "threads"), None
    while True:
        above = going.select(F.col("row").alias("root"), F.col("root").alias("next"), F.col("depth").alias("more"), F.lit(False).alias("ended"))
        if done is not None:
            above = above.union(done.select("root_of", "next", "more", F.lit(True)))
        further = saved(going.join(above, "root", "left").select(
            "row", F.coalesce("next", "root").alias("root"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"),
            F.coalesce("ended", F.lit(True)).alias("ended"),
        ), "threads")
        ended = further.where("ended").select(F.col("row").alias("root_of"), F.col("root").alias("next"), F.col("depth").alias("more"))
        done = ended if done is None else done.union(ended)
        going = further.where("not ended").select(*names)
        if not going.limit(1).count():
            return done.toDF(*names)


def reply_conversations(messages: DataFrame, id_col: str, text_col: str, order_col: str, scope_col: str | None = None) -> DataFrame:
    """All columns of ``messages`` with the quotes taken out of the text, and
    ``conversation_id``, ``parent_id`` and ``depth``, in reply order. These three
    replace columns of the same names.

    ``order_col`` tells which message is older, then the id; only older ones are
    quoted. With ``scope_col``, such as a mailing list, only messages of the same
    scope quote each other.

    Defined results: a message that quotes nothing known starts a conversation;
    null and empty texts do too and stay as they are. A text that several
    messages wrote is quoted from the latest before the reply. An excerpt comes
    from the message that was the last to write most of it, by characters.
    Repeated rows are messages of their own. A null order comes first, a null
    scope is a scope.
    """
    names = messages.columns
    held = saved(
        messages.select(
            F.monotonically_increasing_id().alias("row"), F.struct(*names).alias("message"),
            F.xxhash64(F.lit(1), scope_col).alias("scope") if scope_col else F.lit(0).alias("scope"),
            F.struct(F.col(order_col).alias("at"), F.col(id_col).alias("id"), F.monotonically_increasing_id().alias("row")).alias("age"),
        ),
        "messages",
    )
    text = F.col("message")[text_col]
    quoted = _with_sources(_passages(held, text)).select(F.col("age.row").alias("row"), "source", "level", "whole", "size")
    votes = quoted.groupBy("row", "source", "level", "whole").agg(F.sum("size").alias("votes"))
    parents = votes.groupBy("row").agg(F.max(F.struct(-F.col("level"), "whole", "votes", "source")).alias("best"))
    parents = saved(parents.select("row", F.col("best.source.row").alias("parent")), "parents")
    ids = held.select("row", F.col("message")[id_col].alias("id"))
    threads = (
        _roots(parents).join(parents, "row")
        .join(ids.select(F.col("row").alias("root"), F.col("id").alias("root_id")), "root")
        .join(ids.select(F.col("row").alias("parent"), F.col("id").alias("parent_id")), "parent")
        .select("row", "root", "root_id", "parent_id", "depth")
    )
    columns = [F.col("message")[c].alias(c) if c != text_col else own_text(text).alias(c) for c in names if c not in ("conversation_id", "parent_id", "depth")]
    return (
        held.join(threads, "row", "left")
        .repartitionByRange(F.coalesce("root", "row"), F.coalesce("depth", F.lit(0)), "age")
        .sortWithinPartitions(F.coalesce("root", "row"), F.coalesce("depth", F.lit(0)), "age")
        .select(*columns, F.when(F.col("root").isNull(), F.col("message")[id_col]).otherwise(F.col("root_id")).alias("conversation_id"),
                "parent_id", F.coalesce("depth", F.lit(0)).alias("depth"))
    )
