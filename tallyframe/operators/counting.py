"""Word and token counting, merging of count tables, top-k and sketches.

All counts are ``groupBy().agg(count)`` or ``sum`` aggregations, which Spark
runs as a partial aggregation before the shuffle and a final one after it
(the map-side combine). A word that holds a tenth of all tokens therefore
reaches the shuffle as one row per map task, not as a tenth of the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.functions.text import is_word, raw_tokens
from tallyframe.operators.keyed import checked_long, exact_sum
from tallyframe.operators.tokens import raw_token_rows, words
from tallyframe.sinks.text import parse_kv_lines


def count_words(lines: DataFrame, line: str = "line", by: Sequence[str] = ()) -> DataFrame:
    """``by`` columns, ``word`` and ``cnt``: occurrences of each non-blank word."""
    return words(lines, line, keep=by).groupBy(*by, "word").agg(F.count(F.lit(1)).alias("cnt"))


def count_raw_tokens(lines: DataFrame, line: str = "line", by: Sequence[str] = ()) -> DataFrame:
    """``word`` and ``cnt`` over all raw tokens, the empty token included."""
    return raw_token_rows(lines, line, keep=by).groupBy(*by, "word").agg(F.count(F.lit(1)).alias("cnt"))


def parse_count_lines(shards: DataFrame, line: str = "line") -> DataFrame:
    """``(word, cnt)`` from stored ``word TAB count`` lines; bad lines fail."""
    return parse_kv_lines(shards, line, key="word", value="cnt")


def merge_counts(*tables: DataFrame, word: str = "word", cnt: str = "cnt") -> DataFrame:
    """Merge count tables into one: the exact sum of counts per word.

    Works for shards of one run, outputs of several runs, or a stored table
    plus fresh counts; any grouping or order of merges gives the same table.
    """
    if not tables:
        raise ValueError("merge_counts needs at least one table")
    union = tables[0].select(word, cnt)
    for t in tables[1:]:
        union = union.unionByName(t.select(word, cnt))
    return (
        union.groupBy(word)
        .agg(exact_sum(cnt).alias("__exact"))
        .select(word, checked_long("__exact", "count").alias(cnt))
    )


def top_by_count(
    counts: DataFrame, k: int, item: str = "word", cnt: str = "cnt", rank: str = "rank"
) -> DataFrame:
    """The ``k`` rows with the highest count, ties by ascending item bytes,
    ranked 1..k without gaps.

    ``orderBy().limit()`` plans a TakeOrderedAndProject: every task keeps its
    own top k and only those candidates meet in the final merge, so no task
    ever sees more than ``k`` rows per input partition.
    """
    top = counts.orderBy(F.col(cnt).desc(), F.col(item).asc()).limit(k)
    order = Window.orderBy(F.col(cnt).desc(), F.col(item).asc())
    return top.select(F.row_number().over(order).cast("int").alias(rank), item, cnt)


def vocabulary_summary(lines: DataFrame, line: str = "line") -> DataFrame:
    """One row: ``lines``, non-blank ``tokens``, ``blank_tokens`` and
    ``distinct_words`` (exact, over non-blank tokens).

    One pass over the raw tokens: ``posexplode_outer`` gives every line at
    least one row, so the line count is the number of rows at position 0 or
    without a token. Spark plans the distinct count by shuffling on the word
    after a partial aggregation, so no single task collects the vocabulary.
    """
    tokens = lines.select(F.posexplode_outer(raw_tokens(line)).alias("pos", "word"))
    word = is_word("word")
    return tokens.agg(
        F.count(F.when(F.col("pos").isNull() | (F.col("pos") == 0), 1)).alias("lines"),
        F.count(F.when(word, 1)).alias("tokens"),
        F.count(F.when(F.col("word").isNotNull() & ~word, 1)).alias("blank_tokens"),
        F.count_distinct(F.when(word, F.col("word"))).alias("distinct_words"),
    )


# HLL sketch size: 2^14 registers, about 0.8% relative standard error, so a
# 5% error is over six standard errors; small counts stay in the sketch's
# exact list mode.
HLL_LG_K = 14


def approx_distinct_words(
    lines: DataFrame, line: str = "line", by: str = "path", lg_k: int = HLL_LG_K
) -> DataFrame:
    """Estimated distinct words per ``by`` value plus one row with ``by`` null
    for the whole table.

    Each group builds a mergeable HLL sketch; the overall figure is the union
    of the per-group sketches, so the words are scanned once.
    """
    per_group = words(lines, line, keep=[by]).groupBy(by).agg(
        F.hll_sketch_agg("word", lg_k).alias("sketch")
    )
    overall = per_group.agg(F.hll_union_agg("sketch").alias("sketch")).select(
        F.lit(None).cast("string").alias(by), "sketch"
    )
    return per_group.unionByName(overall).select(
        by, F.hll_sketch_estimate("sketch").cast("bigint").alias("distinct_words")
    )


# Frequent-items sketch capacity: the a-priori error of the sketch is about
# 3.5 / capacity of the total count.
FREQUENT_ITEMS_CAPACITY = 32768

# Sketches of the map tasks are merged in this many groups first, so the
# last merge combines at most this many sketches however many tasks ran.
SKETCH_MERGE_GROUPS = 256


def heavy_hitters(
    items: DataFrame,
    item: str = "word",
    support: float = 1 / 1000,
    capacity: int = FREQUENT_ITEMS_CAPACITY,
    merge_groups: int = SKETCH_MERGE_GROUPS,
) -> DataFrame:
    """Items whose share of all rows is at least ``support``, with estimates.

    Every map task builds a mergeable frequent-items sketch of its rows
    (memory bounded by ``capacity`` whatever the data size); the sketches
    are merged in ``merge_groups`` parallel groups and then once more, a
    two-level tree instead of one task merging a sketch per map task.

    With error ``e = 3.5 / capacity`` of the total count N, every item with
    count at least ``support * N`` is returned (its estimate is at least
    ``(support - e) * N``), no returned item has a count below
    ``(support - 2e) * N``, and each estimate is within ``e * N``.
    """
    error = 3.5 / capacity
    k = int(2 / support)
    tagged = items.select(
        F.col(item).alias("__item"), F.pmod(F.spark_partition_id(), F.lit(merge_groups)).alias("__group")
    )
    partial = tagged.groupBy("__group").agg(
        F.count(F.lit(1)).alias("n"),
        F.expr(f"approx_top_k_accumulate(__item, {capacity})").alias("sketch"),
    )
    # Grouped by a constant: without rows there is no group, and no sketch to merge.
    merged = partial.repartition(1).groupBy(F.lit("all")).agg(
        F.sum("n").alias("n"), F.expr(f"approx_top_k_combine(sketch, {capacity})").alias("sketch")
    )
    return (
        merged.where("n > 0").select("n", F.explode(F.expr(f"approx_top_k_estimate(sketch, {k})")).alias("t"))
        .where(F.col("t.count") >= F.col("n") * F.lit(support - error))
        .select(F.col("t.item").alias(item), F.col("t.count").cast("bigint").alias("cnt"))
    )
