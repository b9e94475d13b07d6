"""How the use of words changes over time, and which words go together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.functions.text import is_word, word_candidates


def word_trends(counts: DataFrame) -> DataFrame:
    """``(month, word, cnt, previous_cnt, growth)`` from ``(month, word, cnt)``.

    ``month`` is a first day. Each month that has words is compared with the
    calendar month before it, if that has words too; every word of either is a
    row. ``growth`` is the ratio of the word's shares in the two months, with one
    added to both counts so that new and vanished words have one too.
    """
    before = counts.select(F.add_months("month", 1).alias("month"), "word", F.lit(0).alias("cnt"), F.col("cnt").alias("previous_cnt"))
    both = counts.select("month", "word", "cnt", F.lit(0).alias("previous_cnt")).union(before)
    summed = both.groupBy("month", "word").agg(F.sum("cnt").alias("cnt"), F.sum("previous_cnt").alias("previous_cnt"))
    totals = counts.groupBy("month").agg(F.sum("cnt").alias("all"))
    earlier = totals.select(F.add_months("month", 1).alias("month"), F.col("all").alias("all_before"))
    share = lambda n, of: (F.col(n) + 1) / F.col(of)
    return summed.join(totals.join(earlier, "month"), "month").select(
        "month", "word", "cnt", "previous_cnt", (share("cnt", "all") / share("previous_cnt", "all_before")).alias("growth")
    )


def words_used_together(lines: DataFrame, line: str = "line", one_in: int = 1000) -> DataFrame:
    """``(word_a, word_b, lines, lift)``: pairs of words that at least one in
    ``one_in`` of the rows with words hold, ``word_a`` the smaller.

    ``lift`` is how much more often they share a row than they would by chance.
    A pair is only as frequent as its rarer word, so pairs are formed of frequent
    words alone. There are at most ``one_in`` times as many of those as a row
    has different words on average, which bounds the list sent to every task.
    """
    n = lines.where(is_word(line)).count()  # a line is blank exactly when all its words are
    # Rows are numbered before their words are taken apart.
    pieces = lines.select(F.monotonically_increasing_id().alias("row"), F.array_distinct(word_candidates(line)).alias("pieces"))
    words = pieces.select("row", F.explode("pieces").alias("word")).where(is_word("word"))
    frequent = words.groupBy("word").agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") * one_in >= n)
    # Numbers in the order of the words make short rows, and pairs that are quick to count.
    numbered = frequent.withColumn("id", F.row_number().over(Window.orderBy("word")))
    # Few bytes make very many pairs, so the number of tasks is set: by size alone, a few would get all rows.
    tasks = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    kept = words.join(F.broadcast(numbered.select("word", "id")), "word").select("row", "id").repartition(tasks, "row")
    kept = kept.groupBy("row").agg(F.sort_array(F.collect_list("id")).alias("ids"))
    # One word at a time, so that the pairs of a very long line never lie in memory together.
    first = kept.select("ids", F.posexplode("ids").alias("place", "a"))
    pairs = first.select("a", F.explode(F.expr("slice(ids, place + 2, size(ids))")).alias("b"))
    counted = pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("lines")).where(F.col("lines") * one_in >= n)
    named = lambda side: numbered.select(F.col("id").alias(side), F.col("word").alias(f"word_{side}"), F.col("rows").alias(f"rows_{side}"))
    by_chance = F.col("rows_a").cast("double") * F.col("rows_b")
    return counted.join(named("a"), "a").join(named("b"), "b").select(
        "word_a", "word_b", "lines", (F.col("lines").cast("double") * n / by_chance).alias("lift")
    )
