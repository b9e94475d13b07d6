"""Count tables: merging, top-k, vocabulary and the sketch-based reports."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError

from tallyframe.operators.counting import (
    approx_distinct_words,
    count_raw_tokens,
    heavy_hitters,
    merge_counts,
    parse_count_lines,
    top_by_count,
    vocabulary_summary,
)
from tallyframe.operators.tokens import words


def lines_df(spark, lines, schema="line string"):
    return spark.createDataFrame([(x,) for x in lines], schema)


def test_merged_shards_equal_one_pass(spark):
    lines = [f"w{i % 11} x{i % 5} {'' if i % 3 else ' lead'}" for i in range(300)] + ["", "   "]
    whole = count_raw_tokens(lines_df(spark, lines))
    shards = [count_raw_tokens(lines_df(spark, lines[i::3])) for i in range(3)]
    nested = merge_counts(merge_counts(shards[0], shards[1]), shards[2])
    assert sorted(merge_counts(*shards).collect()) == sorted(whole.collect()) == sorted(nested.collect())


def test_count_lines_parse_and_refuse_bad_lines(spark):
    good = ["\t3", "a\t1", "a\t2", "b c\t4", "x\t5\t6"]
    with pytest.raises((PySparkException, Py4JJavaError)):
        parse_count_lines(lines_df(spark, good)).collect()
    got = {r.word: r.cnt for r in merge_counts(parse_count_lines(lines_df(spark, good[:4]))).collect()}
    assert got == {"": 3, "a": 3, "b c": 4}
    for bad in ["no tab", "a\t-1", "a\t1.0", "a\t99999999999999999999", "a\t"]:
        with pytest.raises((PySparkException, Py4JJavaError)):
            parse_count_lines(lines_df(spark, ["a\t1", bad])).collect()


def test_top_k_breaks_ties_by_word_bytes(spark):
    counts = spark.createDataFrame([("b", 5), ("a", 5), ("B", 5), ("z", 9), ("é", 5), ("c", 1)], "word string, cnt bigint")
    got = [tuple(r) for r in top_by_count(counts, 4).collect()]
    assert got == [(1, "z", 9), (2, "B", 5), (3, "a", 5), (4, "b", 5)]


def test_vocabulary_summary(spark):
    df = lines_df(spark, ["a b", " a", "", "   ", "\x01 c", None])
    assert vocabulary_summary(df).collect()[0].asDict() == {"lines": 6, "tokens": 4, "blank_tokens": 3, "distinct_words": 3}


def test_heavy_hitters_meet_the_error_bounds(spark):
    rng = random.Random(7)
    tokens = [f"w{int(rng.paretovariate(1.1))}" for _ in range(60_000)]
    df = lines_df(spark, tokens, "word string").repartition(6)
    exact = Counter(tokens)
    n = len(tokens)
    got = {r.word: r.cnt for r in heavy_hitters(df).collect()}
    for w, c in exact.items():
        if c >= n / 1000:
            assert w in got
    for w, est in got.items():
        assert exact[w] >= n / 2000
        assert abs(est - exact[w]) <= n / 2000


def test_approx_distinct_is_exact_for_small_counts_and_close_for_large(spark):
    small = [("p1", f"a{i} b{i}") for i in range(30)] + [("p1", "a0 a0")]
    large = [("p2", " ".join(f"w{i}_{j}" for j in range(20))) for i in range(2000)]
    df = spark.createDataFrame(small + large, "path string, line string")
    got = {r.path: r.distinct_words for r in approx_distinct_words(df).collect()}
    assert got["p1"] == 60
    assert abs(got["p2"] - 40_000) <= 0.05 * 40_000
    assert abs(got[None] - 40_060) <= 0.05 * 40_060


def test_words_keep_requested_columns(spark):
    df = spark.createDataFrame([("p", "a \x01 b")], "path string, line string")
    assert [tuple(r) for r in words(df, keep=["path"]).collect()] == [("p", "a"), ("p", "b")]


def test_no_words_have_no_heavy_hitters(spark):
    none = spark.createDataFrame([], "word string")
    assert heavy_hitters(none).collect() == []
