"""Parsing key amount lines and exact 64-bit totals."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError

from tallyframe.operators.keyed import (
    classify_key_value,
    key_count_and_total,
    parse_key_value,
    sum_by_key,
)

GOOD = [
    ("k\t+7 extra", ("k", 7)),
    ("k -3  ", ("k", -3)),
    ("k 007", ("k", 7)),
    (" 5", ("", 5)),
    ("k 9223372036854775807", ("k", 9223372036854775807)),
    ("k -9223372036854775808", ("k", -9223372036854775808)),
    ("Xiaomi\x0b1", ("Xiaomi", 1)),
]

BAD = [
    ("k 9223372036854775808", "out_of_range"),
    ("k -9223372036854775809", "out_of_range"),
    (" k 5", "bad_amount"),
    ("k", "missing_amount"),
    ("k   ", "missing_amount"),
    ("", "missing_amount"),
    ("  ", "missing_amount"),
    (None, "missing_amount"),
    ("k 1.5", "bad_amount"),
    ("k 1e3", "bad_amount"),
    ("k \x015", "bad_amount"),
    ("k ５", "bad_amount"),
    ("k +", "bad_amount"),
    ("k five", "bad_amount"),
]

FAILURES = (PySparkException, Py4JJavaError)


def lines_df(spark, lines):
    return spark.createDataFrame([(x,) for x in lines], "line string")


def test_good_lines_parse(spark):
    got = parse_key_value(lines_df(spark, [x for x, _ in GOOD])).collect()
    assert [(r.key, r.value) for r in got] == [kv for _, kv in GOOD]


@pytest.mark.parametrize("line,reason", BAD)
def test_each_bad_line_fails_the_strict_parse(spark, line, reason):
    with pytest.raises(FAILURES):
        parse_key_value(lines_df(spark, ["ok 1", line])).select("value").collect()


def test_the_check_runs_even_when_only_keys_are_used(spark):
    with pytest.raises(FAILURES):
        parse_key_value(lines_df(spark, ["ok 1", "bad"])).groupBy("key").count().collect()


def test_reasons(spark):
    got = classify_key_value(lines_df(spark, [x for x, _ in BAD] + [x for x, _ in GOOD])).collect()
    assert [r.reason for r in got] == [r for _, r in BAD] + [None] * len(GOOD)


def test_totals_keep_zero_and_negative_and_are_case_sensitive(spark):
    lines = ["xiaomi 200", "huawei 100", "iphone7 50", "nokia 20", "xiaomi 100 ignored", "huawei -100", "Xiaomi 1", "iphone7 +7"]
    got = {r.key: r.total for r in sum_by_key(parse_key_value(lines_df(spark, lines))).collect()}
    assert got == {"xiaomi": 300, "huawei": 0, "iphone7": 57, "nokia": 20, "Xiaomi": 1}


def test_total_beyond_64_bits_fails(spark):
    with pytest.raises(FAILURES):
        sum_by_key(parse_key_value(lines_df(spark, ["k 9223372036854775807", "k 1"]))).collect()


def test_total_is_exact_when_partial_sums_overflow(spark):
    lines = ["k 9223372036854775807", "k 9223372036854775807", "k -9223372036854775808", "k -9223372036854775808", "k 5"]
    for parts in (1, 5):
        df = lines_df(spark, lines).repartition(parts)
        got = key_count_and_total(parse_key_value(df)).collect()
        assert [(r.key, r.cnt, r.total) for r in got] == [("k", 5, 3)]


def test_results_and_failures_do_not_depend_on_ansi_mode(spark):
    before = spark.conf.get("spark.sql.ansi.enabled")
    try:
        for ansi in ("true", "false"):
            spark.conf.set("spark.sql.ansi.enabled", ansi)
            lines = ["k 9223372036854775807", "k -9223372036854775808", "k +3", "j 007"]
            got = sorted(tuple(r) for r in sum_by_key(parse_key_value(lines_df(spark, lines))).collect())
            assert got == [("j", 7), ("k", 2)]
            with pytest.raises(FAILURES):
                sum_by_key(parse_key_value(lines_df(spark, ["k 9223372036854775807", "k 1"]))).collect()
            with pytest.raises(FAILURES):
                parse_key_value(lines_df(spark, ["k 1", "k x"])).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
