"""Tokenization: raw tokens, blank tokens and word counting."""

from __future__ import annotations

import re
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from tallyframe.functions.text import is_word, raw_tokens, words_of
from tallyframe.operators.counting import count_raw_tokens, count_words
from tallyframe.operators.tokens import filter_blank_tokens, tokenize_whitespace

WS_RE = re.compile(r"[ \t\n\x0b\x0c\r]+")


def java_split(line: str) -> list[str]:
    """Brute-force model of Java's line.split("\\s+")."""
    if line == "":
        return [""]
    parts = WS_RE.split(line)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def model_is_word(token: str) -> bool:
    return any(ord(c) > 0x20 for c in token)


# Lines with the awkward cases: leading, trailing and only white space,
# VT and FF, control characters, no-break space and U+3000 inside tokens.
EDGE_LINES = [
    ("a b", ["a", "b"], ["a", "b"]),
    (" a b", ["", "a", "b"], ["a", "b"]),
    ("a b  ", ["a", "b"], ["a", "b"]),
    ("", [""], []),
    ("   ", [], []),
    ("a\tb\x0bc\x0cd", ["a", "b", "c", "d"], ["a", "b", "c", "d"]),
    ("a\xa0b", ["a\xa0b"], ["a\xa0b"]),
    ("\x01 a\x01", ["\x01", "a\x01"], ["a\x01"]),
    ("A a a,", ["A", "a", "a,"], ["A", "a", "a,"]),
    ("x　y z", ["x　y", "z"], ["x　y", "z"]),
    ("\r\n", [], []),
]


def test_raw_tokens_and_words_on_edge_lines(spark):
    df = spark.createDataFrame([(line,) for line, _, _ in EDGE_LINES], "line string")
    got = df.select("line", raw_tokens("line").alias("t"), words_of("line").alias("w")).collect()
    for row, (line, tokens, words) in zip(got, EDGE_LINES):
        assert row.t == tokens, repr(line)
        assert row.w == words, repr(line)


def test_null_line_has_no_tokens(spark):
    df = spark.createDataFrame([(None,), ("a",)], "line string")
    assert tokenize_whitespace(df, keep=()).count() == 1
    assert count_words(df).collect()[0].asDict() == {"word": "a", "cnt": 1}


def test_positions_survive_the_blank_filter(spark):
    df = spark.createDataFrame([("p", 0, "\x01 a\x01"), ("p", 9, " x  y ")], "path string, offset bigint, line string")
    kept = filter_blank_tokens(tokenize_whitespace(df)).orderBy("offset", "pos").collect()
    assert [(r.offset, r.pos, r.word) for r in kept] == [(0, 1, "a\x01"), (9, 1, "x"), (9, 2, "y")]


line_chars = st.sampled_from(list("ab é\t\n\x0b\x0c\r\x00\x01\xa0　,"))


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text(line_chars, max_size=12), min_size=1, max_size=15))
def test_counts_match_a_brute_force_model(spark, lines):
    df = spark.createDataFrame([(line,) for line in lines], "line string")
    raw = Counter(t for line in lines for t in java_split(line))
    words = Counter(t for line in lines for t in java_split(line) if model_is_word(t))
    assert {r.word: r.cnt for r in count_raw_tokens(df).collect()} == dict(raw)
    assert {r.word: r.cnt for r in count_words(df).collect()} == dict(words)


def test_is_word_matches_the_model(spark):
    tokens = ["", "\x01", "\x01\x02 ", "a", "\x01a", "\xa0", "\x7f", "é", "\x00", "\x00a\x00", "\x1f\x00"]
    df = spark.createDataFrame([(t,) for t in tokens], "t string")
    got = [r.w for r in df.select(is_word("t").alias("w")).collect()]
    assert got == [model_is_word(t) for t in tokens]


def test_counts_do_not_depend_on_partitioning(spark):
    lines = [f"w{i % 7} shared  w{i % 3}\t" for i in range(200)] + ["", "   ", " lead"]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    one = sorted(count_raw_tokens(df.coalesce(1)).collect())
    many = sorted(count_raw_tokens(df.repartition(7)).collect())
    assert one == many
    assert sum(r.cnt for r in many) == sum(len(java_split(x)) for x in lines)


def test_word_count_uses_only_jvm_expressions(spark):
    df = spark.createDataFrame([("a b",)], "line string")
    plan = count_words(df)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "partial_count" in plan
    assert plan.index("partial_count") > plan.index("Exchange")
