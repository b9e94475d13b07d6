"""The estimate reports against exact counts over the stored tables."""

from __future__ import annotations

import pytest

from compare import duck_connection
from tallyframe.plans import queries as Q
from tallyframe.plans.report_sql import word_list_sql

EXACT_DISTINCT = f"""
SELECT path, count(DISTINCT word) AS n FROM (SELECT path, unnest({word_list_sql('line')}) AS word FROM text_lines) GROUP BY ROLLUP (path)"""

EXACT_COUNTS = f"SELECT word, count(*) AS n FROM (SELECT unnest({word_list_sql('line')}) AS word FROM text_lines) GROUP BY word"


@pytest.fixture(scope="module", params=["sf0.001", "sf0.01", "odd"])
def tables(request, data_dir):
    base = f"{data_dir}/{request.param}"
    return base, duck_connection(base)


def test_distinct_words_within_five_percent_and_exact_when_small(spark, tables):
    base, con = tables
    exact = dict(con.execute(EXACT_DISTINCT).fetchall())
    got = {r.path: r.distinct_words for r in Q.approx_distinct_words(spark, base).collect()}
    assert set(got) == set(exact)
    for path, n in exact.items():
        if n <= 100:
            assert got[path] == n, path
        else:
            assert abs(got[path] - n) <= 0.05 * n, path


def test_heavy_hitters_meet_their_bounds(spark, tables):
    base, con = tables
    exact = dict(con.execute(EXACT_COUNTS).fetchall())
    total = sum(exact.values())
    got = {r.word: r.cnt for r in Q.approx_top_words(spark, base).collect()}
    assert {w for w, c in exact.items() if c >= total / 1000} <= set(got)
    for word, est in got.items():
        assert exact[word] >= total / 2000
        assert abs(est - exact[word]) <= total / 2000
