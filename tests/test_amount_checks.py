"""Percentiles, suspicious amounts, misspelt keys and balanced routes against
plain Python over the same lines."""

from __future__ import annotations

import random
import re
from collections import defaultdict
from fractions import Fraction

import pyarrow.parquet as pq
import pytest

from tallyframe.operators import amount_checks, routing
from tallyframe.operators.ranking import running_total
from tallyframe.plans import queries as Q

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def amounts(request, data_dir):
    base = f"{data_dir}/{request.param}"
    rows = pq.read_table(f"{base}/amount_lines.parquet", columns=["line", "file_time"]).to_pylist()
    fields = [re.split("[ \t\n\x0b\x0c\r]+", r["line"], maxsplit=2) for r in rows]
    return base, [(r["file_time"], f[0], int(f[1])) for r, f in zip(rows, fields, strict=True)]


def test_percentiles_are_within_one_percent(spark, amounts):
    base, rows = amounts
    months = defaultdict(list)
    for time, key, value in rows:
        months[time.date().replace(day=1), key].append(value)
    got = {(r.month, r.key): r for r in Q.amount_percentiles(spark, base).collect()}
    assert got.keys() == months.keys()
    for at, values in months.items():
        n = len(values)
        assert got[at].lines == n
        for answer, p in ((got[at].median, Fraction(50, 100)), (got[at].p95, Fraction(95, 100))):
            assert answer in values
            assert sum(v <= answer for v in values) >= (p - Fraction(1, 100)) * n
            assert sum(v >= answer for v in values) >= (Fraction(99, 100) - p) * n


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_misspelt_keys_match_all_pairs(spark, amounts):
    base, rows = amounts
    routes = {r["key"] for r in pq.read_table(f"{base}/key_routes.parquet").to_pylist()}
    totals = defaultdict(lambda: [0, 0])
    for _, key, value in rows:
        totals[key][0] += 1
        totals[key][1] += value
    near = {(k, r): edits(k.translate(LOWER), r.translate(LOWER)) for k in totals if k not in routes for r in routes if abs(len(k) - len(r)) < 3}
    want = {(k, r, d, *totals[k]) for (k, r), d in near.items() if d <= 2}
    got = Q.mistyped_route_keys(spark, base).collect()
    assert len(got) == len(want) and set(map(tuple, got)) == want


def test_short_empty_and_wide_keys_are_compared_too(spark):
    keys = ["", "a", "ab", "abc", "xbz", "東京", "東亰都", "AB ", "😀b", "abcde"]
    totals = spark.createDataFrame([(k,) for k in keys], "key string")
    routes = spark.createDataFrame([("ab",), ("東京都",)], "key string")
    want = {(k, r, d) for k in keys for r in ("ab", "東京都") if k != r and (d := edits(k.translate(LOWER), r)) <= 2}
    assert set(map(tuple, amount_checks.mistyped_keys(totals, routes).collect())) == want
    assert amount_checks.mistyped_keys(totals, routes.limit(0)).count() == 0


def test_balanced_routes_keep_their_bound(spark, amounts, scratch):
    base, rows = amounts
    got = Q.balanced_routes(spark, base)
    table = got.collect()
    assert len({r.key for r in table}) == len(table) == len({key for _, key, _ in rows})
    held = [sum(r.lines for r in table if r.bucket == k) for k in range(4)]
    assert sum(held) == len(rows) and max(held) <= len(rows) / 4 + max(r.lines for r in table)
    routed = routing.route_by_table(spark.createDataFrame([(r.key,) for r in table], "key string"), got)
    assert {(r.key, r.bucket) for r in routed.collect()} == {(r.key, r.bucket) for r in table}


def test_routes_of_no_keys(spark):
    assert routing.balanced_routes(spark.createDataFrame([], "key string, lines bigint")).count() == 0


def test_a_running_total_over_several_slices(spark):
    draw = random.Random(2)
    rows = [("hot" if k % 3 else f"g{k % 7}", k, draw.randint(0, 9)) for k in range(5000)]
    table = spark.createDataFrame(rows, "g string, k int, n int").repartition(6)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = {(r.g, r.k): r.before for r in running_total(table, "g", "k", "n", "before").collect()}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    sums, want = defaultdict(int), {}
    for g, k, n in rows:
        want[g, k] = sums[g]
        sums[g] += n
    assert got == want


def test_the_smallest_integer_has_a_size(spark):
    rows = [("/f", k, "a", v) for k, v in enumerate([1, -2, 3, -(2**63)])] + [("/f", 9, "b", -(2**63)), ("/f", 10, "c", 0), ("/f", 11, "c", 0), ("/f", 12, "c", 1)]
    got = amount_checks.suspicious_amounts(spark.createDataFrame(rows, "path string, offset long, key string, value long")).collect()
    assert sorted(map(tuple, got)) == [("/f", 3, "a", -(2**63), 2), ("/f", 12, "c", 1, 0)]
