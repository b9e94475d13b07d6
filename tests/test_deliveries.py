"""Deliveries: latest delivery per path, repeated rows, quarantine, upsert."""

from __future__ import annotations

import datetime as dt
import os

from tallyframe.operators import deliveries

T0 = dt.datetime(2026, 1, 1)
SCHEMA = "delivery_id bigint, arrived timestamp, path string, offset bigint, line string"


def inbox(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def latest_totals(df):
    file_totals, _ = deliveries.latest_file_totals(df)
    return {r.key: (r.lines, r.total) for r in deliveries.totals_from_file_totals(file_totals).collect()}


def test_redelivery_replaces_and_repeats_count_once(spark):
    later = T0 + dt.timedelta(days=3)
    rows = [
        (1, T0, "/f/a", 0, "x 10"),
        (1, T0, "/f/a", 5, "y 1"),
        (2, later, "/f/a", 0, "x 7"),
        (2, later, "/f/a", 0, "x 7"),  # retried upload: same row again
        (2, later, "/f/a", 4, "bad line"),
        (3, T0, "/f/b", 0, "y 2"),
        (5, later, "/f/c", 0, "z 1"),  # tie on arrived: greater id wins
        (4, later, "/f/c", 0, "z 100"),
    ]
    assert latest_totals(inbox(spark, rows)) == {"x": (1, 7), "y": (1, 2), "z": (1, 1)}


def test_quarantine_reasons_by_file(spark):
    rows = [(1, T0, "/f/a", i, line) for i, line in enumerate(["k 1", "k", "k 1.5", "k 99999999999999999999", "", "k ５"])]
    got = {(r.reason, r.bad_lines) for r in deliveries.malformed_by_file(deliveries.classify_deliveries(inbox(spark, rows))).collect()}
    assert got == {("missing_amount", 2), ("bad_amount", 2), ("out_of_range", 1)}


def test_upsert_replaces_only_newer_versions(spark):
    schema = "path string, delivery_id bigint, arrived timestamp, key string, lines bigint, total bigint"
    stored = spark.createDataFrame([("/a", 1, T0, "k", 2, 10), ("/b", 3, T0, "k", 1, 5)], schema)
    later = T0 + dt.timedelta(hours=1)
    updates = spark.createDataFrame(
        [("/a", 2, later, "m", 1, 4), ("/b", 0, T0 - dt.timedelta(days=1), "k", 9, 90), ("/b", 3, T0, "k", 1, 1)], schema
    )
    merged = deliveries.upsert_file_totals(stored, updates)
    got = sorted((r.path, r.delivery_id, r.key, r.lines, r.total) for r in merged.collect())
    assert got == [("/a", 2, "m", 1, 4), ("/b", 3, "k", 2, 6)]


def test_redelivered_files(spark):
    later = T0 + dt.timedelta(days=2)
    rows = [(1, T0, "/a", 0, "k 1"), (1, T0, "/a", 0, "k 1"), (2, later, "/a", 0, "k 2"), (3, T0, "/b", 0, "k 1"), (3, T0, "/b", 1, "k 1")]
    got = [tuple(r) for r in deliveries.redelivered_files(inbox(spark, rows)).collect()]
    assert got == [("/a", 2, T0, later, 2)]


def test_merging_batches_into_the_versioned_table(spark, scratch):
    from tallyframe.plans.jobs import merge_deliveries
    from tallyframe.sinks.versions import read_current

    later = T0 + dt.timedelta(days=1)
    first = [(1, T0, "/a", 0, "x 10"), (2, T0, "/b", 0, "y 1"), (2, T0, "/b", 3, "bad")]
    second = [(3, later, "/a", 0, "x 4"), (3, later, "/a", 0, "x 4"), (0, T0 - dt.timedelta(days=1), "/b", 0, "y 50")]
    table, quarantine = f"{scratch}/file_totals", f"{scratch}/quarantine"
    merge_deliveries(inbox(spark, first), table, quarantine)
    merge_deliveries(inbox(spark, second), table, quarantine)
    totals = deliveries.totals_from_file_totals(read_current(spark, table))
    assert {r.key: (r.lines, r.total) for r in totals.collect()} == {"x": (1, 4), "y": (1, 1)}
    assert spark.read.parquet(quarantine).count() == 1
    assert sorted(name[:8] for name in os.listdir(table)) == ["v=000001", "v=000002"]


def test_a_latest_delivery_without_valid_lines_replaces_the_earlier_one(spark, scratch):
    from tallyframe.plans.jobs import merge_deliveries
    from tallyframe.sinks.versions import read_current

    later, most = T0 + dt.timedelta(days=1), 2**63 - 1
    first = [(1, T0, "/a", 0, "x 10"), (2, T0, "/b", 0, f"y {most}"), (2, T0, "/b", 9, "y 1")]
    second = [(3, later, "/a", 0, "malformed"), (4, later, "/b", 0, "y 2")]
    assert latest_totals(inbox(spark, first + second)) == {"y": (1, 2)}
    table, quarantine = f"{scratch}/file_totals", f"{scratch}/quarantine"
    merge_deliveries(inbox(spark, first), table, quarantine)
    merge_deliveries(inbox(spark, second), table, quarantine)
    totals = deliveries.totals_from_file_totals(read_current(spark, table))
    assert {r.key: (r.lines, r.total) for r in totals.collect()} == {"y": (1, 2)}
