"""Batch-keyed and versioned tables: replays and crashed attempts."""

from __future__ import annotations

import os

from tallyframe.sinks.versions import current_version, read_current, write_version
from tallyframe.streaming.tables import latest_per_key, read_log, write_batch


def test_a_replayed_batch_counts_once_and_crashed_attempts_are_ignored(spark, scratch):
    table = f"{scratch}/log"
    first = spark.createDataFrame([("a", 1), ("b", 2)], "word string, cnt bigint")
    write_batch(first, 0, table)
    write_batch(first, 0, table)  # the same batch replayed after a failure
    crashed = f"{table}/batch_id=1/attempt=0"
    os.makedirs(f"{crashed}/_temporary")  # an attempt that never finished
    write_batch(spark.createDataFrame([("a", 5)], "word string, cnt bigint"), 2, table)
    log = read_log(spark, table, "word string, cnt bigint")
    assert sorted((r.word, r.cnt, r.batch_id) for r in log.collect()) == [("a", 1, 0), ("a", 5, 2), ("b", 2, 0)]
    assert sorted(tuple(r) for r in latest_per_key(log, ["word"], ["cnt"]).collect()) == [("a", 5), ("b", 2)]
    assert read_log(spark, f"{scratch}/none", "word string, cnt bigint").count() == 0


def test_versions_read_below_a_number(spark, scratch):
    table = f"{scratch}/t"
    assert read_current(spark, table) is None
    write_version(spark.createDataFrame([(1,)], "x int"), table, 0)
    write_version(spark.createDataFrame([(2,)], "x int"), table, 1)
    write_version(spark.createDataFrame([(2,)], "x int"), table, 1)
    os.makedirs(f"{table}/v=000002-crashed/_temporary")
    assert read_current(spark, table).collect()[0].x == 2
    assert read_current(spark, table, before=1).collect()[0].x == 1
    assert current_version(spark, table, before=0) is None
    assert write_version(spark.createDataFrame([(3,)], "x int"), table).split("/")[-1].startswith("v=000003-")


def test_compaction_keeps_update_and_delta_logs_equal(spark, scratch):
    from tallyframe.operators.counting import merge_counts
    from tallyframe.streaming.tables import compact_log

    schema = "word string, cnt bigint"
    updates, deltas = f"{scratch}/updates", f"{scratch}/deltas"
    batches = [[("a", 1), ("b", 2)], [("a", 4)], [("c", 1), ("b", 7)]]

    def latest(log):
        return latest_per_key(log, ["word"], ["cnt"])

    for i, rows in enumerate(batches[:2]):
        write_batch(spark.createDataFrame(rows, schema), i, updates)
        write_batch(spark.createDataFrame(rows, schema), i, deltas)
    assert compact_log(spark, updates, schema, latest) is not None
    assert compact_log(spark, deltas, schema, merge_counts) is not None
    write_batch(spark.createDataFrame(batches[2], schema), 2, updates)
    write_batch(spark.createDataFrame(batches[2], schema), 2, deltas)
    assert sorted(tuple(r) for r in latest(read_log(spark, updates, schema)).collect()) == [("a", 4), ("b", 7), ("c", 1)]
    assert sorted(tuple(r) for r in merge_counts(read_log(spark, deltas, schema)).collect()) == [("a", 5), ("b", 9), ("c", 1)]
    # Reads after compaction see the two snapshot rows and the new batch only.
    assert read_log(spark, deltas, schema).count() == 4
