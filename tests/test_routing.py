"""Routing totals into buckets and the two bucket layouts."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F

from tallyframe.operators.routing import place_by_bucket, rank_within_partition, route_by_key, route_by_table
from tallyframe.plans import jobs
from tallyframe.sinks.buckets import read_bucket_files, read_bucket_folders
from tallyframe.sinks.text import OwnInputError

LINES = ["xiaomi 200", "huawei 100", "iphone7 50", "nokia 20", "xiaomi 100 ignored", "huawei -100", "Xiaomi 1", "iphone7 +7"]
EXPECTED = {0: "xiaomi\t300\n", 1: "huawei\t0\n", 2: "iphone7\t57\n", 3: "Xiaomi\t1\nnokia\t20\n"}


def lines_df(spark, lines):
    return spark.createDataFrame([(x,) for x in lines], "line string")


def folder_text(path: str) -> str:
    return "".join(open(f, encoding="utf-8").read() for f in sorted(glob.glob(os.path.join(path, "part-*"))))


def test_bucket_folders(spark, scratch):
    out = f"{scratch}/out"
    jobs.partitioned_key_totals_lines(lines_df(spark, LINES), out)
    for bucket, text in EXPECTED.items():
        assert folder_text(f"{out}/bucket={bucket}") == text
    got = sorted(tuple(r) for r in read_bucket_folders(spark, out).collect())
    assert got == [(0, "xiaomi", 300), (1, "huawei", 0), (2, "iphone7", 57), (3, "Xiaomi", 1), (3, "nokia", 20)]


def test_flat_files_put_bucket_n_in_part_n(spark, scratch):
    out = f"{scratch}/flat"
    jobs.partitioned_key_totals_flat_lines(lines_df(spark, LINES), out)
    for bucket, text in EXPECTED.items():
        (name,) = glob.glob(f"{out}/part-{bucket:05d}-*")
        assert open(name, encoding="utf-8").read() == text
    assert sorted(tuple(r) for r in read_bucket_files(spark, out).collect())[0] == (0, "xiaomi", 300)


def test_empty_bucket_writes_nothing(spark, scratch):
    out = f"{scratch}/flat"
    jobs.partitioned_key_totals_flat_lines(lines_df(spark, [x for x in LINES if "huawei" not in x]), out)
    assert glob.glob(f"{out}/part-00001-*") == []
    assert {r.bucket for r in read_bucket_files(spark, out).collect()} == {0, 2, 3}


def test_rerun_replaces_output_but_not_own_input(spark, scratch):
    out = f"{scratch}/out"
    jobs.partitioned_key_totals_lines(lines_df(spark, LINES), out)
    jobs.partitioned_key_totals_lines(lines_df(spark, ["only 1"]), out)
    assert [tuple(r) for r in read_bucket_folders(spark, out).collect()] == [(3, "only", 1)]
    os.makedirs(f"{scratch}/in/src")
    with open(f"{scratch}/in/src/a.txt", "w") as f:
        f.write("k 1\n")
    with pytest.raises(OwnInputError):
        jobs.partitioned_key_totals(spark, f"{scratch}/in/src", f"{scratch}/in")


def test_routes_are_validated_before_writing(spark, scratch):
    with pytest.raises(ValueError):
        jobs.partitioned_key_totals_flat_lines(lines_df(spark, LINES), f"{scratch}/x", routes={"xiaomi": 7})
    assert not os.path.exists(f"{scratch}/x")
    bad = spark.createDataFrame([(5, "k")], "bucket int, key string")
    with pytest.raises((PySparkException, Py4JJavaError)):
        place_by_bucket(bad, 4).collect()


def test_partition_n_holds_bucket_n_and_ranks_follow_byte_order(spark):
    keys = ["xiaomi", "b", "B", "é", "10", "9", "huawei", "iphone7", ""]
    df = route_by_key(spark.createDataFrame([(k,) for k in keys], "key string"))
    placed = place_by_bucket(df, 4).sortWithinPartitions("key")
    rows = placed.select(F.spark_partition_id().alias("p"), "bucket", "key", rank_within_partition().alias("pos")).collect()
    assert all(r.p == r.bucket for r in rows)
    assert [r.key for r in rows if r.bucket == 3] == ["", "10", "9", "B", "b", "é"]
    assert [r.pos for r in rows if r.bucket == 3] == list(range(6))


def test_route_table_default_is_one_past_the_largest_bucket(spark):
    routes = spark.createDataFrame([("a", 0), ("b", 4)], "key string, bucket int")
    totals = spark.createDataFrame([("a", 1), ("b", 2), ("c", 3), ("A", 4)], "key string, total bigint")
    got = {r.key: r.bucket for r in route_by_table(totals, routes).collect()}
    assert got == {"a": 0, "b": 4, "c": 5, "A": 5}
    with pytest.raises(ValueError):
        route_by_table(totals, spark.createDataFrame([("a", 0), ("a", 1)], "key string, bucket int"))


def test_ranks_within_groups_over_many_partitions(spark):
    from tallyframe.operators.ranking import rank_within_groups

    keys = [f"k{i:04d}" for i in range(500)] + ["", "é", "B", "b", "10", "9"]
    rows = [(0 if i % 50 == 0 else 3, k) for i, k in enumerate(keys)]
    df = spark.createDataFrame(rows, "bucket int, key string").repartition(7)
    got = rank_within_groups(df, "bucket", "key").collect()
    for bucket in (0, 3):
        mine = sorted((r.key.encode(), r.pos) for r in got if r.bucket == bucket)
        assert [p for _, p in mine] == list(range(len(mine)))
    assert len(got) == len(rows)
