"""Text sinks: exact bytes, write modes and the own-input guard."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError
from pyspark.sql.utils import AnalysisException

from tallyframe.sinks.buckets import read_bucket_files, read_bucket_folders, write_bucket_files, write_bucket_folders
from tallyframe.sinks.text import (
    APPEND,
    OVERWRITE,
    OwnInputError,
    read_kv_text,
    read_lines,
    write_kv_text,
    write_lines,
)
from tallyframe.sources.files import read_text_files

FAILURES = (PySparkException, Py4JJavaError)


def part_bytes(path: str) -> bytes:
    return b"".join(open(f, "rb").read() for f in sorted(glob.glob(os.path.join(path, "part-*"))))


def test_kv_text_has_no_quoting_and_byte_order(spark, scratch):
    rows = [("", 2), ('a"b', 1), ("b", 3), ("B", 4), ("é", 5), ("10", 6), ("9", 7), ("neg", -8)]
    out = f"{scratch}/kv"
    write_kv_text(spark.createDataFrame(rows, "key string, value bigint"), out)
    assert part_bytes(out) == "\t2\n10\t6\n9\t7\nB\t4\na\"b\t1\nb\t3\nneg\t-8\né\t5\n".encode()
    assert sorted(read_kv_text(spark, out).collect()) == sorted(rows)


@pytest.mark.parametrize("bad", [None, "a\tb", "a\nb", "a\rb"])
def test_kv_text_refuses_unwritable_keys(spark, scratch, bad):
    df = spark.createDataFrame([("ok", 1), (bad, 2)], "key string, value bigint")
    with pytest.raises(FAILURES):
        write_kv_text(df, f"{scratch}/kv")


def test_error_if_exists_keeps_the_first_write(spark, scratch):
    out = f"{scratch}/t"
    write_lines(spark.createDataFrame([("old",)], "line string"), out)
    with pytest.raises(AnalysisException):
        write_lines(spark.createDataFrame([("new",)], "line string"), out)
    assert [r.line for r in read_lines(spark, out).collect()] == ["old"]


def test_overwrite_and_append(spark, scratch):
    out = f"{scratch}/t"
    write_lines(spark.createDataFrame([("old",)], "line string"), out)
    write_lines(spark.createDataFrame([("new",)], "line string"), out, mode=OVERWRITE)
    assert [r.line for r in read_lines(spark, out).collect()] == ["new"]
    write_lines(spark.createDataFrame([("more",), ("new",)], "line string"), out, mode=APPEND)
    assert sorted(r.line for r in read_lines(spark, out).collect()) == ["more", "new", "new"]


def test_overwrite_refuses_a_folder_holding_its_input(spark, scratch):
    data = f"{scratch}/data"
    os.makedirs(f"{data}/in")
    with open(f"{data}/in/a.txt", "w") as f:
        f.write("keep me\n")
    lines = read_text_files(spark, f"{data}/in")
    with pytest.raises(OwnInputError):
        write_lines(lines, data, mode=OVERWRITE)
    with pytest.raises(OwnInputError):
        write_lines(lines, f"{data}/in", mode=OVERWRITE)
    assert open(f"{data}/in/a.txt").read() == "keep me\n"


def test_lines_round_trip_exactly(spark, scratch):
    # Made-up lines covering white space, controls and non-ASCII text.
    values = ["", "   ", "\t", "a\x0bb\x0cc", "\x01", "x\xa0y", "日本", "😀 é", "dup", "dup"]
    out = f"{scratch}/t"
    write_lines(spark.createDataFrame([(v,) for v in values], "line string"), out)
    assert sorted(r.line for r in read_lines(spark, out).collect()) == sorted(values)
    assert sorted(part_bytes(out).decode().split("\n")[:-1]) == sorted(values)


@pytest.mark.parametrize("bad", [None, "a\nb", "a\rb"])
def test_lines_that_cannot_round_trip_are_refused(spark, scratch, bad):
    with pytest.raises(FAILURES):
        write_lines(spark.createDataFrame([("ok",), (bad,)], "line string"), f"{scratch}/t")


def test_sorted_output_spans_part_files_in_name_order(spark, scratch):
    import random

    from tallyframe.sinks.buckets import write_bucket_folders

    rng = random.Random(3)
    alphabet = "aAzZ09é日\x01 ,"
    keys = sorted({"".join(rng.choice(alphabet) for _ in range(rng.randint(0, 6))) for _ in range(4000)})
    rows = [(k, i) for i, k in enumerate(keys)]
    df = spark.createDataFrame(rows, "key string, value bigint").repartition(8)
    out = f"{scratch}/kv"
    # Small data would be merged into one partition; keep several files.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        write_kv_text(df, out)
        routed = df.selectExpr("key", "value AS total", "CAST(value % 2 AS INT) AS bucket")
        write_bucket_folders(routed, f"{scratch}/buckets")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(glob.glob(os.path.join(out, "part-*"))) > 1
    written = [line.split("\t")[0] for line in part_bytes(out).decode().split("\n")[:-1]]
    assert written == sorted(keys, key=lambda k: k.encode())
    assert len(glob.glob(f"{scratch}/buckets/bucket=1/part-*")) > 1
    for bucket in (0, 1):
        text = part_bytes(f"{scratch}/buckets/bucket={bucket}").decode()
        got = [line.split("\t")[0] for line in text.split("\n")[:-1]]
        assert got == sorted((k for k, v in rows if v % 2 == bucket), key=lambda k: k.encode())


def test_own_input_guard_with_spaces_in_paths(spark, scratch):
    data = f"{scratch}/my data"
    os.makedirs(f"{data}/in put")
    with open(f"{data}/in put/a.txt", "w") as f:
        f.write("keep me\n")
    lines = read_text_files(spark, f"{data}/in put")
    with pytest.raises(OwnInputError):
        write_lines(lines, data, mode=OVERWRITE)
    write_lines(lines, f"{scratch}/my data2", mode=OVERWRITE)
    assert [r.line for r in read_lines(spark, f"{scratch}/my data2").collect()] == ["keep me"]


def test_a_first_line_keeps_its_leading_mark(spark, scratch):
    # U+FEFF at the start of a file looks like a byte-order mark.
    lines = ["\ufeffword 1", "\ufeff", "\ufeff\ufeffx", "plain", "", "x\ufeff"]
    for k, line in enumerate(lines):
        write_lines(spark.createDataFrame([(line,), ("\ufeffnext",)], "line string").coalesce(1), f"{scratch}/a b%20", mode="append" if k else "errorifexists")
    got = sorted(r.line for r in read_lines(spark, f"{scratch}/a b%20").collect())
    assert got == sorted(lines + ["\ufeffnext"] * len(lines))
    totals = spark.createDataFrame([("\ufeff", 1, 0), ("\ufeffa", 2, 1), ("b", 3, 2), ("\ufeffc", 4, 3)], "key string, total long, bucket int")
    write_kv_text(totals, f"{scratch}/kv", "key", "total")
    assert {r.key for r in read_kv_text(spark, f"{scratch}/kv").collect()} == {"\ufeff", "\ufeffa", "b", "\ufeffc"}
    write_bucket_folders(totals, f"{scratch}/folders")
    write_bucket_files(totals, f"{scratch}/files", 4)
    want = sorted((r.bucket, r.key, r.total) for r in totals.collect())
    assert sorted(map(tuple, read_bucket_folders(spark, f"{scratch}/folders").collect())) == want
    assert sorted(map(tuple, read_bucket_files(spark, f"{scratch}/files").collect())) == want
