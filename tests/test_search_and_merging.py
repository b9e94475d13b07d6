"""The search index, merged text files, whole deliveries and file listings."""

from __future__ import annotations

import datetime as dt
import glob
import os

from tallyframe.operators.deliveries import key_totals_history
from tallyframe.plans import jobs
from tallyframe.sinks.merged import merge_text_by_folder, read_merged_text

INBOX = "delivery_id bigint, arrived timestamp, path string, offset bigint, line string"


def test_merged_files_follow_the_volume_of_text(spark, scratch):
    files = spark.range(300).selectExpr(
        "concat('/a b/', lpad(id, 3, '0')) path", "cast(concat(id, '\n\n', decode(X'EFBBBF', 'UTF-8'), 'x') as binary) content"
    )
    merge_text_by_folder(files, f"{scratch}/merged", max_lines=400)
    assert 3 <= len(glob.glob(f"{scratch}/merged/*/part-*")) <= 10
    got = [tuple(r) for r in read_merged_text(spark, f"{scratch}/merged").orderBy("line_no").collect()]
    lines = [line for k in range(300) for line in (str(k), "", "\ufeffx")]
    assert got == [("/a b", k + 1, line) for k, line in enumerate(lines)]


def test_merged_files_keep_their_order_whatever_their_random_id(spark, scratch):
    files = spark.createDataFrame([("/a/f", bytearray("\n".join(map(str, range(9))).encode()))], "path string, content binary")
    merge_text_by_folder(files, f"{scratch}/merged", max_lines=2)
    for path in glob.glob(f"{scratch}/merged/folder=*/part-*"):
        folder, name = os.path.split(path)
        # An id made up for the test: one of its groups looks like a file number.
        os.rename(path, f"{folder}/{name[:11]}11111111-c111-4111-8111-111111111111{name[47:]}")
    got = read_merged_text(spark, f"{scratch}/merged").orderBy("line_no").collect()
    assert [(r.line_no, r.line) for r in got] == [(k + 1, str(k)) for k in range(9)]


def test_merging_no_files_gives_no_lines(spark, scratch):
    merge_text_by_folder(spark.createDataFrame([], "path string, content binary"), f"{scratch}/merged")
    assert read_merged_text(spark, f"{scratch}/merged").count() == 0


def test_a_refused_delivery_leaves_nothing_in_the_totals(spark, scratch):
    # Deliveries made up for the test: 2 has a malformed line, 3 sums beyond 64 bits.
    at, most = dt.datetime(2024, 1, 1), 2**63 - 1
    rows = [
        (1, at, "/a", 0, f"x {most}"), (1, at, "/a", 0, f"x {most}"), (1, at, "/a", 9, "x 1"), (1, at, "/a", 12, "y -1"),
        (2, at, "/a", 0, "x 1"), (2, at, "/a", 4, "x one"), (3, at, "/b", 0, f"x {most}"), (3, at, "/b", 9, "y 1"),
    ]
    log = jobs.load_whole_deliveries(spark.createDataFrame(rows, INBOX), f"{scratch}/out")
    assert sorted(map(tuple, log.collect())) == [(1, "/a", True, 3, most), (2, "/a", False, 2, None), (3, "/b", False, 2, None)]
    totals = spark.read.parquet(f"{scratch}/out/totals").select("delivery_id", "key", "lines", "total").collect()
    assert sorted((*r[:3], int(r[3])) for r in totals) == [(1, "x", 2, most + 1), (1, "y", 1, -1)]


def test_history_of_a_file_delivered_again(spark):
    # Made up: the second delivery corrects x, the third has no valid line.
    days = [dt.datetime(2024, 1, d, 12) for d in (1, 2, 4)]
    rows = [(1, days[0], "/a", 0, "x 5"), (1, days[0], "/a", 4, "y 1"), (2, days[1], "/a", 0, "x 7"), (2, days[1], "/a", 4, "y 1"), (3, days[2], "/a", 0, "bad")]
    got = sorted((r.day.day, r.key, r.lines, r.total) for r in key_totals_history(spark.createDataFrame(rows, INBOX)).collect())
    assert got == [(1, "x", 1, 5), (1, "y", 1, 1), (2, "x", 1, 7), (4, "x", 0, 0), (4, "y", 0, 0)]


def test_listing_of_a_folder(spark, scratch):
    names = ["a b.txt", "x/50%#1.gz", "x/é/deep", "_tmp/part", "_k=1/part", ".hidden", "empty"]
    for name in names:
        path = f"{scratch}/in put/{name}"
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w") as file:
            file.write("" if name == "empty" else "abc")
        os.utime(path, ns=(0, 1_700_000_000_123_456_789))
    got = jobs.list_stored_files(spark, f"{scratch}/in put", f"{scratch}/listing")
    when = "2023-11-14 22:13:20.123"
    rows = got.selectExpr("path", "length", "cast(modification_time as string)").collect()
    assert sorted(map(tuple, rows)) == sorted((f"/{name}", 3, when) for name in names[:3])


def test_directories_may_be_longer_than_a_folder_name(spark, scratch):
    path = "/" + "/".join(["long folder name"] * 40) + "/file"
    merge_text_by_folder(spark.createDataFrame([(path, bytearray(b"a\nb"))], "path string, content binary"), f"{scratch}/merged")
    got = sorted(map(tuple, read_merged_text(spark, f"{scratch}/merged").collect()))
    assert got == [(path.rsplit("/", 1)[0], 1, "a"), (path.rsplit("/", 1)[0], 2, "b")]
