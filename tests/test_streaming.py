"""Streaming jobs: results after restarts equal the batch results."""

from __future__ import annotations

import datetime as dt
import gzip
import os

from tallyframe.operators import counting, deliveries
from tallyframe.plans.jobs import routed_key_totals
from tallyframe.sources.files import file_lines, read_whole_files, stream_whole_files
from tallyframe.streaming import jobs as S

T0 = dt.datetime(2026, 1, 1)


class Landing:
    """A folder where input files land one Parquet file at a time."""

    def __init__(self, spark, root: str, schema: str):
        self.spark, self.folder, self.schema, self.n = spark, f"{root}/landing", schema, 0

    def land(self, rows) -> None:
        df = self.spark.createDataFrame(rows, self.schema).coalesce(1)
        df.write.parquet(f"{self.folder}/tmp-{self.n}")
        (part,) = [f for f in os.listdir(f"{self.folder}/tmp-{self.n}") if f.endswith(".parquet")]
        target = f"{self.folder}/f{self.n:03d}.parquet"
        os.rename(f"{self.folder}/tmp-{self.n}/{part}", target)
        # Files land one after another: give each a later modification time.
        stamp = 1_700_000_000 + 60 * self.n
        os.utime(target, (stamp, stamp))
        self.n += 1

    def stream(self):
        return (
            self.spark.readStream.schema(self.schema)
            .option("maxFilesPerTrigger", 1)
            .option("pathGlobFilter", "*.parquet")
            .parquet(self.folder)
        )

    def batch(self):
        return self.spark.read.schema(self.schema).option("pathGlobFilter", "*.parquet").parquet(self.folder)


def run(query) -> None:
    query.awaitTermination()
    assert query.exception() is None


def test_word_count_survives_restarts(spark, scratch):
    landing = Landing(spark, scratch, "line string")
    chunks = [["a b", " a", "\x01 c"], ["", "   ", "b  b"], ["a\tb\x0bc", "c"]]
    table, ckpt = f"{scratch}/table", f"{scratch}/ckpt"
    for chunk in chunks:
        landing.land([(x,) for x in chunk])
        landing.land([(x,) for x in chunk])  # the same lines arrive again and count again
        run(S.start_word_count(landing.stream(), table, ckpt, available_now=True))
    expected = sorted(counting.count_words(landing.batch()).collect())
    assert sorted(S.read_word_count(spark, table).collect()) == expected


def test_key_totals_survive_restarts(spark, scratch):
    landing = Landing(spark, scratch, "line string")
    table, ckpt = f"{scratch}/table", f"{scratch}/ckpt"
    for chunk in (["xiaomi 1", "huawei 2"], ["xiaomi -1", " 5", "nokia 3"], ["huawei +7", "xiaomi 9223372036854775807"]):
        landing.land([(x,) for x in chunk])
        run(S.start_key_totals(landing.stream(), table, ckpt, available_now=True))
    expected = sorted(routed_key_totals(landing.batch()).collect())
    assert sorted(S.read_key_totals(spark, table).collect()) == expected


def test_inbox_totals_replace_redeliveries_across_batches(spark, scratch):
    schema = "delivery_id bigint, arrived timestamp, path string, offset bigint, line string"
    landing = Landing(spark, scratch, schema)
    later = T0 + dt.timedelta(days=2)
    batches = [
        [(1, T0, "/a", 0, "x 10"), (1, T0, "/a", 5, "y 1"), (2, T0, "/b", 0, "x 1")],
        [(1, T0, "/a", 5, "y 1"), (3, later, "/a", 0, "x 3"), (3, later, "/a", 4, "bad")],
        [(3, later, "/a", 0, "x 3"), (3, later, "/a", 9, "z 4")],
    ]
    root, ckpt = f"{scratch}/tables", f"{scratch}/ckpt"
    for rows in batches:
        landing.land(rows)
        run(S.start_inbox_totals(landing.stream(), root, ckpt, available_now=True))
        if rows is batches[1]:
            S.compact_inbox_totals(spark, root)
    got = {r.key: (r.lines, r.total) for r in S.read_inbox_totals(spark, root).collect()}
    assert got == {"x": (2, 4), "z": (1, 4)}
    batch = deliveries.totals_from_file_totals(deliveries.latest_file_totals(landing.batch())[0])
    assert {r.key: (r.lines, r.total) for r in batch.collect()} == got
    assert [r.line for r in S.read_inbox_quarantine(spark, root).collect()] == ["bad"]


def test_file_word_count_reads_each_landed_file_once(spark, scratch):
    landing = f"{scratch}/files"
    os.makedirs(landing)
    table, ckpt = f"{scratch}/table", f"{scratch}/ckpt"
    files = {"a.txt": b"a b\r\nc", "b.gz": gzip.compress(b"a a\n"), "c.txt": b"\xef\xbb\xbfc\x01 d\n"}
    for name, content in files.items():
        with open(f"{landing}/{name}", "wb") as f:
            f.write(content)
        stream = stream_whole_files(spark, landing, max_files_per_trigger=1)
        run(S.start_file_word_count(stream, table, ckpt, available_now=True))
    expected = sorted(counting.count_words(file_lines(read_whole_files(spark, landing))).collect())
    assert sorted(S.read_file_word_count(spark, table).collect()) == expected
    assert dict(expected) == {"a": 3, "b": 1, "c": 1, "c\x01": 1, "d": 1}


def test_hourly_totals_close_hours_and_drop_late_files(spark, scratch):
    landing = Landing(spark, scratch, "line string, file_time timestamp")
    table, ckpt = f"{scratch}/table", f"{scratch}/ckpt"
    h = dt.timedelta(hours=1)
    landing.land([("k 1", T0), ("k 2", T0 + h / 2)])
    landing.land([("k 5", T0 + 3 * h)])
    landing.land([("k 7", T0 + 6 * h)])
    # Arrives after its hour closed. Spark drops rows older than the
    # watermark of the previous batch, so this file is two batches late.
    landing.land([("k 100", T0 + h / 4)])
    landing.land([("k 11", T0 + 9 * h)])
    run(S.start_hourly_key_totals(landing.stream(), table, ckpt, lateness="1 hour", available_now=True))
    got = sorted((r.window_start, r.lines, r.total) for r in S.read_hourly_key_totals(spark, table).collect())
    assert got[0] == (T0, 2, 3)
    assert (T0 + 3 * h, 1, 5) in got
    assert (T0 + 6 * h, 1, 7) in got
    assert all(t < 100 for _, _, t in got)
