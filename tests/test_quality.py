"""Input quality reports."""

from __future__ import annotations

import datetime as dt

from tallyframe.operators.quality import late_deliveries, late_files, repeated_rows_by_file


def test_late_files_compare_utc_day_with_folder_date(spark):
    schema = "path string, offset bigint, line string, file_time timestamp"
    rows = [
        ("/f/2026-03-04/a.txt", 0, "k 1", dt.datetime(2026, 3, 4, 23, 59)),
        ("/f/2026-03-04/b.txt", 0, "k 1", dt.datetime(2026, 3, 7, 0, 1)),
        ("/f/2026-03-04/b.txt", 4, "k 2", dt.datetime(2026, 3, 7, 0, 1)),
        ("/f/undated/c.txt", 0, "k 1", dt.datetime(2026, 3, 9)),
        ("/f/2026-02-30/d.txt", 0, "k 1", dt.datetime(2026, 3, 9)),
    ]
    got = [tuple(r) for r in late_files(spark.createDataFrame(rows, schema)).collect()]
    assert got == [("/f/2026-03-04/b.txt", dt.date(2026, 3, 4), dt.datetime(2026, 3, 7, 0, 1), 3, 2)]


def test_repeated_rows_by_file(spark):
    rows = [("/a", 0, "x"), ("/a", 0, "x"), ("/a", 2, "y"), ("/b", 0, "z"), ("/b", 1, "z")]
    df = spark.createDataFrame(rows, "path string, offset bigint, line string")
    assert [tuple(r) for r in repeated_rows_by_file(df).collect()] == [("/a", 3, 2, 1)]


def test_late_deliveries(spark):
    schema = "delivery_id bigint, arrived timestamp, path string, offset bigint, line string"
    on_time = dt.datetime(2026, 2, 2, 18)
    late = dt.datetime(2026, 2, 9, 1)
    rows = [
        (1, on_time, "/in/2026-02-02/a.txt", 0, "k 1"),
        (2, late, "/in/2026-02-02/a.txt", 0, "k 1"),
        (2, late, "/in/2026-02-02/a.txt", 4, "k 2"),
        (3, late, "/in/b.txt", 0, "k 1"),
    ]
    got = [tuple(r) for r in late_deliveries(spark.createDataFrame(rows, schema)).collect()]
    assert got == [(2, "/in/2026-02-02/a.txt", dt.date(2026, 2, 2), late, 7, 2)]
