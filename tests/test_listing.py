"""File-system listing reports."""

from __future__ import annotations

import datetime as dt

from tallyframe.operators import listing

T = dt.datetime(2026, 1, 1)
SCHEMA = ("path string, is_dir boolean, length bigint, replication smallint, block_size bigint, "
          "modification_time timestamp, owner string, permission string")
ROWS = [
    ("/", True, 0, 0, 0, T, "root", "rwx"),
    ("/w", True, 0, 0, 0, T, "hive", "rwx"),
    ("/w/a", False, 10, 3, 128, T, "hive", "rw-"),
    ("/w/_SUCCESS", False, 0, 3, 128, T, "hive", "rw-"),
    ("/w/.a.crc", False, 4, 3, 128, T, "hive", "rw-"),
    ("/w/_temporary/0/p", False, 7, 3, 128, T, "hive", "rw-"),
    ("/w/big", False, 500, 2, 128, T, "ana", "rw-"),
    ("/top", False, 5, 1, 128, T, "ana", "rw-"),
    ("/w/dt=1/x", False, 500, 3, 128, T, "ana", "rw-"),
]


def listing_df(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def test_inventory_keeps_data_files_only(spark):
    got = sorted(tuple(r) for r in listing.file_inventory(listing_df(spark)).collect())
    assert got == [("/top", 5, 1), ("/w/a", 10, 3), ("/w/big", 500, 2), ("/w/dt=1/x", 500, 3)]


def test_directory_usage(spark):
    got = {r.directory: tuple(r)[1:] for r in listing.directory_usage(listing_df(spark)).collect()}
    assert got == {
        "/": (1, 5, 5, 1),
        "/w": (4, 514, 1042, 3),
        "/w/_temporary/0": (1, 7, 21, 1),
        "/w/dt=1": (1, 500, 1500, 0),
    }


def test_owner_usage_and_replication(spark):
    owners = {r.owner: tuple(r)[1:] for r in listing.owner_usage(listing_df(spark)).collect()}
    assert owners == {"root": (0, 1, 0, 0), "hive": (4, 1, 21, 63), "ana": (3, 0, 1005, 2505)}
    rep = {r.replication: tuple(r)[1:] for r in listing.replication_summary(listing_df(spark)).collect()}
    assert rep == {1: (1, 5, 5), 2: (1, 500, 1000), 3: (5, 521, 1563)}


def test_largest_files_rank_ties_by_path(spark):
    got = [tuple(r) for r in listing.largest_files(listing_df(spark), 3).collect()]
    assert got == [(1, "/w/big", 500), (2, "/w/dt=1/x", 500), (3, "/w/a", 10)]
