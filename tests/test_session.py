"""Shared folders and path helpers."""

from __future__ import annotations

from tallyframe.session import fresh_folder, qualified_path, shared_root, table_path


def test_fresh_folders_are_new_and_under_the_shared_root(spark):
    root = shared_root(spark)
    first, second = fresh_folder(spark, "job"), fresh_folder(spark, "job")
    assert first != second
    assert first.startswith(root + "/") and second.startswith(root + "/")
    assert spark.sparkContext.getCheckpointDir()


def test_paths(spark, tmp_path):
    assert table_path("/t/", "x") == "/t/x.parquet"
    assert qualified_path(spark, str(tmp_path)).startswith("file:")
