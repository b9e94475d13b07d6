"""Inputs in folders, outputs beside inputs, and stored tables that grow."""

from __future__ import annotations

import gzip
import os

import pytest

from tallyframe.functions.files import line_count, parent_directory
from tallyframe.plans import jobs
from tallyframe.sinks.text import OwnInputError
from tallyframe.sinks.versions import read_current
from tallyframe.streaming import jobs as streams


@pytest.mark.parametrize("query", ["streaming_word_count", "streaming_key_totals", "streaming_inbox_key_totals", "streaming_file_word_count"])
def test_streams_read_a_table_stored_as_a_folder(spark, data_dir, scratch, query):
    names = {"streaming_word_count": "text_lines", "streaming_key_totals": "amount_lines", "streaming_inbox_key_totals": "amount_inbox", "streaming_file_word_count": "raw_files"}
    source = f"{data_dir}/sf0.001"
    spark.read.parquet(f"{source}/{names[query]}.parquet").repartition(3).write.parquet(f"{scratch}/{names[query]}.parquet")
    run = getattr(streams, query)
    want = sorted(map(tuple, run(spark, source).collect()))
    assert want and sorted(map(tuple, run(spark, scratch).collect())) == want


@pytest.mark.parametrize("name", ["in#1", "in%20x", "a b", "q?"])
def test_overwriting_the_own_input_is_refused(spark, scratch, name):
    folder = os.path.join(scratch, name)
    os.makedirs(folder)
    with open(os.path.join(folder, "part.txt"), "w") as file:
        file.write("a b\n")
    lines = spark.read.text(scratch, recursiveFileLookup=True).withColumnRenamed("value", "line")
    with pytest.raises(OwnInputError):
        jobs.word_count_raw_lines(lines, folder)
    assert os.listdir(folder) == ["part.txt"]


def test_word_count_of_stored_files(spark, scratch):
    os.makedirs(f"{scratch}/in/sub")
    for name, data in {"a.txt": b"x y\n", "sub/b.txt": b"x\r\nz", "c.gz": gzip.compress(b"z"), "_SUCCESS": b"no", ".d.crc": b"no"}.items():
        with open(f"{scratch}/in/{name}", "wb") as file:
            file.write(data)
    got = jobs.word_count_from_files(spark, f"{scratch}/in", f"{scratch}/out").collect()
    assert {r.word: r.cnt for r in got} == {"x": 2, "y": 1, "z": 2}
    assert len(os.listdir(f"{scratch}/out")) > 1


def test_counts_merge_into_the_stored_table(spark, scratch):
    lines = spark.createDataFrame([("a b a",)], "line string")
    for _ in range(2):
        jobs.merge_word_counts(lines, f"{scratch}/counts")
    broken = lines.selectExpr("raise_error('made to fail') as line")
    with pytest.raises(Exception, match="made to fail"):
        jobs.merge_word_counts(broken.selectExpr("cast(line as string) line"), f"{scratch}/counts")
    assert {r.word: r.cnt for r in read_current(spark, f"{scratch}/counts").collect()} == {"a": 4, "b": 2}


def test_folders_and_lines_with_line_ends(spark):
    paths = spark.createDataFrame([("/a/b\nc/d",), ("/top",), ("/a/x\n",)], "path string")
    assert [r[0] for r in paths.select(parent_directory("path")).collect()] == ["/a/b\nc", "/", "/a"]
    texts = spark.createDataFrame([("",), ("a",), ("a\r\nb\r\n",), ("\r\n\n\rx",)], "t string")
    assert [r[0] for r in texts.select(line_count("t")).collect()] == [0, 1, 2, 4]
