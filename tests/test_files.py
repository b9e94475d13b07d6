"""Stored files: decoding, line splitting, hidden files, fingerprints."""

from __future__ import annotations

import gzip
import hashlib
import os

from tallyframe.operators.files import duplicate_file_groups, file_checksums, line_count_by_file
from tallyframe.sources.files import file_inventory_of, file_lines, read_text_files, read_whole_files

# Made-up files: line-ending mixes, a BOM, invalid UTF-8, gzip, hidden names.
FILES = {
    "/d/a.txt": b"a\r\nb\rc\n\nd",
    "/d/bom.txt": b"\xef\xbb\xbfa b\n",
    "/d/bad.txt": b"x\xff\xfey \xe2\x82z\n",
    "/d/z.gz": gzip.compress(b"g1 g2\ng3\r\n"),
    "/d/_SUCCESS": b"",
    "/d/.a.txt.crc": b"crc",
    "/d/_temporary/0/p": b"tmp",
    "/d/empty.txt": b"",
    "/d/sub/n.txt": b"n1\n",
    "/d/copy.txt": b"a\r\nb\rc\n\nd",
}


def files_df(spark):
    return spark.createDataFrame(list(FILES.items()), "path string, content binary")


def test_lines_of_stored_files(spark):
    got = {(r.path, r.line_no): r.line for r in file_lines(files_df(spark)).collect()}
    assert got == {
        ("/d/a.txt", 1): "a", ("/d/a.txt", 2): "b", ("/d/a.txt", 3): "c", ("/d/a.txt", 4): "", ("/d/a.txt", 5): "d",
        ("/d/copy.txt", 1): "a", ("/d/copy.txt", 2): "b", ("/d/copy.txt", 3): "c", ("/d/copy.txt", 4): "", ("/d/copy.txt", 5): "d",
        ("/d/bom.txt", 1): "a b",
        ("/d/bad.txt", 1): "x��y �z",
        ("/d/z.gz", 1): "g1 g2", ("/d/z.gz", 2): "g3",
        ("/d/sub/n.txt", 1): "n1",
    }


def test_line_and_word_counts(spark):
    got = {r.path: (r.lines, r.words) for r in line_count_by_file(files_df(spark)).collect()}
    assert got == {
        "/d/a.txt": (5, 4), "/d/copy.txt": (5, 4), "/d/bom.txt": (1, 2),
        "/d/bad.txt": (1, 2), "/d/z.gz": (2, 3), "/d/sub/n.txt": (1, 1),
    }


def test_checksums_and_duplicates(spark):
    sums = {r.path: (r.length, r.md5) for r in file_checksums(files_df(spark)).collect()}
    assert sums["/d/z.gz"] == (len(FILES["/d/z.gz"]), hashlib.md5(FILES["/d/z.gz"]).hexdigest())
    assert "/d/_SUCCESS" not in sums and "/d/empty.txt" not in sums and "/d/.a.txt.crc" not in sums
    groups = duplicate_file_groups(files_df(spark)).collect()
    assert [(g.files, g.first_path, g.length) for g in groups] == [(2, "/d/a.txt", len(FILES["/d/a.txt"]))]


def test_text_and_binary_sources_on_disk(spark, tmp_path):
    root = tmp_path / "in"
    (root / "sub").mkdir(parents=True)
    (root / "a").write_bytes(b"a\r\nb\rc\n\nd")
    (root / "z.gz").write_bytes(gzip.compress(b"zz\n"))
    (root / "_h").write_bytes(b"hidden\n")
    (root / ".h").write_bytes(b"hidden\n")
    (root / "e").write_bytes(b"")
    (root / "sub" / "n").write_bytes(b"nested\n")
    lines = sorted(r.line for r in read_text_files(spark, str(root), recursive=False).collect())
    assert lines == ["", "a", "b", "c", "d", "zz"]
    nested = sorted(r.line for r in read_text_files(spark, str(root), recursive=True).collect())
    assert nested == ["", "a", "b", "c", "d", "nested", "zz"]
    whole = {os.path.basename(r.path): r.length for r in read_whole_files(spark, str(root)).collect()}
    assert whole == {"a": 9, "z.gz": len(gzip.compress(b"zz\n"))}


def test_inventory_of_a_folder(spark, tmp_path):
    (tmp_path / "sub").mkdir()
    (tmp_path / "a").write_bytes(b"12345")
    (tmp_path / "_SUCCESS").write_bytes(b"")
    (tmp_path / ".a.crc").write_bytes(b"crc")
    (tmp_path / "empty").write_bytes(b"")
    (tmp_path / "sub" / "b").write_bytes(b"xy")
    flat = {os.path.basename(r.path): r.length for r in file_inventory_of(spark, str(tmp_path)).collect()}
    assert flat == {"a": 5}
    deep = {os.path.basename(r.path): r.length for r in file_inventory_of(spark, str(tmp_path), recursive=True).collect()}
    assert deep == {"a": 5, "b": 2}


def test_counting_without_arrays_agrees_with_splitting(spark, data_dir):
    from pyspark.sql import functions as F

    from tallyframe.functions.files import line_count, text_lines_of
    from tallyframe.functions.text import is_word, word_candidates, word_count_of
    from tallyframe.sources.files import decoded_files

    for scale in ("sf0.01", "odd"):
        decoded = decoded_files(spark.read.parquet(f"{data_dir}/{scale}/raw_files.parquet"))
        extra = spark.createDataFrame(
            [("/x/a", t) for t in ["", "\n", "a", "a\r\n", "a\r\rb", " \x01 a\x01 \t\x0b", "\x01\x02"]], "path string, text string"
        )
        both = decoded.unionByName(extra).select(
            line_count("text").alias("a"),
            F.size(text_lines_of("text")).alias("b"),
            word_count_of("text").alias("c"),
            F.size(F.filter(word_candidates("text"), is_word)).alias("d"),
        )
        assert both.where("a != b or c != d").count() == 0


def test_duplicates_with_a_size_column(spark):
    # Same-size files with different bytes, exact copies, and a lone size.
    rows = [("/a", b"abc"), ("/b", b"abd"), ("/c", b"abc"), ("/d", b"abcd"), ("/_e", b"abc"), ("/f", b"")]
    df = spark.createDataFrame([(p, len(c), c) for p, c in rows], "path string, length bigint, content binary")
    got = [(g.md5, g.files, g.length, g.first_path) for g in duplicate_file_groups(df).collect()]
    assert got == [(hashlib.md5(b"abc").hexdigest(), 2, 3, "/a")]
    assert duplicate_file_groups(df, length=None).collect() == duplicate_file_groups(df).collect()
