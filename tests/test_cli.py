"""The command line runs the jobs on text files."""

from __future__ import annotations

import glob

import pytest

from tallyframe.__main__ import main


def read_parts(folder: str) -> str:
    return "".join(open(f, encoding="utf-8").read() for f in sorted(glob.glob(f"{folder}/part-*")))


def test_word_count_and_key_totals_from_the_command_line(spark, tmp_path):
    (tmp_path / "w.txt").write_text("b a\n a\n\x01 c\n", encoding="utf-8")
    (tmp_path / "k.txt").write_text("xiaomi 1\nnokia 2\nxiaomi 3\n", encoding="utf-8")
    assert main(["word-count", str(tmp_path / "w.txt"), str(tmp_path / "wc")]) == 0
    assert read_parts(str(tmp_path / "wc")) == "a\t2\nb\t1\nc\t1\n"
    with pytest.raises(Exception):
        main(["word-count", str(tmp_path / "w.txt"), str(tmp_path / "wc")])
    assert main(["key-totals", str(tmp_path / "k.txt"), str(tmp_path / "kt")]) == 0
    assert read_parts(str(tmp_path / "kt" / "bucket=0")) == "xiaomi\t4\n"
    assert read_parts(str(tmp_path / "kt" / "bucket=3")) == "nokia\t2\n"
    assert main(["word-count-raw", str(tmp_path / "w.txt"), str(tmp_path / "raw")]) == 0
    assert read_parts(str(tmp_path / "raw")) == "\t1\n\x01\t1\na\t2\nb\t1\nc\t1\n"


def test_flat_layout_and_combiner_from_the_command_line(spark, tmp_path):
    (tmp_path / "k.txt").write_text("huawei 5\nzz 1\nxiaomi 2\n", encoding="utf-8")
    (tmp_path / "w.txt").write_text("a  b\n\n", encoding="utf-8")
    assert main(["key-totals-flat", str(tmp_path / "k.txt"), str(tmp_path / "flat")]) == 0
    assert read_parts_named(tmp_path / "flat", 0) == "xiaomi\t2\n"
    assert read_parts_named(tmp_path / "flat", 1) == "huawei\t5\n"
    assert read_parts_named(tmp_path / "flat", 3) == "zz\t1\n"
    assert main(["word-count-combiner", str(tmp_path / "w.txt"), str(tmp_path / "c")]) == 0
    assert read_parts(str(tmp_path / "c")) == "\t1\na\t1\nb\t1\n"


def read_parts_named(folder, number: int) -> str:
    (name,) = glob.glob(f"{folder}/part-{number:05d}-*")
    return open(name, encoding="utf-8").read()
