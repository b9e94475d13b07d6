"""Stored-file reports against a plain Python model over the stored tables."""

from __future__ import annotations

import gzip
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from tallyframe.plans import queries as Q

HIDDEN = re.compile(r"(^|/)[._]")
LINE_END = re.compile(r"\r\n|\r|\n")
RUN = re.compile(r"[^ \t\n\x0b\x0c\r]+")


def model_lines(path: str, content: bytes) -> list[str]:
    data = gzip.decompress(content) if path.endswith(".gz") else content
    text = data.decode("utf-8", "replace")
    if text.startswith("\ufeff"):
        text = text[1:]
    if text == "":
        return []
    lines = LINE_END.split(text)
    if LINE_END.search(text[-2:]) and lines[-1] == "":
        lines.pop()
    return lines


def model_files(base: str) -> dict[str, list[str]]:
    table = pq.read_table(f"{base}/raw_files.parquet", columns=["path", "content"]).to_pylist()
    return {
        r["path"]: model_lines(r["path"], r["content"])
        for r in table
        if r["content"] and not HIDDEN.search(r["path"])
    }


def words(line: str) -> list[str]:
    return [t for t in RUN.findall(line) if any(ord(c) > 0x20 for c in t)]


@pytest.fixture(scope="module", params=["sf0.001", "sf0.01", "odd"])
def case(request, data_dir):
    base = f"{data_dir}/{request.param}"
    return base, model_files(base)


def test_lines_of_stored_files(spark, case):
    base, files = case
    got = Counter((r.path, r.line_no, r.line) for r in Q.scan_text_lines(spark, base).collect())
    want = Counter((p, i + 1, line) for p, lines in files.items() for i, line in enumerate(lines))
    assert got == want


def test_line_and_word_counts(spark, case):
    base, files = case
    got = {r.path: (r.lines, r.words) for r in Q.line_count_by_file(spark, base).collect()}
    assert got == {p: (len(lines), sum(len(words(x)) for x in lines)) for p, lines in files.items()}


def test_word_count_from_files(spark, case):
    base, files = case
    got = {r.word: r.cnt for r in Q.word_count_from_files(spark, base).collect()}
    assert got == dict(Counter(w for lines in files.values() for x in lines for w in words(x)))


def test_files_of_a_folder_merge_in_path_order(spark, case):
    base, files = case
    want, counted = Counter(), Counter()
    for path in sorted(files, key=lambda p: p.encode()):
        directory = path.rsplit("/", 1)[0] or "/"
        for line in files[path]:
            counted[directory] += 1
            want[directory, counted[directory], line] += 1
    got = Counter(map(tuple, Q.merge_text_by_folder(spark, base).collect()))
    assert got == want


def test_words_compared_from_month_to_month(spark, case):
    base, files = case
    times = pq.read_table(f"{base}/raw_files.parquet", columns=["path", "modification_time"]).to_pylist()
    month_of = {r["path"]: (r["modification_time"].year, r["modification_time"].month) for r in times}
    counts = {}
    for path, lines in files.items():
        counts.setdefault(month_of[path], Counter()).update(w for x in lines for w in words(x))
    want = {}
    for (year, month), now in counts.items():
        before = counts.get((year, month - 1) if month > 1 else (year - 1, 12))
        if now and before:
            for w in now | before:
                growth = ((now[w] + 1) / now.total()) / ((before[w] + 1) / before.total())
                want[year, month, w] = (now[w], before[w], pytest.approx(growth))
    got = {(r.month.year, r.month.month, r.word): (r.cnt, r.previous_cnt, r.growth) for r in Q.word_trends(spark, base).collect()}
    assert got == want
