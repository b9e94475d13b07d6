"""Find documents that hold passages of a benchmark, edited ones included.

A passage of n characters that was copied with at most k edits still shares at
least n - q + 1 - k * q of its q-grams with the copy, all within a band of k
diagonals. Shared q-grams are counted in overlapping bands, only regions that
reach the bound stay, and a banded alignment decides. Short passages take shorter
q-grams, so that the bound is at least two for them, too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.words import slices

#: Longest and shortest q-grams.
Q, SHORT = 8, 4
BASE = 0x9E3779B97F4A7C15
#: Characters of benchmark text that one pass over the documents looks for.
BLOCK_CHARS = 4_000_000
#: Bytes of document text searched together; a longer text is searched whole.
TOGETHER = 1 << 18


def normal(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all texts in lower case, each run of white space one
    space, and where each text starts, with a last entry for the end."""
    plain = [" ".join((t or "").lower().split()) for t in texts]
    at = np.cumsum([0, *map(len, plain)])
    return np.frombuffer("".join(plain).encode("utf-32-le", "surrogatepass"), np.uint32), at


def gram_hashes(chars: np.ndarray, q: int) -> np.ndarray:
    """A hash for each run of ``q`` characters, from those of its first and last
    four; ``q`` is 4 to 8."""
    out, length = (chars + np.uint64(1)) * np.uint64(BASE), 1
    for step in (1, 2, q - SHORT):
        if step:
            out = out[:-step] * np.uint64(pow(BASE, 2 * length + 1, 1 << 64)) + out[step:]
            out ^= out >> np.uint64(32)
            length *= 2
    return out * np.uint64(BASE)


class Grams:
    """Where the q-grams of one length stand in some passages."""

    def __init__(self, q: int, items: np.ndarray, passages: list[np.ndarray]):
        self.q = q
        grams = [gram_hashes(passages[k], q) for k in items]
        every = np.concatenate(grams)
        order = np.argsort(every, kind="stable")
        self.item = np.repeat(items, [len(g) for g in grams])[order]
        self.at = np.concatenate([np.arange(len(g)) for g in grams])[order]
        self.grams, self.first, self.count = np.unique(every[order], return_index=True, return_counts=True)
        # A table by leading bits, one place in sixteen taken, rules most q-grams out.
        self.shift = np.uint64(64 - (16 * len(every) + 1024).bit_length())
        self.seen = np.zeros(1 << (64 - int(self.shift)), bool)
        self.seen[self.grams >> self.shift] = True


class Passages:
    """The q-grams of some benchmark passages, ready to be looked up."""

    def __init__(self, items: list[tuple[int, str]], max_edits: float):
        self.ids = np.array([i for i, _ in items], np.int64)
        chars, at = normal([t for _, t in items])
        self.chars = np.split(chars, at[1:-1])
        self.size = np.diff(at)
        # No more edits than leave at least two shared q-grams.
        self.edits = np.clip((self.size - 1) // SHORT - 1, 0, (self.size * max_edits).astype(np.int64))
        q = np.clip((self.size - 1) // (self.edits + 1), SHORT, Q)
        self.bound = np.maximum(self.size - q + 1 - self.edits * q, 1)
        long = self.size >= Q
        self.tables = [Grams(n, np.flatnonzero(long & (q == n)), self.chars) for n in np.unique(q[long]).tolist()]

    def regions(self, chars: np.ndarray, at: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """``(text, item, from, to)``: diagonals of texts that lie one after the
        other in ``chars`` and share enough q-grams with a passage."""
        for table in self.tables:
            if len(chars) >= table.q:
                yield from self._regions(table, chars, at)

    def _regions(self, table: Grams, chars: np.ndarray, at: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        hashes = gram_hashes(chars, table.q)
        near = np.flatnonzero(table.seen[hashes >> table.shift])
        found = np.minimum(np.searchsorted(table.grams, hashes[near]), len(table.grams) - 1)
        hit = table.grams[found] == hashes[near]
        near, found = near[hit], found[hit]
        text = np.searchsorted(at, near, side="right") - 1
        hit = near + table.q <= at[text + 1]
        near, found, text = near[hit], found[hit], text[hit]
        # One row for each place of the q-gram in the benchmark.
        times = table.count[found]
        row = np.repeat(table.first[found] - np.cumsum(times) + times, times) + np.arange(times.sum())
        item, text = table.item[row], np.repeat(text, times)
        # A passage with too few hits in the whole text has too few in any band.
        pairs, pair, n = np.unique(text * len(self.size) + item, return_inverse=True, return_counts=True)
        enough = n[pair] >= self.bound[item]
        item, text, pair = item[enough], text[enough], pair[enough]
        diagonal = np.repeat(near, times)[enough] - at[text] - table.at[row[enough]]
        band = (diagonal + self.size[item]) // (self.edits[item] + 1)  # not below 0
        keys, n = np.unique(np.concatenate([pair << 40 | band + 1, pair << 40 | band]), return_counts=True)
        which = pairs[keys >> 40] % len(self.size)
        for key in keys[n >= self.bound[which]].tolist():
            text, which = divmod(int(pairs[key >> 40]), len(self.size))
            step = int(self.edits[which]) + 1
            start = ((key & (1 << 40) - 1) - 1) * step - int(self.size[which])
            yield text, which, start, start + 2 * step - 1

    def distance(self, chars: np.ndarray, which: int, low: int, high: int) -> int:
        """Fewest edits that turn the passage into a part of the text whose
        alignment stays within the diagonals ``low`` to ``high``. Gives up with
        some number over the budget once that is spent."""
        passage, width = self.chars[which], high - low + 1
        padded = np.full(len(passage) + width, np.uint32(0xFFFFFFFF))
        start, end = max(low, 0), min(low + len(padded), len(chars))
        padded[start - low : max(end - low, start - low)] = chars[start:end]
        equal = np.lib.stride_tricks.sliding_window_view(padded, len(passage))[:width] == passage
        if equal.all(axis=1).any():
            return 0
        # Each edit also breaks at most four runs of four characters.
        fours = equal[:, 3:] & equal[:, 2:-1] & equal[:, 1:-2] & equal[:, :-3]
        if np.count_nonzero(fours.any(axis=0)) < len(passage) - 3 - 4 * self.edits[which]:
            return int(self.edits[which]) + 1
        column = np.arange(width)
        row = np.zeros(width, np.int64)
        for k, char in enumerate(passage):
            replaced = row + (padded[k : k + width] != char)
            np.minimum(replaced[:-1], row[1:] + 1, out=replaced[:-1])
            row = np.minimum.accumulate(replaced - column) + column
            if k % 8 == 7 and row.min() > self.edits[which]:
                break
        return int(row.min())

    def found_in(self, texts: list[str | None]) -> np.ndarray:
        """Rows ``(text, item)``, ascending, for each passage that a text holds;
        both are places in their lists."""
        chars, at = normal(texts)
        found = set()
        for text, which, low, high in self.regions(chars, at):
            if (text, which) not in found and self.distance(chars[at[text] : at[text + 1]], which, low, high) <= self.edits[which]:
                found.add((text, which))
        return np.array(sorted(found), np.int64).reshape(-1, 2)


def _blocks(benchmark: DataFrame, item_col: str, text_col: str) -> Iterator[list[tuple[int, str]]]:
    """The benchmark in bounded blocks, fetched one partition at a time."""
    rows = benchmark.select(F.col(item_col).cast("long"), F.col(text_col).cast("string")).where(F.length(F.trim(text_col)) >= Q)
    block, size = [], 0
    for item, text in rows.toLocalIterator():
        block.append((item, text))
        size += len(text)
        if size >= BLOCK_CHARS:
            yield block
            block, size = [], 0
    if block:
        yield block


def _searched(passages, text_col: str, clean: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text_col, TOGETHER):
                text, item = passages.value.found_in(part.column(text_col).to_pylist()).T
                if clean:
                    yield part.filter(pa.array(~np.isin(np.arange(len(part)), text)))
                else:
                    yield pa.RecordBatch.from_arrays(
                        [part.column(0).take(pa.array(text)), pa.array(passages.value.ids[item])], names=["doc_id", "item_id"]
                    )

    return run


def contaminated(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    item_col: str = "item_id", item_text_col: str = "text", max_edits: float = 0.1,
) -> DataFrame:
    """``(doc_id, item_id)`` for each benchmark passage that a document holds.

    A passage is held when a part of the text turns into all of it with edits
    to at most ``max_edits`` of its characters, after both are put in lower
    case and white space is made single. Documents are never paired with each
    other: the benchmark is sent to them in blocks of bounded size. For
    ``max_edits`` above a fifth, a passage of n characters may have n / 4 - 2 edits.

    Defined results: null and empty texts hold nothing; passages of fewer than
    8 characters, null ones too, are not looked for; repeated rows and ids
    give a result each; an empty benchmark gives an empty table.
    """
    context = docs.sparkSession.sparkContext
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    out = docs.sparkSession.createDataFrame([], "doc_id long, item_id long")
    for block in _blocks(benchmark, item_col, item_text_col):
        passages = context.broadcast(Passages(block, max_edits))
        out = out.union(rows.mapInArrow(_searched(passages, "text", clean=False), out.schema))
    return out


def decontaminated(
    docs: DataFrame, benchmark: DataFrame, text_col: str = "text",
    item_col: str = "item_id", item_text_col: str = "text", max_edits: float = 0.1,
) -> DataFrame:
    """The documents that hold no benchmark passage, with all their columns."""
    context = docs.sparkSession.sparkContext
    for block in _blocks(benchmark, item_col, item_text_col):
        passages = context.broadcast(Passages(block, max_edits))
        docs = docs.mapInArrow(_searched(passages, text_col, clean=True), docs.schema)
    return docs
