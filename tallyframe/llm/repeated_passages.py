"""Remove passages that the corpus holds before, by a sparse suffix array.

Any LENGTH bytes hold one anchor: the place whose next GRAM bytes have the
smallest hash. Equal passages have equal anchors, so only anchors that occur
twice matter. The text around each of them is sorted, outwards from the anchor.
Tasks sort runs, exchange them front-coded, each string as the length of the
prefix it shares with the one before and the rest, and merge them with a loser
tree that compares strings only beyond the prefix they are known to share.
Neighbours in that order are then compared passage by passage.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.llm.store import saved
from tallyframe.llm.words import BASE, INVERSE, flat_bytes, mixed, powers, slices

LENGTH, GRAM = 100, 24
#: Places that the anchor of a passage can have in it.
PLACES = LENGTH - GRAM + 1
WIDTH = LENGTH + PLACES - 1
BYTES = mixed(np.arange(1, 257, dtype=np.uint64))
#: Strings that one task merges, about, and passages compared at a time.
MERGED, COMPARED = 150_000, 20_000


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """A hash for each run of GRAM bytes."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTES[data] * powers(BASE, len(data)), out=sums[1:])
    return mixed((sums[GRAM:] - sums[:-GRAM]) * powers(INVERSE, len(data))[: len(data) - GRAM + 1])


def anchors(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchors of texts that lie one after the other in ``data``: place, text,
    hash, and the least and most bytes that a passage with it starts before it."""
    none = np.zeros(0, np.int64)
    if len(data) < LENGTH:
        return none, none, none.astype(np.uint64), none, none
    hashes = gram_hashes(data)
    # Hash first, then place: of equal ones the leftmost counts.
    ranked = (hashes >> np.uint64(30) << np.uint64(30)) | np.arange(len(hashes), dtype=np.uint64)
    blocks = np.full(-(-len(ranked) // PLACES) * PLACES, np.uint64(2**64 - 1))
    blocks[: len(ranked)] = ranked
    blocks = blocks.reshape(-1, PLACES)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(data) - LENGTH + 1
    place = (np.minimum(behind[:n], ahead[PLACES - 1 : PLACES - 1 + n]) & np.uint64(2**30 - 1)).astype(np.int64)
    text = np.repeat(np.arange(len(at) - 1), np.diff(at))[:n]
    starts = np.flatnonzero(np.arange(n) + LENGTH <= at[1:][text])
    if not len(starts):
        return none, none, none.astype(np.uint64), none, none
    place, text = place[starts], text[starts]
    first = np.append(0, np.flatnonzero(np.diff(place)) + 1)
    last = np.append(first[1:], len(place)) - 1
    return place[first], text[first], hashes[place[first]], place[first] - starts[last], place[first] - starts[first]


def _anchor_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            data, at = flat_bytes(part.column("text"))
            place, text, hashes, _, _ = anchors(data, at)
            yield pa.RecordBatch.from_arrays([
                pa.array(part.column("text_key").to_numpy()[text]), pa.array(hashes.view(np.int64)), pa.array(place - at[text]),
            ], names=["text_key", "anchor", "place"])


def front_coded(strings: np.ndarray) -> tuple[bytes, bytes]:
    """Sorted strings (rows of bytes) as shared prefix lengths and the rests."""
    shared = np.zeros(len(strings), np.uint8)
    differ = strings[1:] != strings[:-1]
    shared[1:] = np.where(differ.any(axis=1), differ.argmax(axis=1), WIDTH)
    return shared.tobytes(), strings[np.arange(WIDTH) >= shared[:, None]].tobytes()


def _sorted_runs(n_parts: int):
    """Each task's strings around repeated anchors, sorted, a run for each part."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                data, at = flat_bytes(part.column("text"))
                place, text, hashes, least, most = anchors(data, at)
                wanted = part.column("places")
                repeated = np.repeat(at[:-1], np.diff(wanted.offsets.to_numpy())) + wanted.flatten().to_numpy()
                kept = np.isin(place, repeated)
                place, text, hashes, least, most = (x[kept] for x in (place, text, hashes, least, most))
                columns = np.concatenate([np.arange(LENGTH), -np.arange(1, PLACES)])
                where = place[:, None] + columns
                inside = (where >= at[text][:, None]) & (where < at[text + 1][:, None])
                strings = np.where(inside, data[np.clip(where, 0, len(data) - 1)], 0).astype(np.uint8) if len(data) else np.zeros((0, WIDTH), np.uint8)
                to = (hashes % np.uint64(n_parts)).astype(np.int64)
                order = np.lexsort((np.ascontiguousarray(strings).view(f"S{WIDTH}").ravel(), to)) if len(to) else to
                cuts = np.append(0, np.flatnonzero(np.diff(to[order])) + 1) if len(to) else to
                rows = []
                docs, keys = part.column("doc").to_numpy(), part.column("text_key").to_numpy()
                for start, end in zip(cuts, np.append(cuts[1:], len(order)), strict=True):
                    chosen = order[start:end]
                    about = np.stack([docs[text[chosen]], keys[text[chosen]], place[chosen] - at[text[chosen]], least[chosen], most[chosen]], axis=1)
                    rows.append((int(to[chosen[0]]), *front_coded(strings[chosen]), about.astype("<i8").tobytes()))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r[k] for r in rows], kind) for k, kind in enumerate((pa.int64(), pa.binary(), pa.binary(), pa.binary()))],
                    names=["part", "shared", "rests", "about"],
                )

    return run


def merged(runs: list[tuple[bytes, bytes]]) -> tuple[list[int], list[int], list[bytes]]:
    """Merge front-coded runs: the run that each string comes from, the length
    of the prefix that it shares with the one before, and the strings.

    ``known`` is the prefix length that a run's next string shares with the
    last winner it was compared with; the longer one is smaller, and only equal
    ones need a look at the strings, beyond that length.
    """
    n = 1 << max(len(runs) - 1, 0).bit_length()
    strings, known, at, rest_at = [b""] * n, [-1] * n, [0] * n, [0] * n

    def advance(k: int) -> None:
        shared, rests = runs[k]
        if at[k] == len(shared):
            known[k] = -1
            return
        length = shared[at[k]]
        at[k] += 1
        end = rest_at[k] + WIDTH - length
        strings[k] = strings[k][:length] + rests[rest_at[k] : end]
        rest_at[k], known[k] = end, length

    def loses(a: int, b: int) -> bool:
        """Whether a comes after b; the loser learns what it shares with the winner."""
        if known[a] != known[b]:
            return known[a] < known[b]
        length = known[a]
        if length < 0 or length == WIDTH:
            return a > b
        x, y = int.from_bytes(strings[a][length:]), int.from_bytes(strings[b][length:])
        shared = WIDTH - ((x ^ y).bit_length() + 7) // 8
        after = x > y or (x == y and a > b)
        known[a if after else b] = shared
        return after

    for k in range(len(runs)):
        advance(k)
    losers, winners = [0] * n, [0] * n + list(range(n))
    for node in range(n - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (b, a) if loses(a, b) else (a, b)
    best = winners[1] if n > 1 else 0
    sources, prefixes, out = [], [], []
    while known[best] >= 0:
        sources.append(best)
        prefixes.append(known[best])
        out.append(strings[best])
        advance(best)
        node = (n + best) >> 1
        while node:
            if loses(best, losers[node]):
                best, losers[node] = losers[node], best
            node >>= 1
    return sources, prefixes, out


def covered(strings: np.ndarray, about: np.ndarray) -> np.ndarray:
    """Rows (doc, text_key, start, end) of passages that also start earlier.

    ``strings`` are whole groups of equal anchors; ``about`` has document, text,
    anchor and the least and most bytes before it for each of them.
    """
    order = np.lexsort((about[:, 2], about[:, 0]))
    strings, about = strings[order], about[order]
    line = np.concatenate([strings[:, :LENGTH - 1 : -1], strings[:, :LENGTH]], axis=1)  # in text order
    sums = np.zeros((len(line), WIDTH + 1), np.uint64)
    np.cumsum(BYTES[line] * powers(BASE, WIDTH), axis=1, out=sums[:, 1:])
    before = np.arange(PLACES - 1, -1, -1)  # bytes between a passage's start and its anchor
    hashes = mixed((sums[:, LENGTH:] - sums[:, :PLACES]) * powers(INVERSE, PLACES))
    row, column = np.nonzero((before >= about[:, 3:4]) & (before <= about[:, 4:5]))
    found = hashes[row, column]
    by_hash = np.argsort(found, kind="stable")  # the earliest of each passage first
    new = np.append(True, np.diff(found[by_hash]) != 0)
    first = np.empty(len(found), np.int64)
    first[by_hash] = by_hash[np.flatnonzero(new)][np.cumsum(new) - 1]
    start = about[row, 2] - before[column]
    again = (about[row, 0] != about[row[first], 0]) | (start != start[first])
    row, start = row[again], start[again]
    if not len(row):
        return np.zeros((0, 4), np.int64)
    begins = np.flatnonzero(np.append(True, (np.diff(row) != 0) | (np.diff(start) != 1)))
    ends = np.append(begins[1:], len(row)) - 1
    return np.stack([about[row[begins], 0], about[row[begins], 1], start[begins], start[ends] + LENGTH], axis=1)


def repeated_whole(string: np.ndarray, about: np.ndarray) -> np.ndarray:
    """Which rows have an earlier one with the same string and as many bytes
    before the anchor, so that each of their passages also starts earlier.

    ``string`` numbers the different strings. A passage that very many texts
    share thus leaves one row to compare with others.
    """
    order = np.lexsort((about[:, 2], about[:, 0], about[:, 4], about[:, 3], string))
    same = np.stack([string, about[:, 3], about[:, 4]], axis=1)[order]
    new = np.append(True, (same[1:] != same[:-1]).any(axis=1))[: len(order)]
    first = order[np.flatnonzero(new)][np.cumsum(new) - 1]
    again = np.zeros(len(order), bool)
    again[order] = (about[order][:, [0, 2]] != about[first][:, [0, 2]]).any(axis=1)
    return again


def _merge_part(group: pa.Table) -> pa.Table:
    runs = list(zip(*(group.column(c).to_pylist() for c in ("shared", "rests")), strict=True))
    sources, prefixes, strings = merged(runs)
    about = [np.frombuffer(x, "<i8").reshape(-1, 5) for x in group.column("about").to_pylist()]
    sources = np.array(sources)
    rows = np.empty((len(sources), 5), np.int64)
    for k, part in enumerate(about):
        rows[sources == k] = part
    prefixes = np.array(prefixes, np.int64)
    again = repeated_whole(np.cumsum(prefixes < WIDTH), rows)
    twins, kept = rows[again], np.flatnonzero(~again)
    out = [np.stack([twins[:, 0], twins[:, 1], twins[:, 2] - twins[:, 4], twins[:, 2] - twins[:, 3] + LENGTH], axis=1)]
    group = np.cumsum(prefixes < GRAM)[kept]
    groups, start = np.append(np.flatnonzero(np.diff(group, prepend=-1)), len(kept)), 0
    while start < len(kept):
        end = int(groups[min(np.searchsorted(groups, start + COMPARED), len(groups) - 1)])
        chosen = kept[start:end]
        out.append(covered(np.frombuffer(b"".join([strings[k] for k in chosen.tolist()]), np.uint8).reshape(-1, WIDTH), rows[chosen]))
        start = end
    found = np.concatenate(out)
    return pa.table({name: found[:, k] for k, name in enumerate(("doc", "text_key", "start", "end"))})


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut the repeated spans out of each text."""
    for batch in batches:
        for part in slices(batch, "text"):
            rows = []
            texts, spans, copies = (part.column(c).to_pylist() for c in ("text", "spans", "is_copy"))
            for text, found, copy in zip(texts, spans, copies, strict=True):
                data = (text or "").encode("utf-8", "surrogatepass")
                kept, end, n = [], 0, 0
                for span in [(0, len(data))] if copy and len(data) >= LENGTH else sorted((s["start"], s["end"]) for s in found or ()):
                    if span[0] > end or not n:
                        kept.append(data[end : span[0]])
                        n += 1
                    end = max(end, span[1])
                kept = b"".join([*kept, data[end:]])
                rows.append((len(data), len(data) - len(kept), n, kept))
            yield pa.RecordBatch.from_arrays([
                part.column("doc"), *(pa.array([r[k] for r in rows], pa.int64()) for k in range(3)), pa.array([r[3] for r in rows], pa.binary()),
            ], names=["doc", "n_bytes", "n_removed", "n_spans", "kept"])


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, n_bytes, n_removed, n_spans, kept)`` for each row.

    A byte is removed if it lies in LENGTH bytes of UTF-8 that also start
    earlier: in a document of smaller id, or before in the same one. ``kept``
    holds the bytes that remain; a cut may fall inside a character.

    Defined results: null and empty texts stay empty; texts shorter than LENGTH
    stay whole. Rows with a null id are one last document. Rows that share an
    id are laid over each other: equal places are not earlier, so a repeated
    row removes nothing from its twin. Whole copies are told by their text's
    hash and are not searched again.
    """
    last = F.lit((1 << 63) - 1)
    rows = docs.select(
        F.coalesce(F.col(id_col).cast("long"), last).alias("doc"),
        F.xxhash64(F.coalesce(F.col(text_col), F.lit(""))).alias("text_key"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"),
    )
    firsts = saved(rows.groupBy("text_key").agg(F.min("doc").alias("doc")), "texts")
    place = F.xxhash64("text_key", "place")
    same = Window.partitionBy("anchor")
    repeated = (
        rows.select("text_key", "text").mapInArrow(_anchor_rows, "text_key long, anchor long, place long")
        .withColumn("at", place)
        .withColumn("again", F.min("at").over(same) != F.max("at").over(same))
        .where("again")
        .groupBy("text_key").agg(F.collect_set("place").alias("places"))
    )
    repeated = saved(repeated, "anchors")
    n = repeated.agg(F.coalesce(F.sum(F.size("places")), F.lit(0))).first()[0]
    n_parts = max(1, -(-n // MERGED))
    runs = (
        rows.join(repeated.join(firsts, "text_key"), ["text_key", "doc"]).select("doc", "text_key", "text", "places").dropDuplicates(["doc", "text_key"])
        .mapInArrow(_sorted_runs(n_parts), "part long, shared binary, rests binary, about binary")
    )
    spans = runs.groupBy("part").applyInArrow(_merge_part, "doc long, text_key long, start long, end long")
    spans = spans.groupBy("doc", "text_key").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    known = firsts.withColumn("is_first", F.lit(True)).join(spans, ["doc", "text_key"], "left")
    joined = rows.join(known, ["doc", "text_key"], "left").select("doc", "text", "spans", F.col("is_first").isNull().alias("is_copy"))
    cut = joined.mapInArrow(_without, "doc long, n_bytes long, n_removed long, n_spans long, kept binary")
    return cut.select(F.nullif("doc", last).alias(id_col), "n_bytes", "n_removed", "n_spans", "kept")
