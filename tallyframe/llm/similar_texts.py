"""Groups of documents whose word n-grams overlap, by an exact Jaccard join.

All n-grams have one global order, that of their hashes. It is cut into
fragments, so a document is a row of segments, one for each fragment. Two sets
that are alike enough differ in fewer n-grams than there are fragments, hence
agree entirely in at least one of them: equal segments propose the pairs. Each
set needs only as many segments for this as can differ and one more, so it takes
its rarest ones, and those that a great many texts share seldom count. For
proposed documents the overlaps are then counted fragment by fragment and
summed for each pair, and the sums decide.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.llm.blocks import meeting_blocks
from tallyframe.llm.components import connected_components
from tallyframe.llm.store import saved
from tallyframe.llm.words import mixed, shingle_sets, slices
from tallyframe.operators.counting import heavy_hitters

#: Ratio of the largest to the smallest set size within a size class.
CLASS_RATIO = 1.5
#: n-grams whose partial overlaps are counted at a time.
FRAGMENT_WIDTH = 4096
BLOCK = 256
#: Tasks to which the rows of a very common segment are dealt, at most.
DEALT = 1000
#: Segments with at least these shares of all are known as frequent, and as very common.
FREQUENT, COMMON = 1 / 5000, 1 / 1000


def fragment_count(size_class: int, percent: int) -> int:
    """Fragments for sets of a size class.

    More than the n-grams in which two alike sets can differ; the spare ones
    make up for fragments in which a set happens to have no n-gram.
    """
    differ = int((100 - percent) / percent * CLASS_RATIO ** (size_class + 1))
    return differ + 1 + differ // 12 + (8 if differ > 3 else 24)


def segment_keys(grams: np.ndarray, percent: int) -> list[np.ndarray]:
    """One key for each segment of a set, equal for equal segments.

    A set takes part in its own size class and, if a smaller set could still
    be alike, in the class below; the keys of each class come apart.
    """
    if not len(grams):
        return []
    own = int(math.log(len(grams)) / math.log(CLASS_RATIO) + 1e-9)
    keys = []
    for size_class in {own, max(0, int(math.log(max(1, len(grams) * percent / 100)) / math.log(CLASS_RATIO) + 1e-9))}:
        n = np.uint64(fragment_count(size_class, percent))
        fragment = ((grams >> np.uint64(32)) * n) >> np.uint64(32)
        starts = np.append(0, np.flatnonzero(np.diff(fragment)) + 1)
        content = np.add.reduceat(mixed(grams + np.uint64(1)), starts)
        keys.append(mixed(content + fragment[starts] * np.uint64(0x9E3779B97F4A7C15) + np.uint64(size_class)))
    return keys


def _described(n: int, percent: int):
    schema = pa.schema([("doc", pa.int64()), ("text_key", pa.int64()), ("n_shingles", pa.int64()), ("content", pa.int64()), ("keys", pa.list_(pa.int64())), ("held", pa.list_(pa.int32()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                sets = shingle_sets(part.column("text"), n)
                keys = [segment_keys(s, percent) for s in sets]
                yield pa.RecordBatch.from_arrays([
                    part.column("doc"),
                    part.column("text_key"),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array(np.array([mixed(s).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)),
                    _lists([sum(map(len, k)) for k in keys], np.concatenate([np.zeros(0, np.uint64), *(c for k in keys for c in k)]).view(np.int64)),
                    _lists([len(k) for k in keys], np.array([len(c) for k in keys for c in k], np.int32)),
                ], schema=schema)

    return run


def _lists(sizes: list[int] | np.ndarray, values: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.append(0, np.cumsum(sizes)).astype(np.int32), pa.array(values))


def _rarest(frequent: np.ndarray, counts: np.ndarray, percent: int):
    """Keep of each set's ``keys`` the rarest, one more than can differ from an alike set.

    ``held`` tells how many keys each of its size classes has. Alike sets have a
    key in common, and fewer keys of either are rarer than the rarest of those, in an
    order that is the same for all sets; ``frequent`` keys, sorted, come last in it.
    """
    frequent, counts = np.append(frequent, 0), np.append(counts, 0)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, held = (batch.column(c).flatten().to_numpy() for c in ("keys", "held"))
            row = np.repeat(np.arange(len(batch)), batch.column("held").value_lengths().to_numpy())
            needed = batch.column("n_shingles").to_numpy()[row] * (100 - percent) // percent + 1
            at = np.searchsorted(frequent[:-1], keys)
            count = np.where(frequent[at] == keys, counts[at], 0)
            order = np.lexsort((keys, count, np.repeat(np.arange(len(held)), held)))
            rank = np.arange(len(keys)) - np.repeat(np.cumsum(held) - held, held)
            kept = np.bincount(row, np.minimum(held, needed), len(batch))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc"), batch.column("text_key"), _lists(kept, keys[order[rank < np.repeat(needed, held)]])],
                names=["doc", "text_key", "keys"],
            )

    return run


def alike(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Which pairs of sets have a Jaccard similarity of ``percent`` or more."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    grams, which, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = seen[which] > 1
    column = (np.cumsum(seen > 1) - 1)[which[shared]]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[shared][order]
    overlap = np.zeros((len(sets), len(sets)), np.float32)
    width = min(FRAGMENT_WIDTH, int(column[-1]) + 1 if len(column) else 1)
    cuts = np.searchsorted(column, np.arange(0, (int(column[-1]) if len(column) else 0) + width + 1, width))
    for k, (start, end) in enumerate(zip(cuts, cuts[1:], strict=False)):
        if end > start:
            fragment = np.zeros((len(sets), width), np.float32)
            fragment[owner[start:end], column[start:end] - k * width] = 1
            overlap += fragment @ fragment.T
    overlap = np.rint(overlap).astype(np.int64)
    union = sizes[:, None] + sizes[None, :] - overlap
    return (100 * overlap >= percent * union) & (union > 0)


def reached(linked: np.ndarray) -> np.ndarray:
    """The smallest row that each row reaches over links of a symmetric matrix."""
    low = np.full(len(linked), -1)
    for k in range(len(linked)):
        if low[k] < 0:
            inside = np.zeros(len(linked), bool)
            inside[k] = True
            front = inside.copy()
            while front.any():
                front = linked[front].any(axis=0) & ~inside
                inside |= front
            low[inside] = k
    return low


def _links_of_group(n: int, percent: int):
    def run(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        keys = group.column("node").to_numpy()
        keys, first = np.unique(keys, return_index=True)
        texts = group.column("text").take(pa.array(first)).combine_chunks()
        low = reached(alike(shingle_sets(texts, n), percent))
        tied = low != np.arange(len(low))
        return pa.table({"a": keys[tied], "b": keys[low[tied]]})

    return run


def _with_hubs(keyed: DataFrame, common: list[int]) -> DataFrame:
    """``(node, hub)``: the nodes of each key but the smallest, which is its hub.

    Keys that a large share of all rows hold are ``common``, a bounded list.
    Their rows are dealt to many tasks, and the smallest nodes found there are
    compared afterwards, so no task receives all rows of such a key.
    """
    is_common = F.col("key").isin(common)
    deal = F.when(is_common, F.pmod(F.xxhash64(F.lit(5), "node"), F.lit(DEALT))).otherwise(0)
    found = (
        keyed.withColumn("deal", deal)
        .withColumn("hub", F.min("node").over(Window.partitionBy("key", "deal")))
        .select("node", "hub", F.when(is_common, F.col("key")).alias("common"))
        .where("node <> hub or common is not null")
    )
    found = saved(found.distinct(), "proposed")
    lowest = found.where("common is not null").groupBy("common").agg(F.min("hub").alias("lowest"))
    hub = F.coalesce("lowest", "hub").alias("hub")
    return found.join(F.broadcast(lowest), "common", "left").select("node", hub).where("node <> hub").distinct()


def _met_before(cells: DataFrame) -> DataFrame:
    """Add ``settled``: whether a node belongs to the largest part of its hub's
    group that shares a smaller hub too, where its nodes all meet."""
    cells = saved(cells.withColumn("first", F.min("hub").over(Window.partitionBy("node"))), "cells")
    parts = cells.where("first < hub").groupBy("hub", "first").agg(F.count("*").alias("n"))
    largest = parts.groupBy("hub").agg(F.max(F.struct("n", "first"))["first"].alias("part"))
    return cells.join(largest, "hub", "left").withColumn("settled", F.col("first").eqNullSafe(F.col("part"))).drop("first", "part")


def similar_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", n: int = 5, percent: int = 80) -> DataFrame:
    """``(doc_id, text_key, n_shingles, component_id, first_key)`` for each row.

    ``component_id`` is the smallest id that a document reaches over links,
    itself included; documents link when the Jaccard similarity of their sets
    of distinct ``n``-word runs is ``percent`` or more. ``text_key`` is
    ``xxhash64`` of the text and ``first_key`` that of the document to keep.

    Defined results: null and blank texts have empty sets and link with
    nothing; a text of fewer than ``n`` words is one run; repeated rows link;
    rows with a null id come last, so their group takes its smallest real id,
    or null if it has none. Other columns of ``docs`` are ignored. Equal sets
    are joined as one, so copies are never paired with each other, and a group
    of many near copies is worked on in pairs of bounded blocks.
    """
    last = F.lit((1 << 63) - 1)
    rows = docs.select(
        F.coalesce(F.col(id_col).cast("long"), last).alias("doc"),
        F.xxhash64(F.coalesce(F.col(text_col), F.lit(""))).alias("text_key"),
        F.col(text_col).alias("text"),
    )
    table = saved(
        rows.mapInArrow(_described(n, percent), "doc long, text_key long, n_shingles long, content long, keys array<long>, held array<int>"),
        "shingles",
    )
    contents = saved(
        table.where("n_shingles > 0").groupBy("content", "n_shingles").agg(F.min(F.struct("doc", "text_key")).alias("first"))
        .select("content", "n_shingles", F.col("first.doc").alias("doc"), F.col("first.text_key").alias("text_key")),
        "contents",
    )
    frequent = heavy_hitters(table.select(F.explode("keys").alias("key")), "key", FREQUENT).orderBy("key").toArrow()
    frequent, counts = frequent.column("key").to_numpy(), frequent.column("cnt").to_numpy()
    keyed = (
        table.select("doc", "text_key", "n_shingles", "keys", "held")
        .mapInArrow(_rarest(frequent, counts, percent), "doc long, text_key long, keys array<long>")
        .join(contents.select("doc", "text_key"), ["doc", "text_key"], "left_semi")
        .select(F.explode("keys").alias("key"), F.col("text_key").alias("node"))
    )
    n_keys = table.agg(F.coalesce(F.sum(F.size("keys")), F.lit(0))).first()[0]
    met = _with_hubs(keyed, frequent[counts >= COMMON * n_keys].tolist())
    cells = met.union(met.select(F.col("hub").alias("node"), "hub").distinct()).join(
        contents.select("doc", F.col("text_key").alias("node")), "node"
    )
    blocks = meeting_blocks(_met_before(cells), ["hub"], "node", BLOCK, "settled")
    texts = rows.select("doc", F.col("text_key").alias("node"), "text")
    links = (
        blocks.join(texts, ["doc", "node"])
        .select("hub", "block_a", "block_b", "node", "text")
        .groupBy("hub", "block_a", "block_b")
        .applyInArrow(_links_of_group(n, percent), "a long, b long")
    )
    parts = connected_components(links)
    named = contents.join(parts, contents["text_key"] == parts["node"], "left").withColumn(
        "component", F.coalesce("component", "text_key")
    )
    firsts = named.groupBy("component").agg(F.min(F.struct("doc", "text_key")).alias("lowest"))
    labels = named.join(firsts, "component").select("content", "n_shingles", "lowest")
    own = F.struct("doc", "text_key")
    return table.drop("keys", "held").join(labels, ["content", "n_shingles"], "left").select(
        F.nullif("doc", last).alias(id_col),
        "text_key",
        "n_shingles",
        F.nullif(F.coalesce("lowest", own)["doc"], last).alias("component_id"),
        F.coalesce("lowest", own)["text_key"].alias("first_key"),
    )


def one_of_each_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", n: int = 5, percent: int = 80) -> DataFrame:
    """Keep one document of each group of similar ones: that of the smallest id.

    All columns stay. Documents without words are in no group and all stay; of
    rows that repeat id and text one stays.
    """
    groups = similar_groups(docs, id_col, text_col, n, percent)
    kept = groups.where(F.col(id_col).eqNullSafe(F.col("component_id")) & (F.col("text_key") == F.col("first_key")))
    # Null ids become the last one, so that both the join and what follows keep the rows where they are.
    number = F.coalesce(F.col(id_col).cast("long"), F.lit((1 << 63) - 1)).alias("id")
    kept = kept.select(number, F.col("text_key").alias("key")).distinct()
    text = F.coalesce(F.col(text_col), F.lit(""))
    keyed = docs.select(F.struct("*").alias("row"), number, F.xxhash64(text).alias("key"), (F.trim(text) == "").alias("blank"))
    joined = keyed.join(kept, ["id", "key"], "left_semi")
    return joined.where("not blank").dropDuplicates(["id", "key"]).union(joined.where("blank")).select("row.*")
