"""Near copies among embedding vectors, by an index of pivot permutations.

A vector is described by the reference points nearest to it. Each point has an
inverted list of the vectors that name it, by label. Vectors that meet in a
list and share enough of their points are compared; a pair is looked at only
in the list of the smallest point that both name, so it counts once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.blocks import meeting_blocks
from tallyframe.llm.components import connected_components
from tallyframe.llm.similar_texts import reached
from tallyframe.llm.store import saved

BLOCK = 256


def matrix(vectors: pa.Array) -> np.ndarray:
    """Rows of equal length as doubles of norm 1."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    rows = np.asarray(vectors.flatten(), np.float64).reshape(len(vectors), -1)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def reference_points(sample: np.ndarray, most: int) -> np.ndarray:
    """Up to ``most`` rows of the sample, none close to another: points within
    one cluster of near copies would tell its members apart by chance."""
    kept = sample[:0]
    for row in sample:
        if len(kept) < most and (kept @ row < 0.8).all():
            kept = np.vstack([kept, row])
    return kept


def _nearest(points, named: int):
    def run(batches):
        for batch in batches:
            near = np.zeros((0, named), np.int64)
            if len(batch):
                close = matrix(batch.column("vector")) @ points.value.T
                near = np.argsort(-close, axis=1, kind="stable")[:, :named]
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(near) + 1) * near.shape[1], pa.int32()), pa.array(near.ravel(), pa.int32()))
            yield batch.append_column("points", lists)

    return run


def _linked(similarity: float, shared: int, n_points: int):
    """Links within one inverted list, or between two of its blocks: for each
    vector the rows that it links with, and a neighbour to reach them by."""

    def run(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        point = group.column("point")[0].as_py()
        nodes, rows, block = (group.column(c).to_numpy() for c in ("node", "n_rows", "own_block"))
        vectors = matrix(group.column("vector"))
        lists = np.asarray(group.column("points").combine_chunks().flatten()).reshape(len(nodes), -1)
        names = np.zeros((len(nodes), n_points), np.float32)
        names[np.arange(len(nodes))[:, None], lists] = 1
        linked = vectors @ vectors.T >= similarity
        linked &= names @ names.T >= shared
        linked &= names[:, :point] @ names[:, :point].T == 0
        if group.column("block_a")[0] != group.column("block_b")[0]:
            linked &= block[:, None] != block
        np.fill_diagonal(linked, False)
        some = linked.any(axis=1)
        return pa.table({"a": nodes[some], "b": nodes[reached(linked)][some], "links": (linked @ rows)[some].astype(np.int64)})

    return run


def near_vectors(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
    similarity: float = 0.98, n_points: int = 256, named: int = 8, shared: int = 2,
) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for each row.

    Vectors with equal labels link when their cosine, in doubles, is
    ``similarity`` or more. ``n_links`` counts the other rows linked directly,
    ``component_id`` is the smallest id reachable, and the row with that id is
    ``kept``. The reference points are ``n_points`` of at most eight times as
    many distinct vectors, picked by hash; every vector is indexed by the ``named`` nearest. More names find
    more of the pairs, ``shared`` names in common are asked of one.

    Defined results: a vector that is null, zero or holds a null or non-finite
    part, and one without a label, links with nothing. So do vectors of
    different lengths. Equal vectors are indexed once and link with each other,
    repeated rows too. Null ids are never the smallest unless alone. Large
    lists are compared in pairs of bounded blocks.
    """
    last = F.lit((1 << 63) - 1)
    vector = F.col(vector_col).cast("array<double>")
    norm = F.aggregate(vector, F.lit(0.0), lambda total, x: total + x * x)
    sound = F.coalesce(F.col(label_col).isNotNull() & (norm > 0) & (norm < float("inf")) & ~F.isnan(norm), F.lit(False))
    table = saved(
        vectors.select(
            F.coalesce(F.col(id_col).cast("long"), last).alias("id"),
            F.when(sound, F.col(label_col).cast("string")).alias("label"),
            F.when(sound, vector).alias("vector"),
        ).withColumn("node", F.when(F.col("vector").isNotNull(), F.xxhash64("label", "vector"))),
        "vectors",
    )
    distinct = saved(
        table.where("node is not null").groupBy("node", "label", "vector").agg(F.count("*").alias("n_rows"), F.min("id").alias("first")),
        "distinct-vectors",
    )
    links = None
    sizes = [r[0] for r in distinct.select(F.size("vector")).distinct().collect()]
    for size in sizes:
        of_size = distinct.where(F.size("vector") == size)
        picked = [r["vector"] for r in of_size.orderBy(F.xxhash64(F.lit(3), "node")).select("vector").limit(8 * n_points).collect()]
        points = reference_points(matrix(pa.array(picked, pa.list_(pa.float64()))), n_points)
        named_here = min(named, len(points))
        described = of_size.select("node", "label", "vector", "n_rows").mapInArrow(
            _nearest(vectors.sparkSession.sparkContext.broadcast(points), named_here),
            "node long, label string, vector array<double>, n_rows long, points array<int>",
        )
        lists = saved(described, "pivot-lists").withColumn("point", F.explode("points"))
        found = (
            meeting_blocks(lists, ["label", "point"], "node", BLOCK)
            .groupBy("label", "point", "block_a", "block_b")
            .applyInArrow(_linked(similarity, min(shared, named_here), len(points)), "a long, b long, links long")
        )
        links = found if links is None else links.union(found)
    if links is None:
        links = vectors.sparkSession.createDataFrame([], "a long, b long, links long")
    links = saved(links, "vector-links")
    named_rows = (
        distinct.select("node", "n_rows", "first")
        .join(links.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links")), "node", "left")
        .join(connected_components(links), "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
    )
    firsts = named_rows.groupBy("component").agg(F.min("first").alias("lowest"))
    labels = named_rows.join(firsts, "component").select(
        "node", (F.col("n_rows") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), "lowest"
    )
    component = F.nullif(F.coalesce("lowest", "id"), last)
    return table.select("id", "node").join(labels, "node", "left").select(
        F.nullif("id", last).alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"), F.nullif("id", last).eqNullSafe(component).alias("kept"),
    )
