"""Rank documents for queries by the terms they share.

Documents that hold the same terms of a query form a group, named by a bitmap of
those terms. No document can score more than the sum of the best scores of its
group's terms, so groups are looked at from the highest such sum down, and the
search ends when the next group cannot reach the documents found.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tallyframe.llm.store import saved
from tallyframe.llm.words import flat_bytes, hashes_of, slices

#: Bytes that belong to terms: ASCII letters and digits, and all of other characters.
TERM_BYTES = np.zeros(256, bool)
TERM_BYTES[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
#: Bytes of query text that one pass over the documents answers.
BLOCK_BYTES = 1 << 20
#: Documents that a task ranks together, and groups of them that it scores at a time.
TOGETHER, GROUPS = 4096, 64
#: The best of so many parts are found before those of a whole query.
PARTS = 64

#: The same ranking for each row of ``benchmark``, over all pairs.
RANKED_DOCUMENTS_SQL = r"""
with terms as (
    select doc_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) as term
    from documents
),
sizes as (select doc_id, count(*) as n from terms group by doc_id),
totals as (select count(*) as docs, sum(n)::bigint as words from sizes),
counts as (select doc_id, term, count(*) as tf from terms group by doc_id, term),
weights as (
    select term, floor(1000 * ln((2 * any_value(docs) + 2)::double / (2 * count(*) + 1)::double))::bigint as w
    from counts, totals group by term
),
asked as (
    select distinct item_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) as term
    from benchmark
),
scored as (
    select item_id, doc_id, sum(w * ((1000000000 * tf) // (1000 * tf + 8 * (10 + (90 * n * docs) // words))))::bigint as score
    from asked join weights using (term) join counts using (term) join sizes using (doc_id), totals
    group by item_id, doc_id
),
ranked as (select *, row_number() over (partition by item_id order by score desc, doc_id)::int as rank from scored where score > 0)
select item_id, rank, doc_id, score from ranked where rank <= 10
"""


def term_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all terms in order, and where each text's terms start, with a
    last entry for the end."""
    data, at = flat_bytes(texts)
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(len(at), np.int64)
    inside = TERM_BYTES[data]
    begins = np.ones(len(data) + 1, bool)
    begins[1:-1] = ~inside[:-1]
    begins[at] = True
    starts = np.flatnonzero(inside & begins[:-1])
    ends = np.flatnonzero(inside & (begins[1:] | np.append(~inside[1:], True))) + 1
    return hashes_of(data, starts, ends).view(np.int64), np.searchsorted(starts, at)


class Queries:
    """The distinct terms of some queries, and which of them each query asks for."""

    def __init__(self, ids: list, texts: list[str | None]):
        terms, at = term_hashes(pa.array(texts, pa.string()))
        asked: dict = {}
        for query, start, end in zip(ids, at[:-1].tolist(), at[1:].tolist(), strict=True):
            asked[query] = np.union1d(asked.get(query, terms[:0]), terms[start:end])
        self.ids = list(asked)
        self.terms = np.unique(terms)
        self.asked = [np.searchsorted(self.terms, t) for t in asked.values()]


def _postings(queries: Broadcast):
    """Each document's length in terms, and the asked terms it holds with their counts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = queries.value.terms
        for batch in batches:
            for part in slices(batch, "text"):
                terms, at = term_hashes(part.column("text"))
                sizes = np.diff(at)
                places = np.minimum(np.searchsorted(asked, terms), max(len(asked) - 1, 0))
                known = asked[places] == terms if len(asked) else np.zeros(len(terms), bool)
                held = np.repeat(np.arange(len(sizes)), sizes)[known] * max(len(asked), 1) + places[known]
                held, n = np.unique(held, return_counts=True)
                text, term = np.divmod(held, max(len(asked), 1))
                offsets = pa.array(np.searchsorted(text, np.arange(len(sizes) + 1)), pa.int32())
                lists = [pa.ListArray.from_arrays(offsets, pa.array(x.astype(np.int32))) for x in (term, n)]
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(sizes), *lists], names=["id", "n", "terms", "counts"])

    return run


class Ranking:
    """The best documents of one query so far."""

    def __init__(self, asked: np.ndarray, weights: np.ndarray, k: int):
        self.asked, self.weights, self.k = asked, weights[asked], k
        self.ids, self.scores = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def look_at(self, ids: np.ndarray, doc: np.ndarray, term: np.ndarray, worth: np.ndarray) -> None:
        """Rank some documents. Posting j says that document ``doc[j]`` holds
        the query's term number ``term[j]``, which counts ``worth[j]`` times its weight."""
        held = np.zeros((len(ids), -(-len(self.asked) // 64) * 64), bool)
        held[doc, term] = True
        masks = np.packbits(held, axis=1).view(np.uint64)
        masks, group = np.unique(masks if masks.shape[1] > 1 else masks[:, 0], axis=0, return_inverse=True)
        group = group.ravel()
        best = np.zeros(held.shape[1], np.int64)
        np.maximum.at(best, term, worth * self.weights[term])
        bound = np.unpackbits(masks.reshape(len(masks), -1).view(np.uint8), axis=1) @ best
        order = np.argsort(-bound, kind="stable")
        for start in range(0, len(order), GROUPS):
            least = self.scores[-1] if len(self.scores) == self.k else 1
            now = np.zeros(len(masks), bool)
            now[order[start : start + GROUPS]] = True
            now &= bound >= least
            if not now.any():
                break
            of_these = now[group][doc]
            scores = np.zeros(len(ids), np.int64)
            np.add.at(scores, doc[of_these], (worth * self.weights[term])[of_these])
            found = np.flatnonzero(scores >= least)
            found_ids, found_scores = np.append(self.ids, ids[found]), np.append(self.scores, scores[found])
            top = np.lexsort((found_ids, -found_scores))[: self.k]
            self.ids, self.scores = found_ids[top], found_scores[top]


def _ranked(queries: Broadcast, weights: np.ndarray, docs: int, words: int, k: int):
    """The best ``k`` documents of each query among those of one task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rankings = [Ranking(asked, weights, k) for asked in queries.value.asked]
        for batch in batches:
            for start in range(0, len(batch), TOGETHER):
                part = batch.slice(start, TOGETHER)
                lists = part.column("terms")
                doc = np.repeat(np.arange(len(part)), np.diff(lists.offsets.to_numpy()))
                term, tf = lists.flatten().to_numpy(), part.column("counts").flatten().to_numpy().astype(np.int64)
                length = 10 + 90 * part.column("n").to_numpy() * docs // max(words, 1)
                worth = 1_000_000_000 * tf // (1000 * tf + 8 * length[doc])
                by_term = np.argsort(term, kind="stable")
                doc, worth = doc[by_term], worth[by_term]
                first = np.searchsorted(term[by_term], np.arange(len(weights) + 1))
                ids = part.column("id").to_numpy()
                for ranking in rankings:
                    begin, sizes = first[ranking.asked], np.diff(first)[ranking.asked]
                    if sizes.any():
                        at = np.repeat(begin - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
                        ranking.look_at(ids, doc[at], np.repeat(np.arange(len(sizes)), sizes), worth[at])
        query = np.repeat(np.arange(len(rankings)), [len(r.ids) for r in rankings])
        ids, scores = (np.concatenate([getattr(r, c) for r in rankings]) for c in ("ids", "scores"))
        yield pa.RecordBatch.from_arrays([pa.array(query), pa.array(ids), pa.array(scores)], names=["query", "id", "score"])

    return run


def _best(found: DataFrame, k: int, *groups: str) -> DataFrame:
    best = Window.partitionBy("query", *groups).orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def ranked_documents(
    docs: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text", query_col: str = "item_id", query_text_col: str = "text"
) -> DataFrame:
    """``(item_id, rank, doc_id, score)``: the ``k`` documents that score highest
    for each query, from rank 1, equal scores by ascending document id.

    Terms are runs of ASCII letters, digits and all characters beyond ASCII;
    A to Z count as a to z. A document scores more for terms that are rare among
    the documents and that it repeats, and less the longer it is.

    Queries are answered in blocks of about a megabyte of text. Each block reads
    the documents once; its distinct terms are all that is sent to every task.

    Defined results: texts that are null or hold no term are found by nothing and
    find nothing. Rows with equal query ids are one query, null included. Repeated
    documents count each time and are ranked each on their own; null ids come last
    among equal scores. Documents that score 0 are left out.
    """
    spark, last = docs.sparkSession, (1 << 63) - 1
    texts = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(last)).alias("id"), F.col(text_col).alias("text"))
    asked = queries.select(F.col(query_col).alias("query"), F.col(query_text_col).alias("text")).distinct()
    n_blocks = -(-(asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES)
    kind, found = queries.schema[query_col].dataType, []
    for block in range(n_blocks):
        rows = asked.where(F.pmod(F.xxhash64("query"), F.lit(n_blocks)) == block).collect()
        sent = spark.sparkContext.broadcast(Queries([r["query"] for r in rows], [r["text"] for r in rows]))
        postings = saved(texts.mapInArrow(_postings(sent), "id long, n long, terms array<int>, counts array<int>"), "postings")
        n_docs, n_words = postings.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
        weights = np.zeros(len(sent.value.terms), np.int64)
        for term, df in postings.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*")).toLocalIterator():
            weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
        best = postings.mapInArrow(_ranked(sent, weights, n_docs, n_words, k), "query long, id long, score long")
        best = _best(best.withColumn("part", F.spark_partition_id() % PARTS), k, "part").drop("rank")
        ids = spark.createDataFrame(list(enumerate(sent.value.ids)), StructType([StructField("query", LongType()), StructField("asked", kind)]))
        found.append(saved(_best(best, k).join(F.broadcast(ids), "query"), "ranking"))
        sent.unpersist()
    if not found:
        found = [spark.createDataFrame([], StructType([StructField("asked", kind)])).selectExpr("asked", "0 as rank", "0L as id", "0L as score")]
    return reduce(DataFrame.union, found).select(F.col("asked").alias(query_col), "rank", F.nullif("id", F.lit(last)).alias(id_col), "score")
