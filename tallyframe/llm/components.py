"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.store import saved


def _lowest_neighbour(links: DataFrame) -> DataFrame:
    """Attach to each link (a, b) the smallest b of its a, as ``low``."""
    return links.join(links.groupBy("a").agg(F.min("b").alias("low")), "a")


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``(node, component)`` for every node that has a link; the component is
    its smallest node.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours to its smallest one, then its smaller neighbours. The number of
    rounds grows with the logarithm of the longest path, the links stay in
    Spark, and a node with very many links is reduced by partial aggregation
    and by joins that Spark can split. Links that hold a null or join a node
    to itself are ignored; no links give an empty table.
    """
    links = links.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a <> b")
    links = saved(
        links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"
    )
    before = None
    while True:
        state = links.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if state == before or not state[0]:
            break
        before = state
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = (
            _lowest_neighbour(both)
            .where("b > a")
            .select(F.col("b").alias("a"), F.least("a", "low").alias("b"))
            .distinct()
        )
        smaller = _lowest_neighbour(larger)
        links = saved(
            smaller.where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
            .union(smaller.select("a", F.col("low").alias("b")))
            .distinct(),
            "links",
        )
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
