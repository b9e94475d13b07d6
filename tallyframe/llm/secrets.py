"""Find credentials in texts and link the parts of those that are spread out.

Assigned secrets, access keys and long hexadecimal strings are reported
wherever they stand. Weaker candidates, namely account names, random-looking
strings and endpoints, are reported only near a part that completes them: a
secret next to a name, an access key or an endpoint, and the other way round.
Everything here is built from Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.llm.store import saved

#: Kinds in the order in which spans that start together are listed: pattern,
#: group whose length counts, shortest length, and whether it is a secret.
KINDS = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12, True),
    "access": (r"AKIA[A-Z0-9]{14,}", 0, 18, False),
    "hex": (r"[0-9a-f]{16,}", 0, 16, True),
    "name": (r"""(?i)\b(user(?:name)?|login|account|client_?id)["']?\x20*[:=]\x20*["']?([A-Za-z0-9._@-]+)""", 2, 3, False),
    "random": (r"[A-Za-z0-9+/_-]{20,}", 0, 20, True),
    "endpoint": (r"""[a-z]+://[^\s"'<>]+""", 0, 10, False),
}
BASE = ("assign", "access", "hex")
#: Patterns that a text must match for a kind to be worth a full search.
HINTS = {
    "random": r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[a-z0-9+/_-]*[A-Z])(?=[A-Z0-9+/_-]*[a-z])[A-Za-z0-9+/_-]{20}",
    "endpoint": "://",
}
MIXED = r"^(?=.*[0-9])(?=.*[A-Z])(?=.*[a-z])"


def matches_of(text: Column, kind: str) -> Column:
    """All matches of one kind in their order: each with the characters between
    the one before and it (``gap``), its own ``length`` and whether it counts."""
    pattern, group, shortest, _ = KINDS[kind]
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    counted = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else whole
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), whole.alias("whole"), counted.alias("counted"))

    def measured(part: Column, place: Column) -> Column:
        good = F.length(part["counted"]) >= shortest
        if kind == "random":
            good = good & part["whole"].rlike(MIXED)
        return F.struct(
            F.lit(list(KINDS).index(kind)).alias("kind"), place.alias("place"), F.length(part["gap"]).alias("gap"),
            F.length(part["whole"]).alias("length"), good.alias("good"),
        )

    found = F.transform(parts, measured)
    none = F.array().cast("array<struct<kind:int,place:int,gap:int,length:int,good:boolean>>")
    return F.when(text.rlike(HINTS.get(kind, pattern)), found).otherwise(none)


def located(matches: DataFrame) -> DataFrame:
    """``(row, start, kind, end, weak)`` in code points for the matches that count.

    Running sums over the gaps and lengths of a text give the positions. Names
    and random-looking strings inside another find are left out; ``weak`` tells
    whether the text has any candidate that needs completing.
    """
    so_far = Window.partitionBy("row", "kind").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("gap") + F.col("length")).over(so_far).cast("int")
    spans = (
        matches.where("length is not null").repartition("row").withColumn("end", end)
        .where("good").select("row", (F.col("end") - F.col("length")).alias("start"), "kind", "end")
    )
    begun = Window.partitionBy("row").orderBy("start").rangeBetween(Window.unboundedPreceding, 0)
    name, random = list(KINDS).index("name"), list(KINDS).index("random")
    reached = lambda kinds: F.coalesce(F.max(F.when(kinds, F.col("end"))).over(begun), F.lit(0))
    found = F.col("kind") < len(BASE)
    spans = spans.withColumn("by_base", reached(found)).withColumn("by_others", reached(F.col("kind") != random))
    inside = ((F.col("kind") == name) & (F.col("by_base") >= F.col("end"))) | ((F.col("kind") == random) & (F.col("by_others") >= F.col("end")))
    weak = F.max(F.col("kind") >= len(BASE)).over(Window.partitionBy("row"))
    return spans.where(~inside).select("row", "start", "kind", "end", weak.alias("weak"))


def _listed(spans: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    one = lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])
    return F.array_join(F.transform(spans, one), ",")


def completed(parts: DataFrame, reach: int) -> DataFrame:
    """Weak candidates of ``(row, start, kind, end)`` that have a complementary
    part within ``reach`` characters in the same row.

    An interval join: texts are cut into scopes of ``reach`` characters, each
    scope keeps only how near the parts of either role come to it from before
    and behind, and a candidate is joined to every scope from its start to its
    end.
    """
    secret = F.col("kind").isin([k for k, v in enumerate(KINDS.values()) if v[3]])
    begin, end = F.floor(F.col("start") / reach), F.floor(F.col("end") / reach)
    parts = parts.select("*", secret.alias("secret"))
    # A long part lies in every scope that it touches.
    spread = parts.withColumn("in", F.explode(F.sequence(begin - 1, end + 1)))
    first, last = F.col("in") * reach, (F.col("in") + 1) * reach
    near = spread.groupBy("row", "in", "secret").agg(
        F.max(F.when(F.col("start") < first, F.col("end"))).alias("ends_before"),
        F.min(F.when(F.col("start") >= last, F.col("start"))).alias("starts_after"),
        F.max((F.col("start") >= first) & (F.col("start") < last)).alias("inside"),
    )
    near = near.select("row", F.col("in").alias("scope"), (~F.col("secret")).alias("secret"), "ends_before", "starts_after", "inside")
    return (
        parts.where(F.col("kind") >= len(BASE))
        .withColumn("scope", F.explode(F.sequence(begin, end)))
        .join(near, ["row", "scope", "secret"])
        .where(F.col("inside") | (F.col("start") - F.col("ends_before") <= reach) | (F.col("starts_after") - F.col("end") <= reach))
        .select("row", "start", "kind", "end")
        .distinct()
    )


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", reach: int = 200) -> DataFrame:
    """``(doc_id, n_assign, n_access, n_hex, base_sha256, spans)`` for each row.

    ``spans`` lists every find as ``kind:start:end`` in code points, by start
    and then by kind; ``base_sha256`` is the SHA-256 of that list for assigned
    secrets, access keys and hexadecimal strings alone.

    Defined results: null and empty texts have no spans and an empty list;
    repeated rows and ids get a row each; other columns are left out. A weak
    candidate inside another find is not listed again.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    table = saved(
        docs.select(
            F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
            F.concat(*(matches_of(text, kind) for kind in KINDS)).alias("matches"),
        ),
        "secret-matches",
    )
    spans = saved(located(table.select("row", F.inline("matches"))), "secret-spans")
    linked = completed(spans.where("weak").drop("weak"), reach)
    every = spans.where(F.col("kind") < len(BASE)).drop("weak").union(linked)
    lists = every.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("start", "kind", "end"))).alias("spans"))
    empty = F.array().cast("array<struct<start:int,kind:int,end:int>>")
    rows = table.select("row", "id").join(lists, "row", "left").select("id", F.coalesce("spans", empty).alias("spans"))
    count = lambda k: F.size(F.filter("spans", lambda s: s["kind"] == k)).cast("long").alias(f"n_{BASE[k]}")
    base = F.filter("spans", lambda s: s["kind"] < len(BASE))
    return rows.select(
        F.col("id").alias(id_col), *(count(k) for k in range(3)), F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans")
    )
