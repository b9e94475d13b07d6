"""Ranked search, language names and whitening against brute force and held-out rows."""

import os
import random

import duckdb
import numpy as np
import pytest

from tallyframe.llm import languages, lexical_search, queries, whitening

TABLES = os.environ["TEST_DATA_DIR"]


def by_sql(docs, benchmark):
    con = duckdb.connect()
    con.sql("create table documents (doc_id bigint, text varchar)")
    con.sql("create table benchmark (item_id bigint, text varchar)")
    for name, rows in (("documents", docs), ("benchmark", benchmark)):
        if rows:
            con.executemany(f"insert into {name} values (?, ?)", rows)
    return sorted(con.sql(lexical_search.RANKED_DOCUMENTS_SQL).fetchall())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_search_equals_sql(spark, folder):
    base = f"{TABLES}/{folder}"
    con = duckdb.connect()
    for name in ("documents", "benchmark"):
        con.sql(f"create view {name} as from read_parquet('{base}/{name}.parquet')")
    expected = sorted(con.sql(lexical_search.RANKED_DOCUMENTS_SQL).fetchall())
    assert sorted(map(tuple, queries.documents_for_benchmark(spark, base).collect())) == expected


def test_search_with_odd_rows_ties_and_long_queries(spark):
    # Made-up words, some of them outside ASCII.
    draw = random.Random(3)
    words = [f"w{k}" for k in range(150)] + ["Été", "été", "東京", "b-c", "x_y", " ", "!!"]
    docs = [(k, " ".join(draw.choices(words, k=draw.randint(0, 60)))) for k in range(400)]
    docs += [(400 + k, docs[7][1]) for k in range(30)] + [(500, None), (501, ""), (502, " !? "), (503, "W1 " * 50_000)]
    asked = [(1, " ".join(words)), (2, "w1 W1 w2"), (3, None), (4, "??"), (5, "absent"), (6, docs[7][1])]
    schemas = "doc_id long, text string, rank string", "item_id long, text string"
    table = spark.createDataFrame([(*r, "other column") for r in docs], schemas[0])
    found = lexical_search.ranked_documents(table, spark.createDataFrame(asked, schemas[1]))
    assert sorted(map(tuple, found.collect())) == by_sql(docs, asked)


def test_search_in_several_blocks_of_queries(spark, monkeypatch):
    docs = [(k, f"common w{k % 7} w{k % 11}") for k in range(100)]
    asked = [(k, f"w{k} common") for k in range(12)]
    monkeypatch.setattr(lexical_search, "BLOCK_BYTES", 40)
    found = lexical_search.ranked_documents(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(asked, "item_id long, text string"))
    assert sorted(map(tuple, found.collect())) == by_sql(docs, asked)


def test_search_in_empty_tables_and_null_ids(spark):
    docs, asked = "doc_id long, text string", "item_id long, text string"
    one = spark.createDataFrame([(None, "a b")], asked)
    assert lexical_search.ranked_documents(spark.createDataFrame([], docs), one).count() == 0
    assert lexical_search.ranked_documents(spark.createDataFrame([(1, "a")], docs), spark.createDataFrame([], asked)).count() == 0
    rows = spark.createDataFrame([(None, "a"), (5, "a"), (5, "a"), (6, "c"), (7, "c"), (8, "c")], docs)
    assert [(r[0], r[2]) for r in lexical_search.ranked_documents(rows, one).orderBy("rank").collect()] == [(None, 5), (None, 5), (None, None)]


# Made-up sentences: common words of three languages in random order.
WORDS = {
    "en": "the and with have this from they would there their about which when make people into year good some could",
    "fi": "ja että hän mutta niin kuin ovat olla myös joka sitten vielä tämä minun hänen ennen jälkeen koska kaikki",
    "pl": "się nie jest przez że jako był może tylko jeszcze także gdzie został który swoje przed według między są",
}


def sentences(n, seed):
    draw = random.Random(seed)
    return [(k, lang, " ".join(draw.choices(WORDS[lang].split(), k=draw.randint(5, 80)))) for k, lang in enumerate(draw.choices(list(WORDS), k=n))]


def test_languages_of_held_out_texts(spark):
    odd = [(1000, "en", None), (1001, "en", ""), (1002, "fi", "12 34 !?"), (1003, None, "the people have good years"), (None, "pl", "nie jest"),
           (1004, "fi", "hän ja minun kaikki " * 20_000), (1003, None, "the people have good years")]
    docs = spark.createDataFrame(sentences(600, 1) + odd, "doc_id long, lang string, text string").selectExpr("*", "'x' as languages")
    named = languages.with_language(docs, languages.train_languages(docs)).withColumn("held", languages.held_out("doc_id")).collect()
    tested = [r for r in named if r.held and r.doc_id is not None and r.doc_id < 1000]
    assert len(tested) > 150 and np.mean([r.lang == r.lang_pred for r in tested]) > 0.98
    assert [(r.lang_pred, r.score) for r in sorted((r for r in named if r.doc_id in (1000, 1001, 1002)), key=lambda r: r.doc_id)] == [("und", 0.0)] * 3
    assert [r.lang_pred for r in named if r.doc_id == 1003] == ["en", "en"]
    assert [r.lang_pred for r in named if r.doc_id == 1004] == ["fi"]
    assert len(named) == 607 and all(0 <= r.score <= 1.000001 for r in named)


def test_languages_without_labels_or_rows(spark):
    docs = spark.createDataFrame([(k, None, "some words") for k in range(9)], "doc_id long, lang string, text string")
    assert {(r.lang_pred, r.score) for r in languages.with_language(docs, languages.train_languages(docs)).collect()} == {("und", 0.0)}
    assert languages.with_language(docs.limit(0), languages.train_languages(docs.limit(0))).count() == 0
    same = docs.withColumn("lang", languages.F.lit("en"))
    assert {r.lang_pred for r in languages.with_language(same, languages.train_languages(same)).collect()} == {"en"}


def test_principal_components_match_a_reference():
    draw = np.random.default_rng(2)
    tables = [draw.normal(size=(300, d)) * np.exp(draw.normal(size=d)) for d in (1, 2, 7, 40)]
    matrices = [np.atleast_2d(np.cov(x.T)) for x in tables] + [np.diag([1.0, 2, 2, 3, 0]), np.zeros((3, 3)), np.ones((4, 4))]
    for v in matrices:
        values, directions = whitening.principal_components(v)
        size = max(np.abs(v).max(), 1)
        np.testing.assert_allclose(values, np.linalg.eigvalsh(v)[::-1], atol=1e-13 * size)
        np.testing.assert_allclose(directions.T @ directions, np.eye(len(v)), atol=1e-13)
        np.testing.assert_allclose(directions.T @ v @ directions, np.diag(values), atol=1e-13 * size)


def test_whitening_equals_a_direct_computation(spark):
    draw = np.random.default_rng(4)
    vectors = [row.tolist() for row in draw.normal(size=(120, 6)) * [3, 2, 1.5, 1, 0.5, 0.1]]
    vectors += vectors[:5] * 20
    odd = [None, [], [float("nan")] * 6, [float("inf")] + [0.0] * 5, [None] + [1.0] * 5]
    table = spark.createDataFrame(list(enumerate(vectors + odd)), "vec_id long, embedding array<double>").selectExpr("*", "1 as n", "2 as x")
    rows = whitening.whitened_vectors(table).orderBy("vec_id", "component").collect()
    x = np.floor(256 * np.array(vectors)).astype(int)
    distinct = np.unique(x, axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    values, directions = np.linalg.eigh(np.cov(distinct.T, bias=True))
    expected = ((x - sums / n) @ directions[:, ::-1] / np.sqrt(values[::-1]))[:, :4]
    found = np.array([r.whitened for r in rows]).reshape(-1, 4)
    np.testing.assert_allclose(np.abs(found), np.abs(expected), atol=1e-9)
    assert len(rows) == 4 * len(vectors) and {r.n for r in rows} == {n}
    assert [r.deviation for r in rows[::4]] == ((n * x - sums) ** 2).sum(axis=1).tolist()
    np.testing.assert_allclose([r.explained for r in rows[:4]], values[::-1][:4] / values.sum(), rtol=1e-9)
    assert rows[0].identity_error < 1e-9


def test_whitening_without_variance_and_of_several_lengths(spark):
    schema = "vec_id long, embedding array<double>"
    same = whitening.whitened_vectors(spark.createDataFrame([(1, [1.0, 2.0]), (1, [1.0, 2.0])], schema)).collect()
    assert [(r.component, r.n, r.deviation, r.whitened, r.explained) for r in same] == [(1, 1, 0, 0, 0), (2, 1, 0, 0, 0)] * 2
    assert whitening.whitened_vectors(spark.createDataFrame([], schema)).count() == 0
    mixed = spark.createDataFrame([(1, [1.0]), (2, [3.0]), (3, [1.0, 2.0]), (4, [1e200, 2.0])], schema)
    found = {(r.vec_id, r.component): r for r in whitening.whitened_vectors(mixed).collect()}
    assert len(found) == 6 and abs(found[1, 1].whitened) == pytest.approx(1) and found[4, 1].deviation is None
