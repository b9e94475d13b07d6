"""The operators applied to a folder of tables.

Each function takes a session and the folder and works on whole tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm import (
    decontamination,
    language_model,
    languages,
    lexical_search,
    mixing,
    near_vectors,
    repeated_passages,
    secrets,
    similar_texts,
    token_files,
    toxicity,
    whitening,
)
from tallyframe.session import fresh_folder
from tallyframe.sources.tables import read_table


def word_tokenizer() -> str:
    """The tokenizer file ``word_bpe_49k.json`` of the folder TOKENIZER_DIR."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents whose 4-word runs overlap by 85% or more."""
    groups = similar_texts.similar_groups(read_table(spark, sf_dir, "documents"), n=4, percent=85)
    return groups.select("doc_id", "n_shingles", "component_id")


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words that a mix of all sources, weighted 1, 2, 3, takes of each document."""
    return mixing.mix_sizes(read_table(spark, sf_dir, "documents"))


def stored_token_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the token ids of all documents, read them back and check them."""
    path = fresh_folder(spark, "tokens")
    token_files.write_token_files(read_table(spark, sf_dir, "documents"), path, f"{path}-ids", word_tokenizer())
    rows = token_files.read_token_files(spark, path)
    return token_files.with_decoded(rows, token_files.stored_tokens(spark, path), "ids_crc32", "long", token_files.ids_checksum)


def secrets_in_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Credentials in every document, with their positions."""
    return secrets.find_secrets(read_table(spark, sf_dir, "documents"))


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that hold a benchmark passage, and which."""
    return decontamination.contaminated(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))


def near_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near copies among the embeddings of each label."""
    return near_vectors.near_vectors(read_table(spark, sf_dir, "embeddings"))


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log probability of every document under a model of nine tenths of them."""
    return language_model.scored_texts(read_table(spark, sf_dir, "documents"))


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of each document without passages that stand earlier."""
    rows = repeated_passages.without_repeats(read_table(spark, sf_dir, "documents"))
    return rows.withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")


def toxic_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from four fifths of the labels."""
    docs = read_table(spark, sf_dir, "documents")
    model = toxicity.train_toxicity(docs, read_table(spark, sf_dir, "labels"))
    scored = toxicity.with_toxicity(docs.select("doc_id", "text"), model, result="score")
    return scored.select("doc_id", toxicity.held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every embedding along the four directions in which they vary most."""
    return whitening.whitened_vectors(read_table(spark, sf_dir, "embeddings"))


def documents_for_benchmark(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten documents closest to each benchmark item by shared terms."""
    return lexical_search.ranked_documents(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learnt from two thirds of them."""
    docs = read_table(spark, sf_dir, "documents")
    named = languages.with_language(docs.select("doc_id", "text"), languages.train_languages(docs))
    return named.select("doc_id", languages.held_out("doc_id").alias("held_out"), "lang_pred", "score")
