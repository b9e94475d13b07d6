"""Prepare a corpus for training: from raw documents to token files.

Each stage takes (spark, docs, sf_dir) and works on all that the one before
kept. ``run`` writes every stage's result to the session's shared folder and
reads it back, so a failed run loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm import token_files
from tallyframe.llm.decontamination import decontaminated
from tallyframe.llm.mixing import mixed
from tallyframe.llm.queries import word_tokenizer
from tallyframe.llm.similar_texts import one_of_each_group
from tallyframe.llm.store import saved
from tallyframe.llm.toxicity import train_toxicity, with_toxicity
from tallyframe.session import fresh_folder
from tallyframe.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score below 0.5 for toxicity."""
    model = train_toxicity(docs, read_table(spark, sf_dir, "labels"))
    score = "toxicity" + "_" * max(map(len, docs.columns))  # no other column has a name of this length
    return with_toxicity(docs, model, result=score).where(F.col(score) < 0.5).drop(score)


def drop_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose 5-word runs overlap by 80% or more."""
    return one_of_each_group(docs, n=5, percent=80)


def drop_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    return decontaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that the sources weigh 1, 2, 3."""
    return mixed(docs).withColumn("n_chars", F.length("text").cast("long"))


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The corpus as token files: for each document where its ids lie."""
    path = fresh_folder(spark, "corpus-tokens")
    token_files.write_token_files(docs, path, f"{path}-ids", word_tokenizer())
    rows = token_files.read_token_files(spark, path)
    return token_files.with_decoded(rows, token_files.stored_tokens(spark, path), "ids_crc32", "long", token_files.ids_checksum)


STAGES = [
    ("toxicity", drop_toxic),
    ("similar documents", drop_similar),
    ("benchmark", drop_benchmark),
    ("mix", mix_sources),
    ("tokens", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), f"stage-{name.replace(' ', '-')}")
    return docs
