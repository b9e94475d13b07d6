"""Name the language of texts.

A recurrent network labels every byte of a text with a language, and the
average over all bytes decides. It learns from short pieces of labelled texts.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.llm.byte_tagger import PAD, PIECE, ByteTagger
from tallyframe.llm.words import flat_bytes, slices

UNKNOWN = "und"
#: Pieces that training takes of each text, and their length.
PIECES, PIECE_LENGTH = 4, 64
#: Pieces that the network reads side by side.
TOGETHER = 2048
LOWER = np.arange(256)
LOWER[65:91] += 32


class LanguageModel:
    """A byte tagger and the language that each of its labels stands for."""

    def __init__(self, pieces: list[str], languages: list[str], steps: int = 300):
        self.languages = sorted(set(languages))
        self.tagger = ByteTagger(len(self.languages))
        if len(self.languages) < 2:
            return
        labels = np.searchsorted(self.languages, languages)
        codes, draw = np.full((PIECE_LENGTH, len(pieces)), PAD), np.random.default_rng(7)
        for k, piece in enumerate(pieces):
            # Every fourth piece is cut short, as the last one of a text is.
            length = PIECE_LENGTH if k % 4 else int(draw.integers(4, PIECE_LENGTH))
            data = LOWER[np.frombuffer(piece.encode()[:length], np.uint8)]
            codes[: len(data), k] = data
        self.tagger.train(codes, labels, steps)

    def shares(self, texts: pa.Array) -> np.ndarray:
        """(texts, languages): each language's probability, averaged over all
        bytes of the text. Texts without bytes have zeros."""
        data, at = flat_bytes(texts)
        sizes = np.diff(at)
        n = -(-sizes // PIECE)
        text = np.repeat(np.arange(len(sizes)), n)
        starts = at[:-1][text] + (np.arange(len(text)) - (np.cumsum(n) - n)[text]) * PIECE
        lengths = np.minimum(at[1:][text] - starts, PIECE)
        total = np.zeros((len(sizes), len(self.languages)))
        order = np.argsort(-lengths, kind="stable")
        for k in range(0, len(order), TOGETHER):
            some = order[k : k + TOGETHER]
            places = np.arange(lengths[some[0]])[:, None]
            real = places < lengths[some]
            codes = np.where(real, LOWER[data[np.where(real, places + starts[some], 0)]], PAD)
            np.add.at(total, text[some], np.einsum("tlp,tp->pl", self.tagger.probabilities(codes), real.astype(np.float32)))
        return total / np.maximum(sizes, 1)[:, None]


def _trained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = sorted((r["language"], r["piece"]) for batch in batches for r in batch.to_pylist())
    if rows:
        model = pickle.dumps(LanguageModel([r[1] for r in rows], [r[0] for r in rows]))
        yield pa.RecordBatch.from_arrays([pa.array([model], pa.binary())], names=["model"])


def held_out(id_col: str, folds: int = 3) -> Column:
    """Whether a row is kept from training, by the CRC-32 of its id as text."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % folds == 1, F.lit(True))


def train_languages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", language_col: str = "lang", most_texts: int = 500
) -> LanguageModel | None:
    """Learn from up to ``most_texts`` texts of each language, picked by a hash
    of their id among the rows that ``held_out`` leaves for training.

    Of each text the model sees four pieces from places given by the hash, so
    the sample is bounded in rows and in bytes. One task trains on it. Rows
    without id, text, letters or language are left out; None if none is left.
    """
    usable = docs.where(~held_out(id_col) & F.col(language_col).isNotNull() & F.col(text_col).isNotNull())
    rows = usable.select(F.col(id_col).alias("id"), F.col(language_col).cast("string").alias("language"))
    for groups in (["language", "part"], ["language"]):  # first in parts, so that no task sees a whole large language
        by_hash = Window.partitionBy(*groups).orderBy(F.xxhash64("id"), "id")
        rows = rows.withColumn("part", F.spark_partition_id() % 64).withColumn("rank", F.row_number().over(by_hash)).where(F.col("rank") <= most_texts)
    picked = rows.select("id", "language").distinct()
    texts = docs.select(F.col(id_col).alias("id"), F.col(language_col).cast("string").alias("language"), F.col(text_col).alias("text"))
    room = F.greatest(F.length("text") - PIECE_LENGTH, F.lit(0)) + 1
    starts = F.array(*(F.pmod(F.xxhash64("id", F.lit(k)), room).cast("int") + 1 for k in range(PIECES)))
    pieces = texts.join(F.broadcast(picked), ["id", "language"]).select(
        "language", F.explode(F.transform(starts, lambda at: F.substring("text", at, F.lit(PIECE_LENGTH)))).alias("piece")
    )
    model = pieces.where(F.col("piece").rlike(r"\p{L}")).repartition(1).mapInArrow(_trained, "model binary").first()
    return pickle.loads(model[0]) if model else None


def with_language(docs: DataFrame, model: LanguageModel | None, text_col: str = "text", result: str = "lang_pred", score: str = "score") -> DataFrame:
    """Add the likeliest language of each whole text and its probability.

    Texts that are null or hold no letter, and all texts if there is no model,
    get ``und`` and 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text_col, 1 << 20):
                shares = shared.value.shares(part.column(text_col))
                best = shares.argmax(axis=1)
                names = pa.array(shared.value.languages, pa.string()).take(pa.array(best))
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, names, pa.array(shares[np.arange(len(best)), best])], names=[*part.schema.names, result, score]
                )

    lettered = F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False))
    empty = docs.withColumns({result: F.lit(UNKNOWN), score: F.lit(0.0)})
    if model is None:
        return empty
    named = docs.mapInArrow(run, empty.schema)
    return named.withColumns({result: F.when(lettered, F.col(result)).otherwise(UNKNOWN), score: F.when(lettered, F.col(score)).otherwise(0.0)})
