"""Score texts for toxicity with a recurrent network over overlapping windows.

Each word gives the network what labelled texts tell about the word itself and
about the runs of characters inside it. A text's score is that of its most
toxic window, so a remark in a long text counts as much as in a short one.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.recurrent import RecurrentNetwork, sigmoid
from tallyframe.llm.words import LETTERS, flat_bytes, hashes_of, mixed, slices, word_spans

WINDOW, STRIDE = 32, 16
GRAM = 5
WORD_BITS, GRAM_BITS = 20, 20
#: Texts seen with a word before its evidence counts in full.
PRIOR = 10


def _grams(data: np.ndarray) -> np.ndarray:
    """Table places of the runs of GRAM bytes that start at each byte."""
    n = max(len(data) - GRAM + 1, 0)
    letters, out = LETTERS[data], np.zeros(len(data), np.uint64)
    for k in range(GRAM):
        out[:n] = out[:n] * np.uint64(0x100000001B3) + letters[k : k + n]
    return (mixed(out) >> np.uint64(64 - GRAM_BITS)).astype(np.int64)


class Evidence:
    """How much more often toxic texts hold a word or a run of characters."""

    def __init__(self, texts: list[str | None], labels: np.ndarray):
        words = np.zeros((2, 1 << WORD_BITS))
        grams = np.zeros((2, 1 << GRAM_BITS))
        for text, label in zip(texts, labels, strict=True):
            data, at = flat_bytes(pa.array([text], pa.string()))
            if len(data):
                starts, ends = word_spans(data, at)
                words[int(label), np.unique(self.places(data, starts, ends))] += 1
                grams[int(label), np.unique(_grams(data)[self.inside(len(data), starts, ends)])] += 1
        share = min(max(labels.mean() if len(labels) else 0.5, 0.01), 0.99)
        odds = lambda n: (np.log((n[1] + PRIOR * share) / (n[0] + PRIOR * (1 - share))) - np.log(share / (1 - share))).astype(np.float32)
        self.words, self.grams = odds(words), odds(grams)

    @staticmethod
    def places(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (hashes_of(data, starts, ends) >> np.uint64(64 - WORD_BITS)).astype(np.int64)

    @staticmethod
    def inside(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Bytes at which a run starts that does not leave its word."""
        change = np.zeros(size + 1, np.int32)
        long = ends - starts >= GRAM
        change[starts[long]] += 1
        change[ends[long] - GRAM + 1] -= 1
        return np.cumsum(change[:-1]) > 0

    def inputs(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Three inputs for each word, and where each text's words start."""
        data, at = flat_bytes(texts)
        if not len(data) or not len((spans := word_spans(data, at))[0]):
            return np.zeros((0, 3), np.float32), np.zeros(len(at), np.int64)
        starts, ends = spans
        runs = np.where(self.inside(len(data), starts, ends), self.grams[_grams(data)], 0)
        most, total = np.maximum.reduceat(runs, starts), np.add.reduceat(runs, starts)
        out = np.stack([self.words[self.places(data, starts, ends)], most, total / (ends - starts)], axis=1)
        return out.astype(np.float32), np.searchsorted(starts, at)


def windows(at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Overlapping windows over all texts' words: first word, end of the text,
    and the text's first window. A text without words has one, padded."""
    sizes = np.diff(at)
    n = np.maximum(-(-(sizes - WINDOW) // STRIDE), 0) + 1
    first = np.cumsum(n) - n
    inside = np.arange(n.sum()) - np.repeat(first, n)
    return np.repeat(at[:-1], n) + inside * STRIDE, np.repeat(at[1:], n), first


def _sequences(inputs: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    places = np.arange(WINDOW)[:, None] + starts
    real = places < ends
    padded = np.concatenate([inputs, np.zeros((1, inputs.shape[1]), np.float32)])
    return padded[np.where(real, places, len(inputs))], real


class ToxicityModel:
    """Learns from texts and labels 0 and 1. The network sees each text's most
    telling window, with evidence from the other folds' texts: what a text says
    about its own words would look stronger than anything in new texts. ``share`` is that of
    label 1 among all labels, if the given ones were picked to be more even."""

    def __init__(self, texts: list[str | None], labels: np.ndarray, share: float | None = None, steps: int = 250, folds: int = 4):
        self.constant = None if len(set(labels.tolist())) == 2 else float(labels.mean() if len(labels) else 0)
        self.evidence = Evidence(texts, labels)
        self.network = RecurrentNetwork(3)
        if self.constant is not None:
            return
        fold, parts = np.arange(len(labels)) % folds, []
        for k in range(folds):
            others = Evidence([t for t, f in zip(texts, fold, strict=True) if f != k], labels[fold != k])
            inputs, at = others.inputs(pa.array([t for t, f in zip(texts, fold, strict=True) if f == k], pa.string()))
            starts, ends, first = windows(at)
            parts.append((*_sequences(inputs, starts, ends), np.diff(np.append(first, len(starts)))))
        x, real = (np.concatenate([p[k] for p in parts], axis=1) for k in (0, 1))
        labels = np.concatenate([labels[fold == k] for k in range(folds)]).astype(np.float32)
        text = np.repeat(np.arange(len(labels)), np.concatenate([p[2] for p in parts]))
        last = np.append(np.flatnonzero(np.diff(text)), len(text) - 1)
        score = x[:, :, :2].max(axis=(0, 2))
        for _ in range(3):
            top = np.lexsort((score, text))[last]
            self.network.train(x[:, top], real[:, top], labels, steps)
            score = np.concatenate([self.network.forward(x[:, k : k + 8192], real[:, k : k + 8192]) for k in range(0, x.shape[1], 8192)])
        if share:
            odds = lambda p: np.log(p / (1 - p))
            self.network.p["k"] += np.float32(odds(share) - odds(labels.mean()))

    def score(self, texts: pa.Array) -> np.ndarray:
        """From 0 to 1 for each text, over all its windows."""
        if self.constant is not None:
            return np.full(len(texts), self.constant)
        inputs, at = self.evidence.inputs(texts)
        starts, ends, first = windows(at)
        out = [self.network.forward(*_sequences(inputs, starts[k : k + 8192], ends[k : k + 8192])) for k in range(0, len(starts), 8192)]
        return sigmoid(np.maximum.reduceat(np.concatenate(out).astype(np.float64), first)) if len(first) else np.zeros(0)


def held_out(id_col: str, folds: int = 5) -> Column:
    """Whether a row is kept from training, by the CRC-32 of its id as text."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % folds == 0, F.lit(False))


def _trained(share: float | None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [r for batch in batches for r in batch.select(["text", "label"]).to_pylist()]
        model = ToxicityModel([r["text"] for r in rows], np.array([r["label"] for r in rows], np.int64), share)
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(model)], pa.binary())], names=["model"])

    return run


def train_toxicity(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
    most_rows: int = 3000, longest: int = 100_000,
) -> ToxicityModel:
    """Fit on at most ``most_rows`` labelled texts of either label, picked by a
    hash of their id among the rows that ``held_out`` leaves for training. Texts
    of more than ``longest`` characters are not learnt from, which bounds the
    sample in bytes too. One task trains, and the driver gets the finished model.

    Null labels and ids are left out. Without both labels the model gives every
    text the share of label 1, or 0 if there are no labels.
    """
    usable = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).where(
        F.col("label").isin(0, 1) & ~held_out("id")
    ).groupBy("id").agg(F.max("label").alias("label"))
    picked = [usable.where(F.col("label") == k).orderBy(F.xxhash64("id"), "id").limit(most_rows) for k in (0, 1)]
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    share = usable.agg(F.avg("label")).first()[0]
    short = texts.where(F.coalesce(F.length("text"), F.lit(0)) <= longest)
    rows = short.join(F.broadcast(picked[0].union(picked[1])), "id").orderBy(F.xxhash64("id", "text")).limit(2 * most_rows)
    model = rows.repartition(1).mapInArrow(_trained(share), "model binary").first()
    return pickle.loads(model[0]) if model else ToxicityModel([], np.zeros(0, np.int64))


def with_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text", result: str = "toxicity") -> DataFrame:
    """Add the score of each whole text; null and empty texts have one too."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text_col):
                scores = pa.array(shared.value.score(part.column(text_col)), pa.float64())
                yield pa.RecordBatch.from_arrays([*part.columns, scores], names=[*part.schema.names, result])

    schema = docs.withColumn(result, F.lit(0.0)).schema
    return docs.mapInArrow(run, schema)
