"""Score texts with a two-word language model kept in a Bloom filter.

The filter holds quantised counts: a word or pair of words whose count has
level q is entered once for each level from 1 to q, and its level is read back
by asking for one level after another until the answer is no. It covers every
word and pair of the corpus and grows with them. While it is small, every machine
gets it as a file that its tasks map into memory together. Where it outgrows that,
its parts stay apart: blocks of texts ask each part for all their
words and pairs in it at once and get the levels back in the same order. Single
words are counted exactly, all of them. Words and pairs go by 64-bit hashes.
"""

from __future__ import annotations

import os
import tempfile
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.store import saved
from tallyframe.llm.words import mixed, slices, word_hashes

#: Words whose exact count every task knows.
KNOWN_WORDS = 100_000
PROBES, BITS_PER_ENTRY = 4, 12
#: Parts of the filter, at least, and the most entries of one.
SHARDS, SHARD_ENTRIES = 64, 1 << 20
#: Largest filter that is sent to every machine.
FILTER_BYTES = 128 << 20
ADDED = 0.1
PAIR_SHARE = 0.7
#: Stands for the end of a text in pairs.
END = np.uint64(0x5851F42D4C957F2D)
#: Bytes of text scored at a time, and of texts that ask the filter's parts together.
TOGETHER, BLOCK = 1 << 20, 8 << 20


def pairs_of(words: np.ndarray, at: np.ndarray) -> np.ndarray:
    """A hash for each word with the one after it, or with the text's end."""
    after = np.append(words[1:], END)[: len(words)]
    after[at[1:][np.diff(at) > 0] - 1] = END
    return mixed(words * np.uint64(0xD6E8FEB86659FD93) + after)


def grams_of(texts: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """All words and all pairs of some texts.

    Hashing takes many times the memory of the text, so it goes in small steps."""
    words, pairs = [], []
    for some in slices(texts, "text", TOGETHER):
        found, at = word_hashes(some.column("text"))
        words.append(found)
        pairs.append(pairs_of(found, at))
    return np.concatenate(words), np.concatenate(pairs)


def _gram_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            for pair, hashes in zip((False, True), grams_of(part), strict=True):
                grams, n = np.unique(hashes, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(grams), pair)), pa.array(grams.view(np.int64)), pa.array(n.astype(np.int64))], names=["pair", "gram", "n"])


def grams_by_part(texts: pa.RecordBatch, shards: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The sorted distinct words and pairs of some texts, the order that puts
    them by their part of the filter, and how many lie in each part."""
    grams = np.sort(np.concatenate(grams_of(texts)).view(np.int64))
    grams = grams[np.diff(grams, prepend=grams[:1] - 1) != 0]
    part = grams % shards
    small = part.astype(np.uint16) if shards <= 1 << 16 else part  # sorts faster
    return grams, np.argsort(small, kind="stable"), np.bincount(part, minlength=shards)


class CountFilter:
    """A Bloom filter of (pair, level) entries in parts of equal size."""

    def __init__(self, bits: int, parts: dict[int, bytes], shards: int = SHARDS):
        self.bits, self.shards = bits, shards
        self.data = np.zeros((shards, bits // 8), np.uint8)
        for shard, part in parts.items():
            self.data[shard] = np.frombuffer(part, np.uint8)
        self.data = self.data.ravel()

    @classmethod
    def mapped(cls, path: str, bits: int, shards: int) -> CountFilter:
        """The filter in a file, of which all tasks of a machine share one copy."""
        own = cls(bits, {}, 0)
        own.shards, own.data = shards, np.asarray(np.memmap(path, np.uint8, "r"))
        return own

    @staticmethod
    def places(pairs: np.ndarray, level: int, probe: int, bits: int) -> np.ndarray:
        seed = np.uint64((level * PROBES + probe + 1) * 0x9E3779B97F4A7C15 % 2**64)
        return (mixed(pairs.astype(np.uint64) + seed) % np.uint64(bits)).astype(np.int64)

    @classmethod
    def part(cls, pairs: np.ndarray, levels: np.ndarray, bits: int) -> bytes:
        """The filter of one shard."""
        marks = np.zeros(bits, bool)
        for level in range(1, int(levels.max(initial=0)) + 1):
            for probe in range(PROBES):
                marks[cls.places(pairs[levels >= level], level, probe, bits)] = True
        return np.packbits(marks, bitorder="little").tobytes()

    def levels(self, pairs: np.ndarray) -> np.ndarray:
        """Level of each pair, 0 if it was never entered."""
        out, left = np.zeros(len(pairs), np.int64), np.arange(len(pairs))
        level = 1
        while len(left):
            for probe in range(PROBES):
                at = (pairs[left] % self.shards) * self.bits + self.places(pairs[left], level, probe, self.bits)
                left = left[self.data[at >> 3] >> (at & 7).astype(np.uint8) & 1 == 1]
            out[left] = level
            level += 1
            if level > 62:
                break
        return out


class FoundLevels:
    """Levels that the filter's parts gave for sorted grams, asked like the filter."""

    def __init__(self, grams: np.ndarray, levels: np.ndarray):
        self.grams, self.found = grams, levels

    def levels(self, grams: np.ndarray) -> np.ndarray:
        return self.found[np.searchsorted(self.grams, grams)]


def level_count(level: np.ndarray) -> np.ndarray:
    """The count that a level stands for: the middle of 2**(level-1) to 2**level - 1."""
    return np.where(level > 0, 0.75 * 2.0**level - 0.5, 0)


class LanguageModel:
    """What every task needs: exact counts of frequent words, the totals, and
    the name of the filter's file unless the filter is too large."""

    def __init__(self, known: np.ndarray, counts: np.ndarray, ends: int, total: int, distinct: int, grams: str | None, bits: int, shards: int):
        order = np.argsort(known)
        self.known, self.counts = np.append(known[order], 0), np.append(counts[order], 0.0)
        self.size, self.ends, self.grams, self.bits, self.shards = len(known), ends, grams, bits, shards
        self.below = np.log10(total + ADDED * (distinct + 1))

    def described(self, texts: pa.Array, grams: CountFilter | FoundLevels) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """For each text: tokens, those known here, their summed log10(count +
        0.1), what pairs add to its log10 probability, and where its other
        words start; then those words."""
        words, at = word_hashes(texts)
        sizes = np.diff(at)
        text = np.repeat(np.arange(len(texts)), sizes)
        total = lambda which, of=None: np.bincount(text[which], of, len(texts))
        distinct, place = np.unique(words.view(np.int64), return_inverse=True)
        rank = np.searchsorted(self.known[: self.size], distinct)
        here = (self.known[rank] == distinct) & (rank < self.size)
        counts = np.where(here, self.counts[rank], 0)
        counts[~here] = level_count(grams.levels(distinct[~here]))
        here, counts = here[place], counts[place]
        single = total(here, np.log10(counts[here] + ADDED)) + np.log10(self.ends + ADDED)
        after = np.append(counts[1:], self.ends)[: len(words)]
        after[at[1:][sizes > 0] - 1] = self.ends
        pairs, place = np.unique(pairs_of(words, at).view(np.int64), return_inverse=True)
        paired = level_count(grams.levels(pairs))[place]
        leads = counts > 0
        alone = (after[leads] + ADDED) / 10**self.below
        share = np.minimum(paired[leads] / counts[leads], 1)
        gain = total(leads, np.log10(PAIR_SHARE * share / alone + 1 - PAIR_SHARE))
        others = np.append(0, np.cumsum(total(~here)))
        return sizes + 1, total(here) + (self.ends > 0), single, gain, others, words[~here].view(np.int64)


def _scored(model: LanguageModel, texts: pa.RecordBatch, grams: CountFilter | FoundLevels) -> pa.RecordBatch:
    *numbers, starts, others = model.described(texts.column("text"), grams)
    return pa.RecordBatch.from_arrays([
        texts.column("doc_id"), texts.column("held_out"), *map(pa.array, numbers),
        pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(others)),
    ], names=["doc_id", "held_out", "n_tokens", "n_known", "single", "gain", "words"])


def _described(model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = model.value
        grams = CountFilter.mapped(SparkFiles.get(own.grams), own.bits, own.shards)
        for batch in batches:
            for part in slices(batch, "text", TOGETHER):
                yield _scored(own, part, grams)

    return run


def _in_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add ``block``: the first row of about ``BLOCK`` bytes of texts."""
    for batch in batches:
        for part in slices(batch, "text", BLOCK):
            yield part.append_column("block", pa.array(np.full(len(part), part.column("row")[0].as_py())))


def _asked(shards: int):
    """What the texts of each block ask each part of the filter.

    Where a batch ends within a block, its texts ask in several pieces, each
    named by its first row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks = batch.column("block").to_numpy()
            cuts = np.flatnonzero(np.diff(blocks, prepend=-1, append=-1)).tolist()
            for start, end in zip(cuts, cuts[1:], strict=False):
                grams, order, sizes = grams_by_part(batch.slice(start, end - start), shards)
                grams = grams[order]
                asked = np.flatnonzero(sizes)
                ends = np.cumsum(sizes[asked])
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.full(len(asked), blocks[start])), pa.array(np.full(len(asked), batch.column("row")[start].as_py())), pa.array(asked),
                    pa.array([grams[a:b].tobytes() for a, b in zip(ends - sizes[asked], ends, strict=True)], pa.binary()),
                ], names=["block", "piece", "shard", "grams"])

    return run


def _answered(bits: int):
    """The level of everything that is asked of one part of the filter, a byte each."""

    def run(asked: pa.Table, part: pa.Table) -> pa.Table:
        own = CountFilter(bits, {0: part.column("part")[0].as_py()} if len(part) else {}, 1)
        levels = [own.levels(np.frombuffer(g.as_py(), np.int64)).astype(np.uint8).tobytes() for g in asked.column("grams")]
        return asked.drop_columns("grams").append_column("levels", pa.array(levels, pa.binary()))

    return run


def _described_blocks(model):
    """Score the texts of one block with the levels that it got."""

    def run(texts: pa.Table, answers: pa.Table) -> pa.Table:
        texts = texts.sort_by("row").combine_chunks()
        rows, done = texts.column("row").to_numpy(), []
        answers = answers.sort_by([("piece", "ascending"), ("shard", "ascending")])
        pieces, first = np.unique(answers.column("piece").to_numpy(), return_index=True)
        # Texts without words ask for nothing, and so may those before the first piece.
        starts = [0, *np.searchsorted(rows, pieces).tolist(), len(rows)]
        for k, (start, end) in enumerate(zip(starts, starts[1:], strict=False)):
            if start == end:
                continue
            piece = texts.slice(start, end - start).combine_chunks().to_batches()[0]
            grams, order, _ = grams_by_part(piece, model.value.shards)
            got = answers.column("levels")[first[k - 1] : [*first, len(answers)][k]].to_pylist() if k else []
            levels = np.zeros(len(grams), np.int64)
            levels[order] = np.frombuffer(b"".join(got), np.uint8)
            found = FoundLevels(grams, levels)
            done += [_scored(model.value, part, found) for part in slices(piece, "text", TOGETHER)]
        return pa.Table.from_batches(done)

    return run


def _sent_filter(parts: DataFrame, size: int, shards: int) -> str:
    """Send the filter's parts, ``size`` bytes each, to every machine as one file; its name there.

    Spark removes the file with the session."""
    with tempfile.NamedTemporaryFile(prefix="filter-", dir=tempfile.mkdtemp(dir=SparkFiles.getRootDirectory()), delete=False) as file:
        file.truncate(size * shards)
        for row in parts.toLocalIterator():
            file.seek(row["shard"] * size)
            file.write(row["part"])
    parts.sparkSession.sparkContext.addFile(file.name)
    return os.path.basename(file.name)


def train_language_model(training: DataFrame) -> tuple[LanguageModel, DataFrame, DataFrame, int]:
    """Model of the ``text`` column, the ``(pair, gram, n, level)`` counts of all
    its words and pairs, the parts of its filter, and the number of its tokens."""
    grams = training.select("text").mapInArrow(_gram_counts, "pair boolean, gram long, n long").groupBy("pair", "gram").agg(F.sum("n").alias("n"))
    grams = saved(grams.withColumn("level", (F.floor(F.log2("n")) + 1).cast("int")), "grams")
    ends = training.count()
    counts = grams.where("not pair")
    words, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    top = counts.orderBy(F.desc("n"), "gram").limit(KNOWN_WORDS).select("gram", "n").toArrow()
    entries = grams.agg(F.coalesce(F.sum("level"), F.lit(0))).first()[0]
    shards = max(SHARDS, -(-entries // SHARD_ENTRIES))
    bits = max(1024, -(-entries * BITS_PER_ENTRY // shards // 8) * 8)

    def built(group: pa.Table) -> pa.Table:
        codes = group.column("gram").to_numpy()
        return pa.table({"shard": codes[:1] % shards, "part": pa.array([CountFilter.part(codes, group.column("level").to_numpy(), bits)], pa.binary())})

    shard = F.pmod("gram", F.lit(shards)).alias("shard")
    parts = saved(grams.select("gram", "level", shard).groupBy("shard").applyInArrow(built, "shard long, part binary"), "filter")
    gram_filter = None
    if bits * shards // 8 <= FILTER_BYTES:
        gram_filter = _sent_filter(parts, bits // 8, shards)
    known, n = top.column("gram").to_numpy(), top.column("n").to_numpy().astype(np.float64)
    return LanguageModel(known, n, ends, words + ends, distinct + (ends > 0), gram_filter, bits, shards), grams, parts, words + ends


def scored_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", folds: int = 10) -> DataFrame:
    """``(doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score)``.

    The model learns from the rows whose CRC-32 of the id as text does not
    divide by ``folds``; the others are held out. Tokens are a text's words and
    one end. ``base_score`` is the text's log10 probability by single words with
    0.1 added to each count, ``score`` that of the model, which mixes in the
    word before. Frequent words are looked up in the task, the others joined.

    Defined results: null and blank texts are an end alone; a null id counts as
    held out; repeated rows count each time and get a row each; without training
    rows every token has the same probability.
    """
    held = F.coalesce(F.crc32(F.col(id_col).cast("string")) % folds == 0, F.lit(True))
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), held.alias("held_out"), F.col(text_col).alias("text"))
    model, grams, parts, total = train_language_model(rows.where("not held_out"))
    shared = docs.sparkSession.sparkContext.broadcast(model)
    schema = "doc_id long, held_out boolean, n_tokens long, n_known long, single double, gain double, words array<long>"
    if model.grams is None:
        rows = rows.withColumn("row", F.monotonically_increasing_id())
        rows = saved(rows.mapInArrow(_in_blocks, "doc_id long, held_out boolean, text string, row long, block long"), "texts")
        asked = rows.select("block", "row", "text").mapInArrow(_asked(model.shards), "block long, piece long, shard long, grams binary")
        answers = asked.groupBy("shard").cogroup(parts.groupBy("shard")).applyInArrow(_answered(model.bits), "block long, piece long, shard long, levels binary")
        described = rows.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(_described_blocks(shared), schema)
    else:
        described = rows.mapInArrow(_described(shared), schema)
    table = saved(described.withColumn("row", F.monotonically_increasing_id()), "described")
    rare = (
        table.select("row", F.explode("words").alias("gram"))
        .join(grams.where("not pair").select("gram", "n"), "gram", "left")
        .groupBy("row")
        .agg(
            F.sum(F.log10(F.coalesce("n", F.lit(0)) + F.lit(ADDED))).alias("rare"),
            F.count("n").alias("rare_known"),
        )
    )
    base = F.col("single") + F.coalesce("rare", F.lit(0.0)) - F.col("n_tokens") * F.lit(float(model.below))
    return table.drop("words").join(rare, "row", "left").select(
        F.col("doc_id").alias(id_col), "held_out", "n_tokens",
        (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"), base.alias("base_score"), (base + F.col("gain")).alias("score"),
    )
