"""Token ids of a corpus in compact files, and back.

Ids are replaced by their frequency rank over the whole corpus, so the common
ones fit one byte, and written in a byte-aligned code of variable length whose
lengths sit apart from the data: two bits for each id in ``control``, one to
four bytes in ``data``. Reading looks four lengths up for each control byte.

A dataset is a folder with two Parquet tables: ``ids``, one row for each
document in ascending id order, and ``ranks``, the token of each rank.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.llm.words import flat_bytes, hashes_of, slices, word_spans

#: Words whose ids a task remembers, at most; it then starts anew.
REMEMBERED = 1_000_000
#: Bytes of text whose new words are encoded together.
TOGETHER = 1 << 20
#: Texts with accents that follow their letter, or with special tokens.
WHOLE = "<\\||[\u0300-\u036f]"
LETTERS, MARKS = np.zeros(256, bool), np.zeros(256, bool)
LETTERS[[*range(48, 58), *range(65, 91), *range(97, 123)]] = True
MARKS[33:127] = ~LETTERS[33:127]
#: For each control byte, how many bytes its four ids have beyond the first.
EXTRA = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3).astype(np.uint8).view("<u4").ravel()


def packed(values: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of unsigned 32-bit integers."""
    values = values.astype("<u4", copy=False)
    extra = (values > 0xFF).view(np.uint8) + (values > 0xFFFF) + (values > 0xFFFFFF)
    four = np.zeros((len(values) + 3) // 4 * 4, np.uint8)
    four[: len(values)] = extra
    control = four.view("<u4")  # four lengths, each in a byte of its own
    control = (control | control >> 6 | control >> 12 | control >> 18).astype(np.uint8)
    # A value's first byte follows all bytes of those before it.
    starts = np.arange(len(values)) + np.cumsum(extra, dtype=np.int64) - extra
    data = np.empty(len(values) + int(extra.sum()), np.uint8)
    data[starts] = values.astype(np.uint8)
    for k in range(1, int(extra.max(initial=0)) + 1):
        longer = np.flatnonzero(extra >= k)
        data[starts[longer] + k] = (values[longer] >> np.uint32(8 * k)).astype(np.uint8)
    return control.tobytes(), data.tobytes()


def unpacked(control: bytes, data: bytes, n: int) -> np.ndarray:
    """The ``n`` integers that ``packed`` has written."""
    extra = EXTRA[np.frombuffer(control, np.uint8)].view(np.uint8)[:n]
    starts = np.arange(n) + np.cumsum(extra, dtype=np.int64) - extra
    stored = np.frombuffer(data, np.uint8)
    out = stored[starts].astype(np.uint32)
    for k in range(1, int(extra.max(initial=0)) + 1):
        longer = np.flatnonzero(extra >= k)
        out[longer] |= stored[starts[longer] + k].astype(np.uint32) << np.uint32(8 * k)
    return out


class WordIds:
    """The ids of words met so far, found by the words' 64-bit hashes."""

    def __init__(self, end_id: int, width: str):
        self.codes, self.starts, self.sizes = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.array([end_id], width)  # the first one ends every text

    def lacks(self, codes: np.ndarray) -> np.ndarray:
        at = np.searchsorted(self.codes, codes)
        return np.append(self.codes, 0)[at] != codes if len(self.codes) else np.ones(len(codes), bool)

    def add(self, codes: np.ndarray, cuts: np.ndarray, ids: np.ndarray) -> None:
        """Remember new words in the order of their hashes; ``cuts`` tells where
        the ids of each begin, and where the last ones end."""
        at = np.searchsorted(self.codes, codes)
        self.starts = np.insert(self.starts, at, cuts[:-1] + len(self.ids))
        self.sizes = np.insert(self.sizes, at, np.diff(cuts))
        self.codes = np.insert(self.codes, at, codes)
        self.ids = np.append(self.ids, ids)


def _pieces(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where words start and end, cut also where a mark follows a letter or digit."""
    starts, ends = word_spans(data, at)
    cuts = np.flatnonzero(LETTERS[data[:-1]] & MARKS[data[1:]]) + 1
    cuts = cuts[~np.isin(cuts, at)]
    return np.sort(np.append(starts, cuts)), np.sort(np.append(ends, cuts))


def encoded(texts: pa.Array, tokenizer, known: WordIds) -> pa.Array:
    """Each text's ids as the bytes of integers, the end id last.

    The tokenizer drops white space, and no token crosses it or goes on from a
    letter or digit to a mark, so ids are remembered for the pieces between.
    Those not yet known are encoded together and told apart by their offsets.
    The tokenizer ignores case; texts where an accent that follows or a special
    token could make that matter are encoded whole.
    """
    whole = np.flatnonzero(pc.fill_null(pc.match_substring_regex(texts, WHOLE), False).to_numpy(zero_copy_only=False)).tolist()
    alone = {k: texts[k].as_py() for k in whole}
    if alone:
        texts = pa.array([None if k in alone else text for k, text in enumerate(texts.to_pylist())], pa.string())
    data, at = flat_bytes(texts)
    starts, ends = _pieces(data, at)
    codes, first, place = np.unique(hashes_of(data, starts, ends), return_index=True, return_inverse=True)
    new = np.flatnonzero(known.lacks(codes))
    if len(new):
        raw = data.tobytes()
        words = b" ".join([raw[a:b] for a, b in zip(starts[first[new]].tolist(), ends[first[new]].tolist(), strict=True)]).decode()
        got = tokenizer.encode(words, add_special_tokens=False)
        begins = np.array(got.offsets, np.int64).reshape(-1, 2)[:, 0]
        cuts = np.searchsorted(begins, np.cumsum([0, *(len(w) + 1 for w in words.split(" "))]))
        known.add(codes[new], cuts, np.array(got.ids, known.ids.dtype))
    here = np.searchsorted(known.codes, codes)
    text_ends = np.searchsorted(starts, at[1:])
    begin = np.insert(known.starts[here][place], text_ends, 0)
    size = np.insert(known.sizes[here][place], text_ends, 1)
    after = np.cumsum(size)
    ids = known.ids[np.repeat(begin - after + size, size) + np.arange(size.sum())]
    offsets = np.append(0, after[text_ends + np.arange(len(texts))]) * ids.itemsize
    out = pa.Array.from_buffers(pa.large_binary(), len(texts), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(ids)])
    if alone:
        rows = out.to_pylist()
        for k, text in alone.items():
            rows[k] = np.array([*tokenizer.encode(text, add_special_tokens=False).ids, known.ids[0]], known.ids.dtype).tobytes()
        out = pa.array(rows, pa.large_binary())
    return out.cast(pa.binary())


@lru_cache(maxsize=1)
def _tokenizer(tokenizer_json: str, end_id: int, width: str) -> list:
    """A tokenizer and its remembered words, kept by a Python worker from task
    to task."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    return [Tokenizer.from_str(tokenizer_json), WordIds(end_id, width)]


def _tokenized(tokenizer_json: str, end_id: int, width: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = _tokenizer(tokenizer_json, end_id, width)
        for batch in batches:
            for part in slices(batch, "text", TOGETHER):
                if len(kept[1].codes) > REMEMBERED:
                    kept[1] = WordIds(end_id, width)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), encoded(part.column("text"), *kept)], names=["doc_id", "ids"])

    return run


def _stored(column: pa.Array, kind: str) -> np.ndarray:
    """The integers of all rows of a binary column, one after the other."""
    data, at = flat_bytes(column.cast(pa.large_binary()).view(pa.large_string()))
    return np.frombuffer(data.tobytes(), kind)


def _counted(width: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(0, np.int64)
        for batch in batches:
            new = np.bincount(_stored(batch.column("ids"), width), minlength=len(counts))
            new[: len(counts)] += counts
            counts = new
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(seen.astype(np.int64)), pa.array(counts[seen])], names=["token", "n"])

    return run


def _ranked(width: str, ranks: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [np.frombuffer(x.as_buffer(), width) for x in batch.column("ids")]
            coded = [packed(ranks[x]) for x in ids]
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array([len(x) for x in ids], pa.int64()),
                pa.array([c for c, _ in coded], pa.binary()), pa.array([d for _, d in coded], pa.binary()),
            ], names=["doc_id", "n_tokens", "control", "data"])

    return run


def _placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the ids of one file from 0."""
    before = 0
    for batch in batches:
        n = batch.column("n_tokens").to_numpy()
        yield batch.append_column("start_in_part", pa.array(before + np.cumsum(n) - n))
        before += int(n.sum())


def write_token_files(
    docs: DataFrame, path: str, scratch: str, tokenizer_json: str, id_col: str = "doc_id", text_col: str = "text", end_id: int = 2
) -> None:
    """Tokenize whole texts and write them as a dataset of token ids.

    ``tokenizer_json`` is the content of a tokenizer file whose tokens do not
    cross white space. ``path`` and ``scratch`` are new folders that all
    executors reach. Texts are tokenized once; the ids wait in ``scratch``
    while the ranks are counted over all of them.

    Defined results: null and empty texts are the end id alone; rows with a
    null id come first; repeated ids keep a row each; other columns are left
    out. The ranks are at most as many as the tokenizer has tokens.
    """
    from tokenizers import Tokenizer

    spark = docs.sparkSession
    size = max(Tokenizer.from_str(tokenizer_json).get_vocab_size(), end_id + 1)
    width = "<u2" if size <= 1 << 16 else "<u4"
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    schema = "doc_id long, ids binary"
    rows.mapInArrow(_tokenized(tokenizer_json, end_id, width), schema).write.option("compression", "zstd").parquet(scratch)
    ids = spark.read.schema(schema).parquet(scratch)
    counts = ids.select("ids").mapInArrow(_counted(width), "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))
    order = [r["token"] for r in counts.orderBy(F.desc("n"), "token").select("token").collect()]
    ranks = np.zeros(size, np.uint32)
    ranks[order] = np.arange(len(order))
    spark.createDataFrame(list(enumerate(order)), "rank long, token long").coalesce(1).write.parquet(f"{path}/ranks")
    coded = "doc_id long, n_tokens long, control binary, data binary"
    (
        ids.mapInArrow(_ranked(width, ranks), coded)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "n_tokens", F.xxhash64("control", "data"))
        .mapInArrow(_placed, coded + ", start_in_part long")
        .withColumn("part", F.spark_partition_id())
        .write.option("compression", "zstd").parquet(f"{path}/ids")
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, start, n_tokens, control, data)`` of a written dataset;
    ``start`` is the number of ids before the document's in the whole dataset."""
    ids = spark.read.schema("doc_id long, n_tokens long, control binary, data binary, start_in_part long, part int").parquet(f"{path}/ids")
    parts = ids.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    before = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    return ids.join(before, "part").select("doc_id", (F.col("before") + F.col("start_in_part")).alias("start"), "n_tokens", "control", "data")


def stored_tokens(spark: SparkSession, path: str) -> np.ndarray:
    """The token id of each rank of a dataset."""
    rows = spark.read.schema("rank long, token long").parquet(f"{path}/ranks").orderBy("rank").collect()
    return np.array([r["token"] for r in rows], np.uint32)


def with_decoded(rows: DataFrame, tokens: np.ndarray, result: str, kind: str, of) -> DataFrame:
    """Decode each row's ids and add ``of(ids)`` as column ``result``."""
    kept = [c for c in rows.columns if c not in ("control", "data")]
    schema = ", ".join(f"{n} {t}" for n, t in rows.select(*kept).dtypes) + f", {result} {kind}"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            got = [
                of(tokens[unpacked(c.as_py(), d.as_py(), n.as_py())])
                for c, d, n in zip(batch.column("control"), batch.column("data"), batch.column("n_tokens"), strict=True)
            ]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(got)], names=[*kept, result])

    return rows.mapInArrow(run, schema)


def ids_checksum(ids: np.ndarray) -> int:
    """CRC-32 of ids as little-endian unsigned 32-bit integers."""
    return zlib.crc32(ids.astype("<u4").tobytes())
