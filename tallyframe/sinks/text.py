"""Text dataset sinks: plain lines and ``key TAB value`` records.

Write modes follow Spark's: ``errorifexists`` refuses an existing path and
leaves it untouched, ``overwrite`` replaces the whole folder, ``append``
adds new part files beside the existing ones. Overwrite is refused when the
target folder holds any file the job itself reads, because replacing it
would delete the input before it is read.

Values that cannot round-trip through a line-per-row text file fail the
write job, which then commits no output: nulls, and values holding LF or
CR (or, for keys, TAB).
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote, urlsplit

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.functions.columns import guard
from tallyframe.session import qualified_path

ERROR_IF_EXISTS = "errorifexists"
OVERWRITE = "overwrite"
APPEND = "append"
_MODES = (ERROR_IF_EXISTS, OVERWRITE, APPEND)


class OwnInputError(ValueError):
    """An overwrite would delete files that the job reads."""


def _uri_parts(uri: str) -> tuple[str, str, str]:
    parts = urlsplit(uri)
    return parts.scheme, parts.netloc, unquote(parts.path).rstrip("/")


def refuse_own_input(df: DataFrame, path: str) -> None:
    """Raise when ``path`` is, or contains, a file that ``df`` reads.

    Only the target is qualified on its file system; the input files come
    back from ``inputFiles`` already qualified, so checking millions of them
    is a string comparison each.
    """
    scheme, netloc, root = _uri_parts(qualified_path(df.sparkSession, path))
    for f in df.inputFiles():
        f_scheme, f_netloc, f_path = _uri_parts(f)
        if (f_scheme, f_netloc) == (scheme, netloc) and (f_path + "/").startswith(root + "/"):
            raise OwnInputError(f"refusing to overwrite {path}: it holds input file {f}")


def _check_mode(mode: str) -> str:
    mode = mode.lower()
    if mode not in _MODES:
        raise ValueError(f"unknown write mode {mode!r}; use one of {_MODES}")
    return mode


def line_safe(value: Column) -> Column:
    """True for a non-null string without LF or CR."""
    return value.isNotNull() & ~value.contains("\n") & ~value.contains("\r")


def key_safe(value: Column) -> Column:
    """True for a non-null key without TAB, LF or CR."""
    return value.isNotNull() & ~value.contains("\t") & ~value.contains("\n") & ~value.contains("\r")


def write_lines(df: DataFrame, path: str, column: str = "line", mode: str = ERROR_IF_EXISTS) -> None:
    """Write one string column as text: its UTF-8 bytes and LF per row."""
    mode = _check_mode(mode)
    if mode == OVERWRITE:
        refuse_own_input(df, path)
    value = F.col(column)
    checked = df.select(
        guard(value, line_safe(value), F.lit("cannot write a null line or one holding LF or CR")).alias("line")
    )
    checked.write.mode(mode).text(path)


def kv_line(key: Column, value: Column) -> Column:
    """``key TAB value`` with the value in decimal and nothing quoted."""
    return F.concat(key, F.lit("\t"), value.cast("string"))


def checked_kv_line(key: Column, value: Column) -> Column:
    """``key TAB value``; a null or unwritable key or a null value raises."""
    line = guard(
        kv_line(key, value),
        key_safe(key),
        F.lit("cannot write a null key or one holding TAB, CR or LF"),
    )
    return guard(line, value.isNotNull(), F.lit("cannot write a null value"))


def kv_lines(df: DataFrame, key: str, value: str) -> DataFrame:
    """``(key, line)`` rows for ``key TAB value`` output; bad keys raise."""
    k, v = F.col(key), F.col(value)
    return df.select(k.alias("key"), checked_kv_line(k, v).alias("line"))


def write_kv_text(
    df: DataFrame,
    path: str,
    key: str = "key",
    value: str = "value",
    mode: str = ERROR_IF_EXISTS,
    sort: bool = True,
) -> None:
    """Write ``key TAB value`` lines, ascending by the UTF-8 bytes of the key.

    Sorting range-partitions the rows, so the part files in name order hold
    ascending, non-overlapping key ranges and no single task sorts it all.
    """
    mode = _check_mode(mode)
    if mode == OVERWRITE:
        refuse_own_input(df, path)
    lines = kv_lines(df, key, value)
    if sort:
        lines = lines.orderBy("key")
    lines.select("line").write.mode(mode).text(path)


def _starts_with_mark(spark: SparkSession, uri: str) -> bool:
    """Whether the first bytes of a file are U+FEFF."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(uri))
    stream = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).open(path)
    try:
        return all(stream.read() == byte for byte in "\ufeff".encode())
    finally:
        stream.close()


def _with_marks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Put U+FEFF back before the first line of each file."""
    before = None
    for batch in batches:
        if not len(batch):
            continue
        files = np.array([before, *batch.column("file").to_pylist()], object)
        first = (files[1:] != files[:-1]) & (batch.column("start").to_numpy() == 0)
        before = files[-1]
        marks = pa.array(np.where(first, "\ufeff", ""), pa.string())
        lines = pc.binary_join_element_wise(marks, batch.column("line"), "")
        yield pa.RecordBatch.from_arrays([batch.column("file"), batch.column("start"), lines], names=["file", "start", "line"])


def read_written_text(spark: SparkSession, path: str, recursive: bool = False) -> DataFrame:
    """``(file, line)`` of a text dataset written by this library.

    Spark's line reader takes a U+FEFF at the start of a file for a byte-order
    mark and drops it, but here it belongs to the first line. The first bytes of
    each file tell where that happened; only the lines of those files take the
    way through Python that puts it back.
    """
    rows = spark.read.option("recursiveFileLookup", str(recursive).lower()).text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"), F.col("value").alias("line")
    )
    files = rows.inputFiles()
    with ThreadPoolExecutor(16) as pool:
        marked = [f for f, found in zip(files, pool.map(lambda f: _starts_with_mark(spark, f), files), strict=True) if found]
    if marked:
        # An empty authority is spelled file:/// in one place and file:/ in the other.
        here = F.col("file").isin([re.sub(r"^([^/:]+):///", r"\1:/", f) for f in marked])
        rows = rows.where(~here).union(rows.where(here).mapInArrow(_with_marks, rows.schema))
    return rows.select("file", "line")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text dataset back as ``(line)``."""
    return read_written_text(spark, path).select("line")


def parse_kv_lines(
    df: DataFrame, line: str = "line", key: str = "key", value: str = "value", signed: bool = False
) -> DataFrame:
    """Parse ``key TAB number`` lines: the key is everything before the first
    TAB (possibly empty), the number a decimal within signed 64 bits, with a
    leading '-' allowed when ``signed``. Any other line fails the job."""
    return parse_kv_columns(df.select(F.col(line).alias("line")), key, value, signed)


def parse_kv_columns(
    df: DataFrame, key: str, value: str, signed: bool, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Split ``line`` of ``df`` into checked ``key`` and ``value`` columns."""
    tab = F.instr(F.col("line"), "\t")
    text = F.when(tab > 0, F.expr("substr(line, instr(line, '\t') + 1)"))
    pattern = "\\A-?[0-9]+\\z" if signed else "\\A[0-9]+\\z"
    parsed = df.select(
        *keep,
        "line",
        F.when(tab > 0, F.substring_index(F.col("line"), "\t", 1)).alias("__key"),
        F.when(text.rlike(pattern), text.try_cast("bigint")).alias("__value"),
    )
    ok = F.col("__key").isNotNull() & F.col("__value").isNotNull()
    message = F.concat(F.lit("malformed key TAB number line: "), F.coalesce(F.col("line"), F.lit("<null>")))
    return parsed.select(
        *keep,
        guard(F.col("__key"), ok, message).alias(key),
        guard(F.col("__value"), ok, message).alias(value),
    )


def read_kv_text(
    spark, path: str, key: str = "key", value: str = "value", signed: bool = True
) -> DataFrame:
    """Read ``key TAB value`` text back as ``(key string, value bigint)``."""
    return parse_kv_lines(read_lines(spark, path), "line", key, value, signed)
