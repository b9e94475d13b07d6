"""Column expressions for stored files: hidden names, decoding, line splitting.

Text decoding follows the usual line-reader conventions: paths ending in
``.gz`` are gzip-decompressed, bytes are decoded as UTF-8 with each maximal
invalid byte subsequence replaced by one U+FFFD, a leading byte-order mark is
dropped, and lines end at LF, CRLF or CR, with a final unterminated line
counted and a final terminator adding no empty line.

Only gzip decompression needs Python: an Arrow-batched pandas UDF whose
argument is null for every file that is not ``.gz``, so only gzip bytes are
sent to Python. UTF-8 repair, BOM removal and line splitting are built-in
expressions.
"""

from __future__ import annotations

import gzip

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from tallyframe.functions.columns import ColumnOrName, as_column

# A path component starting with '_' or '.' marks a hidden or bookkeeping
# file (_SUCCESS, .crc side files, _temporary folders).
HIDDEN_COMPONENT = "(^|/)[._]"

# Line terminators, longest first so CRLF counts once.
LINE_END = "\\r\\n|\\r|\\n"

# A UTF-8 byte-order mark at the very start of a text (Java regex).
LEADING_BOM = "\\A\\x{FEFF}"


def is_hidden_path(path: ColumnOrName) -> Column:
    """True when the file name or any folder of the path starts with _ or ."""
    return as_column(path).rlike(HIDDEN_COMPONENT)


def is_gzip_path(path: ColumnOrName) -> Column:
    """True for paths ending in ``.gz``."""
    return as_column(path).endswith(".gz")


def parent_directory(path: ColumnOrName) -> Column:
    """Path up to the last '/', or '/' for top-level entries."""
    p = as_column(path)
    parent = F.regexp_extract(p, r"(?s)\A(.*)/[^/]*\z", 1)
    return F.when(parent == "", F.lit("/")).otherwise(parent)


@F.pandas_udf(BinaryType())
def gunzip(content: pd.Series) -> pd.Series:
    """Decompress gzip bytes (all members of a multi-member file)."""
    return content.map(lambda b: None if b is None else gzip.decompress(b))


def utf8_text(content: ColumnOrName) -> Column:
    """Decode bytes as UTF-8, repairing invalid bytes and dropping a BOM.

    The repaired text is referenced once, so the repair runs once per file.
    """
    text = F.make_valid_utf8(as_column(content).cast("string"))
    return F.regexp_replace(text, LEADING_BOM, "")


def line_count(text: ColumnOrName) -> Column:
    """Number of lines of a decoded text, counted without splitting it.

    Every terminator ends a line; a final unterminated line counts too, and
    an empty text has none.
    """
    t = as_column(text)
    ends = F.replace(t, F.lit("\r\n"), F.lit("\n"))
    terminators = F.length(ends) - F.length(F.translate(ends, "\r\n", ""))
    unterminated = F.when((t != "") & ~t.rlike("(?:" + LINE_END + ")\\z"), 1).otherwise(0)
    return (terminators + unterminated).cast("bigint")


def text_lines_of(text: ColumnOrName) -> Column:
    """Array of the lines of a decoded text, without terminators.

    ``''`` has no line, ``'a\\n'`` has one, ``'a\\n\\n'`` two and
    ``'a\\r\\nb'`` two.
    """
    t = as_column(text)
    body = F.regexp_replace(t, "(?:" + LINE_END + ")\\z", "")
    return F.when(t == "", F.array().cast("array<string>")).otherwise(F.split(body, LINE_END))
