"""Lines to tokens: ``DataFrame -> DataFrame`` operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.functions.text import is_word, raw_tokens, word_candidates


def tokenize_whitespace(
    lines: DataFrame, line: str = "line", keep: Sequence[str] = ("path", "offset")
) -> DataFrame:
    """One row per raw token: ``keep`` columns, ``pos`` (0-based) and ``word``.

    Tokens split at runs of the six ASCII white-space characters with Java
    ``split`` semantics (see :func:`raw_tokens`); case, punctuation and the
    leading empty token are kept.
    """
    return lines.select(
        *keep, F.posexplode(raw_tokens(line)).alias("pos", "word")
    ).withColumn("pos", F.col("pos").cast("int"))


def filter_blank_tokens(tokens: DataFrame, word: str = "word") -> DataFrame:
    """Drop tokens that are empty or made only of U+0000..U+0020; the rest
    stay untrimmed and keep their position among all tokens."""
    return tokens.where(is_word(word))


def words(lines: DataFrame, line: str = "line", keep: Sequence[str] = ()) -> DataFrame:
    """One row per non-blank word of every line: ``keep`` columns and ``word``.

    Splits without the trailing-space handling of :func:`raw_tokens`, since
    the pieces it skips are all blank; the filter runs in the same codegen
    stage as the split.
    """
    return lines.select(*keep, F.explode(word_candidates(line)).alias("word")).where(is_word("word"))


def raw_token_rows(lines: DataFrame, line: str = "line", keep: Sequence[str] = ()) -> DataFrame:
    """One row per raw token, blank ones included: ``keep`` columns and ``word``."""
    return lines.select(*keep, F.explode(raw_tokens(line)).alias("word"))
