"""Column expressions for whitespace tokenization of text lines.

White space is exactly the six ASCII characters space, TAB, LF, VT, FF and
CR. No-break space, U+3000 and other control characters are ordinary
characters, so they stay inside tokens.

Two token notions are used throughout the library:

* raw tokens: the classic ``line.split("\\s+")`` result of a Java line
  splitter. Trailing white space is dropped, a leading white-space run gives
  a first empty token, an empty line gives one empty token, and a non-empty
  line of only white space gives no token at all.
* words: raw tokens that hold at least one character above U+0020. Tokens
  made only of control characters (or empty) are blank and are not words.

Everything here is a built-in Spark expression, so tokenization runs inside
whole-stage code generation with no Python in the hot path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyframe.functions.columns import as_column, ColumnOrName

# The six white-space characters: space, TAB, LF, VT, FF, CR.
WHITESPACE = " \t\n\x0b\x0c\r"

# Java regular expression for one run of those six characters.
WHITESPACE_RUN = "[ \\t\\n\\x0B\\f\\r]+"

# Every character from U+0000 to U+0020; a token made only of these is blank.
BLANK_CHARACTERS = "".join(chr(c) for c in range(0x21))


def rstrip_whitespace(line: ColumnOrName) -> Column:
    """Drop trailing white space (the six ASCII characters) from a string."""
    return F.rtrim(as_column(line), F.lit(WHITESPACE))


def raw_tokens(line: ColumnOrName) -> Column:
    """Array of raw tokens of a line, with Java ``split("\\s+")`` semantics.

    ``' a b'`` gives ``['', 'a', 'b']``, ``'a b  '`` gives ``['a', 'b']``,
    ``''`` gives ``['']`` and ``'   '`` gives ``[]``. A null line gives null,
    which ``explode`` turns into no rows.
    """
    line = as_column(line)
    trimmed = rstrip_whitespace(line)
    return F.when(
        (line != "") & (trimmed == ""),
        F.array().cast("array<string>"),
    ).otherwise(F.split(trimmed, WHITESPACE_RUN))


def word_candidates(line: ColumnOrName) -> Column:
    """Array of white-space separated pieces of a line, blank pieces included.

    Cheaper than :func:`raw_tokens` because it skips the trailing-space
    handling; it differs from it only by blank pieces, so it is the right
    input when blank tokens are filtered out afterwards anyway.
    """
    return F.split(as_column(line), WHITESPACE_RUN)


def is_word(token: ColumnOrName) -> Column:
    """True when the token holds a character above U+0020 (it is not blank).

    Trimming the characters U+0000..U+0020 from both ends leaves something
    exactly when such a character exists; the trim inspects only the ends of
    the token, which makes this cheaper than a regular expression.
    """
    return F.trim(as_column(token), F.lit(BLANK_CHARACTERS)) != ""


# A word as one regular expression: a run of non-white-space characters
# holding at least one character above U+0020 (white space is below it).
WORD_RUN = "[^ \\t\\n\\x0B\\f\\r]*[^\\x00-\\x20][^ \\t\\n\\x0B\\f\\r]*"


def word_count_of(text: ColumnOrName) -> Column:
    """Number of words in a text, counted without building a token array."""
    return F.regexp_count(as_column(text), F.lit(WORD_RUN)).cast("bigint")


def words_of(line: ColumnOrName) -> Column:
    """Array of the words of a line (non-blank tokens, untrimmed)."""
    return F.filter(word_candidates(line), is_word)
