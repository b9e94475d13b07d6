"""Column expressions for ``key amount [ignored ...]`` lines.

A line splits at runs of white space like :func:`raw_tokens`; a leading run
gives an empty first field, so ``' 5'`` has the empty key. Field one is the
key, exactly as written. Field two is the amount: ASCII ``[+-]?[0-9]+`` with
a value within signed 64 bits (``'+7'`` and ``'007'`` are 7). Later fields
are ignored.

A line that does not parse gets a reason:

* ``missing_amount``: fewer than two fields (this includes empty, blank and
  null lines);
* ``out_of_range``: field two has the right shape but does not fit 64 bits;
* ``bad_amount``: anything else (decimals, exponents, words, full-width
  digits, a lone sign, a control character before the digits).

The amount regex guards the cast because Spark's string-to-long cast would
accept surrounding control characters; non-ASCII digits are malformed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyframe.functions.columns import ColumnOrName, as_column
from tallyframe.functions.text import WHITESPACE_RUN, rstrip_whitespace

AMOUNT_PATTERN = "\\A[+-]?[0-9]+\\z"

MISSING_AMOUNT = "missing_amount"
OUT_OF_RANGE = "out_of_range"
BAD_AMOUNT = "bad_amount"


def leading_fields(line: ColumnOrName) -> Column:
    """Key, amount text and the unsplit rest of a line, as an array.

    Splitting with a limit of three keeps long junk after the amount in one
    piece instead of tokenizing it.
    """
    return F.split(rstrip_whitespace(as_column(line)), WHITESPACE_RUN, 3)


def amount_key(fields: Column) -> Column:
    """Field one of a line: the key, exactly as written."""
    return F.get(fields, 0)


def amount_text(fields: Column) -> Column:
    """Field two of a line: the amount as text, or null when missing."""
    return F.get(fields, 1)


def amount_value(fields: Column) -> Column:
    """The 64-bit amount, or null when field two is missing or malformed."""
    text = amount_text(fields)
    return F.when(text.rlike(AMOUNT_PATTERN), text.try_cast("bigint"))


def parse_failure_reason(fields: Column) -> Column:
    """Null for a line that parses, else one of the three reason codes."""
    text = amount_text(fields)
    shaped = text.rlike(AMOUNT_PATTERN)
    return (
        F.when(fields.isNull() | (F.size(fields) < 2), F.lit(MISSING_AMOUNT))
        .when(~shaped, F.lit(BAD_AMOUNT))
        .when(text.try_cast("bigint").isNull(), F.lit(OUT_OF_RANGE))
    )
