"""Keyed amounts: parsing ``key amount`` lines and per-key aggregation.

Totals are exact: amounts are summed as ``decimal(20,0)`` (wide enough for
any sum of 64-bit values Spark can hold) and the result is checked against
the signed 64-bit range, so a total beyond it fails the job instead of
wrapping, and the outcome does not depend on how partial sums are grouped
or on the session's ANSI setting.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.functions.amounts import (
    amount_key,
    amount_text,
    amount_value,
    leading_fields,
    parse_failure_reason,
)
from tallyframe.functions.columns import guard

LONG_MIN = -(2**63)
LONG_MAX = 2**63 - 1


def parse_key_value(
    lines: DataFrame, line: str = "line", keep: Sequence[str] = ()
) -> DataFrame:
    """``keep`` columns plus ``key`` and 64-bit ``value`` for every line.

    A line that does not parse fails the job as soon as its key or value is
    used. The check lives in the projected columns rather than in a filter:
    a filter would be pushed below the projection by inlining the field
    split into every use, while chained projections let the line be split
    once and its failure reason be computed once.
    """
    fields = lines.select(*keep, F.col(line).alias("__line"), leading_fields(line).alias("__fields"))
    checked = fields.select(
        *keep, "__line", "__fields", parse_failure_reason(F.col("__fields")).alias("__reason")
    )
    ok = F.col("__reason").isNull()
    message = F.concat(
        F.lit("malformed key amount line ("),
        F.coalesce(F.col("__reason"), F.lit("?")),
        F.lit("): "),
        F.coalesce(F.col("__line"), F.lit("<null>")),
    )
    return checked.select(
        *keep,
        F.when(ok, amount_key(F.col("__fields"))).otherwise(F.raise_error(message)).alias("key"),
        F.when(ok, amount_text(F.col("__fields")).try_cast("bigint"))
        .otherwise(F.raise_error(message))
        .alias("value"),
    )


def classify_key_value(
    lines: DataFrame, line: str = "line", keep: Sequence[str] = ()
) -> DataFrame:
    """Lenient parse: ``keep``, ``line``, ``key``, ``value`` and ``reason``.

    ``reason`` is null for a line that parses and ``missing_amount``,
    ``out_of_range`` or ``bad_amount`` otherwise; nothing fails.
    """
    fields = F.col("__fields")
    parsed = F.struct(amount_key(fields).alias("key"), amount_value(fields).alias("value"), parse_failure_reason(fields).alias("reason"))
    # As a generated row, the result is not taken apart again: a filter on the
    # reason would otherwise move below this and split every line once more.
    return lines.select(*keep, F.col(line).alias("line"), leading_fields(line).alias("__fields")).select(
        *keep, "line", F.inline(F.array(parsed))
    )


def exact_sum(value: str | Column) -> Column:
    """Aggregate: exact sum of 64-bit values (``decimal(30,0)``)."""
    v = F.col(value) if isinstance(value, str) else value
    return F.sum(v.cast("decimal(20,0)"))


def checked_long(total: str | Column, what: str = "total") -> Column:
    """Cast an exact total to bigint, failing when it is beyond 64 bits."""
    t = F.col(total) if isinstance(total, str) else total
    fits = t.isNull() | ((t >= F.lit(LONG_MIN)) & (t <= F.lit(LONG_MAX)))
    return guard(t.cast("bigint"), fits, F.concat(F.lit(f"{what} beyond signed 64 bits: "), t.cast("string")))


def count_by_key(df: DataFrame, key: str = "key", name: str = "cnt") -> DataFrame:
    """Rows per exact key."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(name))


def sum_by_key(
    df: DataFrame, key: str | Sequence[str] = "key", value: str = "value", name: str = "total"
) -> DataFrame:
    """Exact 64-bit total of ``value`` per key; zero and negative totals stay."""
    keys = [key] if isinstance(key, str) else list(key)
    return (
        df.groupBy(*keys)
        .agg(exact_sum(value).alias("__exact"))
        .select(*keys, checked_long("__exact").alias(name))
    )


def key_count_and_total(
    df: DataFrame,
    key: str | Sequence[str] = "key",
    value: str = "value",
    count_name: str = "cnt",
    total_name: str = "total",
) -> DataFrame:
    """Line count and exact total per key in one aggregation."""
    keys = [key] if isinstance(key, str) else list(key)
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias(count_name), exact_sum(value).alias("__exact"))
        .select(*keys, count_name, checked_long("__exact").alias(total_name))
    )
