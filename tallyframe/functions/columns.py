"""Small helpers shared by the expression modules."""

from __future__ import annotations

from typing import Union

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Union[Column, str]


def as_column(c: ColumnOrName) -> Column:
    """Accept a column name or a Column."""
    return F.col(c) if isinstance(c, str) else c


def guard(value: Column, condition: Column, message: Column) -> Column:
    """``value`` where ``condition`` holds; anywhere else the job fails.

    The check is part of a projected column, so it runs exactly where the
    column is computed. A filter would be moved by the optimizer (below an
    aggregation, through projections) and re-evaluate the expressions it
    references on every input row.
    """
    return F.when(condition, value).otherwise(F.raise_error(message))
