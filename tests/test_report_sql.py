"""Every report with DuckDB SQL returns the same rows as DuckDB."""

from __future__ import annotations

import pytest

from compare import diff, duck_connection, rows_of_duck, rows_of_spark
from tallyframe.plans import queries as Q
from tallyframe.plans.report_sql import REPORT_SQL
from tallyframe.streaming import jobs as S

STREAMING = {"streaming_word_count", "streaming_key_totals", "streaming_inbox_key_totals"}
REPORTS = sorted(REPORT_SQL)


def report(name):
    return getattr(S, name) if name in STREAMING else getattr(Q, name)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_dir):
    base = f"{data_dir}/{request.param}"
    return base, duck_connection(base)


@pytest.mark.parametrize("name", REPORTS)
def test_report_matches_report_sql(spark, tables, name):
    base, con = tables
    got = rows_of_spark(report(name)(spark, base))
    want = rows_of_duck(con, REPORT_SQL[name])
    assert got == want, diff(got, want)


def test_every_report_has_its_function():
    for name in REPORTS:
        assert callable(report(name))
