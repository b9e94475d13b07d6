"""Overdue alerts do not depend on batches, on which stream leads, or on restarts."""

from __future__ import annotations

import datetime as dt

import pytest

from tallyframe.streaming.overdue import read_overdue_alerts, start_overdue_alerts

START = dt.datetime(2024, 5, 1)
HOUR = dt.timedelta(hours=1)
#: Hours at which each file is written and lands.
FILES = {"/in-time": (0, 5), "/just-due": (1, 25), "/late": (2, 27), "/never": (3, None), "/early": (4, 1), "/end": (60, 61), "/last": (90, 300), "/next": (310, 311)}
OVERDUE = {"/late": 2, "/never": 3, "/last": 90}


def steps(spark, folder, notices, landings):
    """Deliver events in the given steps and restart the query after each."""
    schemas = {"notices": "path string, written timestamp", "landings": "path string, arrived timestamp"}
    for name, schema in schemas.items():
        spark.createDataFrame([], schema).write.parquet(f"{folder}/{name}")
    seen = []
    for told, landed in zip(notices, landings, strict=True):
        for name, paths, which in (("notices", told, 0), ("landings", landed, 1)):
            rows = [(p, START + FILES[p][which] * HOUR) for p in paths if FILES[p][which] is not None]
            spark.createDataFrame(rows + rows, schemas[name]).coalesce(1).write.mode("append").parquet(f"{folder}/{name}")
        streams = [spark.readStream.schema(schema).parquet(f"{folder}/{name}") for name, schema in schemas.items()]
        start_overdue_alerts(*streams, f"{folder}/alerts", f"{folder}/checkpoint", available_now=True).awaitTermination()
        seen.append(sorted(r.path for r in read_overdue_alerts(spark, f"{folder}/alerts").collect()))
    return seen


ORDER = list(FILES)[:-1]


@pytest.mark.parametrize("notices, landings", [
    ([ORDER], [ORDER]),
    ([ORDER[:3], ORDER[3:6], ORDER[6:], []], [["/early", "/in-time"], ["/just-due", "/late"], ["/end"], ["/last"]]),
    ([ORDER, [], []], [[], ["/early", "/in-time", "/just-due", "/late"], ["/end", "/last"]]),
    ([[], ORDER[:5], ORDER[5:]], [ORDER, [], []]),
])
def test_alerts_are_the_same_in_any_order(spark, scratch, notices, landings):
    steps(spark, scratch, [*notices, ["/next"]], [*landings, ["/next"]])  # both streams move on at last
    got = read_overdue_alerts(spark, f"{scratch}/alerts").collect()
    assert sorted(map(tuple, got)) == sorted((p, START + h * HOUR, START + (h + 24) * HOUR) for p, h in OVERDUE.items())


def test_an_alert_does_not_wait_for_the_landing(spark, scratch):
    # At the second step both streams are past the due times of /late and /never.
    seen = steps(spark, scratch, [ORDER[:5], ["/end"]], [["/early", "/in-time", "/just-due"], ["/end"]])
    assert seen == [[], ["/late", "/never"]]
