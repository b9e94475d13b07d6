"""Alerts for files that were announced but have not landed in time.

Two streams tell of each file: a notice when it is written and a landing when it
arrives. A file that has not landed when its time is up raises one alert. Time is
that of the events: it passes as both streams move on, so the result is the same
however the input is cut into batches and whichever stream runs ahead.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tallyframe.streaming.jobs import start_batches
from tallyframe.streaming.tables import read_log, write_batch


def _events(stream: DataFrame, time: str, delay: str, **columns) -> DataFrame:
    """``path`` and ``columns`` of a stream that moves the watermark.

    Spark drops rows older than the watermark, but an old notice or landing must
    still count. So each event gives two rows: one only carries the time that
    moves the watermark, the other, without a time, is never too old.
    """
    twice = F.explode(F.array(F.lit(None).cast("timestamp"), F.col(time))).alias("clock")
    rows = stream.select("path", *(c.cast("long").alias(name) for name, c in columns.items()), twice)
    return rows.withWatermark("clock", delay)


def _watched(allowance: int):
    def run(key: tuple, events: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        written, landed, alerted = state.get if state.exists else (None, None, False)
        for part in events:
            for value in part["written"].dropna().astype("int64"):
                written = int(value) if written is None else min(written, int(value))
            for value in part["landed"].dropna().astype("int64"):
                landed = int(value) if landed is None else min(landed, int(value))
        if written is not None and not alerted:
            due = written + allowance
            alerted = (state.getCurrentWatermarkMs() * 1000 if landed is None else landed) > due
            if alerted:
                yield pd.DataFrame({"path": [key[0]], "written": [written], "due": [due]})
            elif landed is None:
                state.setTimeoutTimestamp(due // 1000 + 1)
        state.update((written, landed, alerted))

    return run


def start_overdue_alerts(
    notices: DataFrame, landings: DataFrame, table: str, checkpoint: str, hours: int = 24, delay: str = "0 seconds",
    available_now: bool = False, interval: str | None = None,
) -> StreamingQuery:
    """Write an alert to ``table`` for every file that has not landed ``hours``
    after it was written.

    ``notices`` has ``path`` and ``written``, ``landings`` has ``path`` and
    ``arrived``. An alert is raised once both streams have passed the due time, or
    when a late landing shows that it has passed. A landing exactly when due, or
    before its notice, is in time. ``delay`` is how far events may come out of
    order within their stream. After a restart, time goes on when both streams have
    brought something new. Repeated events change nothing. One small state row
    for each path is kept for good, so that no alert is ever repeated.
    """
    nothing = F.lit(None)
    told = _events(notices, "written", delay, written=F.unix_micros("written"), landed=nothing)
    seen = _events(landings, "arrived", delay, written=nothing, landed=F.unix_micros("arrived"))
    alerts = told.union(seen).where("clock is null").groupBy("path").applyInPandasWithState(
        _watched(hours * 3_600_000_000), "path string, written long, due long",
        "written long, landed long, alerted boolean", "append", GroupStateTimeout.EventTimeTimeout,
    )
    times = [F.timestamp_micros(c).alias(c) for c in ("written", "due")]
    return start_batches(alerts.select("path", *times), checkpoint, lambda df, bid: write_batch(df, bid, table), "append", available_now, interval)


def read_overdue_alerts(spark: SparkSession, table: str) -> DataFrame:
    """All alerts so far: ``(path, written, due)``."""
    return read_log(spark, table, "path string, written timestamp, due timestamp").drop("batch_id")
