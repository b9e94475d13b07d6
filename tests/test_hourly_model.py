"""The hourly watermarked totals against a pandas model over the table."""

from __future__ import annotations

import pandas as pd
import pyarrow.parquet as pq
import pytest

from tallyframe.streaming import jobs as S


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_hours_closed_by_the_watermark(spark, data_dir, scale):
    base = f"{data_dir}/{scale}"
    df = pq.read_table(f"{base}/amount_lines.parquet", columns=["line", "file_time"]).to_pandas()
    fields = df["line"].str.rstrip(" \t\n\x0b\x0c\r").str.split(r"[ \t\n\x0b\x0c\r]+", n=2, regex=True)
    df["key"] = fields.str[0]
    df["value"] = fields.str[1].astype("int64")
    times = df["file_time"].dt.tz_convert("UTC").dt.tz_localize(None)
    df["start"] = times.dt.floor("h")
    # One batch: the watermark is the latest event time less the allowance;
    # an hour is written once the watermark reaches its end.
    watermark = times.max() - pd.Timedelta(hours=1)
    closed = df[df["start"] + pd.Timedelta(hours=1) <= watermark]
    want = closed.groupby(["start", "key"]).agg(lines=("value", "size"), total=("value", "sum"))
    want = {(s.to_pydatetime(), k): (int(r.lines), int(r.total)) for (s, k), r in want.iterrows()}
    got = {(r.window_start, r.key): (r.lines, r.total) for r in S.windowed_key_totals_watermark(spark, base).collect()}
    assert got == want
