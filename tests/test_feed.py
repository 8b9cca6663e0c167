"""Live feed calls with retries, and the logged attempt history."""

from datetime import date

import pandas as pd

from barforge.operators import feed, normalize
from barforge.schemas import FEED_ATTEMPTS
from helpers import T0, vendor_frame


def requests(spark, symbols):
    rows = [(i, s, date(2024, 1, 1), date(2024, 1, 31)) for i, s in enumerate(symbols)]
    return spark.createDataFrame(rows, "request_id bigint, symbol string, start_date date, end_date date")


def make_feed(marker_dir):
    """A made-up feed for the test: FLAKY answers empty, then raises, then sends data."""
    import os

    def fetch(symbol, start, end):
        frame = pd.DataFrame(
            {"Open": [10.0], "High": [11.0], "Low": [9.0], "Close": [10.5], "Volume": [100.0]},
            index=pd.Index([pd.Timestamp("2024-01-02 00:00:00+05:30")], name="Date"),
        )
        if symbol == "DEAD":
            raise ConnectionError("feed down")
        if symbol == "NOCOLS":
            return frame.drop(columns=["Volume"])
        if symbol == "FLAKY":
            marker = os.path.join(marker_dir, "calls")
            calls = int(open(marker).read()) if os.path.exists(marker) else 0
            open(marker, "w").write(str(calls + 1))
            if calls == 0:
                return frame.iloc[:0]
            if calls == 1:
                raise TimeoutError("slow")
        return frame

    return fetch


def test_retries_isolate_failures(spark, tmp_path):
    out = feed.fetch_with_retries(
        requests(spark, ["OK", "FLAKY", "DEAD", "NOCOLS"]), make_feed(str(tmp_path)), delay_s=0, partitions=2,
        sleep=lambda s: None,
    ).cache()
    rows = out.filter("kind = 'status'").collect()
    status = {r.symbol: (r.attempts, r.outcome) for r in rows}
    assert status == {"OK": (1, "data"), "FLAKY": (3, "data"), "DEAD": (3, "error"), "NOCOLS": (1, "empty")}
    vendor = out.filter("kind = 'bar'").drop("kind", "attempts", "outcome", "error").withColumn("vendor_adj_close", out.vendor_open)
    bars = normalize.normalize_bars(vendor)
    assert sorted((r.symbol, str(r.trade_date)) for r in bars.collect()) == [("FLAKY", "2024-01-02"), ("OK", "2024-01-02")]


def test_logged_attempts(spark):
    attempts = spark.createDataFrame(
        [
            (1, 10, date(2026, 1, 5), "A", 1, "error", "timeout A", None, T0),
            (2, 10, date(2026, 1, 5), "A", 2, "empty", "no rows returned", None, T0),
            (3, 10, date(2026, 1, 5), "A", 3, "data", None, 100, T0),
            (4, 11, date(2026, 1, 5), "B", 1, "error", "boom", None, T0),
            (5, 11, date(2026, 1, 5), "B", 2, "error", "boom again", None, T0),
            (6, 11, date(2026, 1, 5), "B", 3, "error", "still down", None, T0),
            (7, 12, date(2026, 1, 5), "C", 1, "data", None, 101, T0),
        ],
        FEED_ATTEMPTS,
    )
    nan = float("nan")
    replies = normalize.reply_status(
        vendor_frame(spark, [(100, 0, "A", "2026-01-02", 1, 1, 1, 1, 1), (100, 1, "A", "2026-01-05", 1, nan, nan, nan, 0),
                             (101, 0, "C", "2026-01-02", 1, 1, 1, 1, nan)])
    )
    out = {r.symbol: r for r in feed.request_outcomes(attempts, replies).collect()}
    assert (out["A"].attempts, out["A"].status, out["A"].bars, out["A"].waits_s, out["A"].error) == (3, "loaded", 1, 9, "no rows returned")
    assert (out["B"].status, out["B"].reply_id, out["B"].bars, out["B"].error) == ("empty", None, 0, "still down")
    assert (out["C"].attempts, out["C"].status, out["C"].waits_s, out["C"].error) == (1, "failed", 0, None)
    (s,) = feed.run_summary(feed.request_outcomes(attempts, replies)).collect()
    assert (s.requests, s.loaded, s.empty, s.failed, s.bars, s.failed_symbols) == (3, 1, 1, 1, 1, "C")
