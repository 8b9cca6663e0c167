"""Fetching from a feed: retries, per-request isolation and run summaries.

Two ways in.  ``request_outcomes`` replays a logged attempt history (the
feed's own record of what each request did) as grouped aggregates.
``fetch_with_retries`` calls a live feed: requests are spread over
partitions and each task runs the user's fetch function with the retry
policy, emitting bars and one status row per request, so one symbol's
failure never stops the others.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from datetime import date

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from barforge.functions import joined_sorted
from barforge.operators.normalize import EMPTY, FAILED, LOADED

MAX_ATTEMPTS = 3
RETRY_WAIT_S = 3  # wait before attempt k is RETRY_WAIT_S * (k - 1) seconds


def request_outcomes(attempts: DataFrame, replies: DataFrame, max_attempts: int = MAX_ATTEMPTS) -> DataFrame:
    """One row per request from a logged attempt history.

    Attempts are taken in order, at most ``max_attempts``; the first that
    returned data is used and no later one counts.  ``status`` is the used
    reply's verdict ('failed', 'loaded' or 'empty'), 'empty' when no attempt
    returned data (no data is not a failure).  ``bars`` is the reply's
    distinct complete rows when loaded.  ``waits_s`` sums the linear back-off
    before each retry; ``error`` is the last non-data attempt's message.
    """
    capped = attempts.filter(F.col("attempt") <= max_attempts)
    first_data = capped.groupBy("request_id").agg(
        F.min(F.when(F.col("outcome") == "data", F.col("attempt"))).alias("_data_at")
    )
    made = capped.join(first_data, "request_id").filter(
        F.col("_data_at").isNull() | (F.col("attempt") <= F.col("_data_at"))
    )
    used = F.when(F.col("attempt") == F.col("_data_at"), F.col("reply_id"))
    last_error = F.max(F.when(F.col("outcome") != "data", F.struct("attempt", "message")))
    per_request = made.groupBy("request_id").agg(
        F.first("run_date").alias("run_date"),
        F.first("symbol").alias("symbol"),
        F.count(F.lit(1)).cast("int").alias("attempts"),
        F.max(used).alias("reply_id"),
        last_error.alias("_err"),
    )
    verdict = replies.select("reply_id", F.col("status").alias("_status"), F.col("complete_rows").alias("_bars"))
    j = per_request.join(verdict, "reply_id", "left")
    status = F.when(F.col("_status") == FAILED, F.lit(FAILED)).when(F.col("_status") == LOADED, F.lit(LOADED)).otherwise(
        F.lit(EMPTY)
    )
    waits = (F.col("attempts") * (F.col("attempts") - 1) / 2 * RETRY_WAIT_S).cast("int")
    return j.select(
        "request_id",
        "run_date",
        "symbol",
        "attempts",
        status.alias("status"),
        "reply_id",
        F.when(F.col("_status") == LOADED, F.col("_bars")).otherwise(F.lit(0)).cast("bigint").alias("bars"),
        waits.alias("waits_s"),
        F.col("_err.message").alias("error"),
    )


def run_summary(outcomes: DataFrame) -> DataFrame:
    """Per run date: requests, loaded, empty and failed counts, bars, and the failed symbols listed."""
    return outcomes.groupBy("run_date").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("status") == LOADED).alias("loaded"),
        F.count_if(F.col("status") == EMPTY).alias("empty"),
        F.count_if(F.col("status") == FAILED).alias("failed"),
        F.coalesce(F.sum("bars"), F.lit(0)).cast("bigint").alias("bars"),
        joined_sorted(F.collect_set(F.when(F.col("status") == FAILED, F.col("symbol")))).alias("failed_symbols"),
    )


def outages(outcomes: DataFrame) -> DataFrame:
    """Each unbroken stretch of runs in which no request for a symbol loaded bars.

    ``outcomes`` come from :func:`request_outcomes`.  Days without a request for the symbol
    do not count.  ``failed_runs`` are the runs with a failed request; in the others all were empty.
    """
    runs = outcomes.groupBy("symbol", "run_date").agg(
        F.max(F.col("status") == LOADED).alias("good"), F.max(F.col("status") == FAILED).alias("failed")
    )
    ahead = Window.partitionBy("symbol").orderBy("run_date").rowsBetween(0, Window.unboundedFollowing)
    bad = runs.withColumn("recovered_on", F.min(F.when(F.col("good"), F.col("run_date"))).over(ahead)).filter("not good")
    return bad.groupBy("symbol", "recovered_on").agg(
        F.min("run_date").alias("first_run"),
        F.max("run_date").alias("last_run"),
        F.count("*").alias("runs"),
        F.count_if("failed").alias("failed_runs"),
    ).select("symbol", "first_run", "last_run", "runs", "failed_runs", "recovered_on")


def retry_profile(attempts: DataFrame) -> DataFrame:
    """How attempts end, by attempt number."""
    return attempts.groupBy("attempt").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("outcome") == "data").alias("data"),
        F.count_if(F.col("outcome") == "empty").alias("empty"),
        F.count_if(F.col("outcome") == "error").alias("error"),
    )


# --- live feeds -----------------------------------------------------------

Fetch = Callable[[str, date, date], pd.DataFrame]
"""A feed call: (symbol, start, end) -> vendor frame.

The frame carries ``Date``, ``Open``, ``High``, ``Low``, ``Close`` and
``Volume`` columns (capitalised as vendors send them; ``Date`` may also be
the index, and two-level column names keep their first level).
"""

FETCHED = StructType(
    [
        StructField("kind", StringType(), False),
        StructField("reply_id", LongType(), False),
        StructField("row_no", IntegerType(), True),
        StructField("symbol", StringType(), False),
        StructField("received_at", TimestampType(), True),
        StructField("vendor_date", StringType(), True),
        *[StructField(f"vendor_{c}", DoubleType(), True) for c in ("open", "high", "low", "close", "volume")],
        StructField("attempts", IntegerType(), True),
        StructField("outcome", StringType(), True),
        StructField("error", StringType(), True),
    ]
)

_VENDOR_NAMES = {"Date": "vendor_date", "Open": "vendor_open", "High": "vendor_high", "Low": "vendor_low",
                 "Close": "vendor_close", "Volume": "vendor_volume"}


def _flatten(frame: pd.DataFrame) -> pd.DataFrame:
    """Vendor frame to flat, renamed columns; a missing column gives an empty frame."""
    if isinstance(frame.columns, pd.MultiIndex):
        frame = frame.copy()
        frame.columns = frame.columns.get_level_values(0)
    if "Date" not in frame.columns:
        frame = frame.reset_index()
        frame = frame.rename(columns={frame.columns[0]: "Date"}) if "Date" not in frame.columns else frame
    if any(c not in frame.columns for c in _VENDOR_NAMES):
        return pd.DataFrame(columns=list(_VENDOR_NAMES.values()))
    out = frame[list(_VENDOR_NAMES)].rename(columns=_VENDOR_NAMES)
    out["vendor_date"] = out["vendor_date"].astype(str)
    for c in ("vendor_open", "vendor_high", "vendor_low", "vendor_close", "vendor_volume"):
        out[c] = pd.to_numeric(out[c], errors="coerce").astype("float64")
    return out


def ask(
    fetch: Fetch, symbol: str, start: date, end: date, max_attempts: int = MAX_ATTEMPTS, sleep: Callable[[float], None] = time.sleep
) -> tuple[pd.DataFrame | None, int, str, str | None]:
    """Call ``fetch`` for one symbol until it sends rows: (rows or None, attempts made, outcome, last error)."""
    outcome, error = "empty", None
    for attempt in range(1, max_attempts + 1):
        try:
            reply = fetch(symbol, start, end)
            got = _flatten(reply)
            if len(got):
                return got, attempt, "data", None
            outcome, error = "empty", "no rows returned"
            if reply is not None and len(reply):
                return None, attempt, outcome, "columns are missing"  # asking again would not bring them
        except Exception as exc:  # a failing request must not stop the task
            outcome, error = "error", f"{type(exc).__name__}: {exc}"
        if attempt < max_attempts:
            sleep(RETRY_WAIT_S * attempt)
    return None, max_attempts, outcome, error


def fetch_with_retries(
    requests: DataFrame,
    fetch: Fetch,
    *,
    max_attempts: int = MAX_ATTEMPTS,
    delay_s: float = 1.0,
    partitions: int = 1,
    sleep: Callable[[float], None] = time.sleep,
) -> DataFrame:
    """Call a live feed for every request, with retries and per-request isolation.

    ``requests`` has ``request_id, symbol, start_date, end_date``.  Each
    request is tried up to ``max_attempts`` times on an error or an empty
    reply, waiting ``3 * attempt`` seconds between attempts and ``delay_s``
    after each request.  A reply with rows but without the needed columns counts
    as empty and is not asked for again.  ``partitions`` tasks call the feed at once.  The result mixes two kinds of rows: ``kind = 'bar'`` rows shaped
    like the vendor log (normalise them with ``normalize_bars``) and one
    ``kind = 'status'`` row per request with its attempts, outcome
    ('data', 'empty' or 'error') and last error.

    Every evaluation calls the feed again, so write the result once and read
    it back before using it twice.
    """
    
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for req in batch.itertuples(index=False):
                frame, made, outcome, error = ask(fetch, req.symbol, req.start_date, req.end_date, max_attempts, sleep)
                received = pd.Timestamp.now(tz="UTC")
                if frame is not None:
                    bars = frame.reset_index(drop=True)
                    bars.insert(0, "kind", "bar")
                    bars.insert(1, "reply_id", int(req.request_id))
                    bars.insert(2, "row_no", range(len(bars)))
                    bars.insert(3, "symbol", req.symbol)
                    bars.insert(4, "received_at", received)
                    yield bars.assign(attempts=None, outcome=None, error=None)[[f.name for f in FETCHED.fields]]
                status = {f.name: [None] for f in FETCHED.fields}
                status.update(kind=["status"], reply_id=[int(req.request_id)], symbol=[req.symbol],
                              received_at=[received], attempts=[made], outcome=[outcome], error=[error])
                yield pd.DataFrame(status)[[f.name for f in FETCHED.fields]]
                if delay_s:
                    sleep(delay_s)

    return requests.select("request_id", "symbol", "start_date", "end_date").repartition(partitions).mapInPandas(run, FETCHED)
