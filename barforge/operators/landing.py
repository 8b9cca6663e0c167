"""Incremental landing: high-water marks, the fetch plan, range fetches and insert-if-absent.

Stored history is never corrected: a key already in ``raw_prices`` wins
over any later delivery, and dates at or before a symbol's high-water mark
are never requested again.  Holes before the mark therefore stay unless a
delivery happens to carry them, which insert-if-absent still accepts.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barforge.operators.normalize import BAD_DATE, BAD_VOLUME, EMPTY, FAILED, LOADED, PRICE_OVERFLOW, annotate_replies, land_order
from barforge.schemas import KEY, PRICE_COLUMNS

BACKFILL, INCREMENTAL, UP_TO_DATE = "backfill", "incremental", "up_to_date"
BAR_COLUMNS = ["symbol", "trade_date", *PRICE_COLUMNS, "volume"]


def high_water_marks(raw: DataFrame) -> DataFrame:
    """Latest stored trade date per symbol and its stored row count."""
    return raw.groupBy("symbol").agg(F.max("trade_date").alias("latest"), F.count(F.lit(1)).alias("rows"))


def fetch_plan(basket: DataFrame, raw: DataFrame, as_of: date, backfill_days: int = 365) -> DataFrame:
    """One fetch window per distinct basket symbol.

    With a stored high-water mark the window starts the day after it
    ('incremental'); without one it starts ``backfill_days`` before
    ``as_of`` ('backfill', both ends inclusive).  A window that would start
    after ``as_of`` is 'up_to_date'.  The window always ends on ``as_of``.
    """
    marks = raw.groupBy("symbol").agg(F.max("trade_date").alias("latest"))
    return plan_from_marks(basket, marks, as_of, backfill_days)


def advance_marks(marks: DataFrame, landed: DataFrame) -> DataFrame:
    """High-water marks after ``landed`` bars were stored: the later date per symbol wins."""
    new = landed.groupBy("symbol").agg(F.max("trade_date").alias("latest"))
    return marks.select("symbol", "latest").unionByName(new).groupBy("symbol").agg(F.max("latest").alias("latest"))


def plan_from_marks(basket: DataFrame, marks: DataFrame, as_of: date, backfill_days: int = 365) -> DataFrame:
    """:func:`fetch_plan` from precomputed high-water marks (``symbol, latest``)."""
    marks = marks.select("symbol", F.col("latest").alias("_hwm"))
    symbols = basket.select("symbol").distinct()
    as_of_col = F.lit(as_of)
    start = F.coalesce(F.date_add("_hwm", 1), F.date_sub(as_of_col, backfill_days))
    mode = (
        F.when(start > as_of_col, F.lit(UP_TO_DATE))
        .when(F.col("_hwm").isNull(), F.lit(BACKFILL))
        .otherwise(F.lit(INCREMENTAL))
    )
    return symbols.join(marks, "symbol", "left").select(
        "symbol", start.alias("start_date"), as_of_col.alias("end_date"), mode.alias("mode")
    )


def fetch_from_log(plan: DataFrame, vendor: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Answer a fetch plan from the vendor reply log, used as a range source.

    A symbol's batch is every logged row of that symbol dated inside its
    window.  If any reply contributing a row to the batch failed, the whole
    batch gives nothing; otherwise the complete rows give one bar per key,
    the earliest delivery winning.

    Returns ``(bars, status)``: the bar batch and one status row per fetched
    plan row (``loaded``, ``empty`` or ``failed`` with its reason).  Both
    derive from one per-key aggregate, so a caller that materialises
    :func:`fetch_keys` once reads the vendor log once.
    """
    return keys_to_batch(fetch_keys(plan, vendor), plan)


def fetch_keys(plan: DataFrame, vendor: DataFrame) -> DataFrame:
    """Per (symbol, date) inside a planned window: the first complete delivery and the failure flags.

    Deliveries collapse to one row per key before anything is keyed by
    symbol alone (the aggregate combines map-side), so a symbol with many
    deliveries never lands in one task.
    """
    wanted = plan.filter(F.col("mode") != UP_TO_DATE).select("symbol", "start_date", "end_date")
    wanted, _ = _checked_broadcast(wanted)
    # A reply holds one symbol, so unplanned symbols can go before replies are put together.
    rows = annotate_replies(vendor.join(wanted.select("symbol"), "symbol", "left_semi"))
    in_window = rows.join(wanted, "symbol").filter(
        (F.col("trade_date") >= F.col("start_date")) & (F.col("trade_date") <= F.col("end_date"))
    )
    order_keep = [*land_order(), *PRICE_COLUMNS, "volume"]
    first = F.min(F.when(F.col("complete"), F.struct(*[F.col(c) for c in order_keep]))).alias("_first")
    return in_window.groupBy(*KEY).agg(
        first,
        F.max("reply_failed").alias("failed"),
        F.max("reply_bad_volume").alias("bad_volume"),
        F.max("reply_price_overflow").alias("price_overflow"),
    )


def keys_to_batch(keys: DataFrame, plan: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Bars and per-symbol status from :func:`fetch_keys`' output."""
    verdict = keys.groupBy("symbol").agg(
        F.max("failed").alias("_failed"),
        F.max("bad_volume").alias("_bad_volume"),
        F.max("price_overflow").alias("_overflow"),
        F.count("_first").alias("_complete"),
    )
    # ok is a subset of the plan's symbols, so the plan's (cheap) count bounds it
    _, bounded = _checked_broadcast(plan.select("symbol"))
    ok = verdict.filter(~F.col("_failed")).select("symbol")
    ok = F.broadcast(ok) if bounded else ok
    bars = (
        keys.filter(F.col("_first").isNotNull())
        .join(ok, "symbol", "left_semi")
        .select(*KEY, *[F.col(f"_first.{c}").alias(c) for c in [*PRICE_COLUMNS, "volume"]])
    )
    wanted = plan.filter(F.col("mode") != UP_TO_DATE).select("symbol")
    status = wanted.join(verdict, "symbol", "left").select(
        "symbol",
        F.when(F.col("_failed"), F.lit(FAILED))
        .when(F.coalesce(F.col("_complete"), F.lit(0)) > 0, F.lit(LOADED))
        .otherwise(F.lit(EMPTY))
        .alias("status"),
        F.when(F.col("_bad_volume"), F.lit(BAD_VOLUME))
        .when(F.col("_overflow"), F.lit(PRICE_OVERFLOW))
        .when(F.col("_failed"), F.lit(BAD_DATE))
        .alias("error"),
    )
    return bars, status


def _checked_broadcast(small: DataFrame) -> tuple[DataFrame, bool]:
    from barforge.operators.joins import BROADCAST_MAX_ROWS

    bounded = small.count() <= BROADCAST_MAX_ROWS
    return (F.broadcast(small) if bounded else small), bounded


def batch_profile(incoming: DataFrame) -> tuple[int, date | None]:
    """Row count and earliest trade date of a batch, in one pass."""
    r = incoming.agg(F.count(F.lit(1)), F.min("trade_date")).first()
    return int(r[0]), r[1]


def new_keys(
    incoming: DataFrame, raw: DataFrame, incoming_rows: int | None = None, earliest: date | None = None
) -> DataFrame:
    """Incoming bars whose (symbol, trade_date) is not stored, whatever their values.

    When the batch is known to be small (``incoming_rows`` at most the
    broadcast limit), the stored table is not shuffled: it is scanned from
    the batch's earliest date on (a filter the Parquet reader uses to skip
    row groups) and semi-joined to the broadcast batch keys, and only the
    few stored keys that match come back to the anti join.  Otherwise both
    sides are shuffled on the key.
    """
    from barforge.operators.joins import BROADCAST_MAX_ROWS

    if incoming_rows is None or incoming_rows > BROADCAST_MAX_ROWS:
        return incoming.join(raw.select(*KEY), KEY, "left_anti")
    if incoming_rows == 0:
        return incoming
    if earliest is None:
        earliest = incoming.agg(F.min("trade_date")).first()[0]
    keys = incoming.select(*KEY).distinct()
    stored = raw.select(*KEY).filter(F.col("trade_date") >= F.lit(earliest)).join(F.broadcast(keys), KEY, "left_semi")
    # at most one row per batch key, so as small as the batch checked above
    return incoming.join(F.broadcast(stored.distinct()), KEY, "left_anti")


def with_ids(bars: DataFrame, after_id: int, ingested_at: datetime) -> DataFrame:
    """Stamp surrogate ids above ``after_id`` and the landing time.

    Rows are spread by key, so a symbol with a large share of them never
    meets in one task.  Ids are unique and increasing with landing order,
    with gaps; they follow the sorted partition layout, so a retried task
    derives the same ids, and callers write the result once to keep them.
    """
    ordered = bars.repartition(*KEY).sortWithinPartitions(*KEY)
    return ordered.select(
        (F.lit(after_id + 1) + F.monotonically_increasing_id()).alias("id"),
        *BAR_COLUMNS,
        F.lit(ingested_at).alias("ingested_at"),
    )


def max_id(raw: DataFrame) -> int:
    """Largest stored id, or 0 for an empty table."""
    value = raw.agg(F.max("id")).first()[0]
    return int(value) if value is not None else 0
