"""Vendor replies to clean bars.

A reply is one symbol's fetch in one run.  The rules, applied per reply:

* an exactly repeated row (same ``reply_id`` and ``row_no``) counts once;
* a row is *complete* when open, high, low and close are all present and
  not NaN; incomplete rows (partial bars of a session still trading) are
  dropped whatever their volume says;
* the whole reply *fails* when a complete row has a NULL or NaN volume
  (``bad_volume``), a price that is infinite or does not fit decimal(14,4)
  after rounding (``price_overflow``), or a vendor date that does not start
  with a valid date (``bad_date``).  A failed reply lands nothing, so that a
  batch is never half loaded;
* the trading date is the calendar date written at the start of the vendor
  date, prices are rounded half away from zero to 4 places and the volume
  is truncated toward zero.

Everything is keyed by ``reply_id``: the log is shuffled once on it and the
reply verdict is a window over that partition, so a symbol that owns a
large share of the log (one reply per run, each bounded by the fetch
window) never becomes one hot task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barforge.functions import is_missing, local_trade_date, to_price, to_volume
from barforge.schemas import PRICE_COLUMNS

VENDOR_PRICES = [f"vendor_{c}" for c in PRICE_COLUMNS]

LOADED, EMPTY, FAILED = "loaded", "empty", "failed"
BAD_VOLUME, PRICE_OVERFLOW, BAD_DATE = "bad_volume", "price_overflow", "bad_date"


def annotate_replies(vendor: DataFrame) -> DataFrame:
    """Every distinct vendor row with its cleaned values and its reply's verdict.

    Adds ``complete``, ``trade_date``, the four decimal prices, ``volume`` and
    the reply-level ``reply_bad_volume``, ``reply_price_overflow``,
    ``reply_bad_date`` and ``reply_failed`` flags.
    """
    complete = None
    for c in VENDOR_PRICES:
        ok = ~is_missing(c)
        complete = ok if complete is None else complete & ok
    rows = vendor.repartition("reply_id").dropDuplicates(["reply_id", "row_no"])
    cleaned = rows.select(
        "reply_id",
        "row_no",
        "symbol",
        "received_at",
        "vendor_date",
        complete.alias("complete"),
        local_trade_date("vendor_date").alias("trade_date"),
        *[to_price(f"vendor_{c}").alias(c) for c in PRICE_COLUMNS],
        to_volume("vendor_volume").alias("volume"),
        is_missing("vendor_volume").alias("_volume_missing"),
    )
    price_bad = None
    for c in PRICE_COLUMNS:
        bad = F.col(c).isNull()
        price_bad = bad if price_bad is None else price_bad | bad
    bad_volume_row = F.col("complete") & (F.col("_volume_missing") | F.col("volume").isNull())
    overflow_row = F.col("complete") & price_bad
    reply = Window.partitionBy("reply_id")
    return (
        cleaned.withColumn("reply_bad_volume", F.max(bad_volume_row).over(reply))
        .withColumn("reply_price_overflow", F.max(overflow_row).over(reply))
        .withColumn("reply_bad_date", F.max(F.col("complete") & F.col("trade_date").isNull()).over(reply))
        .withColumn("reply_failed", F.col("reply_bad_volume") | F.col("reply_price_overflow") | F.col("reply_bad_date"))
        .drop("_volume_missing")
    )


def clean_rows(annotated: DataFrame) -> DataFrame:
    """Complete rows of replies that did not fail."""
    return annotated.filter(F.col("complete") & ~F.col("reply_failed"))


def normalize_bars(vendor: DataFrame) -> DataFrame:
    """The bar batch: one row per complete row of a reply that did not fail."""
    return clean_rows(annotate_replies(vendor)).select(
        "reply_id", "row_no", "symbol", "trade_date", *PRICE_COLUMNS, "volume"
    )


def reply_status(vendor: DataFrame) -> DataFrame:
    """Per reply: distinct rows, dropped partial bars, and whether it loads, is empty or fails."""
    a = annotate_replies(vendor)
    agg = a.groupBy("reply_id").agg(
        F.first("symbol").alias("symbol"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(~F.col("complete")).alias("partial_dropped"),
        F.count_if(F.col("complete")).alias("_complete"),
        F.max("reply_bad_volume").alias("_bad_volume"),
        F.max("reply_price_overflow").alias("_overflow"),
        F.max("reply_failed").alias("_failed"),
        F.max("received_at").alias("received_at"),
    )
    status = (
        F.when(F.col("_failed"), F.lit(FAILED))
        .when(F.col("_complete") == 0, F.lit(EMPTY))
        .otherwise(F.lit(LOADED))
    )
    reason = (
        F.when(F.col("_bad_volume"), F.lit(BAD_VOLUME))
        .when(F.col("_overflow"), F.lit(PRICE_OVERFLOW))
        .when(F.col("_failed"), F.lit(BAD_DATE))
    )
    return agg.select(
        "reply_id",
        "symbol",
        "rows",
        "partial_dropped",
        status.alias("status"),
        reason.alias("reason"),
        "received_at",
        F.col("_complete").alias("complete_rows"),
    )


def first_per_key(bars: DataFrame, order: list[str], keep: list[str], key: list[str] | None = None) -> DataFrame:
    """One row per key: the first by ``order``, carrying the ``keep`` columns.

    A grouped ``min`` of a struct led by the ordering columns, so Spark
    combines map-side before the shuffle and a key delivered many times
    never piles up in one task.
    """
    key = key or ["symbol", "trade_date"]
    packed = F.min(F.struct(*[F.col(c) for c in order + keep])).alias("_first")
    return bars.groupBy(*key).agg(packed).select(*key, *[F.col(f"_first.{c}").alias(c) for c in keep])


def land_order() -> list[str]:
    """Delivery order among vendor rows: earliest receipt, then reply, then row."""
    return ["received_at", "reply_id", "row_no"]


def vendor_batch(vendor: DataFrame) -> DataFrame:
    """All clean vendor bars, one per (symbol, trade_date), the earliest delivery winning."""
    clean = clean_rows(annotate_replies(vendor))
    return first_per_key(clean, land_order(), PRICE_COLUMNS + ["volume"])


def local_trade_dates(vendor: DataFrame) -> DataFrame:
    """Each distinct vendor date text with the trading date it stands for."""
    return vendor.select("vendor_date").distinct().select("vendor_date", local_trade_date("vendor_date").alias("trade_date"))


def feed_duplicate_rows(vendor: DataFrame) -> DataFrame:
    """Vendor rows delivered more than once as exact copies (NULL and NaN match themselves)."""
    return (
        vendor.groupBy(*vendor.columns)
        .count()
        .filter(F.col("count") > 1)
        .select("reply_id", "row_no", F.col("count").alias("copies"))
    )
