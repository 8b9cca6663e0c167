"""Monitoring queries over the stored bars and the vendor log.

They answer the questions an operator asks after a run: where history has
holes, which symbols are orphaned or failing, what the vendor restated,
what is delivered but not stored.  All of them are grouped aggregates or
key joins; none orders a whole symbol's vendor history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barforge.operators.normalize import FAILED, BAD_VOLUME, PRICE_OVERFLOW
from barforge.operators.metrics import EPOCH
from barforge.schemas import KEY, PRICE_COLUMNS


def date_gaps(raw: DataFrame, min_gap_days: int = 5, chunk_days: int = 365) -> DataFrame:
    """Consecutive distinct stored dates of a symbol at least ``min_gap_days`` apart.

    Pairs inside a calendar chunk come from a window per (symbol, chunk);
    pairs that cross from one chunk to the next come from the chunks' first
    and last dates (one row per chunk), so no window ever holds a symbol's
    whole history.
    """
    chunk = F.floor(F.datediff(F.col("trade_date"), F.lit(EPOCH)) / F.lit(chunk_days))
    dates = raw.select(*KEY).distinct().withColumn("_chunk", chunk)
    inner_next = F.lead("trade_date").over(Window.partitionBy("symbol", "_chunk").orderBy("trade_date"))
    inner = dates.select("symbol", F.col("trade_date").alias("gap_start"), inner_next.alias("gap_end"))
    bounds = dates.groupBy("symbol", "_chunk").agg(F.min("trade_date").alias("first"), F.max("trade_date").alias("last"))
    next_first = F.lead("first").over(Window.partitionBy("symbol").orderBy("_chunk"))
    across = bounds.select("symbol", F.col("last").alias("gap_start"), next_first.alias("gap_end"))
    pairs = inner.unionByName(across)
    days = F.datediff("gap_end", "gap_start")
    return pairs.filter(F.col("gap_end").isNotNull() & (days >= min_gap_days)).select(
        "symbol", "gap_start", "gap_end", days.alias("days")
    )


def symbol_history_stats(raw: DataFrame) -> DataFrame:
    """Per stored symbol: first and last date, rows, distinct dates and rows with a missing price."""
    null_price = None
    for c in PRICE_COLUMNS:
        null_price = F.col(c).isNull() if null_price is None else null_price | F.col(c).isNull()
    return raw.groupBy("symbol").agg(
        F.min("trade_date").alias("first_date"),
        F.max("trade_date").alias("last_date"),
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("trade_date").alias("distinct_dates"),
        F.count_if(null_price).alias("null_price_rows"),
    )


def orphan_raw_symbols(raw: DataFrame, dim: DataFrame) -> DataFrame:
    """Stored symbols the dimension does not know, whose bars the fact leaves out."""
    orphans = raw.join(dim.select("symbol"), "symbol", "left_anti")
    return orphans.groupBy("symbol").agg(F.count(F.lit(1)).alias("rows"), F.max("trade_date").alias("latest"))


def stored_reference(raw: DataFrame) -> DataFrame:
    """One stored row per key, the one with the smallest id."""
    packed = F.min(F.struct("id", *PRICE_COLUMNS, "volume")).alias("_r")
    return raw.groupBy(*KEY).agg(packed).select(
        *KEY, *[F.col(f"_r.{c}").alias(f"stored_{c}") for c in [*PRICE_COLUMNS, "volume"]]
    )


def restated_bars(normalized: DataFrame, raw: DataFrame) -> DataFrame:
    """Clean vendor bars whose key is stored with a different open, high, low, close or volume."""
    stored = stored_reference(raw)
    differs = None
    for c in [*PRICE_COLUMNS, "volume"]:
        d = ~F.col(c).eqNullSafe(F.col(f"stored_{c}"))
        differs = d if differs is None else differs | d
    return normalized.join(stored, KEY).filter(differs).select(
        "reply_id", "row_no", "symbol", "trade_date", "stored_close", F.col("close").alias("vendor_close")
    )


def late_feed_rows(normalized: DataFrame, raw: DataFrame) -> DataFrame:
    """Per symbol, clean vendor bars dated at or before the stored high-water mark.

    ``late_rows`` counts such vendor rows; ``unseen_keys`` the distinct keys
    among them that are not stored (holes a delivery could still fill).
    Deliveries are counted per key first, so a symbol with many of them never
    meets in one task.
    """
    marks = raw.groupBy("symbol").agg(F.max("trade_date").alias("hwm"))
    delivered = normalized.groupBy(*KEY).agg(F.count(F.lit(1)).alias("rows"))
    stored = raw.select(*KEY).distinct().withColumn("stored", F.lit(True))
    late = delivered.join(stored, KEY, "left").join(marks, "symbol").filter(F.col("trade_date") <= F.col("hwm"))
    return late.groupBy("symbol").agg(F.sum("rows").alias("late_rows"), F.count_if(F.col("stored").isNull()).alias("unseen_keys"))


def pending_bars(normalized: DataFrame, raw: DataFrame) -> DataFrame:
    """Per symbol, keys the clean vendor log holds that ``raw_prices`` lacks."""
    keys = normalized.filter(F.col("trade_date").isNotNull()).select(*KEY).distinct()
    missing = keys.join(raw.select(*KEY), KEY, "left_anti")
    return missing.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("pending"),
        F.min("trade_date").alias("first_pending"),
        F.max("trade_date").alias("last_pending"),
    )


def symbol_failures(replies: DataFrame) -> DataFrame:
    """Per symbol with a failed reply: failed replies by reason and the last failure time."""
    failed = replies.filter(F.col("status") == FAILED)
    return failed.groupBy("symbol").agg(
        F.count_distinct("reply_id").alias("failed_replies"),
        F.count_if(F.col("reason") == BAD_VOLUME).alias("bad_volume"),
        F.count_if(F.col("reason") == PRICE_OVERFLOW).alias("price_overflow"),
        F.max("received_at").alias("last_failed_at"),
    )
