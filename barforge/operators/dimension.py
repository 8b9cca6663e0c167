"""The instrument dimension: basket scan, upsert and its previews.

The dimension is a slowly changing dimension of type 1: a basket symbol's
attributes overwrite the stored ones, and symbols that leave the basket are
kept (their history stays in the fact) but are no longer fetched.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ATTRIBUTES = ["company_name", "sector", "exchange"]


class EmptyBasketError(ValueError):
    """The tracked list has no rows; a run would silently fetch nothing."""


def require_rows(basket: DataFrame) -> DataFrame:
    """Fail when the basket is empty; otherwise return it unchanged."""
    if basket.isEmpty():
        raise EmptyBasketError("the basket of tracked instruments is empty")
    return basket


def latest_entries(basket: DataFrame) -> DataFrame:
    """One row per basket symbol (exact match): the entry with the greatest position, and the entry count."""
    win = F.max(F.struct("position", *ATTRIBUTES)).alias("_win")
    return basket.groupBy("symbol").agg(win, F.count(F.lit(1)).alias("entries")).select(
        "symbol", *[F.col(f"_win.{c}").alias(c) for c in ATTRIBUTES], "entries"
    )


def upsert_dimension(dim: DataFrame, basket: DataFrame, run_ts: datetime) -> DataFrame:
    """The dimension after the upsert.

    Stored rows whose symbol is not in the basket are kept unchanged; every
    basket symbol gets its winning entry's attributes exactly as written and
    ``updated_at = run_ts``.  A winning entry with a NULL attribute raises
    when the result is computed, so nothing is written.
    """
    incoming = latest_entries(basket)
    null_attr = F.col("company_name").isNull() | F.col("sector").isNull() | F.col("exchange").isNull()
    guard = F.when(
        null_attr,
        F.raise_error(F.concat(F.lit("basket entry without company_name, sector or exchange: "), F.col("symbol"))),
    )
    fresh = incoming.select(
        "symbol",
        *ATTRIBUTES,
        F.coalesce(guard.cast("timestamp"), F.lit(run_ts)).alias("updated_at"),
    )
    kept = dim.join(incoming.select("symbol"), "symbol", "left_anti")
    return kept.select("symbol", *ATTRIBUTES, "updated_at").unionByName(fresh)


def dimension_diff(dim: DataFrame, basket: DataFrame) -> DataFrame:
    """What the upsert will do per basket symbol: 'new', 'changed' or 'same'."""
    incoming = latest_entries(basket)
    stored = dim.select("symbol", *[F.col(c).alias(f"_stored_{c}") for c in ATTRIBUTES], F.lit(True).alias("_known"))
    j = incoming.join(stored, "symbol", "left")
    differs = None
    for c in ATTRIBUTES:
        d = ~F.col(c).eqNullSafe(F.col(f"_stored_{c}"))
        differs = d if differs is None else differs | d
    change = F.when(F.col("_known").isNull(), F.lit("new")).when(differs, F.lit("changed")).otherwise(F.lit("same"))
    return j.select("symbol", change.alias("change"), "entries")


def dropped_symbols(dim: DataFrame, basket: DataFrame, raw: DataFrame) -> DataFrame:
    """Dimension symbols no longer in the basket, with their stored row count and latest date."""
    gone = dim.join(basket.select("symbol"), "symbol", "left_anti").select("symbol", "updated_at")
    stored = raw.groupBy("symbol").agg(F.count(F.lit(1)).alias("rows"), F.max("trade_date").alias("latest"))
    return gone.join(stored, "symbol", "left").select(
        "symbol", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"), "latest", "updated_at"
    )


def dual_listings(dim: DataFrame) -> DataFrame:
    """Company names carried by two or more symbols, with those symbols sorted."""
    return (
        dim.groupBy("company_name")
        .agg(F.sort_array(F.collect_set("symbol")).alias("symbols"), F.count_distinct("symbol").alias("n"))
        .filter(F.col("n") >= 2)
        .select("company_name", "symbols", F.col("n").cast("bigint").alias("n"))
    )
