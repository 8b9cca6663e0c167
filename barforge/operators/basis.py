"""Stored closes on an older price basis than the vendor's: splits, found from re-sent history.

After a split a vendor re-sends old closes divided by its factor, while stored
ones stay as they were.  The ratio of stored to re-sent close is then the same for every bar up
to the split, and another one from there on.  A single restated price changes the ratio of one bar only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barforge.operators.joins import broadcast_if_small


def basis_changes(closes: DataFrame, tolerance: float = 0.005, min_bars: int = 3) -> DataFrame:
    """The dates from which stored closes are on a newer basis, with the factor of each.

    ``closes`` has ``symbol, trade_date, stored, resent`` (double, one row for each date, none
    of them 0).  Ratios count as equal within ``tolerance``.  Runs of fewer than ``min_bars`` bars
    with one ratio are corrections, so a split shows once there are that many bars after it.
    """
    series = Window.partitionBy("symbol").orderBy("trade_date")
    differs = lambda ratio, before: before.isNull() | (F.abs(ratio / before - 1) > tolerance)
    bars = closes.dropna().withColumn("ratio", F.col("stored") / F.col("resent")).select(
        "*",
        F.lag("stored").over(series).alias("prior"),
        differs(F.col("ratio"), F.lag("ratio").over(series)).cast("int").alias("starts"),
    )
    runs = bars.withColumn("run", F.sum("starts").over(series)).groupBy("symbol", "run").agg(
        F.min(F.struct("trade_date", "stored", "prior")).alias("first"), F.avg("ratio").alias("ratio"), F.count("*").alias("bars")
    ).filter(F.col("bars") >= min_bars)
    in_order = Window.partitionBy("symbol").orderBy("run")
    before = runs.withColumn("before", F.lag("ratio").over(in_order))
    changes = before.filter(F.col("before").isNotNull() & differs(F.col("ratio"), F.col("before"))).withColumn("factor", F.col("before") / F.col("ratio"))
    later = F.coalesce(F.product("factor").over(in_order.rowsBetween(1, Window.unboundedFollowing)), F.lit(1.0))
    stored, prior = F.col("first.stored"), F.col("first.prior")
    return changes.select(
        "symbol",
        F.col("first.trade_date").alias("change_date"),
        "factor",
        ((stored - prior) / prior * 100).alias("stored_return_pct"),
        (prior / (later * F.col("factor"))).alias("prior_close"),
        (stored / later).alias("new_close"),
    )


def on_newest_basis(closes: DataFrame, changes: DataFrame) -> DataFrame:
    """(symbol, trade_date, close): every stored close divided by the factors of all later changes."""
    factors = changes.groupBy("symbol").agg(F.collect_list(F.struct("change_date", "factor")).alias("changes"))
    later = F.filter("changes", lambda c: c["change_date"] > F.col("trade_date"))
    divisor = F.aggregate(later, F.lit(1.0), lambda total, c: total * c["factor"])
    joined = closes.join(broadcast_if_small(factors), "symbol", "left")
    return joined.select("symbol", "trade_date", (F.col("stored") / F.coalesce(divisor, F.lit(1.0))).alias("close"))
