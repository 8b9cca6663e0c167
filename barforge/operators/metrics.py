"""Per-symbol series metrics: daily return and the 7-row moving average.

Rows of a symbol are ordered by ``trade_date`` and then ``id``, so a key
stored twice keeps both rows in a fixed order.  "Previous" is the previous
stored row: calendar gaps are ignored and a NULL close is not skipped.
Both metrics share one window specification, so Spark shuffles and sorts
the bars once for the pair.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barforge.functions import percent_change
from barforge.schemas import PRICE

EPOCH = date(1970, 1, 1)
FACT_COLUMNS = ["symbol", "trade_date", "open", "high", "low", "close", "volume", "daily_return_pct", "ma_7"]


def series_window(order: tuple[str, ...] = ("trade_date", "id")) -> Window:
    return Window.partitionBy("symbol").orderBy(*order)


def daily_return(close: str = "close", order: tuple[str, ...] = ("trade_date", "id")) -> Column:
    """``(close - previous close) / previous close * 100``, decimal(10,4)."""
    prev = F.lag(close, 1).over(series_window(order))
    return percent_change(F.col(close), prev)


def moving_average(close: str = "close", rows: int = 7, order: tuple[str, ...] = ("trade_date", "id")) -> Column:
    """Mean of the non-NULL closes among this row and its ``rows - 1`` predecessors.

    NULL until ``rows`` rows exist (a NULL close counts as a row but not in
    the mean) and when every close in the frame is NULL.  The mean is an
    exact decimal rounded half away from zero to 4 places.
    """
    frame = series_window(order).rowsBetween(-(rows - 1), 0)
    n = F.count(F.lit(1)).over(frame)
    mean = F.avg(close).over(frame)
    return F.when(n >= rows, F.round(mean, 4).cast(PRICE)).otherwise(F.lit(None).cast(PRICE))


def _metric_columns(prev: str, n: str, mean: str, rows: int) -> list[Column]:
    ma = F.when(F.col(n) >= rows, F.round(F.col(mean), 4).cast(PRICE)).otherwise(F.lit(None).cast(PRICE))
    return [percent_change(F.col("close"), F.col(prev)).alias("daily_return_pct"), ma.alias("ma_7")]


def with_metrics(bars: DataFrame, ma_rows: int = 7, chunk_days: int = 365) -> DataFrame:
    """Add ``daily_return_pct`` and ``ma_7`` to bars carrying ``symbol, trade_date, id, close``.

    A symbol's series is cut into chunks of ``chunk_days`` calendar days, and
    the windows run per (symbol, chunk), so one symbol with a very long or
    very repetitive history is spread over many tasks instead of one.
    A row with at least ``ma_rows - 1`` predecessors inside its chunk has
    its whole frame there.  The first rows of each chunk are recomputed
    over a small edge set - the first and last ``ma_rows - 1`` rows of
    every chunk - which always contains their true predecessors: a row
    among the last few before a chunk is among the last few of its own
    chunk.  Both parts read the same shuffle, so the bars are exchanged
    once (and sorted twice, locally).
    """
    k = ma_rows - 1
    chunk = chunk_of(chunk_days)
    cols = bars.columns
    b = bars.withColumn("_chunk", chunk)
    local = Window.partitionBy("symbol", "_chunk").orderBy("trade_date", "id")
    framed = b.select(
        "*",
        F.lag("close", 1).over(local).alias("_prev"),
        F.count(F.lit(1)).over(local.rowsBetween(-k, 0)).alias("_n"),
        F.avg("close").over(local.rowsBetween(-k, 0)).alias("_mean"),
        F.row_number().over(local).alias("_rn"),
        F.count(F.lit(1)).over(Window.partitionBy("symbol", "_chunk")).alias("_size"),
    )
    body = framed.filter(F.col("_rn") > k).select(*cols, *_metric_columns("_prev", "_n", "_mean", ma_rows))
    edge = framed.filter((F.col("_rn") <= k) | (F.col("_rn") > F.col("_size") - k)).select(*cols, "_rn")
    series = Window.partitionBy("symbol").orderBy("trade_date", "id")
    heads = edge.select(
        "*",
        F.lag("close", 1).over(series).alias("_prev"),
        F.count(F.lit(1)).over(series.rowsBetween(-k, 0)).alias("_n"),
        F.avg("close").over(series.rowsBetween(-k, 0)).alias("_mean"),
    ).filter(F.col("_rn") <= k)
    return body.unionByName(heads.select(*cols, *_metric_columns("_prev", "_n", "_mean", ma_rows)))


def tracked_bars(raw: DataFrame, dim: DataFrame) -> DataFrame:
    """Stored bars of symbols the dimension knows (exact match); a dimension row never multiplies bars."""
    from barforge.operators.joins import broadcast_if_small

    known = broadcast_if_small(dim.select("symbol").distinct())
    return raw.join(known, "symbol", "left_semi")


def build_fact(raw: DataFrame, dim: DataFrame, ma_rows: int = 7) -> DataFrame:
    """The daily price fact: every tracked stored bar with its return and moving average."""
    return fact_with_ids(raw, dim, ma_rows).select(*FACT_COLUMNS)


def fact_with_ids(raw: DataFrame, dim: DataFrame, ma_rows: int = 7) -> DataFrame:
    """The fact's rows with the ``id`` of their stored bar.

    The semi join against the (checked, broadcast) dimension keeps the bars
    where they are; the one shuffle is the windows' partitioning by symbol
    (or by symbol and chunk, see :func:`with_metrics`).
    """
    bars = tracked_bars(raw, dim).select("id", "symbol", "trade_date", "open", "high", "low", "close", "volume")
    return with_metrics(bars, ma_rows)


def chunk_of(chunk_days: int = 365) -> Column:
    """The 365-day (by default) chunk a trade date falls in, counted from 1970-01-01."""
    return F.floor(F.datediff(F.col("trade_date"), F.lit(EPOCH)) / F.lit(chunk_days))
