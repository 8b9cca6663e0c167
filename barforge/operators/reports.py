"""Report queries over the dimension and the fact.

Metrics are always computed on full history first and filtered afterwards,
so the first row of a date range keeps a return based on a close outside
the range.  Every figure is a DataFrame over the distributed selection;
only the handful of picked symbols is ever brought to the driver.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barforge.functions import instrument_label, percent_text
from barforge.operators.joins import broadcast_if_small
from barforge.schemas import PRICE_COLUMNS

DEFAULT_PICKS = 5
SELECTION_COLUMNS = [
    "symbol",
    "company_name",
    "sector",
    "trade_date",
    *PRICE_COLUMNS,
    "volume",
    "daily_return_pct",
    "ma_7",
]


def _name_order(collation: str | None) -> list:
    """Company name, then symbol; binary (code point) order unless a collation is named, e.g. 'UNICODE'."""
    name = F.col("company_name") if collation is None else F.collate(F.col("company_name"), collation)
    return [name, F.col("symbol")]


def instrument_list(dim: DataFrame, collation: str | None = None) -> DataFrame:
    """Instruments ordered by company name (binary order by default), then symbol, with a display label.

    The rank is a global order over the dimension, which is bounded by the
    number of listed instruments, so the single ordered partition it needs
    stays small.
    """
    order = Window.orderBy(*_name_order(collation))
    return dim.select(
        F.row_number().over(order).alias("rank"),
        "symbol",
        "company_name",
        "sector",
        "exchange",
        instrument_label().alias("label"),
    )


def sector_list(dim: DataFrame) -> DataFrame:
    """Distinct sectors, compared exactly, ranked in binary order."""
    sectors = dim.select("sector").distinct()
    return sectors.select(F.row_number().over(Window.orderBy("sector")).alias("rank"), "sector")


def sector_filter(dim: DataFrame, sectors: list[str] | None = None) -> DataFrame:
    """Instruments whose sector is exactly one of ``sectors`` (all when None; none when empty)."""
    cols = ["symbol", "company_name", "sector", "exchange"]
    if sectors is None:
        return dim.select(*cols)
    return dim.filter(F.col("sector").isin(list(sectors))).select(*cols)


def default_selection(
    dim: DataFrame, sectors: list[str] | None = None, picks: int = DEFAULT_PICKS, collation: str | None = None
) -> DataFrame:
    """The first ``picks`` instruments by company name, then symbol, after the sector filter."""
    top = sector_filter(dim, sectors).orderBy(*_name_order(collation)).limit(picks)
    return top.select(
        F.row_number().over(Window.orderBy(*_name_order(collation))).alias("rank"),
        "symbol",
        instrument_label().alias("label"),
    )


def date_bounds(fact: DataFrame) -> DataFrame:
    """Earliest and latest trade date of the whole fact."""
    return fact.agg(F.min("trade_date").alias("d_min"), F.max("trade_date").alias("d_max"))


def _between(fact: DataFrame, start: date | None, end: date | None) -> DataFrame:
    """Rows from ``start`` to ``end``; of a fact stored by month, only these months are read."""
    if start is not None:
        fact = fact.filter(F.col("trade_date") >= F.lit(start))
    if end is not None:
        fact = fact.filter(F.col("trade_date") <= F.lit(end))
    if "month" in fact.columns:
        limits = [(">=", start), ("<=", end)]
        for condition in [f"month {sign} {day.year * 100 + day.month}" for sign, day in limits if day is not None]:
            fact = fact.filter(condition)
    return fact


def select_prices(fact: DataFrame, dim: DataFrame, symbols: DataFrame, start: date | None = None, end: date | None = None) -> DataFrame:
    """As :func:`price_selection` for symbols in a DataFrame, one row each, of any number."""
    names = dim.join(symbols, "symbol", "left_semi").select("symbol", "company_name", "sector")
    return _between(fact, start, end).join(broadcast_if_small(names), "symbol").select(*SELECTION_COLUMNS)


def price_selection(
    fact: DataFrame,
    dim: DataFrame,
    symbols: list[str],
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Fact rows of ``symbols`` within ``[start, end]``, with company name and sector.

    A missing bound means the fact's own bound, i.e. no limit on that side.
    The symbol list becomes an ``IN`` predicate that Catalyst pushes through
    the per-symbol windows down to the Parquet scan; the date filter stays
    above the windows.  No symbols gives no rows.
    """
    picked = _between(fact.filter(F.col("symbol").isin(list(symbols))), start, end)
    names = dim.filter(F.col("symbol").isin(list(symbols))).select("symbol", "company_name", "sector")
    # names holds at most one row per picked symbol (the dimension is keyed by symbol).
    return picked.join(F.broadcast(names), "symbol").select(*SELECTION_COLUMNS)


def close_series(selection: DataFrame) -> DataFrame:
    """Close by date, one series per company name (dual listings share a series)."""
    return selection.select("company_name", "trade_date", "close")


def kpi_summary(selection: DataFrame) -> DataFrame:
    """Tickers shown, pooled average daily return (with its display text) and latest date."""
    stats = selection.agg(
        F.count_distinct("symbol").alias("tickers_shown"),
        F.sum("daily_return_pct").alias("_total"),
        F.count("daily_return_pct").alias("_n"),
        F.max("trade_date").alias("latest_trade_date"),
    )
    avg = F.when(F.col("_n") > 0, F.col("_total").cast("double") / F.col("_n"))
    return stats.select(
        F.col("tickers_shown").cast("bigint"),
        avg.alias("avg_return"),
        percent_text("_total", "_n").alias("avg_text"),
        "latest_trade_date",
    )


def sector_figures(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Per sector with fact rows: tickers, rows, mean daily return over all rows, and latest date.

    The fact is summed up per symbol first, so only one row for each symbol
    meets the dimension.
    """
    by_symbol = fact.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("daily_return_pct").alias("total"),
        F.count("daily_return_pct").alias("n"),
        F.max("trade_date").alias("latest"),
    )
    return by_symbol.join(dim.select("symbol", "sector"), "symbol").groupBy("sector").agg(
        F.count(F.lit(1)).alias("tickers_shown"),
        F.sum("rows").alias("price_rows"),
        F.try_divide(F.sum("total").cast("double"), F.sum("n")).alias("avg_return"),
        F.max("latest").alias("latest_trade_date"),
    )


def sector_index(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Per sector and date with returns: members, mean return, and an index from 100 that compounds the means."""
    sectors = broadcast_if_small(dim.select("symbol", "sector"))
    days = fact.filter("daily_return_pct is not null").join(sectors, "symbol").groupBy("sector", "trade_date").agg(
        F.count_distinct("symbol").alias("members"),
        (F.sum("daily_return_pct").cast("double") / F.count("*")).alias("mean_return_pct"),
    )
    so_far = Window.partitionBy("sector").orderBy("trade_date").rowsBetween(Window.unboundedPreceding, 0)
    level = 100 * F.product(1 + F.col("mean_return_pct") / 100).over(so_far)
    return days.select("sector", "trade_date", "members", "mean_return_pct", level.alias("index_level"))


def preset_performance(bars: DataFrame, dim: DataFrame) -> DataFrame:
    """Per range ('1M', '3M', 'YTD') and symbol: first and last close, and the change in percent.

    ``bars`` has ``id, symbol, trade_date, close``.  The ranges end at the latest
    date of all bars.  NULL closes are ignored, and a first close of 0 gives no
    change.
    """
    last = F.max("trade_date")
    starts = {"1M": F.add_months(last, -1), "3M": F.add_months(last, -3), "YTD": F.trunc(last, "year")}
    since = bars.agg(*[start.alias(name) for name, start in starts.items()]).first().asDict()
    known = {name: start for name, start in since.items() if start is not None}
    recent = bars.filter(F.col("close").isNotNull() & (F.col("trade_date") >= F.lit(min(known.values(), default=None))))
    presets = F.array_compact(F.array(*[F.when(F.col("trade_date") >= F.lit(start), F.lit(name)) for name, start in since.items()]))
    row = F.struct("trade_date", "id", "close")
    ends = recent.select("symbol", row.alias("row"), F.explode(presets).alias("preset")).groupBy("preset", "symbol").agg(
        F.min("row").alias("first"), F.max("row").alias("last")
    )
    first, change = F.col("first.close").cast("double"), (F.col("last.close") - F.col("first.close")).cast("double")
    return ends.join(dim.select("symbol", "company_name"), "symbol").select(
        "preset",
        "symbol",
        "company_name",
        F.col("first.trade_date").alias("first_date"),
        F.col("first.close").alias("first_close"),
        F.col("last.trade_date").alias("last_date"),
        F.col("last.close").alias("last_close"),
        (F.try_divide(change, first) * 100).alias("change_pct"),
    )


def extreme_returns(fact: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` fact rows with the largest absolute daily return, ranked.

    ``orderBy(...).limit(k)`` plans as a map-side top-k with one small merge.
    """
    order = [F.abs("daily_return_pct").desc(), F.col("symbol"), F.col("trade_date"), F.col("close")]
    top = fact.filter(F.col("daily_return_pct").isNotNull()).orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"),
        "symbol",
        "trade_date",
        "close",
        "daily_return_pct",
    )


def tickers_per_day(fact: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Approximate distinct symbols per trade date (HyperLogLog++), as market breadth."""
    return fact.groupBy("trade_date").agg(
        F.approx_count_distinct("symbol", rsd=relative_sd).cast("bigint").alias("tickers")
    )


def stale_symbols(fact: DataFrame, dim: DataFrame, as_of: date, max_age_days: int = 7) -> DataFrame:
    """Per dimension symbol: its latest fact date, age against ``as_of`` and whether it is stale."""
    latest = fact.groupBy("symbol").agg(F.max("trade_date").alias("latest"))
    age = F.datediff(F.lit(as_of), F.col("latest"))
    return dim.select("symbol").join(latest, "symbol", "left").select(
        "symbol",
        "latest",
        age.alias("age_days"),
        (F.col("latest").isNull() | (age > max_age_days)).alias("stale"),
    )


SNAPSHOT_LABELS = {
    "symbol": "Symbol",
    "company_name": "Company",
    "sector": "Sector",
    "trade_date": "Date",
    "close": "Close",
    "daily_return_pct": "Return %",
    "ma_7": "MA (7d)",
    "volume": "Volume",
}


def latest_snapshot(selection: DataFrame) -> DataFrame:
    """The latest selected row of each symbol, NULLs kept, labelled for display.

    A grouped ``max`` of a struct led by the date keeps the whole latest row
    per symbol (ties on a repeated key resolve to the largest row, so the
    result is deterministic) and combines map-side like any aggregate.
    """
    cols = list(SNAPSHOT_LABELS)
    latest = selection.groupBy("symbol").agg(F.max(F.struct("trade_date", *[c for c in cols if c != "trade_date"])).alias("_r"))
    return latest.select(*[F.col(f"_r.{c}").alias(label) if c != "symbol" else F.col("symbol").alias(label) for c, label in SNAPSHOT_LABELS.items()])
