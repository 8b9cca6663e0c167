"""Query jobs over the stored tables in a folder.

Defaults: ``AS_OF`` is the last trading date the stored calendar covers and
``RUN_TS`` the time a run lands its rows; pass the real date and clock in
production.
"""

from __future__ import annotations

import logging
import uuid
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from barforge.operators import (
    basis,
    diagnostics,
    dimension,
    distribution,
    feed,
    landing,
    metrics,
    normalize,
    quality,
    refresh,
    reports,
    summaries,
)
from barforge.plans import fact_store
from barforge.schemas import STORED_TABLES
from barforge.session import scratch_path
from barforge.sources import Warehouse, read_table

log = logging.getLogger("barforge")

AS_OF = date(2026, 12, 31)
RUN_TS = datetime(2027, 1, 1, 0, 0, 0, tzinfo=timezone.utc)
BACKFILL_DAYS = 365


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def _warehouse(spark: SparkSession, tables_dir: str | None, root: str | None, purpose: str) -> Warehouse:
    return Warehouse(spark, root or scratch_path(spark, purpose), seed=tables_dir)


def fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fact computed from the stored bars and dimension (not read from storage)."""
    return metrics.build_fact(_t(spark, tables_dir, "raw_prices"), _t(spark, tables_dir, "dim_stock"))


def fact_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fact's rows without its metrics, for questions that need only prices and dates.

    Same rows as :func:`fact`; skipping the windows saves the shuffle they need.
    """
    raw = _t(spark, tables_dir, "raw_prices")
    return metrics.tracked_bars(raw, _t(spark, tables_dir, "dim_stock")).select(
        "symbol", "trade_date", "open", "high", "low", "close", "volume"
    )


# -- dimension ---------------------------------------------------------------


def basket_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tracked list, text as written, repeated symbols kept; an empty list is an error."""
    basket = _t(spark, tables_dir, "basket").select("position", "symbol", "company_name", "sector", "exchange")
    return dimension.require_rows(basket)


def dimension_sync(
    spark: SparkSession, tables_dir: str, run_ts: datetime = RUN_TS, warehouse: str | None = None
) -> DataFrame:
    """Upsert the dimension from the basket, replace it atomically and return it read back."""
    wh = _warehouse(spark, tables_dir, warehouse, "dimension_sync")
    basket = basket_scan(spark, tables_dir)
    entries = sync_dimension(wh, basket, run_ts)
    log.info("dimension upsert: %d basket entries applied", entries)
    return wh.read("dim_stock")


def sync_dimension(wh: Warehouse, basket: DataFrame, run_ts: datetime) -> int:
    """Replace the warehouse dimension with its upsert from ``basket``; returns the basket entry count.

    The new dimension is written as a new version and becomes current only
    when complete; a basket entry with a missing attribute fails the write
    and leaves the stored dimension as it was.
    """
    seen = Observation(f"basket_{uuid.uuid4().hex[:8]}")
    counted = basket.observe(seen, F.count(F.lit(1)).alias("entries"))
    updated = dimension.upsert_dimension(wh.read("dim_stock"), counted, run_ts)
    wh.write("dim_stock", updated, "replace", allow_empty=True)
    return int(seen.get["entries"])


def dimension_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dimension.dimension_diff(_t(spark, tables_dir, "dim_stock"), _t(spark, tables_dir, "basket"))


def dropped_symbols(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dimension.dropped_symbols(
        _t(spark, tables_dir, "dim_stock"), _t(spark, tables_dir, "basket"), _t(spark, tables_dir, "raw_prices")
    )


def dual_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dimension.dual_listings(_t(spark, tables_dir, "dim_stock"))


# -- vendor log and landing -----------------------------------------------------


def normalize_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return normalize.normalize_bars(_t(spark, tables_dir, "vendor_bars"))


def reply_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return normalize.reply_status(_t(spark, tables_dir, "vendor_bars")).drop("received_at", "complete_rows")


def local_trade_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return normalize.local_trade_dates(_t(spark, tables_dir, "vendor_bars"))


def feed_duplicate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return normalize.feed_duplicate_rows(_t(spark, tables_dir, "vendor_bars"))


def symbol_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return diagnostics.symbol_failures(normalize.reply_status(_t(spark, tables_dir, "vendor_bars")))


def high_water_marks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing.high_water_marks(_t(spark, tables_dir, "raw_prices"))


def fetch_plan(
    spark: SparkSession, tables_dir: str, as_of: date = AS_OF, backfill_days: int = BACKFILL_DAYS
) -> DataFrame:
    basket = basket_scan(spark, tables_dir)
    return landing.fetch_plan(basket, _t(spark, tables_dir, "raw_prices"), as_of, backfill_days)


def incremental_fetch(spark: SparkSession, tables_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Answer the fetch plan from the vendor log: one all-or-nothing batch per symbol."""
    plan = fetch_plan(spark, tables_dir, as_of).persist()
    bars, _ = landing.fetch_from_log(plan, _t(spark, tables_dir, "vendor_bars"))
    return bars


def fetch_status(spark: SparkSession, tables_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Per planned symbol that would be fetched: 'loaded', 'empty' or 'failed' with the reason.

    The per-symbol half of a run's summary: which symbols a run as of
    ``as_of`` loads, finds nothing for, or fails (and why), without landing
    anything.
    """
    plan = fetch_plan(spark, tables_dir, as_of).persist()
    _, status = landing.fetch_from_log(plan, _t(spark, tables_dir, "vendor_bars"))
    return status


def distributed_fetch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per request of the logged feed: attempts, outcome, bars delivered, back-off and last error."""
    replies = normalize.reply_status(_t(spark, tables_dir, "vendor_bars"))
    return feed.request_outcomes(_t(spark, tables_dir, "feed_attempts"), replies)


def run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.run_summary(distributed_fetch(spark, tables_dir))


def feed_outages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stretches of runs in which an instrument got no usable bars."""
    return feed.outages(distributed_fetch(spark, tables_dir))


def retry_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.retry_profile(_t(spark, tables_dir, "feed_attempts"))


def land_new_bars(wh: Warehouse, incoming: DataFrame, run_ts: datetime, stored: bool = False) -> DataFrame:
    """Append incoming bars whose key is not stored; returns the appended rows.

    See :func:`land_batch`.
    """
    return land_batch(wh, incoming, run_ts, stored)[0]


def land_batch(
    wh: Warehouse, incoming: DataFrame, run_ts: datetime, stored: bool = False
) -> tuple[DataFrame, int, int]:
    """Append incoming bars whose key is not stored.

    Returns the appended rows (read back from their staged copy), how many
    there are, and the largest raw id afterwards.

    The incoming batch is written once first (so the source is evaluated
    once and its size is known), then the new rows, ids included, are
    written to a staging version and appended from there, so a retried or
    re-read landing never derives different ids.  An append that is cut off
    is completed from there by the next landing (:func:`finish_landing`).
    ``stored`` says the incoming batch is already read from written files (a
    cheap, stable plan), so it is not written again.
    """
    finish_landing(wh)
    raw = wh.read("raw_prices")
    batch = incoming if stored else wh.materialize("_incoming", incoming)
    rows, earliest = landing.batch_profile(batch)
    fresh = landing.new_keys(batch, raw, rows, earliest)
    after_id = landing.max_id(raw)
    stamped = landing.with_ids(fresh, after_id, run_ts)
    staged = wh.materialize("_staging_raw_prices", stamped)
    inserted = wh.write("raw_prices", staged, "append", allow_empty=True)
    _mark_landed(wh)
    top_id = landing.max_id(staged) if inserted else after_id
    log.info("landing: %d new rows appended to raw_prices", inserted)
    return staged, inserted, max(top_id, after_id)


def _mark_landed(wh: Warehouse) -> None:
    mark = wh.spark.createDataFrame([(wh.location("_staging_raw_prices"),)], "staged_at string")
    wh.write("_landed", mark, "replace", allow_empty=True)


def finish_landing(wh: Warehouse) -> int:
    """Complete the last landing if its append was cut off; returns the number of rows added.

    Without this, the rows that did get stored would move their symbols'
    high-water marks past the missing ones, which no later run would ask for.
    """
    staged_at = wh.location("_staging_raw_prices")
    if staged_at is None or (wh.exists("_landed") and wh.read("_landed").first()["staged_at"] == staged_at):
        return 0
    staged = wh.read("_staging_raw_prices")
    missing = landing.new_keys(staged, wh.read("raw_prices"), *landing.batch_profile(staged)).select(*staged.columns)
    added = wh.write("raw_prices", missing, "append", allow_empty=True)
    _mark_landed(wh)
    log.warning("the last landing was cut off: %d more rows appended to raw_prices", added)
    return added


def insert_new_bars(
    spark: SparkSession, tables_dir: str, run_ts: datetime = RUN_TS, warehouse: str | None = None
) -> DataFrame:
    """Land every clean vendor bar with an unseen key into raw_prices; returns the inserted rows."""
    wh = _warehouse(spark, tables_dir, warehouse, "insert_new_bars")
    incoming = normalize.vendor_batch(_t(spark, tables_dir, "vendor_bars"))
    return land_new_bars(wh, incoming, run_ts)


def full_reload(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Land the whole vendor log into a new, empty raw table and return it."""
    wh = _warehouse(spark, None, warehouse, "full_reload")
    bars = normalize.vendor_batch(_t(spark, tables_dir, "vendor_bars"))
    wh.declare("raw_prices", STORED_TABLES["raw_prices"])
    land_new_bars(wh, bars, RUN_TS)
    return wh.read("raw_prices").select(*landing.BAR_COLUMNS)


def restated_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return diagnostics.restated_bars(normalize_bars(spark, tables_dir), _t(spark, tables_dir, "raw_prices"))


def late_feed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return diagnostics.late_feed_rows(normalize_bars(spark, tables_dir), _t(spark, tables_dir, "raw_prices"))


def pending_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return diagnostics.pending_bars(normalize_bars(spark, tables_dir), _t(spark, tables_dir, "raw_prices"))


# -- stored history ---------------------------------------------------------------


def tracked_raw_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = _t(spark, tables_dir, "raw_prices")
    return metrics.tracked_bars(raw, _t(spark, tables_dir, "dim_stock")).select("id", "symbol", "trade_date")


def daily_return(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = _t(spark, tables_dir, "raw_prices").select("id", "symbol", "trade_date", "close")
    return metrics.with_metrics(raw).select("id", "symbol", "trade_date", "close", "daily_return_pct")


def moving_average_7(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = _t(spark, tables_dir, "raw_prices").select("id", "symbol", "trade_date", "close")
    return metrics.with_metrics(raw).select("id", "symbol", "trade_date", "close", "ma_7")


def fact_daily_prices(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Rebuild the fact, publish it atomically and return the published table."""
    wh = _warehouse(spark, tables_dir, warehouse, "fact_daily_prices")
    fact_store.rebuild_fact(wh)
    return fact_store.published_fact(wh).select(*metrics.FACT_COLUMNS)


def incremental_fact_refresh(
    spark: SparkSession, tables_dir: str, since: datetime = datetime(2026, 7, 1, tzinfo=timezone.utc), warehouse: str | None = None
) -> DataFrame:
    """Publish the fact of the bars that had landed before ``since``, refresh it, and return the rows that this wrote or changed."""
    wh = _warehouse(spark, tables_dir, warehouse, "incremental_fact_refresh")
    landed = F.col("ingested_at") >= F.lit(since)
    fact_store.rebuild_fact(wh, wh.read("raw_prices").filter(~landed))
    return fact_store.refresh_fact(wh, landed).select("id", "change", *metrics.FACT_COLUMNS)


def rebase_closes(wh: Warehouse, closes: DataFrame) -> DataFrame:
    """Find splits in ``closes`` (see :func:`basis.basis_changes`) and return them.

    All stored closes go to the table ``rebased_closes`` on the newest basis; ``raw_prices`` stays as it is.
    """
    changes = wh.materialize("_basis_changes", basis.basis_changes(closes))
    wh.write("rebased_closes", basis.on_newest_basis(closes, changes), "replace", allow_empty=True)
    return changes


def symbol_history_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return diagnostics.symbol_history_stats(_t(spark, tables_dir, "raw_prices"))


def date_gaps(spark: SparkSession, tables_dir: str, min_gap_days: int = 5) -> DataFrame:
    return diagnostics.date_gaps(_t(spark, tables_dir, "raw_prices"), min_gap_days)


def orphan_raw_symbols(spark: SparkSession, tables_dir: str) -> DataFrame:
    return diagnostics.orphan_raw_symbols(_t(spark, tables_dir, "raw_prices"), _t(spark, tables_dir, "dim_stock"))


def extreme_returns(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    return reports.extreme_returns(fact(spark, tables_dir), k)


def approx_tickers_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.tickers_per_day(fact_rows(spark, tables_dir))


def stale_symbols(spark: SparkSession, tables_dir: str, as_of: date = AS_OF) -> DataFrame:
    return reports.stale_symbols(fact_rows(spark, tables_dir), _t(spark, tables_dir, "dim_stock"), as_of)


# -- quality -------------------------------------------------------------------------


def check_not_empty(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_not_empty(fact_rows(spark, tables_dir))


def check_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_coverage(fact_rows(spark, tables_dir), _t(spark, tables_dir, "dim_stock"))


def check_freshness(spark: SparkSession, tables_dir: str, as_of: date = AS_OF) -> DataFrame:
    return quality.check_freshness(fact_rows(spark, tables_dir), as_of)


def check_null_ohlc(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_null_ohlc(fact_rows(spark, tables_dir))


def check_high_low(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_high_low(fact_rows(spark, tables_dir))


def check_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_duplicates(fact_rows(spark, tables_dir))


def quality_report(spark: SparkSession, tables_dir: str, as_of: date = AS_OF) -> DataFrame:
    report, _ = quality.run_standard_checks(spark, fact_rows(spark, tables_dir), _t(spark, tables_dir, "dim_stock"), as_of)
    return report


def violating_rows(spark: SparkSession, tables_dir: str, own_rules: dict[str, str] | None = None) -> DataFrame:
    """The fact rows behind failed checks; ``own_rules`` are more conditions that every row should meet."""
    raw, dim = _t(spark, tables_dir, "raw_prices"), _t(spark, tables_dir, "dim_stock")
    # Only own rules can look at the metrics.
    return quality.violating_rows(metrics.fact_with_ids(raw, dim) if own_rules else metrics.tracked_bars(raw, dim), own_rules)


def constraint_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw, dim = _t(spark, tables_dir, "raw_prices"), _t(spark, tables_dir, "dim_stock")
    return quality.constraint_audit(raw, dim)


# -- reports ---------------------------------------------------------------------------


def instrument_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.instrument_list(_t(spark, tables_dir, "dim_stock"))


def sector_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.sector_list(_t(spark, tables_dir, "dim_stock"))


def sector_filter(spark: SparkSession, tables_dir: str, sectors: list[str] | None = None) -> DataFrame:
    return reports.sector_filter(_t(spark, tables_dir, "dim_stock"), sectors)


def default_selection(spark: SparkSession, tables_dir: str, sectors: list[str] | None = None) -> DataFrame:
    return reports.default_selection(_t(spark, tables_dir, "dim_stock"), sectors)


def date_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.date_bounds(fact_rows(spark, tables_dir))


def selection(
    spark: SparkSession,
    tables_dir: str,
    symbols: list[str] | None = None,
    start: date | None = None,
    end: date | None = None,
    warehouse: str | None = None,
) -> DataFrame:
    """The report selection; ``symbols`` defaults to the default picks (at most five).

    With ``warehouse`` the fact is read as a run has last published it there,
    and otherwise computed from the stored bars.  Every report below takes
    the same arguments.
    """
    if warehouse is None:
        dim, prices = _t(spark, tables_dir, "dim_stock"), fact(spark, tables_dir)
    else:
        wh = Warehouse(spark, warehouse, seed=tables_dir)
        dim, prices = wh.read("dim_stock"), fact_store.published_fact(wh)
    if symbols is None:
        symbols = [r.symbol for r in reports.default_selection(dim).collect()]
    return reports.price_selection(prices, dim, symbols, start, end)


def price_selection(
    spark: SparkSession,
    tables_dir: str,
    symbols: list[str] | None = None,
    start: date | None = None,
    end: date | None = None,
    warehouse: str | None = None,
) -> DataFrame:
    return selection(spark, tables_dir, symbols, start, end, warehouse).orderBy("symbol", "trade_date")


def close_series(
    spark: SparkSession,
    tables_dir: str,
    symbols: list[str] | None = None,
    start: date | None = None,
    end: date | None = None,
    warehouse: str | None = None,
) -> DataFrame:
    return reports.close_series(selection(spark, tables_dir, symbols, start, end, warehouse))


def kpi_summary(
    spark: SparkSession,
    tables_dir: str,
    symbols: list[str] | None = None,
    start: date | None = None,
    end: date | None = None,
    warehouse: str | None = None,
) -> DataFrame:
    return reports.kpi_summary(selection(spark, tables_dir, symbols, start, end, warehouse))


def latest_snapshot(
    spark: SparkSession,
    tables_dir: str,
    symbols: list[str] | None = None,
    start: date | None = None,
    end: date | None = None,
    warehouse: str | None = None,
) -> DataFrame:
    return reports.latest_snapshot(selection(spark, tables_dir, symbols, start, end, warehouse))


def return_distribution(
    spark: SparkSession,
    tables_dir: str,
    symbols: list[str] | None = None,
    start: date | None = None,
    end: date | None = None,
    warehouse: str | None = None,
) -> DataFrame:
    return distribution.return_distribution(selection(spark, tables_dir, symbols, start, end, warehouse))


def return_distribution_type5(
    spark: SparkSession,
    tables_dir: str,
    symbols: list[str] | None = None,
    start: date | None = None,
    end: date | None = None,
    warehouse: str | None = None,
) -> DataFrame:
    return distribution.return_distribution_type5(selection(spark, tables_dir, symbols, start, end, warehouse))


def approx_return_quartiles(
    spark: SparkSession,
    tables_dir: str,
    symbols: list[str] | None = None,
    start: date | None = None,
    end: date | None = None,
    warehouse: str | None = None,
) -> DataFrame:
    return distribution.approx_return_quartiles(selection(spark, tables_dir, symbols, start, end, warehouse))


def preset_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price change of each instrument over the last month, three months and the year to date."""
    raw, dim = _t(spark, tables_dir, "raw_prices"), _t(spark, tables_dir, "dim_stock")
    return reports.preset_performance(metrics.tracked_bars(raw, dim), dim)


def sector_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean daily return of each sector and an index compounded from it."""
    return reports.sector_index(fact(spark, tables_dir), _t(spark, tables_dir, "dim_stock"))


def store_return_summaries(wh: Warehouse, prices: DataFrame, months: list[int] | None = None) -> None:
    """Store the return summaries of the given months (202607 is July 2026), or of all those not stored yet.

    Summaries of other months are neither read nor written again.
    """
    stored = wh.exists("return_summaries")
    if months is None and stored:
        known = wh.spark.read.schema(summaries.SUMMARY).parquet(wh.location("return_summaries")).select("month").distinct()
        prices = prices.filter(~refresh.month_of().isin([r.month for r in known.collect()]))
    elif months is not None:
        prices = prices.filter(refresh.month_of().isin(months))
    found = summaries.summarise_returns(prices, wh.read("dim_stock"))
    if stored:
        wh.replace_partitions("return_summaries", found, "month")
    else:
        wh.write("return_summaries", found.hint("rebalance", "month"), "replace", allow_empty=True, partition_by="month")


def stored_return_report(wh: Warehouse, first_month: str, last_month: str) -> DataFrame:
    """The distribution of daily returns from one month to another ('2026-07'), read from stored summaries only."""
    stored = wh.spark.read.schema(summaries.SUMMARY).parquet(wh.location("return_summaries"))
    first, last = (int(m.replace("-", "")) for m in (first_month, last_month))
    return summaries.return_report(stored.filter(F.col("month").between(first, last)))


def monthly_return_summaries(
    spark: SparkSession, tables_dir: str, first_month: str = "2025-07", last_month: str = "2026-06", warehouse: str | None = None
) -> DataFrame:
    """Store monthly summaries of each company's returns and report a range of months from them."""
    wh = _warehouse(spark, tables_dir, warehouse, "monthly_return_summaries")
    store_return_summaries(wh, fact(spark, tables_dir))
    return stored_return_report(wh, first_month, last_month)


def price_selection_window(
    spark: SparkSession,
    tables_dir: str,
    symbols: list[str] | None = None,
    start: date | None = date(2026, 3, 1),
    end: date | None = date(2026, 6, 30),
) -> DataFrame:
    """The enriched price rows of any number of symbols in a range of dates; by default all that are listed on NSE.

    Without ``start`` or ``end`` every date counts, also when the other one is given.
    """
    dim = _t(spark, tables_dir, "dim_stock")
    if symbols is None:
        picked = dim.filter("exchange = 'NSE'").select("symbol")
    else:
        picked = spark.createDataFrame([(s,) for s in symbols], "symbol string").distinct()
    if start is None or end is None:
        start = end = None
    # Other symbols' bars have no part in the metrics, so they go before the windows.
    bars = metrics.tracked_bars(_t(spark, tables_dir, "raw_prices"), picked)
    return reports.select_prices(metrics.build_fact(bars, dim), dim, picked, start, end).orderBy("symbol", "trade_date")


# -- storage ----------------------------------------------------------------------------


def table_roundtrip(spark: SparkSession, tables_dir: str, exchange: str = "NSE", warehouse: str | None = None) -> DataFrame:
    """Declare the stored tables, append the dimension to a new table and read it back by exchange.

    The read uses a named SQL parameter, so the value is bound, not spliced
    into the text.
    """
    wh = _warehouse(spark, None, warehouse, "table_roundtrip")
    for name, schema in STORED_TABLES.items():
        wh.declare(name, schema)
        wh.declare(name, schema)  # declaring again is a no-op
    dim = _t(spark, tables_dir, "dim_stock").select("symbol", "company_name", "sector", "exchange", "updated_at")
    written = wh.write("dim_stock", dim, "append")
    log.info("table round trip: %d rows written", written)
    return spark.sql(
        "SELECT symbol, company_name, sector, exchange, updated_at FROM {t} WHERE exchange = :ex",
        args={"ex": exchange},
        t=wh.read("dim_stock"),
    )
