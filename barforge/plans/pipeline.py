"""One scheduled incremental run.

Declare the tables, upsert the dimension from the basket, plan each
symbol's fetch window, fetch from the range source, land unseen keys,
rebuild the fact, run the checks and summarise.  Every step is a set-based
Spark job over all symbols; only the plan (one row per tracked symbol) is
persisted, and only summary rows reach the driver.

A symbol whose batch fails lands nothing while the others land; the fact
is rebuilt and checked even then, and the outcome says so through
``exit_code``.  Running again with the same parameters inserts nothing.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from barforge.operators import feed, landing, normalize, quality
from barforge.operators.joins import broadcast_if_small
from barforge.plans import fact_store, jobs
from barforge.schemas import PRICE_COLUMNS, RUN_OUTCOME, STORED_TABLES, VENDOR_BARS
from barforge.session import scratch_path
from barforge.sources import Warehouse, read_table

RangeSource = Callable[[DataFrame, Warehouse], tuple[DataFrame, DataFrame]]
"""Answers a fetch plan with ``(bars, status)``, materialising what it fetched in the warehouse."""


def log_source(vendor: DataFrame) -> RangeSource:
    """A range source backed by a vendor reply log, read once per run."""

    def fetch(plan: DataFrame, wh: Warehouse) -> tuple[DataFrame, DataFrame]:
        keys = wh.materialize("_fetched_keys", landing.fetch_keys(plan, vendor))
        return landing.keys_to_batch(keys, plan)

    return fetch


def feed_source(fetch: feed.Fetch, *, partitions: int = 1, delay_s: float = 1.0, **options) -> RangeSource:
    """A range source that calls a live feed for every planned symbol.

    The plan's windows become feed requests, spread over ``partitions``
    tasks with retries (:func:`feed.fetch_with_retries`).  The replies are
    written once, then cleaned with the same rules as a logged reply, so one
    bad reply fails only its own symbol.
    """

    def run(plan: DataFrame, wh: Warehouse) -> tuple[DataFrame, DataFrame]:
        wanted = plan.filter(F.col("mode") != landing.UP_TO_DATE)
        requests = wanted.select(
            F.xxhash64("symbol", "start_date", "end_date").alias("request_id"), "symbol", "start_date", "end_date"
        )
        fetched = wh.materialize(
            "_feed_replies", feed.fetch_with_retries(requests, fetch, partitions=partitions, delay_s=delay_s, **options)
        )
        replies = fetched.filter(F.col("kind") == "bar").select(
            *[c for c in VENDOR_BARS.fieldNames() if c != "vendor_adj_close"], F.lit(None).cast("double").alias("vendor_adj_close")
        )
        keys = wh.materialize("_fetched_keys", landing.fetch_keys(plan, replies))
        return landing.keys_to_batch(keys, plan)

    return run


def stored_source(raw: DataFrame) -> RangeSource:
    """A range source backed by stored bars; of a date stored twice, the row with the smallest id counts."""

    def fetch(plan: DataFrame, wh: Warehouse) -> tuple[DataFrame, DataFrame]:
        wanted = plan.filter(F.col("mode") != landing.UP_TO_DATE).select("symbol", "start_date", "end_date")
        rows = raw.dropna(subset=PRICE_COLUMNS).join(broadcast_if_small(wanted), "symbol").filter("trade_date between start_date and end_date")
        bars = wh.materialize("_stored_answers", normalize.first_per_key(rows, ["id"], [*PRICE_COLUMNS, "volume"]))
        served = bars.select("symbol").distinct().withColumn("served", F.lit(True))
        status = F.when(F.col("served"), F.lit(normalize.LOADED)).otherwise(F.lit(normalize.EMPTY))
        return bars, wanted.join(served, "symbol", "left").select("symbol", status.alias("status"), F.lit(None).cast("string").alias("error"))

    return fetch


def fallback_source(sources: dict[str, RangeSource]) -> RangeSource:
    """Ask several named sources in turn, each only for the symbols that none before it has served.

    Bars and statuses carry the name of their ``source``, so one symbol's bars never mix
    sources.  A symbol that no source serves keeps the first one's status and error, and has no ``source``.
    """

    def fetch(plan: DataFrame, wh: Warehouse) -> tuple[DataFrame, DataFrame]:
        bars = status = None
        for name, source in sources.items():
            found, answer = source(plan, wh)
            found = found.select(*landing.BAR_COLUMNS, F.lit(name).alias("source"))
            served = F.when(F.col("status") == normalize.LOADED, F.lit(name))
            answer = wh.materialize("_answers", answer.select("symbol", "status", "error", served.alias("source")))
            bars = found if bars is None else bars.unionByName(found)
            if status is not None:
                better = answer.filter("source is not null")
                answer = status.join(better, "symbol", "left_anti").unionByName(better)
            status = answer
            unserved = status.filter("source is null").select("symbol")
            plan = wh.materialize("_unserved", plan.join(broadcast_if_small(unserved), "symbol", "left_semi"))
        return bars, status

    return fetch


MARKS = StructType(
    [
        StructField("symbol", StringType(), False),
        StructField("latest", DateType(), False),
        StructField("raw_location", StringType(), False),
        StructField("raw_rows", LongType(), False),
    ]
)


def current_marks(wh: Warehouse) -> DataFrame:
    """High-water marks of the stored bars, from the saved marks when they still describe them.

    Saved marks record the raw table version and its row count; a count is
    answered from Parquet footers, so checking them costs no scan of the
    bars.  Any other change (a replaced table, rows appended by another
    writer) makes the marks stale, and they are recomputed from the bars.
    """
    raw = wh.read("raw_prices")
    if wh.exists("_marks"):
        saved = wh.read("_marks")
        first = saved.select("raw_location", "raw_rows").first()
        if first is not None and (first["raw_location"], first["raw_rows"]) == (wh.location("raw_prices"), raw.count()):
            return saved.select("symbol", "latest")
    return landing.high_water_marks(raw).select("symbol", "latest")


def save_marks(wh: Warehouse, marks: DataFrame) -> None:
    """Store the marks with the raw table version and row count they describe."""
    raw = wh.read("raw_prices")
    stamp = [F.lit(wh.location("raw_prices")).alias("raw_location"), F.lit(raw.count()).cast("long").alias("raw_rows")]
    wh.write("_marks", marks.select("symbol", "latest", *stamp), "replace", allow_empty=True)


def load_bars(
    wh: Warehouse,
    basket: DataFrame,
    source: RangeSource,
    as_of: date,
    run_ts: datetime,
    backfill_days: int = jobs.BACKFILL_DAYS,
) -> tuple[DataFrame, DataFrame, int, int]:
    """Plan, fetch and land the bars up to ``as_of``, after completing a landing that was cut off.

    Returns the plan, the status of each fetched symbol, the number of rows
    landed and the largest raw id.
    """
    jobs.finish_landing(wh)
    marks = current_marks(wh)
    plan = wh.materialize("_plans", landing.plan_from_marks(basket, marks, as_of, backfill_days))
    # The source materialises what it fetched, so it is called once per run.
    bars, status = source(plan, wh)
    landed, new_rows, top_id = jobs.land_batch(wh, bars, run_ts, stored=True)
    save_marks(wh, landing.advance_marks(marks, landed))
    record_statuses(wh, plan, status, landed, as_of, run_ts)
    return plan, status, new_rows, top_id


def record_statuses(wh: Warehouse, plan: DataFrame, status: DataFrame, landed: DataFrame, as_of: date, run_ts: datetime) -> None:
    """Append to the fetch history what a run did for each symbol that it fetched.

    Runs are numbered from 1, also when a date is run again; rows of earlier runs never change.
    """
    run = (wh.read("fetch_history").agg(F.max("run")).first()[0] or 0) + 1 if wh.exists("fetch_history") else 1
    counts = landed.groupBy("symbol").agg(F.count("*").alias("bars"))
    bars = F.when(F.col("status") == normalize.FAILED, F.lit(0)).otherwise(F.coalesce("bars", F.lit(0)))
    outcome = F.when(F.col("status") == normalize.FAILED, F.col("status")).when(bars > 0, F.lit(normalize.LOADED)).otherwise(F.lit(normalize.EMPTY))
    rows = status.join(plan, "symbol").join(counts, "symbol", "left").select(
        F.lit(run).alias("run"),
        "symbol",
        F.lit(as_of).alias("as_of"),
        "start_date",
        outcome.alias("status"),
        F.col("error").alias("reason"),
        bars.cast("long").alias("bars"),
        F.lit(run_ts).alias("run_ts"),
    )
    wh.write("fetch_history", rows, "append", allow_empty=True)


def run(
    wh: Warehouse,
    basket: DataFrame,
    source: RangeSource,
    as_of: date,
    run_ts: datetime,
    backfill_days: int = jobs.BACKFILL_DAYS,
) -> dict:
    """Run the pipeline against a warehouse; returns the outcome as a dict."""
    spark = wh.spark
    for name, schema in STORED_TABLES.items():
        wh.declare(name, schema)
    basket = jobs.dimension.require_rows(basket)
    entries = jobs.sync_dimension(wh, basket, run_ts)
    jobs.log.info("run %s: dimension upsert applied %d basket entries", run_ts.isoformat(), entries)

    plan, status, new_rows, top_id = load_bars(wh, basket, source, as_of, run_ts, backfill_days)
    by_status = {r["status"]: r["n"] for r in status.groupBy("status").agg(F.count(F.lit(1)).alias("n")).collect()}

    fact_store.refresh_fact(wh, top_id=top_id)
    report, quality_ok = quality.run_standard_checks(spark, fact_store.published_fact(wh), wh.read("dim_stock"), as_of)
    wh.write("quality_report", report.withColumn("run_ts", F.lit(run_ts)), "append", allow_empty=True)

    counts = plan.groupBy().agg(
        F.count(F.lit(1)).alias("planned"),
        F.count_if(F.col("mode") == landing.UP_TO_DATE).alias("up_to_date"),
    ).first()
    failed = int(by_status.get("failed", 0))
    return {
        "new_rows": int(new_rows),
        "planned": int(counts["planned"]),
        "up_to_date": int(counts["up_to_date"]),
        "loaded": int(by_status.get("loaded", 0)),
        "empty": int(by_status.get("empty", 0)),
        "failed": failed,
        "quality_ok": bool(quality_ok),
        "exit_code": 1 if failed > 0 or not quality_ok else 0,
    }


def incremental_load_run(
    spark: SparkSession,
    tables_dir: str,
    as_of: date = jobs.AS_OF,
    run_ts: datetime = jobs.RUN_TS,
    warehouse: str | None = None,
) -> DataFrame:
    """One run over a staging warehouse seeded from ``tables_dir``; returns the one-row outcome."""
    wh = Warehouse(spark, warehouse or scratch_path(spark, "incremental_load_run"), seed=tables_dir)
    basket = read_table(spark, tables_dir, "basket")
    vendor = read_table(spark, tables_dir, "vendor_bars")
    outcome = run(wh, basket, log_source(vendor), as_of, run_ts)
    return spark.createDataFrame([tuple(outcome[f.name] for f in RUN_OUTCOME.fields)], RUN_OUTCOME)


def fetch_status_history(
    spark: SparkSession,
    tables_dir: str,
    run_dates: tuple[date, ...] = (date(2026, 11, 30), date(2026, 12, 15), date(2026, 12, 31), date(2026, 12, 31)),
    warehouse: str | None = None,
) -> DataFrame:
    """Load the bars of one run for each date, in order, and return what every run so far did for each symbol."""
    wh = Warehouse(spark, warehouse or scratch_path(spark, "fetch_status_history"), seed=tables_dir)
    basket, source = jobs.basket_scan(spark, tables_dir), log_source(read_table(spark, tables_dir, "vendor_bars"))
    for as_of in run_dates:
        load_bars(wh, basket, source, as_of, datetime(as_of.year, as_of.month, as_of.day, 14, tzinfo=timezone.utc))
    return wh.read("fetch_history").drop("run_ts")


def fallback_fetch(
    spark: SparkSession,
    tables_dir: str,
    as_of: date = jobs.AS_OF,
    backfill_days: int = jobs.BACKFILL_DAYS,
    warehouse: str | None = None,
) -> DataFrame:
    """The bars to refill an empty store with: from the vendor log, or else from the stored bars.

    The symbols that neither serves are logged, and listed in the warehouse's table ``unserved_symbols``.
    """
    wh = Warehouse(spark, warehouse or scratch_path(spark, "fallback_fetch"), seed=tables_dir)
    stored = wh.read("raw_prices")
    plan = landing.fetch_plan(jobs.basket_scan(spark, tables_dir), stored.limit(0), as_of, backfill_days)
    source = fallback_source({"vendor": log_source(read_table(spark, tables_dir, "vendor_bars")), "fallback": stored_source(stored)})
    bars, status = source(wh.materialize("_plans", plan), wh)
    unserved = wh.write("unserved_symbols", status.filter("source is null").drop("source"), "replace", allow_empty=True)
    jobs.log.warning("no source serves %d of the symbols", unserved)
    return bars.select("symbol", "trade_date", "source", *PRICE_COLUMNS, "volume")
