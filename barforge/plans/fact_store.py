"""The published fact: stored by month, built in full or brought up to date in place.

A full build publishes a new version of the table, which becomes current only
when it is complete.  A refresh computes the new and changed rows first and keeps them beside
the fact, so a failure there leaves the fact as it was.  Then it replaces the months that
hold such rows (dynamic partition overwrite); all other months keep their files.  A
refresh that is cut off while it replaces them is completed by the next one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from barforge.operators import landing, metrics, refresh
from barforge.operators.joins import broadcast_if_small
from barforge.schemas import FACT_DAILY_PRICES
from barforge.sources import Warehouse

FACT = "fact_daily_prices"
STORED = StructType([StructField("id", LongType()), *FACT_DAILY_PRICES.fields, StructField("month", IntegerType())])
# What the fact covers: which versions of fact and bars belong together, the largest bar id in
# it, and where the symbols and the last replaced months are written.
COVERAGE = StructType(
    [
        StructField("fact_at", StringType()),
        StructField("raw_at", StringType()),
        StructField("covered_id", LongType()),
        StructField("symbols_at", StringType()),
        StructField("months_at", StringType()),
    ]
)


def published_fact(wh: Warehouse) -> DataFrame:
    """The fact as last published, with the ``id`` of each row's bar and its ``month``, by which it is stored."""
    location = wh.location(FACT)
    if location is None:
        raise FileNotFoundError(f"no fact has been published under {wh.root}")
    return wh.spark.read.schema(STORED).parquet(location)


def _note(wh: Warehouse, table: str, *values: str | int | None) -> None:
    wh.write(table, wh.spark.createDataFrame([values], COVERAGE), "replace", allow_empty=True)


def _noted(wh: Warehouse, table: str) -> tuple | None:
    return tuple(wh.read(table).first()) if wh.exists(table) else None


def _keep_symbols(wh: Warehouse) -> str:
    wh.materialize("_fact_symbols", wh.read("dim_stock").select("symbol").distinct())
    return wh.location("_fact_symbols")


def rebuild_fact(wh: Warehouse, bars: DataFrame | None = None, top_id: int | None = None) -> int:
    """Replace the fact by one built in full from the stored bars (or ``bars``, a part of them); returns its rows.

    If the build fails, for instance on a return that does not fit its column, the previous
    fact stays.  ``top_id``, the largest stored bar id, saves a scan where it is known.
    """
    raw = wh.read("raw_prices")
    top_id = landing.max_id(raw) if top_id is None else top_id
    symbols_at = _keep_symbols(wh)
    built = metrics.fact_with_ids(raw if bars is None else bars, wh.read("dim_stock")).withColumn("month", refresh.month_of())
    written = wh.write(FACT, built.hint("rebalance", "month"), "replace", allow_empty=True, partition_by="month")
    _note(wh, "_fact_coverage", wh.location(FACT), wh.location("raw_prices"), top_id, symbols_at, None)
    return written


def _finish_refresh(wh: Warehouse) -> None:
    """Replace the months that a refresh which was cut off had ready."""
    pending = _noted(wh, "_fact_pending")
    done = _noted(wh, "_fact_coverage")
    if pending is not None and done is not None and pending[4] != done[4] and pending[0] == wh.location(FACT):
        _replace_months(wh, pending)


def _replace_months(wh: Warehouse, pending: tuple) -> None:
    wh.replace_partitions(FACT, wh.spark.read.schema(STORED).parquet(pending[4]), "month")
    _note(wh, "_fact_coverage", *pending)


def refresh_fact(wh: Warehouse, landed: Column | None = None, top_id: int | None = None) -> DataFrame | None:
    """Take the bars that have landed since the last build or refresh into the fact.

    Returns the rows that are new or have changed (see :func:`refresh.changed_rows`), or None
    where the fact had to be built in full: there was none, the bars or the fact have been replaced, or
    the dimension has lost a symbol.  ``landed`` picks the bars that the fact lacks;
    by default these are all with larger ids than it covers.
    """
    _finish_refresh(wh)
    mark, raw, dim = _noted(wh, "_fact_coverage"), wh.read("raw_prices"), wh.read("dim_stock")
    if mark is None or mark[:2] != (wh.location(FACT), wh.location("raw_prices")):
        rebuild_fact(wh, top_id=top_id)
        return None
    symbols, before = dim.select("symbol").distinct(), wh.spark.read.parquet(mark[3])
    if not before.join(symbols, "symbol", "left_anti").isEmpty():
        rebuild_fact(wh, top_id=top_id)
        return None
    landed = F.col("id") > mark[2] if landed is None else landed
    fresh = raw.filter(landed).join(broadcast_if_small(symbols), "symbol", "left_semi")
    added = symbols.join(before, "symbol", "left_anti")
    if not added.isEmpty():
        fresh = fresh.unionByName(raw.filter(~landed).join(broadcast_if_small(added), "symbol", "left_semi"))
    fresh, stored = wh.materialize("_fact_arrivals", fresh.select(*refresh.BAR_COLUMNS)), published_fact(wh)
    months = wh.materialize("_fact_months", refresh.months_to_compute(stored, fresh))
    changes = wh.materialize("_fact_changes", refresh.changed_rows(stored, fresh, months))
    top_id = landing.max_id(raw) if top_id is None else top_id
    touched = [r.month for r in changes.select("month").distinct().collect()]
    if not touched:
        _note(wh, "_fact_coverage", *mark[:2], top_id, _keep_symbols(wh), mark[4])
        return changes
    kept = stored.filter(F.col("month").isin(touched)).join(broadcast_if_small(changes.select("id")), "id", "left_anti")
    wh.materialize("_fact_replaced", kept.unionByName(changes.drop("change")))
    pending = (*mark[:2], top_id, _keep_symbols(wh), wh.location("_fact_replaced"))
    _note(wh, "_fact_pending", *pending)
    _replace_months(wh, pending)
    return changes
