"""Reports from the fact as last published, after the dimension and the bars have moved on."""

from __future__ import annotations

from datetime import date

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from barforge.operators import normalize, reports
from barforge.plans import fact_store, jobs
from barforge.session import scratch_path
from barforge.sources import Warehouse, read_table


def publish_and_move_on(spark: SparkSession, tables_dir: str, warehouse: str) -> Warehouse:
    """Publish the fact, then sync the dimension and land the vendor log's new bars, without another build.

    A dimension sync that fails leaves the dimension as it was.
    """
    wh = Warehouse(spark, warehouse, seed=tables_dir)
    fact_store.rebuild_fact(wh)
    try:
        jobs.sync_dimension(wh, read_table(spark, tables_dir, "basket"), jobs.RUN_TS)
    except (PySparkException, Py4JJavaError) as e:
        jobs.log.warning("the dimension stays as it was: %s", type(e).__name__)
    jobs.land_new_bars(wh, normalize.vendor_batch(read_table(spark, tables_dir, "vendor_bars")), jobs.RUN_TS)
    return wh


def published_sector_report(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Sector figures of the published fact under the newest sectors."""
    wh = publish_and_move_on(spark, tables_dir, warehouse or scratch_path(spark, "published_sector_report"))
    return reports.sector_figures(fact_store.published_fact(wh), wh.read("dim_stock"))


def price_selection_published(
    spark: SparkSession,
    tables_dir: str,
    symbols: list[str] | None = None,
    start: date | None = None,
    end: date | None = None,
    warehouse: str | None = None,
) -> DataFrame:
    """The enriched price rows of the published fact under the newest names and sectors; by default all of them.

    Without ``start`` or ``end`` every date counts, also when the other one is given.
    """
    wh = publish_and_move_on(spark, tables_dir, warehouse or scratch_path(spark, "price_selection_published"))
    fact, dim = fact_store.published_fact(wh), wh.read("dim_stock")
    if start is None or end is None:
        start = end = None
    picked = dim.select("symbol") if symbols is None else spark.createDataFrame([(s,) for s in symbols], "symbol string").distinct()
    return reports.select_prices(fact, dim, picked, start, end).orderBy("symbol", "trade_date")
