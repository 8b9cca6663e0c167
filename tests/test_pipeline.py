"""The warehouse and one scheduled run end to end."""

from datetime import date, datetime, timezone
from decimal import Decimal

import pytest

from barforge.plans import fact_store, jobs, pipeline
from barforge.schemas import STORED_TABLES
from barforge.sources import Warehouse
from barforge.sources.warehouse import TableExistsError
from helpers import dim_frame, raw_frame


def test_sink_modes(spark, scratch):
    wh = Warehouse(spark, scratch)
    for name, schema in STORED_TABLES.items():
        assert wh.declare(name, schema)
        assert not wh.declare(name, schema)
    dim = dim_frame(spark, {"A": ("Alpha", "IT", "NSE"), "B": ("Beta", "IT", "BSE")})
    assert wh.write("dim_stock", dim, "append") == 2
    assert wh.write("dim_stock", dim.limit(0), "replace") == 0
    assert wh.read("dim_stock").count() == 2
    with pytest.raises(TableExistsError):
        wh.write("dim_stock", dim, "fail")
    assert wh.write("dim_stock", dim.limit(1), "replace") == 1
    assert wh.read("dim_stock").count() == 1
    assert wh.write("other", dim, "fail") == 2


def test_failed_rebuild_leaves_previous_fact_readable(spark, scratch):
    wh = Warehouse(spark, scratch)
    wh.write("dim_stock", dim_frame(spark, {"A": ("Alpha", "IT", "NSE")}), "replace")
    wh.write("raw_prices", raw_frame(spark, {"A": [10, 11]}), "replace")
    assert fact_store.rebuild_fact(wh) == 2
    wh.write("raw_prices", raw_frame(spark, {"A": [Decimal("0.01"), Decimal("100.01")]}), "replace")
    with pytest.raises(Exception):
        fact_store.rebuild_fact(wh)
    assert sorted(r.close for r in fact_store.published_fact(wh).collect()) == [Decimal(10), Decimal(11)]


def test_run_is_idempotent_and_reports(spark, small, scratch):
    first = pipeline.incremental_load_run(spark, small, warehouse=scratch).first()
    assert first.planned > 0 and first.new_rows > 0
    assert first.exit_code == (1 if first.failed > 0 or not first.quality_ok else 0)
    second = pipeline.incremental_load_run(spark, small, warehouse=scratch).first()
    assert second.new_rows == 0
    wh = Warehouse(spark, scratch, seed=small)
    assert wh.read("quality_report").count() == 12
    # every stored key is unique among the rows this run landed
    landed = wh.read("raw_prices").filter("ingested_at = timestamp'2027-01-01 00:00:00'")
    assert landed.count() == landed.select("symbol", "trade_date").distinct().count() == first.new_rows
    # the dimension now holds every basket symbol, stamped with the run time
    dim = wh.read("dim_stock")
    basket_symbols = {r.symbol for r in spark.read.parquet(f"{small}/basket.parquet").collect()}
    stamped = {r.symbol for r in dim.filter("updated_at = timestamp'2027-01-01 00:00:00'").collect()}
    assert stamped == basket_symbols


def test_run_with_a_live_feed(spark, scratch):
    import pandas as pd

    from barforge.schemas import BASKET

    def fetch(symbol, start, end):
        """A made-up feed for the test: B always sends a bar without volume."""
        days = pd.date_range(start, end, freq="D")
        volume = [float("nan")] * len(days) if symbol == "B" else [1000.0] * len(days)
        prices = [100.0 + i for i in range(len(days))]
        return pd.DataFrame(
            {"Open": prices, "High": prices, "Low": prices, "Close": prices, "Volume": volume},
            index=pd.Index(days, name="Date"),
        )

    wh = Warehouse(spark, scratch)
    basket = spark.createDataFrame([(1, "A", "Alpha", "IT", "NSE"), (2, "B", "Beta", "IT", "NSE"), (3, "C", "Gamma", "IT", "BSE")], BASKET)
    source = pipeline.feed_source(fetch, sleep=lambda s: None)
    run_ts = datetime(2024, 1, 11, tzinfo=timezone.utc)
    first = pipeline.run(wh, basket, source, as_of=date(2024, 1, 10), run_ts=run_ts, backfill_days=9)
    assert (first["planned"], first["loaded"], first["failed"], first["new_rows"]) == (3, 2, 1, 20)
    assert first["exit_code"] == 1
    second = pipeline.run(wh, basket, source, as_of=date(2024, 1, 10), run_ts=run_ts, backfill_days=9)
    assert (second["new_rows"], second["up_to_date"], second["failed"]) == (0, 2, 1)
    fact = fact_store.published_fact(wh)
    assert fact.count() == 20 and fact.filter("ma_7 IS NOT NULL").count() == 8


def test_saved_marks_follow_the_landings(spark, small, scratch):
    pipeline.incremental_load_run(spark, small, warehouse=scratch)
    wh = Warehouse(spark, scratch, seed=small)
    saved = {r.symbol: r.latest for r in pipeline.current_marks(wh).collect()}
    fresh = {r.symbol: r.latest for r in jobs.landing.high_water_marks(wh.read("raw_prices")).collect()}
    assert saved == fresh
    # rows appended outside the run make the saved marks stale: they are recomputed
    extra = raw_frame(spark, {"ZZZ": [1, 2]}, start=date(2026, 12, 1), first_id=10**9)
    wh.write("raw_prices", extra, "append")
    assert {r.symbol: r.latest for r in pipeline.current_marks(wh).collect()}["ZZZ"] == date(2026, 12, 2)
