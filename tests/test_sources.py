"""Chains of sources, and what runs remember of their fetches."""

from datetime import date, datetime, timezone

from barforge.operators import landing
from barforge.plans import pipeline
from barforge.schemas import BASKET
from barforge.sources import Warehouse
from helpers import raw_frame, vendor_frame

NAN = float("nan")


def basket_of(spark, symbols):
    return spark.createDataFrame([(i, s, s, "IT", "NSE") for i, s in enumerate(symbols)], BASKET)


def test_only_unserved_symbols_pass_on(spark, scratch):
    """GOOD is served at once, FAILS and ABSENT by the second source, LOST by none."""
    wh, asked = Warehouse(spark, scratch), []
    vendor = vendor_frame(spark, [(1, 0, "GOOD", "2024-01-02", 1, 1, 1, 1, 1), (2, 0, "FAILS", "2024-01-02", 1, 1, 1, 1, NAN)])
    stored = raw_frame(spark, {"GOOD": [7, 8], "FAILS": [5, 6], "ABSENT": [4, None, 3]})
    again = stored.filter("symbol = 'FAILS'").selectExpr("id + 100 as id", "symbol", "trade_date", "close + 9 as open", "high", "low", "close", "volume", "ingested_at")

    def second(plan, wh):
        asked.extend(sorted(r.symbol for r in plan.collect()))
        return pipeline.stored_source(stored.unionByName(again))(plan, wh)

    source = pipeline.fallback_source({"vendor": pipeline.log_source(vendor), "store": second})
    plan = landing.fetch_plan(basket_of(spark, ["GOOD", "FAILS", "ABSENT", "LOST"]), stored.limit(0), date(2024, 1, 31), 60)
    bars, status = source(plan, wh)
    assert asked == ["ABSENT", "FAILS", "LOST"]
    got = sorted((r.symbol, r.trade_date.day, r.source, int(r.open)) for r in bars.collect())
    assert got == [("ABSENT", 1, "store", 4), ("ABSENT", 3, "store", 3), ("FAILS", 1, "store", 5), ("FAILS", 2, "store", 6), ("GOOD", 2, "vendor", 1)]
    outcomes = {r.symbol: (r.status, r.error, r.source) for r in status.collect()}
    assert outcomes == {
        "GOOD": ("loaded", None, "vendor"), "FAILS": ("loaded", None, "store"), "ABSENT": ("loaded", None, "store"), "LOST": ("empty", None, None)
    }


def test_every_run_keeps_its_statuses(spark, scratch):
    """The same date twice: the first run loads A, the second finds A up to date and B failed once more."""
    wh = Warehouse(spark, scratch)
    wh.declare("raw_prices", raw_frame(spark, {"A": [1]}).schema)
    vendor = vendor_frame(spark, [(1, 0, "A", "2024-01-02", 1, 1, 1, 1, 1), (1, 1, "A", "2024-01-03", 1, 1, 1, 1, 1), (2, 0, "B", "2024-01-03", 1, 1, 1, 1, NAN)])
    days = [date(2024, 1, 2), date(2024, 1, 3), date(2024, 1, 3)]
    for day in days:
        run_ts = datetime(day.year, day.month, day.day, 14, tzinfo=timezone.utc)
        pipeline.load_bars(wh, basket_of(spark, ["A", "B", "C"]), pipeline.log_source(vendor), day, run_ts, backfill_days=30)
    rows = wh.read("fetch_history").orderBy("run", "symbol").collect()
    assert [(r.run, r.symbol, r.as_of.day, r.status, r.reason, r.bars) for r in rows] == [
        (1, "A", 2, "loaded", None, 1), (1, "B", 2, "empty", None, 0), (1, "C", 2, "empty", None, 0),
        (2, "A", 3, "loaded", None, 1), (2, "B", 3, "failed", "bad_volume", 0), (2, "C", 3, "empty", None, 0),
        (3, "B", 3, "failed", "bad_volume", 0), (3, "C", 3, "empty", None, 0),
    ]
    assert {r.start_date for r in rows if r.symbol == "A"} == {date(2023, 12, 3), date(2024, 1, 3)}
