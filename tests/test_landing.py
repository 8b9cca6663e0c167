"""Fetch planning, range fetches and insert-if-absent."""

from datetime import date, datetime, timezone

import pytest

from barforge.operators import landing, normalize
from barforge.operators.dimension import EmptyBasketError, require_rows
from barforge.plans import jobs
from barforge.schemas import BASKET, RAW_PRICES
from barforge.sources import Warehouse
from helpers import d, raw_frame, vendor_frame

RUN = datetime(2027, 1, 1, tzinfo=timezone.utc)


def basket(spark, symbols):
    return spark.createDataFrame([(i, s, f"{s} Ltd", "IT", "NSE") for i, s in enumerate(symbols)], BASKET)


def test_fetch_plan_modes(spark):
    raw = raw_frame(spark, {"A": [1, 2, 3], "B": [1, 2, 3, 4, 5]}, start=date(2024, 2, 25))
    # A is stored through 02-27, B through 02-29 (the as-of date), C never
    plan = landing.fetch_plan(basket(spark, ["A", "B", "C", "A"]), raw, date(2024, 2, 29), 365)
    got = {r.symbol: (r.start_date, r.end_date, r.mode) for r in plan.collect()}
    assert got == {
        "A": (date(2024, 2, 28), date(2024, 2, 29), "incremental"),
        "B": (date(2024, 3, 1), date(2024, 2, 29), "up_to_date"),
        "C": (date(2023, 3, 1), date(2024, 2, 29), "backfill"),
    }


def test_empty_basket_is_an_error(spark):
    with pytest.raises(EmptyBasketError):
        require_rows(spark.createDataFrame([], BASKET))


def test_failed_reply_fails_the_symbol_batch(spark):
    nan = float("nan")
    plan = spark.createDataFrame(
        [("A", date(2024, 1, 1), date(2024, 1, 31), "backfill"), ("B", date(2024, 1, 1), date(2024, 1, 31), "backfill")],
        "symbol string, start_date date, end_date date, mode string",
    )
    v = vendor_frame(
        spark,
        [
            (1, 0, "A", "2024-01-02", 10, 11, 9, 10, 5),
            (2, 0, "A", "2024-01-03", 10, 11, 9, 10, nan),
            (3, 0, "B", "2024-01-02", 10, 11, 9, 10, 5),
            (3, 1, "B", "2024-02-02", 10, 11, 9, 10, 5),
        ],
    )
    bars, status = landing.fetch_from_log(plan, v)
    assert [(r.symbol, r.trade_date) for r in bars.collect()] == [("B", date(2024, 1, 2))]
    assert {r.symbol: (r.status, r.error) for r in status.collect()} == {
        "A": ("failed", "bad_volume"),
        "B": ("loaded", None),
    }


def test_restated_bar_never_replaces_the_stored_one(spark, scratch):
    wh = Warehouse(spark, scratch)
    wh.write("raw_prices", raw_frame(spark, {"A": [100]}, start=date(2024, 1, 2)), "replace")
    incoming = spark.createDataFrame(
        [("A", date(2024, 1, 2), d(101), d(101), d(101), d(101), 7), ("A", date(2024, 1, 1), d(99), d(99), d(99), d(99), 7)],
        "symbol string, trade_date date, open decimal(14,4), high decimal(14,4), low decimal(14,4), close decimal(14,4), volume bigint",
    )
    added = jobs.land_new_bars(wh, incoming, RUN).collect()
    assert [(r.trade_date, r.close) for r in added] == [(date(2024, 1, 1), d(99))]
    assert added[0].id > 1
    stored = {r.trade_date: r.close for r in wh.read("raw_prices").collect()}
    assert stored == {date(2024, 1, 2): d(100), date(2024, 1, 1): d(99)}
    assert jobs.land_new_bars(wh, incoming, RUN).count() == 0


def test_incremental_landings_equal_one_full_load(spark, scratch):
    """Landing the log in received order, batch by batch, gives the full load's rows."""
    rows = []
    for reply in range(12):
        sym = "AB"[reply % 2]
        for k in range(4):
            day = 1 + (reply // 2) * 2 + k  # overlapping windows: later replies restate earlier days
            rows.append((reply, k, sym, f"2024-01-{day:02d}", 10 + reply, 11 + reply, 9, 10 + reply, 100 + reply))
    v = vendor_frame(spark, rows)
    full = {(r.symbol, r.trade_date): (r.close, r.volume) for r in normalize.vendor_batch(v).collect()}

    wh = Warehouse(spark, scratch)
    wh.declare("raw_prices", RAW_PRICES)
    for lo in range(0, 12, 3):
        jobs.land_new_bars(wh, normalize.vendor_batch(v.filter((v.reply_id >= lo) & (v.reply_id < lo + 3))), RUN)
    landed = wh.read("raw_prices").collect()
    assert {(r.symbol, r.trade_date): (r.close, r.volume) for r in landed} == full
    assert len({r.id for r in landed}) == len(landed) == len(full)


def test_high_water_marks(spark):
    raw = raw_frame(spark, {"A": [1, 2, 3], "B": [4]})
    got = {r.symbol: (r.latest, r.rows) for r in landing.high_water_marks(raw).collect()}
    assert got == {"A": (date(2024, 1, 3), 3), "B": (date(2024, 1, 1), 1)}


def test_ids_are_unique_and_above_the_stored_ones(spark):
    bars = raw_frame(spark, {"A": list(range(1, 40)), "B": list(range(1, 25))}).drop("id", "ingested_at")
    out = landing.with_ids(bars, 1000, RUN).collect()
    ids = [r.id for r in out]
    assert len(set(ids)) == len(ids) == 63 and min(ids) > 1000
    assert {r.ingested_at for r in out} == {RUN.replace(tzinfo=None)}


def test_a_cut_off_append_is_completed_by_the_next_landing(spark, scratch):
    class Cut(Warehouse):
        def write(self, name, df, mode="append", allow_empty=False):
            if name == "raw_prices" and mode == "append":
                super().write(name, df.filter("day(trade_date) % 2 = 0"), mode, allow_empty)
                raise InterruptedError
            return super().write(name, df, mode, allow_empty)

    batch = raw_frame(spark, {"A": list(range(1, 10)), "B": [1, 2, 3]}).drop("id", "ingested_at")
    wh = Warehouse(spark, scratch)
    wh.declare("raw_prices", RAW_PRICES)
    with pytest.raises(InterruptedError):
        jobs.land_new_bars(Cut(spark, scratch), batch, RUN)
    assert wh.read("raw_prices").count() == 5
    assert jobs.finish_landing(wh) == 7
    assert jobs.finish_landing(wh) == 0
    stored = wh.read("raw_prices").collect()
    assert len({(r.symbol, r.trade_date) for r in stored}) == len({r.id for r in stored}) == len(stored) == 12


def test_bulk_landing_leaves_bucketed_history_where_it_is(spark, scratch):
    """The stored bars are joined bucket by bucket, and appended rows find their buckets."""
    wh = Warehouse(spark, scratch)
    wh.write("raw_prices", raw_frame(spark, {"A": [1, 2, 3], "B": [1], "D": [5]}), "replace")
    wh.cluster("raw_prices", ["symbol", "trade_date"], 8)
    assert wh.read("raw_prices").count() == 5
    incoming = raw_frame(spark, {"A": [9, 9, 9, 4], "C": [7, 8]}).select(*landing.BAR_COLUMNS)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        fresh = landing.new_keys(incoming, wh.read("raw_prices"))
        assert sorted((r.symbol, r.trade_date.day) for r in fresh.collect()) == [("A", 4), ("C", 1), ("C", 2)]
        plan = landing.new_keys(incoming, wh.read("raw_prices"))._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange hashpartitioning") == 1 and "Bucketed: true" in plan
        assert len(jobs.land_new_bars(wh, incoming, RUN).collect()) == 3
        assert jobs.land_new_bars(wh, incoming, RUN).count() == 0
        again = landing.new_keys(wh.read("raw_prices").select(*landing.BAR_COLUMNS), wh.read("raw_prices"))
        assert again.count() == 0
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    other = Warehouse(spark.newSession(), scratch)
    assert other.read("raw_prices").count() == 8 and "_by-8-symbol-trade_date" in other.location("raw_prices")
