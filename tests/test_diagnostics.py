"""Monitoring queries on hand-made histories."""

from datetime import date, timedelta

import pytest

from barforge.operators import diagnostics, metrics, normalize, reports
from barforge.schemas import RAW_PRICES
from helpers import T0, d, dim_frame, raw_frame, vendor_frame


@pytest.mark.parametrize("chunk_days", [1, 3, 365])
def test_date_gaps_match_consecutive_pairs(spark, chunk_days):
    days = [0, 1, 2, 9, 10, 30, 31, 31, 40, 400, 401, 800]
    rows = [(i, "A", date(2024, 1, 1) + timedelta(days=k), d(1), d(1), d(1), d(1), 1, T0) for i, k in enumerate(days)]
    rows += [(100, "B", date(2024, 1, 1), d(1), d(1), d(1), d(1), 1, T0)]
    raw = spark.createDataFrame(rows, RAW_PRICES)
    got = sorted((r.gap_start, r.gap_end, r.days) for r in diagnostics.date_gaps(raw, 5, chunk_days).collect())
    distinct = sorted(set(days))
    want = sorted(
        (date(2024, 1, 1) + timedelta(days=a), date(2024, 1, 1) + timedelta(days=b), b - a)
        for a, b in zip(distinct, distinct[1:])
        if b - a >= 5
    )
    assert got == want


@pytest.fixture(scope="module")
def stored(spark):
    """A is stored on January 1, 2 and 4, B on January 1."""
    return raw_frame(spark, {"A": [10, 11, 12, 13], "B": [5]}).filter("trade_date <> date'2024-01-03'")


@pytest.fixture(scope="module")
def delivered(spark):
    """A fills its hole twice, restates January 2 and brings January 5; C is new."""
    bar = lambda reply, row, symbol, day, price: (reply, row, symbol, f"2024-01-0{day}", price, price, price, price, 100)
    rows = [bar(1, 0, "A", 2, 11.5), bar(1, 1, "A", 3, 12), bar(2, 0, "A", 3, 12), bar(2, 1, "A", 4, 13), bar(2, 2, "A", 5, 14), bar(3, 0, "C", 1, 1)]
    return normalize.normalize_bars(vendor_frame(spark, rows))


def test_restated_bars(delivered, stored):
    (r,) = diagnostics.restated_bars(delivered, stored).collect()
    assert (r.reply_id, r.row_no, r.symbol, r.trade_date, r.stored_close, r.vendor_close) == (1, 0, "A", date(2024, 1, 2), d(11), d("11.5"))


def test_late_feed_rows(delivered, stored):
    assert [tuple(r) for r in diagnostics.late_feed_rows(delivered, stored).collect()] == [("A", 4, 1)]


def test_pending_bars(delivered, stored):
    got = sorted(tuple(r) for r in diagnostics.pending_bars(delivered, stored).collect())
    assert got == [("A", 2, date(2024, 1, 3), date(2024, 1, 5)), ("C", 1, date(2024, 1, 1), date(2024, 1, 1))]


def test_symbol_history_stats(spark, stored):
    hole = spark.createDataFrame([(9, "A", date(2024, 1, 4), None, d(1), d(1), d(1), 1, T0)], RAW_PRICES)
    got = sorted(tuple(r) for r in diagnostics.symbol_history_stats(stored.unionByName(hole)).collect())
    assert got == [("A", date(2024, 1, 1), date(2024, 1, 4), 4, 3, 1), ("B", date(2024, 1, 1), date(2024, 1, 1), 1, 1, 0)]


def test_orphan_and_stale_symbols(spark, stored):
    dim = dim_frame(spark, {"A": ("Alpha", "IT", "NSE"), "D": ("Delta", "IT", "NSE")})
    assert [tuple(r) for r in diagnostics.orphan_raw_symbols(stored, dim).collect()] == [("B", 1, date(2024, 1, 1))]
    got = {as_of: sorted(tuple(r) for r in reports.stale_symbols(stored, dim, as_of).collect()) for as_of in (date(2024, 1, 11), date(2024, 1, 12))}
    assert got[date(2024, 1, 11)] == [("A", date(2024, 1, 4), 7, False), ("D", None, None, True)]
    assert got[date(2024, 1, 12)][0] == ("A", date(2024, 1, 4), 8, True)


def test_symbol_failures(spark):
    rows = [(1, 0, "A", "2024-01-02", 1, 1, 1, 1, None), (2, 0, "A", "2024-01-02", 1e11, 1, 1, 1, 1), (3, 0, "B", "2024-01-02", 1, 1, 1, 1, 1)]
    (r,) = diagnostics.symbol_failures(normalize.reply_status(vendor_frame(spark, rows))).collect()
    assert tuple(r)[:4] == ("A", 2, 1, 1) and r.last_failed_at == (T0 + timedelta(seconds=2)).replace(tzinfo=None)


def test_snapshot_series_and_sectors(spark):
    dim = dim_frame(spark, {"A": ("Alpha", "IT", "NSE"), "B": ("Beta", "it", "NSE"), "C": ("Gamma", "IT ", "NSE")})
    assert [r.symbol for r in reports.sector_filter(dim, ["IT"]).collect()] == ["A"]
    fact = metrics.build_fact(raw_frame(spark, {"A": [10, 11], "B": [4, None]}), dim)
    chosen = reports.price_selection(fact, dim, ["A", "B"])
    assert sorted((r["Symbol"], r["Date"].day, r["Close"], r["Return %"]) for r in reports.latest_snapshot(chosen).collect()) == [
        ("A", 2, d(11), d(10)), ("B", 2, None, None)
    ]
    assert {(r.company_name, r.trade_date.day, r.close) for r in reports.close_series(chosen).collect()} == {
        ("Alpha", 1, d(10)), ("Alpha", 2, d(11)), ("Beta", 1, d(4)), ("Beta", 2, None)
    }
    figures = {r.sector: (r.tickers_shown, r.price_rows, r.avg_return) for r in reports.sector_figures(fact, dim).collect()}
    assert figures == {"IT": (1, 2, 10.0), "it": (1, 2, None)}


def test_preset_performance(spark):
    dim = dim_frame(spark, {"A": ("Alpha", "IT", "NSE"), "B": ("Beta", "IT", "NSE")})
    bars = raw_frame(spark, {"A": list(range(1, 92)), "B": [0, 5]}, start=date(2024, 1, 1))
    got = {(r.preset, r.symbol): (r.first_date, r.last_close, r.change_pct) for r in reports.preset_performance(bars, dim).collect()}
    assert got == {
        ("1M", "A"): (date(2024, 2, 29), d(91), pytest.approx(3100 / 60)),
        ("3M", "A"): (date(2024, 1, 1), d(91), 9000.0),
        ("YTD", "A"): (date(2024, 1, 1), d(91), 9000.0),
        ("3M", "B"): (date(2024, 1, 1), d(5), None),
        ("YTD", "B"): (date(2024, 1, 1), d(5), None),
    }
    assert reports.preset_performance(bars.limit(0), dim).count() == 0
