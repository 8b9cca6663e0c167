"""Bringing the published fact up to date."""

from datetime import date

import pytest

from barforge.operators import metrics
from barforge.plans import fact_store
from barforge.sources import Warehouse
from helpers import dim_frame, raw_frame

NAMES = {"A": ("Alpha", "IT", "NSE"), "B": ("Beta", "IT", "NSE"), "C": ("Gamma", "IT", "NSE"), "E": ("Epsilon", "IT", "NSE")}


@pytest.fixture
def published(spark, scratch):
    """A fact over stored bars: a long series with a hole, a sparse one, a short one, and one whose symbol is not tracked yet."""
    wh = Warehouse(spark, scratch)
    wh.write("dim_stock", dim_frame(spark, NAMES), "replace")
    bars = raw_frame(spark, {"A": [10 + k % 9 for k in range(400)]}, date(2022, 1, 1), 1).filter("trade_date not between '2022-03-01' and '2022-03-20'")
    bars = bars.unionByName(raw_frame(spark, {"B": [20 + k % 5 for k in range(40)]}, date(2022, 6, 1), 2000))
    bars = bars.unionByName(raw_frame(spark, {"C": [30, 31, 32]}, date(2021, 1, 1), 3000))
    bars = bars.unionByName(raw_frame(spark, {"D": [40 + k for k in range(30)]}, date(2022, 1, 1), 4000))
    # The price of E grows ten thousand million times over the years, but never by much in a day.
    for i, power in enumerate(range(-4, 7)):
        bars = bars.unionByName(raw_frame(spark, {"E": [f"{10.0 ** power:.4f}"] * 8}, date(2010 + i, 1, 1), 4100 + 10 * i))
    wh.write("raw_prices", bars, "replace")
    fact_store.rebuild_fact(wh)
    return wh


def files(wh):
    """The file names of each stored month."""
    rows = fact_store.published_fact(wh).selectExpr("month", "_metadata.file_path as file").distinct().collect()
    return {m: sorted(r.file for r in rows if r.month == m) for m in {r.month for r in rows}}


def expected(wh):
    rows = metrics.fact_with_ids(wh.read("raw_prices"), wh.read("dim_stock")).select("id", *metrics.FACT_COLUMNS)
    return {r.id: tuple(r) for r in rows.collect()}


def stored(wh):
    rows = [tuple(r) for r in fact_store.published_fact(wh).select("id", *metrics.FACT_COLUMNS).collect()]
    assert len({r[0] for r in rows}) == len(rows)
    return {r[0]: r for r in rows}


def land(wh, **series):
    for symbol, (start, closes, first_id) in series.items():
        wh.write("raw_prices", raw_frame(wh.spark, {symbol: closes}, start, first_id), "append")


def test_a_refresh_equals_a_full_build_and_writes_only_its_months(spark, published):
    wh, before, old_files = published, stored(published), files(published)
    land(wh, A=(date(2023, 2, 10), [50, 51], 5000))  # after the end
    land(wh, A=(date(2022, 3, 5), [60, 61], 5100))  # fills the hole
    land(wh, B=(date(2022, 6, 3), [70], 5200))  # a key that is stored already
    land(wh, C=(date(2021, 1, 10), [80], 5300))  # a short history
    land(wh, E=(date(2012, 5, 1), ["0.0100"], 5400))  # years before and after it have quite other prices
    changes = {r.id: r for r in fact_store.refresh_fact(wh).collect()}
    want = expected(wh)
    assert stored(wh) == want
    assert {i: r.change for i, r in changes.items()} == {
        i: "changed" if i in before else "new" for i, row in want.items() if before.get(i) != row
    }
    touched, new_files = {r.trade_date.year * 100 + r.trade_date.month for r in changes.values()}, files(wh)
    assert {m for m in new_files if new_files[m] != old_files.get(m)} == touched and len(touched) < len(new_files)
    assert fact_store.refresh_fact(wh).count() == 0 and files(wh) == new_files


def test_a_newly_tracked_symbol_comes_in_whole(spark, published):
    wh = published
    wh.write("dim_stock", dim_frame(spark, {**NAMES, "D": ("Delta", "IT", "NSE")}), "replace")
    assert fact_store.refresh_fact(wh).filter("symbol = 'D' and change = 'new'").count() == 30
    assert stored(wh) == expected(wh)
    # A symbol that the dimension no longer has takes a full build.
    wh.write("dim_stock", dim_frame(spark, {"A": NAMES["A"]}), "replace")
    assert fact_store.refresh_fact(wh) is None
    assert stored(wh) == expected(wh)


def test_a_failed_refresh_leaves_the_fact(spark, published):
    before = stored(published)
    land(published, C=(date(2021, 2, 1), ["0.0001", "9000000"], 6000))
    with pytest.raises(Exception):
        fact_store.refresh_fact(published)
    assert stored(published) == before


def test_a_refresh_that_is_cut_off_is_completed(spark, published, monkeypatch):
    wh = published
    land(wh, A=(date(2023, 2, 10), [50, 51], 5000), B=(date(2022, 6, 3), [70], 5200))
    replace = fact_store._replace_months
    monkeypatch.setattr(fact_store, "_replace_months", lambda *_: (_ for _ in ()).throw(InterruptedError()))
    with pytest.raises(InterruptedError):
        fact_store.refresh_fact(wh)
    monkeypatch.setattr(fact_store, "_replace_months", replace)
    assert fact_store.refresh_fact(wh).count() == 0
    assert stored(wh) == expected(wh)


def test_dates_read_only_their_months(spark, published):
    from barforge.operators import reports

    fact = fact_store.published_fact(published)
    picked = reports.price_selection(fact, published.read("dim_stock"), ["A"], date(2022, 5, 3), date(2022, 6, 2))
    plan = picked._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(month" in plan and ">= 202205" in plan and "<= 202206" in plan
    assert picked.count() == 31
