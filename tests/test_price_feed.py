"""A live feed read as a Spark data source."""

from datetime import date

import pytest
from pyspark.sql.datasource import EqualTo, GreaterThan, In, LessThan

from barforge.operators import landing, normalize
from barforge.schemas import BASKET
from barforge.sources import price_feed
from helpers import planned_feed, raw_frame, vendor_frame


@pytest.fixture
def feed(spark):
    price_feed.register(spark)
    return spark.read.format("price_feed").option("fetch", "helpers:planned_feed").option("symbols_per_task", 1)


def test_planned_symbols_give_the_bars_of_the_vendor_log(spark, feed):
    """A and B are planned from 3 January on; UNASKED is up to date, so the feed must not be asked for it."""
    basket = spark.createDataFrame([(i, s, s, "IT", "NSE") for i, s in enumerate(["A", "B", "UNASKED"])], BASKET)
    stored = raw_frame(spark, {"A": [1, 2], "B": [1, 2], "UNASKED": [1, 2, 3, 4, 5]})
    plan = landing.fetch_plan(basket, stored, date(2024, 1, 5))
    sent = planned_feed("A", None, None).itertuples(index=False)
    log = vendor_frame(spark, [(n, i, s, *row) for i, row in enumerate(sent) for n, s in enumerate(["A", "B", "UNASKED"])])
    expected, _ = landing.fetch_from_log(plan, log)

    wanted = plan.filter("mode != 'up_to_date'").collect()
    rows = feed.load().filter(f"symbol in {tuple(r.symbol for r in wanted)}").filter(f"trade_date >= date'{wanted[0].start_date}'")
    assert rows.rdd.getNumPartitions() == 2
    got = normalize.vendor_batch(rows)
    columns = landing.BAR_COLUMNS
    assert sorted(map(tuple, got.select(columns).collect())) == sorted(map(tuple, expected.select(columns).collect()))
    assert got.count() == 6


def test_filters_narrow_the_request():
    reader = price_feed.FeedReader({"fetch": "helpers:planned_feed", "symbols_per_task": "2"})
    dates = [GreaterThan(("trade_date",), date(2024, 1, 1)), LessThan(("trade_date",), date(2024, 2, 1))]
    other = EqualTo(("row_no",), 0)
    left = list(reader.pushFilters([In(("symbol",), ("A", "B", "C", None)), *dates, other]))
    assert left == [*dates, other]
    window = (date(2024, 1, 2), date(2024, 1, 31))
    assert reader.partitions() == [price_feed.SymbolRange(["A", "B"], *window), price_feed.SymbolRange(["C"], *window)]
    assert list(reader.pushFilters([EqualTo(("symbol",), "Z")])) == [] and reader.partitions() == []


def test_a_symbol_filter_is_needed(feed):
    with pytest.raises(Exception, match="filter on symbol"):
        feed.load().count()


def test_failed_symbols(feed, monkeypatch):
    monkeypatch.setattr("barforge.operators.feed.RETRY_WAIT_S", 0)
    reader = price_feed.FeedReader({"fetch": "helpers:planned_feed"})
    part = price_feed.SymbolRange(["DEAD", "A"], date(2024, 1, 1), date(2024, 1, 5))
    with pytest.raises(RuntimeError, match="DEAD: ConnectionError"):
        list(reader.read(part))
    reader.skip_failed = True
    assert {row[2] for row in reader.read(part)} == {"A"}
