"""Report selections by symbols and dates, and whiskers on their limits."""

from datetime import date
from decimal import Decimal

import pytest

from barforge.operators import distribution
from barforge.plans import jobs


@pytest.mark.parametrize("plot", [distribution.return_distribution, distribution.return_distribution_type5])
def test_a_value_on_the_whisker_limit_is_inside(spark, plot):
    # Type 7 has quartiles 0.1 and 0.3 here and so the limit -0.2; type 5 has 0.025 and 0.325 and a lower limit.
    rows = [("A", Decimal(v)) for v in ("-0.2", "0.1", "0.2", "0.3", "0.4")]
    got = plot(spark.createDataFrame(rows, "company_name string, daily_return_pct decimal(10,4)")).first()
    assert (got.lower_whisker, got.upper_whisker, got.outliers) == (-0.2, 0.4, 0)


def test_window_of_any_symbols(spark, small):
    every = jobs.price_selection_window(spark, small, start=None, end=None).select("symbol", "trade_date").collect()
    symbols = sorted({r.symbol for r in every})
    assert len(symbols) > 1
    start, end = date(2026, 4, 1), date(2026, 4, 30)
    picked = [symbols[0], symbols[0], symbols[1], "no such symbol"]
    expected = sorted((r.symbol, r.trade_date) for r in every if r.symbol in symbols[:2] and start <= r.trade_date <= end)
    got = [(r.symbol, r.trade_date) for r in jobs.price_selection_window(spark, small, picked, start, end).collect()]
    assert got == expected
    half_open = jobs.price_selection_window(spark, small, picked, None, end).collect()
    assert sorted((r.symbol, r.trade_date) for r in every if r.symbol in symbols[:2]) == [(r.symbol, r.trade_date) for r in half_open]
    assert jobs.price_selection_window(spark, small, []).count() == 0
    assert jobs.price_selection_window(spark, small, picked, end, start).count() == 0
    same = jobs.price_selection(spark, small, symbols[:2], start, end)
    assert [(r.symbol, r.trade_date) for r in same.collect()] == expected


def test_no_private_folder_on_a_cluster():
    from types import SimpleNamespace

    from barforge.session import shared_root

    context = SimpleNamespace(master="spark://host:7077", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_root(SimpleNamespace(sparkContext=context, conf={}))
