"""Daily return and 7-row moving average on hand-made series."""

from decimal import Decimal

import pytest

from barforge.operators import metrics
from helpers import d, dim_frame, raw_frame


def series(spark, closes):
    raw = raw_frame(spark, {"A": closes})
    out = metrics.with_metrics(raw).orderBy("trade_date", "id").collect()
    return [r.daily_return_pct for r in out], [r.ma_7 for r in out]


def test_plain_series(spark):
    ret, ma = series(spark, [100, 102, 101, 105, 104, 108, 110, 99])
    assert ret == [None] + [d(x) for x in ["2.0000", "-0.9804", "3.9604", "-0.9524", "3.8462", "1.8519", "-10.0000"]]
    assert ma == [None] * 6 + [d("104.2857"), d("104.1429")]


def test_zero_previous_close_gives_null(spark):
    ret, ma = series(spark, [10, 0, 5])
    assert ret == [None, d("-100.0000"), None]
    assert ma == [None, None, None]


def test_null_close_counts_as_a_row_but_not_in_the_mean(spark):
    ret, ma = series(spark, [10, 20, None, 40, 50, 60, 70])
    assert ret == [None, d(100), None, None, d(25), d(20), d("16.6667")]
    assert ma == [None] * 6 + [d("41.6667")]


@pytest.mark.parametrize("close, expected", [("3200.0016", "0.0001"), ("3199.9984", "-0.0001")])
def test_ties_round_half_away_from_zero(spark, close, expected):
    ret, _ = series(spark, [3200, Decimal(close)])
    assert ret == [None, d(expected)]


def test_return_too_large_for_its_column_fails(spark):
    with pytest.raises(Exception):
        series(spark, [Decimal("0.01"), Decimal("100.01")])


def test_repeated_key_keeps_both_rows_in_id_order(spark):
    raw = raw_frame(spark, {"A": [10, 20]})
    dup = raw.limit(1).selectExpr("3 as id", "symbol", "trade_date", "open", "high", "low", "cast(11 as decimal(14,4)) as close", "volume", "ingested_at")
    out = metrics.with_metrics(raw.unionByName(dup)).orderBy("trade_date", "id").collect()
    assert [r.id for r in out] == [1, 3, 2]
    assert [r.daily_return_pct for r in out] == [None, d(10), d("81.8182")]


def test_fact_keeps_only_tracked_symbols_and_never_multiplies(spark):
    raw = raw_frame(spark, {"A": [1, 2], "B": [3, 4], "a": [5]})
    dim = dim_frame(spark, {"A": ("Alpha", "IT", "NSE"), "B": ("Beta", "IT", "NSE")})
    fact = metrics.build_fact(raw, dim)
    assert sorted(r.symbol for r in fact.collect()) == ["A", "A", "B", "B"]


def test_metrics_do_not_depend_on_partitioning(spark):
    raw = raw_frame(spark, {f"S{i}": [100 + (i * 7 + k * 13) % 17 for k in range(30)] for i in range(6)})
    a = sorted(metrics.with_metrics(raw).collect())
    b = sorted(metrics.with_metrics(raw.repartition(7)).collect())
    assert a == b


@pytest.mark.parametrize("chunk_days", [1, 2, 3, 5, 365])
def test_chunked_windows_match_one_window_per_symbol(spark, chunk_days):
    """Cutting series into chunks gives the same metrics as whole-series windows."""
    closes = {f"S{i}": [None if (i + k) % 11 == 0 else 50 + (i * 7 + k * 13) % 17 for k in range(40)] for i in range(5)}
    raw = raw_frame(spark, closes)
    # a few repeated keys, and a hole in the calendar
    dup = raw.filter("id % 9 = 0").selectExpr("id + 1000 as id", *[c for c in raw.columns if c != "id"])
    raw = raw.unionByName(dup).filter("trade_date <> date'2024-01-10'")
    got = sorted(metrics.with_metrics(raw, chunk_days=chunk_days).select("id", "daily_return_pct", "ma_7").collect())
    whole = raw.select("id", metrics.daily_return().alias("r"), metrics.moving_average().alias("m"))
    assert got == sorted(whole.collect())
