"""Report queries: ordering, selection, headline figures and distributions."""

from datetime import date
from decimal import Decimal

import pytest

from barforge.operators import distribution, metrics, reports
from barforge.schemas import RETURN_PCT
from helpers import d, dim_frame, raw_frame


def test_binary_collation_orders_the_default_picks(spark):
    names = ["Infosys Ltd", "ITC Ltd", "alpha Ltd", "Zeta Ltd", "ZETA Ltd", "Bharat Ltd"]
    dim = dim_frame(spark, {f"S{i}": (n, "IT", "NSE") for i, n in enumerate(names)})
    picks = [r.label for r in reports.default_selection(dim).orderBy("rank").collect()]
    assert picks == ["Bharat Ltd (S5)", "ITC Ltd (S1)", "Infosys Ltd (S0)", "ZETA Ltd (S4)", "Zeta Ltd (S3)"]
    assert reports.default_selection(dim, sectors=[]).count() == 0


def test_collation_is_a_parameter(spark):
    dim = dim_frame(spark, {"A": ("ITC Ltd", "IT", "NSE"), "B": ("Infosys Ltd", "IT", "NSE")})
    binary = [r.symbol for r in reports.instrument_list(dim).orderBy("rank").collect()]
    unicode = [r.symbol for r in reports.instrument_list(dim, collation="UNICODE").orderBy("rank").collect()]
    assert (binary, unicode) == (["A", "B"], ["B", "A"])
    assert [r.symbol for r in reports.default_selection(dim, collation="UNICODE").orderBy("rank").collect()] == ["B", "A"]


def test_sector_list_compares_exactly(spark):
    dim = dim_frame(spark, {"A": ("a", "IT", "NSE"), "B": ("b", "IT ", "NSE"), "C": ("c", "it", "NSE")})
    assert [r.sector for r in reports.sector_list(dim).orderBy("rank").collect()] == ["IT", "IT ", "it"]


def returns_frame(spark, values, company="Co"):
    rows = [(company, Decimal(str(v)).quantize(Decimal("0.0001"))) for v in values]
    return spark.createDataFrame(rows, f"company_name string, daily_return_pct {RETURN_PCT.simpleString()}")


def test_quartiles_type7_and_type5(spark):
    sel = returns_frame(spark, [1, 2, 3, 4, 5, 6, 7, 100])
    (t7,) = distribution.return_distribution(sel).collect()
    assert (t7.q1, t7.median, t7.q3) == (2.75, 4.5, 6.25)
    assert (t7.lower_whisker, t7.upper_whisker, t7.outliers) == (1.0, 7.0, 1)
    (t5,) = distribution.return_distribution_type5(sel).collect()
    assert (t5.q1, t5.median, t5.q3) == (2.5, 4.5, 6.5)
    assert (t5.lower_whisker, t5.upper_whisker, t5.outliers) == (1.0, 7.0, 1)


def test_type5_clamps_small_samples(spark):
    (one,) = distribution.return_distribution_type5(returns_frame(spark, [3])).collect()
    assert (one.n, one.q1, one.median, one.q3) == (1, 3.0, 3.0, 3.0)
    (two,) = distribution.return_distribution_type5(returns_frame(spark, [1, 2, 2, 9])).collect()
    assert (two.q1, two.median, two.q3) == (1.5, 2.0, 5.5)


def test_approximate_quartiles_are_values_of_the_data(spark):
    values = list(range(1, 201))
    (r,) = distribution.approx_return_quartiles(returns_frame(spark, values)).collect()
    assert r.n == 200
    for q, p in [(r.q1, 0.25), (r.median, 0.5), (r.q3, 0.75)]:
        assert q in values and abs(q - p * 200) <= 0.01 * 200 + 1


def test_filtered_range_keeps_returns_computed_on_full_history(spark):
    raw = raw_frame(spark, {"A": [100, 102, 101, 105, 104, 108, 110, 99]})
    dim = dim_frame(spark, {"A": ("Alpha", "IT", "NSE")})
    fact = metrics.build_fact(raw, dim)
    (r,) = reports.price_selection(fact, dim, ["A"], date(2024, 1, 8), date(2024, 1, 8)).collect()
    assert (r.daily_return_pct, r.ma_7, r.company_name) == (d(-10), d("104.1429"), "Alpha")
    assert reports.price_selection(fact, dim, []).count() == 0


def test_dual_listing_merges_in_the_distribution_but_not_the_counts(spark):
    raw = raw_frame(spark, {"X.NS": [10, 11, 12], "X.BO": [20, 21, 23]})
    dim = dim_frame(spark, {"X.NS": ("Xeno", "IT", "NSE"), "X.BO": ("Xeno", "IT", "BSE")})
    sel = reports.price_selection(metrics.build_fact(raw, dim), dim, ["X.NS", "X.BO"])
    (dist,) = distribution.return_distribution(sel).collect()
    assert dist.n == 4
    assert reports.kpi_summary(sel).first().tickers_shown == 2


@pytest.mark.parametrize(
    "values, text",
    [([Decimal("0.125")], "0.13%"), ([Decimal("-0.125")], "-0.13%"), ([Decimal("0.0049")], "0.00%"), ([], "—"),
     ([Decimal("1.0000"), Decimal("2.0050")], "1.50%"), ([Decimal("-0.0050")], "-0.01%")],
)
def test_average_text(spark, values, text):
    rows = [("A", date(2024, 1, 1), v) for v in values] or [("A", date(2024, 1, 1), None)]
    sel = spark.createDataFrame(rows, f"symbol string, trade_date date, daily_return_pct {RETURN_PCT.simpleString()}")
    r = reports.kpi_summary(sel).first()
    assert r.avg_text == text
    if values:
        assert r.avg_return == pytest.approx(float(sum(values)) / len(values))


def test_extreme_returns_rank_by_absolute_value(spark):
    raw = raw_frame(spark, {"A": [100, 50, 100, 101], "B": [10, 10.5]})
    dim = dim_frame(spark, {"A": ("Alpha", "IT", "NSE"), "B": ("Beta", "IT", "NSE")})
    top = reports.extreme_returns(metrics.build_fact(raw, dim), k=3).orderBy("rank").collect()
    assert [(r.rank, r.symbol, r.daily_return_pct) for r in top] == [(1, "A", d(100)), (2, "A", d(-50)), (3, "B", d(5))]


def test_order_statistics_with_heavy_ties(spark):
    import random

    rng = random.Random(7)
    data = {"Big": [0.5] * 700 + [rng.uniform(-50, 50) for _ in range(300)], "Small": [1.0, 2.0, 2.0]}
    rows = [(c, float(v)) for c, vs in data.items() for v in vs]
    values = spark.createDataFrame(rows, "company_name string, v double")
    want = [("Big", r) for r in (1, 2, 250, 500, 501, 999, 1000)] + [("Small", r) for r in (1, 2, 3)]
    wanted = spark.createDataFrame(want, "company_name string, r long")
    got = {(r.company_name, r.r): r.v for r in distribution.order_statistics(values, wanted, buckets=16).collect()}
    assert got == {(c, r): sorted(data[c])[r - 1] for c, r in want}
