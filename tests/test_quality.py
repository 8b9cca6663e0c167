"""Quality checks, the suite and the constraint audit."""

from datetime import date

from barforge.operators import metrics, quality
from barforge.schemas import FACT_DAILY_PRICES
from helpers import dim_frame, raw_frame


def test_empty_fact(spark):
    fact = spark.createDataFrame([], FACT_DAILY_PRICES)
    dim = dim_frame(spark, {"A": ("Alpha", "IT", "NSE")})
    report, ok = quality.run_standard_checks(spark, fact, dim, date(2024, 1, 10))
    assert [r.status for r in report.orderBy("position").collect()] == ["FAIL", "FAIL", "FAIL", "PASS", "PASS", "PASS"]
    assert not ok


def test_freshness_limits(spark):
    fact = metrics.build_fact(raw_frame(spark, {"A": [1]}), dim_frame(spark, {"A": ("Alpha", "IT", "NSE")}))
    ages = {7: True, 8: False, -1: True}
    for age, passed in ages.items():
        as_of = date.fromordinal(date(2024, 1, 1).toordinal() + age)
        r = quality.check_freshness(fact, as_of).first()
        assert (r.observed, r.passed) == (age, passed)


def test_broken_check_is_an_error_and_the_rest_still_run(spark):
    fact = metrics.build_fact(raw_frame(spark, {"A": [1, 2]}), dim_frame(spark, {"A": ("Alpha", "IT", "NSE")}))
    dim = dim_frame(spark, {"A": ("Alpha", "IT", "NSE")})
    broken = quality.Check("broken", lambda f, d: f.select("no_such_column"))
    report, ok = quality.run_standard_checks(spark, fact, dim, date(2024, 1, 3), extra=[broken])
    rows = report.orderBy("position").collect()
    assert [r.status for r in rows] == ["PASS"] * 6 + ["ERROR"]
    assert not ok


def test_bad_rows_are_counted(spark):
    raw = raw_frame(spark, {"A": [1, 2, 3]})
    raw = raw.selectExpr(
        "id", "symbol", "trade_date",
        "case when id = 1 then null else open end as open",
        "case when id = 2 then cast(1 as decimal(14,4)) else high end as high",
        "case when id = 2 then cast(5 as decimal(14,4)) else low end as low",
        "close", "volume", "ingested_at",
    )
    dup = raw.filter("id = 3").selectExpr("9 as id", "symbol", "trade_date", "open", "high", "low", "close", "volume", "ingested_at")
    dim = dim_frame(spark, {"A": ("Alpha", "IT", "NSE"), "B": ("Beta", "IT", "NSE")})
    fact = metrics.build_fact(raw.unionByName(dup), dim)
    assert quality.check_null_ohlc(fact).first().observed == 1
    assert quality.check_high_low(fact).first().observed == 1
    r = quality.check_duplicates(fact).first()
    assert (r.observed, r.surplus) == (1, 1)
    assert quality.check_coverage(fact, dim).first().missing == ["B"]
    audit = {(r.table_name, r.constraint_name): r.violations for r in quality.constraint_audit(raw.unionByName(dup), dim, fact).collect()}
    assert len(audit) == 7
    assert audit[("raw_prices", "unique_key")] == 1
    assert audit[("fact_daily_prices", "pk")] == 1
    assert audit[("fact_daily_prices", "fk_symbol")] == 0
