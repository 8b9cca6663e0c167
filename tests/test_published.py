"""Reports from the published fact, and the fact kept current by the stream."""

from datetime import date

from barforge.operators import metrics, normalize
from barforge.plans import jobs, published
from barforge.sources import Warehouse, read_table


def rows(df):
    return sorted(map(repr, df.collect()))


def test_published_reports_ignore_newer_bars(spark, small, scratch):
    figures = published.published_sector_report(spark, small).collect()
    fact = jobs.fact(spark, small)
    assert sum(r.price_rows for r in figures) == fact.count()
    selection = published.price_selection_published(spark, small, warehouse=scratch)
    assert rows(selection.select(*metrics.FACT_COLUMNS)) == rows(fact)
    wh = Warehouse(spark, scratch, seed=small)
    assert wh.read("raw_prices").count() > read_table(spark, small, "raw_prices").count()
    names = {r.symbol: (r.company_name, r.sector) for r in wh.read("dim_stock").collect()}
    assert all((r.company_name, r.sector) == names[r.symbol] for r in selection.collect())


def test_summaries_of_months(spark, medium, scratch):
    """Ranks against the exact ones, and a further month that leaves the earlier ones alone."""
    wh = Warehouse(spark, scratch, seed=medium)
    fact = jobs.fact(spark, medium).cache()
    jobs.store_return_summaries(wh, fact.filter("trade_date < '2026-06-01'"))
    path = f"{wh.location('return_summaries')}"
    files = {r.file for r in spark.read.parquet(path).selectExpr("_metadata.file_path as file").distinct().collect()}
    jobs.store_return_summaries(wh, fact.filter("trade_date < '2026-07-01'"))
    assert files < {r.file for r in spark.read.parquet(path).selectExpr("_metadata.file_path as file").distinct().collect()}
    exact = {}
    chosen = fact.filter("daily_return_pct is not null and trade_date between '2025-07-01' and '2026-06-30'")
    for r in chosen.join(wh.read("dim_stock"), "symbol").collect():
        exact.setdefault(r.company_name, []).append((float(r.daily_return_pct), r.symbol))
    report = jobs.stored_return_report(wh, "2025-07", "2026-06").collect()
    assert {r.company_name for r in report} == set(exact)
    for r in report:
        values = sorted(v for v, _ in exact[r.company_name])
        n = len(values)
        assert (r.n, r.tickers) == (n, len({s for _, s in exact[r.company_name]}))
        assert abs(r.avg_return - sum(values) / n) < 1e-9
        for share, value in ((0.25, r.q1), (0.5, r.median), (0.75, r.q3)):
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert min(abs(rank - share * n) for rank in ranks) <= 0.02 * n + 1
    assert jobs.stored_return_report(wh, "2020-01", "2020-12").count() == 0


def test_rules_of_ones_own(spark, medium):
    rules = {"moves_little": "abs(daily_return_pct) < 4", "never null": "ma_7 > 0"}
    found = {r.id: r.rules for r in jobs.violating_rows(spark, medium, rules).collect()}
    plain = {r.id: r.rules for r in jobs.violating_rows(spark, medium).collect()}
    fact = metrics.fact_with_ids(read_table(spark, medium, "raw_prices"), read_table(spark, medium, "dim_stock"))
    big = {r.id for r in fact.filter("abs(daily_return_pct) >= 4").collect()}
    assert big and found == {i: plain.get(i, []) + (["moves_little"] if i in big else []) for i in big | set(plain)}
