"""Queries without exact reference SQL: approximate figures and the check report."""

from barforge.plans import jobs
from barforge.plans.oracle import oracle_queries

SQL = oracle_queries()


def test_approximate_quartiles_have_close_ranks(spark, medium):
    values = {}
    for r in jobs.selection(spark, medium).filter("daily_return_pct IS NOT NULL").collect():
        values.setdefault(r.company_name, []).append(float(r.daily_return_pct))
    got = {r.company_name: r for r in jobs.approx_return_quartiles(spark, medium).collect()}
    assert set(got) == set(values)
    for name, xs in values.items():
        xs.sort()
        n = len(xs)
        assert got[name].n == n
        for q, p in [(got[name].q1, 0.25), (got[name].median, 0.5), (got[name].q3, 0.75)]:
            ranks = [i + 1 for i, x in enumerate(xs) if x == q]
            assert ranks and any(abs(r - p * n) <= 0.01 * n + 1 for r in ranks)
