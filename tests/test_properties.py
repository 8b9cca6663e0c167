"""Randomised checks against plain-Python versions of the same rules."""

from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from barforge.operators import distribution, metrics
from barforge.schemas import RAW_PRICES, RETURN_PCT
from helpers import T0

Q4 = Decimal("0.0001")

closes = st.one_of(
    st.none(),
    st.just(Decimal(0)),
    # from 1 upward, so no return reaches 1,000,000% (which must fail the job, tested elsewhere)
    st.decimals(min_value=Decimal("1"), max_value=Decimal("5000"), places=4, allow_nan=False),
)
series = st.lists(st.tuples(st.integers(0, 30), closes), min_size=1, max_size=40)


def brute_metrics(rows):
    """(id, date, close) rows of one symbol -> {id: (return, ma)} by the written rules."""
    ordered = sorted(rows, key=lambda r: (r[1], r[0]))
    out = {}
    for i, (rid, _, close) in enumerate(ordered):
        prev = ordered[i - 1][2] if i > 0 else None
        ret = None
        if prev not in (None, Decimal(0)) and close is not None:
            ret = ((close - prev) * 100 / prev).quantize(Q4, rounding=ROUND_HALF_UP)
        frame = [r[2] for r in ordered[max(0, i - 6) : i + 1]]
        values = [c for c in frame if c is not None]
        ma = None
        if len(frame) >= 7 and values:
            ma = (sum(values) / len(values)).quantize(Q4, rounding=ROUND_HALF_UP)
        out[rid] = (ret, ma)
    return out


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(a=series, b=series, chunk_days=st.sampled_from([1, 3, 7, 365]))
def test_metrics_match_the_rules(spark, a, b, chunk_days):
    rows, expected, rid = [], {}, 1
    for sym, s in (("A", a), ("B", b)):
        mine = []
        for day, close in s:
            mine.append((rid, date(2024, 1, 1) + timedelta(days=day), close))
            rows.append((rid, sym, date(2024, 1, 1) + timedelta(days=day), close, close, close, close, 1, T0))
            rid += 1
        expected.update(brute_metrics(mine))
    raw = spark.createDataFrame(rows, RAW_PRICES)
    got = {r.id: (r.daily_return_pct, r.ma_7) for r in metrics.with_metrics(raw, chunk_days=chunk_days).collect()}
    whole = {r.id: (r.daily_return_pct, r.ma_7) for r in metrics.with_metrics(raw).collect()}
    assert whole == expected
    assert got == expected


def brute_type5(values):
    xs = sorted(values)
    n = len(xs)

    def q(p):
        h = min(max(p * n + 0.5, 1.0), float(n))
        lo = int(h)
        hi = min(lo + 1, n)
        return xs[lo - 1] + (h - lo) * (xs[hi - 1] - xs[lo - 1])

    q1, med, q3 = q(0.25), q(0.5), q(0.75)
    lo_lim, hi_lim = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
    inside = [x for x in xs if lo_lim <= x <= hi_lim]
    return (n, q1, med, q3, min(inside), max(inside), n - len(inside))


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(st.integers(-500, 500), min_size=1, max_size=60))
def test_type5_quartiles_match_the_rule(spark, values):
    rows = [("Co", Decimal(v) / 100) for v in values]
    sel = spark.createDataFrame(rows, f"company_name string, daily_return_pct {RETURN_PCT.simpleString()}")
    (r,) = distribution.return_distribution_type5(sel).collect()
    want = brute_type5([v / 100 for v in values])
    got = (r.n, r.q1, r.median, r.q3, r.lower_whisker, r.upper_whisker, r.outliers)
    assert got[0] == want[0] and got[6] == want[6]
    for g, w in zip(got[1:6], want[1:6]):
        assert abs(g - w) < 1e-9
