"""Cleaning vendor replies into bars."""

from datetime import date

from barforge.functions import local_trade_date
from barforge.operators import normalize
from helpers import d, vendor_frame


def test_rounding_half_away_from_zero(spark):
    v = vendor_frame(spark, [(1, 0, "A", "2024-01-02", 1.00005, 1.00005, -1.00005, -1.00005, 10)])
    r = normalize.normalize_bars(v).first()
    assert (r.open, r.low) == (d("1.0001"), d("-1.0001"))


def test_local_date_ignores_time_and_offset(spark):
    texts = ["2024-01-02 00:00:00+05:30", "2024-01-02T00:00:00-05:00", "2024-01-02", "junk", "2024-02-30"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.x for r in df.select(local_trade_date("t").alias("x")).collect()]
    assert got == [date(2024, 1, 2)] * 3 + [None, None]


def test_partial_bars_dropped_and_volume_truncated(spark):
    nan = float("nan")
    v = vendor_frame(
        spark,
        [
            (1, 0, "A", "2024-01-02", 10, 11, 9, 10.5, 1234.9),
            (1, 1, "A", "2024-01-03", 10, nan, nan, nan, 0),
            (1, 2, "A", "2024-01-04", 10, 11, 9, None, nan),
        ],
    )
    rows = normalize.normalize_bars(v).collect()
    assert [(r.row_no, r.volume) for r in rows] == [(0, 1234)]
    st = normalize.reply_status(v).first()
    assert (st.rows, st.partial_dropped, st.status, st.reason) == (3, 2, "loaded", None)


def test_bad_volume_fails_the_whole_reply(spark):
    nan = float("nan")
    v = vendor_frame(
        spark,
        [
            (1, 0, "A", "2024-01-02", 10, 11, 9, 10, 100),
            (1, 1, "A", "2024-01-03", 10, 11, 9, 10, nan),
            (2, 0, "B", "2024-01-02", 10, 11, 9, 10, 100),
        ],
    )
    assert [r.symbol for r in normalize.normalize_bars(v).collect()] == ["B"]
    status = {r.reply_id: (r.status, r.reason) for r in normalize.reply_status(v).collect()}
    assert status == {1: ("failed", "bad_volume"), 2: ("loaded", None)}


def test_price_overflow_and_infinity_fail_the_reply(spark):
    v = vendor_frame(
        spark,
        [
            (1, 0, "A", "2024-01-02", 1e11, 1e11, 1e11, 1e11, 1),
            (2, 0, "B", "2024-01-02", float("inf"), 1, 1, 1, 1),
            (3, 0, "C", "2024-01-02", 1, 1, 1, 1, 1),
        ],
    )
    status = {r.reply_id: (r.status, r.reason) for r in normalize.reply_status(v).collect()}
    assert status == {1: ("failed", "price_overflow"), 2: ("failed", "price_overflow"), 3: ("loaded", None)}


def test_exact_copies_count_once(spark):
    rows = [(1, 0, "A", "2024-01-02", 10, 11, 9, 10, 5), (1, 1, "A", "2024-01-03", 10, 11, 9, 10, 5)]
    v = vendor_frame(spark, rows + rows[:1])
    assert normalize.normalize_bars(v).count() == 2
    assert normalize.reply_status(v).first().rows == 2
    assert [(r.reply_id, r.row_no, r.copies) for r in normalize.feed_duplicate_rows(v).collect()] == [(1, 0, 2)]


def test_empty_reply_is_not_a_failure(spark):
    nan = float("nan")
    v = vendor_frame(spark, [(1, 0, "A", "2024-01-02", nan, nan, nan, nan, 0)])
    assert normalize.reply_status(v).first().status == "empty"


def test_earliest_delivery_wins_per_key(spark):
    from datetime import datetime, timezone

    late = datetime(2026, 2, 1, tzinfo=timezone.utc)
    early = datetime(2026, 1, 5, tzinfo=timezone.utc)
    v = vendor_frame(
        spark,
        [
            (1, 0, "A", "2024-01-02", 10, 11, 9, 10, 5, late),
            (9, 0, "A", "2024-01-02", 20, 21, 19, 20, 6, early),
        ],
    )
    (r,) = normalize.vendor_batch(v).collect()
    assert (r.close, r.volume) == (d(20), 6)


def test_an_undated_row_fails_its_reply(spark):
    v = vendor_frame(
        spark,
        [
            (1, 0, "A", "not a date", 10, 11, 9, 10, 5),
            (1, 1, "A", "2024-01-03", 10, 11, 9, 10, 5),
            (2, 0, "A", "2024-01-04", 10, 11, 9, 10, 5),
            (2, 1, "A", "not a date", None, 11, 9, 10, 5),
        ],
    )
    assert [(r.reply_id, r.trade_date) for r in normalize.normalize_bars(v).collect()] == [(2, date(2024, 1, 4))]
    assert {r.reply_id: (r.status, r.reason) for r in normalize.reply_status(v).collect()} == {1: ("failed", "bad_date"), 2: ("loaded", None)}
