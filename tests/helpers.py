"""Small frames built by the tests."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

import pandas as pd

from barforge.schemas import DIM_STOCK, RAW_PRICES, VENDOR_BARS

T0 = datetime(2026, 1, 1, tzinfo=timezone.utc)


def d(x) -> Decimal | None:
    return None if x is None else Decimal(str(x)).quantize(Decimal("0.0001"))


def raw_frame(spark, series: dict[str, list], start: date = date(2024, 1, 1), first_id: int = 1):
    """raw_prices rows: one symbol per key, closes on consecutive days (open/high/low equal close)."""
    rows, i = [], first_id
    for sym, closes in series.items():
        for k, c in enumerate(closes):
            p = d(c)
            rows.append((i, sym, start + timedelta(days=k), p, p, p, p, 100, T0))
            i += 1
    return spark.createDataFrame(rows, RAW_PRICES)


def dim_frame(spark, symbols: dict[str, tuple[str, str, str]]):
    return spark.createDataFrame([(s, *attrs, T0) for s, attrs in symbols.items()], DIM_STOCK)


def vendor_frame(spark, rows: list[tuple]):
    """Vendor log rows: (reply_id, row_no, symbol, vendor_date, open, high, low, close, volume[, received_at])."""
    out = []
    for r in rows:
        received = r[9] if len(r) > 9 else T0 + timedelta(seconds=r[0])
        out.append((r[0], r[1], r[2], received, r[3], *[None if v is None else float(v) for v in r[4:9]], None))
    return spark.createDataFrame(out, VENDOR_BARS)


def planned_feed(symbol: str, start: date, end: date):
    """A made-up feed: five days from 2024-01-01, sent whole whatever the window.  UNASKED must never be requested."""
    if symbol == "UNASKED":
        raise AssertionError("asked for a symbol that no filter names")
    if symbol == "DEAD":
        raise ConnectionError("feed down")
    days = [f"2024-01-0{i} 00:00:00+05:30" for i in range(1, 6)]
    prices = {name: [10.0 + i for i in range(5)] for name in ("Open", "High", "Low", "Close")}
    return pd.DataFrame({"Date": days, **prices, "Volume": [100.0] * 5})
