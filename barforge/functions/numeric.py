"""Exact-decimal price arithmetic.

Prices are landed as decimal(14,4) and every metric is computed in decimal,
rounded half away from zero, never through binary floating point.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from barforge.schemas import PRICE, RETURN_PCT


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c: Column | str) -> Column:
    """True for a NULL or NaN double."""
    c = _col(c)
    return c.isNull() | F.isnan(c)


def to_price(c: Column | str) -> Column:
    """A vendor double as decimal(14,4), rounded half away from zero.

    Infinity, NaN and values that do not fit after rounding give NULL
    instead of failing the whole job, so a caller can fail just the batch
    they belong to.
    """
    return _col(c).try_cast(PRICE)


def to_volume(c: Column | str) -> Column:
    """A vendor volume as bigint, truncated toward zero; NULL when it cannot be."""
    return _col(c).try_cast("bigint")


def percent_change(current: Column | str, previous: Column | str) -> Column:
    """``(current - previous) / previous * 100`` as decimal(10,4).

    The product with 100 is taken before the division so that the only
    rounding before the final one happens at the 19th decimal place, far
    below any possible tie at the 4th.  NULL when either side is NULL or the
    previous value is 0.  A result that does not fit decimal(10,4) raises,
    as a silently clipped return would corrupt every report.
    """
    cur, prev = _col(current), _col(previous)
    ratio = F.try_divide((cur - prev) * F.lit(100), prev)
    value = F.round(ratio, 4).cast(RETURN_PCT)
    return F.when(prev.isNull() | (prev == 0) | cur.isNull(), F.lit(None).cast(RETURN_PCT)).otherwise(value)
