"""Display text for reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def instrument_label(company: str = "company_name", symbol: str = "symbol") -> Column:
    """``Company (SYMBOL)``, the label a picker shows and maps back to the symbol."""
    return F.concat(F.col(company), F.lit(" ("), F.col(symbol), F.lit(")"))


def percent_text(total: str, count: str, places: int = 2, missing: str = "—") -> Column:
    """The mean ``total / count`` as text rounded half away from zero, then '%'.

    ``total`` is an exact decimal sum with at most 4 decimal places.  The
    rounding is done in integers, ``floor((2|i| + d) / 2d)`` with
    ``i = total * 10**(places + 4)`` and ``d = count * 10**4``, so it stays
    exact however many values were averaged.  Gives ``missing`` when
    ``count`` is 0 or NULL.
    """
    unit = 10**places
    i = f"cast(abs({total}) * {unit * 10**4} as decimal(38,0))"
    d = f"(cast({count} as decimal(38,0)) * 10000)"
    units = F.expr(f"(2 * {i} + {d}) div (2 * {d})")
    whole = (units / F.lit(unit)).cast("long")
    frac = F.lpad((units % F.lit(unit)).cast("string"), places, "0")
    sign = F.when((F.col(total) < 0) & (units > 0), F.lit("-")).otherwise(F.lit(""))
    text = F.concat(sign, whole.cast("string"), F.lit("."), frac, F.lit("%"))
    return F.when(F.col(count).isNull() | (F.col(count) == 0), F.lit(missing)).otherwise(text)


def joined_sorted(values: Column, sep: str = ", ") -> Column:
    """Values sorted in binary (code point) order and joined with ``sep``."""
    return F.array_join(F.sort_array(values), sep)
