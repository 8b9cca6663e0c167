"""Trading-date expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A vendor date text starts with an ISO calendar date; whatever follows
# (a time, a 'T' separator, a UTC offset) is ignored.
_LEADING_DATE = r"^(\d{4}-\d{2}-\d{2})"


def local_trade_date(text: Column | str) -> Column:
    """Exchange-local trading date of a vendor date text.

    The date is the calendar date written at the start of the text, so
    ``2026-03-02 00:00:00+05:30`` is 2026-03-02 and never the previous UTC
    day.  Text that does not start with a valid date gives NULL.
    """
    col = F.col(text) if isinstance(text, str) else text
    return F.try_to_date(F.regexp_extract(col, _LEADING_DATE, 1), "yyyy-MM-dd")
