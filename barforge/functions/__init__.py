"""Column expressions shared by the operators; all run inside the JVM."""

from barforge.functions.dates import local_trade_date
from barforge.functions.numeric import (
    is_missing,
    percent_change,
    to_price,
    to_volume,
)
from barforge.functions.text import instrument_label, joined_sorted, percent_text

__all__ = [
    "instrument_label",
    "is_missing",
    "joined_sorted",
    "local_trade_date",
    "percent_change",
    "percent_text",
    "to_price",
    "to_volume",
]
