"""Table access: read the stored tables and the vendor log, write through the warehouse."""

from barforge.sources.tables import read_table
from barforge.sources.warehouse import Warehouse

__all__ = ["Warehouse", "read_table"]
