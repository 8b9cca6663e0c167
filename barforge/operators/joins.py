"""Join helpers with a checked broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Dimension-sized sides (instruments, plans, per-symbol marks) stay far below
# this many rows; above it the join falls back to a shuffle join.
BROADCAST_MAX_ROWS = 2_000_000


def broadcast_if_small(small: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``small`` for broadcast only after counting it.

    The count is one cheap job over a dimension-sized input; persist
    ``small`` first if it is expensive to compute.  Above ``max_rows`` the
    frame is returned unmarked and the planner shuffles both sides.
    """
    n = small.count()
    return F.broadcast(small) if n <= max_rows else small
