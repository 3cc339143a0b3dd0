"""Join helpers.

A lookup is broadcast only after its size has been checked: ``broadcast_if_small``
counts its rows (one small job over the lookup alone) and hints a broadcast
when the count is within the bound.  Beyond the bound the join is left to the
planner, which shuffles both sides and, with adaptive execution, splits skewed
partitions; nothing is truncated either way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows of a lookup that may be copied to every executor.
DEFAULT_BROADCAST_ROWS = 1_000_000


def broadcast_if_small(lookup: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``lookup`` with a broadcast hint when it has at most ``max_rows`` rows, else unchanged."""
    return F.broadcast(lookup) if lookup.count() <= max_rows else lookup
