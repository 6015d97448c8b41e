"""Join helpers with a checked broadcast.

A side is broadcast only after counting it against a row bound; anything
larger is joined by shuffle, where adaptive execution can still split a
skewed key. The count is bounded by ``limit`` so it never scans more than
``max_rows + 1`` rows of the candidate side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension (in rows) that is shipped whole to every executor.
BROADCAST_MAX_ROWS = 500_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Return ``df`` with a broadcast hint if it holds at most ``max_rows`` rows."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
