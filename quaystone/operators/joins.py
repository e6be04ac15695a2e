"""Broadcast a join side only when its size is proven small.

``broadcast_if_small`` counts the rows of a dimension-sized side (a cheap scan
of a small table) and marks it for broadcast only under a row bound, so the
large side of the join (the activity log, the sensor readings) is never
shuffled for it; above the bound the plan is left to Spark (sort-merge join,
with adaptive execution splitting skewed partitions).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Row bound for broadcasting a dimension side: a few million narrow rows
# (keys and a couple of ids) stay within a few hundred MB per executor.
BROADCAST_MAX_ROWS = 2_000_000
BROADCAST_MAX_BYTES = 256_000_000


def broadcast_if_small(side: DataFrame, max_rows: int = BROADCAST_MAX_ROWS,
                       max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """``side`` marked for broadcast when it has at most ``max_rows`` rows and
    their values take at most ``max_bytes``, with 16 bytes for each value and
    the length of texts."""
    texts = [F.coalesce(F.octet_length(F.col(f"`{c}`")), F.lit(0)) for c, kind in side.dtypes if kind == "string"]
    width = sum(texts, F.lit(16 * len(side.columns)))
    rows, size = side.select(width.alias("width")).limit(max_rows + 1).agg(
        F.count("*"), F.coalesce(F.sum("width"), F.lit(0))).first()
    return F.broadcast(side) if rows <= max_rows and size <= max_bytes else side
