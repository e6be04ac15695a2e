"""Latest row per key, as a hash aggregate.

``max(struct(order..., values...))`` picks the row with the greatest ordering
columns (ties broken by the remaining values, so the result is deterministic).
Unlike ``row_number()`` over a window, the aggregate combines partially on the
map side, so a key that holds a large share of all rows never has to fit in
one task: each partition sends at most one candidate per key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str],
                   values: Sequence[str]) -> DataFrame:
    """One row per distinct ``keys``: the ``values`` of the row that is greatest
    by ``order_by`` (then by the values themselves). Output columns: keys, then
    values, with their input names and types."""
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order_by]
    packed = F.struct(*[c.alias(f"_o{i}") for i, c in enumerate(order_cols)],
                      *[F.col(v).alias(f"_v{i}") for i, v in enumerate(values)])
    best = df.groupBy(*keys).agg(F.max(packed).alias("_best"))
    return best.select(*keys, *[F.col(f"_best._v{i}").alias(v) for i, v in enumerate(values)])
