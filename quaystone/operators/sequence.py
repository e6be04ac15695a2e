"""Successor of each row within an ordered group, with bounded window sizes.

A plain ``lead()`` over ``Window.partitionBy(group)`` sends every row of a
group to one task; a listening session of a kiosk account could hold a large
share of all plays. Here the order starts with an integer position counter
(such as ``itemInSession``), and rows are windowed per (group, block of
``block_size`` positions), so no window partition exceeds ``block_size`` rows.
The last row of each block takes the first row of the group's next non-empty
block, found from one row per block (a grouped minimum, then a window over the
blocks of a group, ``block_size`` times smaller than the group).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

BLOCK_SIZE = 100_000


def with_successor(df: DataFrame, group: str, position: str, tiebreak: Sequence[str],
                   value: Column, out: str = "next_value",
                   block_size: int = BLOCK_SIZE) -> DataFrame:
    """Rows of ``df`` (with non-null ``position``) with ``value`` as ``value``
    and the ``value`` of the next row of the same ``group`` in (position,
    *tiebreak) order as ``out`` (null for the group's last row)."""
    order = [position, *tiebreak]
    rows = (df.where(F.col(group).isNotNull() & F.col(position).isNotNull())
            .select(F.col(group).alias("_g"), F.floor(F.col(position) / block_size).alias("_b"),
                    *[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)],
                    value.alias("value")))
    okeys = [f"_o{i}" for i in range(len(order))]
    in_block = Window.partitionBy("_g", "_b").orderBy(*okeys)
    stepped = rows.withColumn(out, F.lead("value").over(in_block))
    firsts = rows.groupBy("_g", "_b").agg(
        F.min(F.struct(*okeys, "value")).alias("_first"))
    next_first = firsts.select(
        "_g", "_b", F.lead(F.col("_first.value")).over(
            Window.partitionBy("_g").orderBy("_b")).alias("_next"))
    filled = (stepped.join(next_first, ["_g", "_b"], "left")
              .withColumn(out, F.coalesce(F.col(out), F.col("_next"))))
    return filled.select(F.col("_g").alias(group), "value", out)
