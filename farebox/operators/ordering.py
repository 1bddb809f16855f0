"""Positions in a total order, computed without gathering the rows in one task.

A window with ``orderBy`` and no ``partitionBy`` numbers rows correctly but
moves every row to a single task. ``with_global_ordinal`` does the same job
in parallel:

1. range-partition the rows on the order and checkpoint them, which fixes
   each row's partition (range boundaries come from sampling, so they must
   not be recomputed between the steps below);
2. number rows inside each partition with a per-partition window;
3. count rows per partition and turn the counts into running offsets; this
   table has one row per partition, so it is broadcast with a known bound;
4. add each row's partition offset to its local number.

The value of a column in the previous row is found the same way: inside a
partition with ``lag``, and for a partition's first row from the last row of
the nearest non-empty partition before it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.sources.workspace import checkpoint_folder

_PART = "__range_part"
_LOCAL = "__local_pos"


def with_global_ordinal(
    df: DataFrame,
    order: Sequence[str | Column],
    name: str = "ordinal",
    previous: Sequence[str] = (),
) -> DataFrame:
    """Add ``name``, the 1-based position of each row in ``order``.

    For each column ``c`` in ``previous`` also add ``previous_c``, its value
    in the row just before (null for the first row). ``order`` must be a
    total order for positions to be repeatable.
    """
    checkpoint_folder(df.sparkSession)
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    ranged = (
        df.repartitionByRange(*order_cols)
        .withColumn(_PART, F.spark_partition_id())
        .checkpoint(eager=True)
    )
    in_part = Window.partitionBy(_PART).orderBy(*order_cols)
    local = ranged.withColumn(_LOCAL, F.row_number().over(in_part))
    for c in previous:
        local = local.withColumn(f"__lag_{c}", F.lag(c).over(in_part))

    parts = local.groupBy(_PART).agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.max_by(c, _LOCAL).alias(f"__last_{c}") for c in previous],
    )
    by_part = Window.orderBy(_PART)
    offsets = parts.select(
        _PART,
        F.coalesce(
            F.sum("__rows").over(by_part.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("__offset"),
        *[F.lag(f"__last_{c}").over(by_part).alias(f"__carry_{c}") for c in previous],
    )
    joined = local.join(F.broadcast(offsets), _PART)
    extra = {name: (F.col("__offset") + F.col(_LOCAL)).cast("int")}
    for c in previous:
        extra[f"previous_{c}"] = F.when(F.col(_LOCAL) == 1, F.col(f"__carry_{c}")).otherwise(
            F.col(f"__lag_{c}")
        )
    helper = [_PART, _LOCAL, "__offset"] + [
        h for c in previous for h in (f"__lag_{c}", f"__carry_{c}")
    ]
    return joined.withColumns(extra).drop(*helper)
