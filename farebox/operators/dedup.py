"""Keep one row per key with a deterministic survivor.

``dropDuplicates`` keeps an arbitrary row of each group, which makes the
result depend on partitioning. Here the survivor is the first row of its
group under an explicit total order, so the operator is idempotent and the
same for any input order.

Plan shape: ``row_number() == 1`` over the key becomes a partial
``WindowGroupLimit`` on the map side, so every map task forwards at most one
row per key before the single hash shuffle on the key. A hot key therefore
costs one row per map task in the shuffle, not all of its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.columns import SOURCE_FILE, TOTAL

_RANK = "__survivor_rank"

# Key of the incremental load's dedup: vendor, pickup time and zone pair.
VENDOR_KEY = ["VendorID", "tpep_pickup_datetime", "PULocationID", "DOLocationID"]
# Key of the measured refresh's dedup: both times, zone pair and total.
AMOUNT_KEY = [
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "PULocationID",
    "DOLocationID",
    "total_amount",
]


def keep_first(df: DataFrame, key: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per ``key`` (nulls equal nulls): the first under ``order``."""
    w = Window.partitionBy(*key).orderBy(*order)
    return df.withColumn(_RANK, F.row_number().over(w)).where(F.col(_RANK) == 1).drop(_RANK)


def _ascending_rest(df: DataFrame, skip: Sequence[str]) -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in df.columns if c not in skip]


def vendor_key_order(df: DataFrame, per_file: bool = True) -> tuple[list[str], list[Column]]:
    """Key and order of ``dedup_vendor_key``: the first row of each key survives."""
    key = ([SOURCE_FILE] if per_file and SOURCE_FILE in df.columns else []) + VENDOR_KEY
    return key, [F.col(TOTAL).desc_nulls_last()] + _ascending_rest(df, key + [TOTAL])


def dedup_vendor_key(df: DataFrame, per_file: bool = True) -> DataFrame:
    """One trip per vendor, pickup time and zone pair, within each source file.

    The survivor has the greatest ``total_amount`` (nulls last), then the
    smallest values of the remaining columns in column order, nulls last.
    With ``per_file`` the same trip in two files is kept twice.
    """
    return keep_first(df, *vendor_key_order(df, per_file))


def dedup_amount_key(df: DataFrame) -> DataFrame:
    """One trip per both times, zone pair and total, across all files.

    The survivor has the smallest values of the other columns in column
    order (``VendorID`` first), nulls last; ``source_file`` therefore decides
    last when it is among them.
    """
    return keep_first(df, AMOUNT_KEY, _ascending_rest(df, AMOUNT_KEY))
