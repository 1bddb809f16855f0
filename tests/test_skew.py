"""Hot keys: one dedup key and one file holding a third of the rows.

The trips are made up for the test.
"""

from __future__ import annotations

import contextlib
import io

from pyspark.sql import functions as F

from farebox.operators.dedup import dedup_vendor_key
from farebox.plans.reports import duplicate_trip_groups


def _skewed(spark, n: int = 30_000):
    ids = spark.range(n).repartition(8)
    hot = F.col("id") % 3 == 0
    return ids.select(
        F.lit(2).cast("int").alias("VendorID"),
        F.when(hot, F.lit("2025-01-01 08:00:00")).otherwise(
            F.timestamp_seconds(F.lit(1735718400) + F.col("id") * 60).cast("string")
        ).cast("timestamp_ntz").alias("tpep_pickup_datetime"),
        F.lit(None).cast("timestamp_ntz").alias("tpep_dropoff_datetime"),
        F.lit(1).cast("bigint").alias("passenger_count"),
        F.lit(2.0).alias("trip_distance"),
        F.lit(186).cast("int").alias("PULocationID"),
        F.lit(20).cast("int").alias("DOLocationID"),
        (F.col("id") % 1000).cast("double").alias("total_amount"),
        F.when(hot, F.lit("hot.parquet")).otherwise(F.lit("cold.parquet")).alias("source_file"),
    )


def test_hot_key_keeps_one_row_with_the_greatest_total(spark):
    trips = _skewed(spark)
    kept = dedup_vendor_key(trips)
    hot = kept.where(F.col("source_file") == "hot.parquet").collect()
    assert len(hot) == 1 and hot[0]["total_amount"] == 999.0
    assert kept.where(F.col("source_file") == "cold.parquet").count() == 20_000


def test_hot_key_is_cut_down_before_its_shuffle(spark):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        dedup_vendor_key(_skewed(spark)).explain()
    limits = [line for line in out.getvalue().splitlines() if "WindowGroupLimit" in line]
    # The map side keeps at most one row per key before the exchange.
    assert any(line.rstrip().endswith("Partial") for line in limits)
    assert any(line.rstrip().endswith("Final") for line in limits)


def test_hot_group_is_aggregated_partially(spark):
    groups = duplicate_trip_groups(_skewed(spark))
    hot = groups.where(F.col("source_file") == "hot.parquet").collect()
    assert len(hot) == 1
    assert hot[0]["copies"] == 10_000 and hot[0]["distinct_totals"] == 1000
    assert hot[0]["exact_copies"] == 10_000 - 1000
