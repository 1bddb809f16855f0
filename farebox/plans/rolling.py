"""Routes and trip times of the last weeks, from small summaries stored with each load.

A summary holds, for one file and pickup date, the number of trips, a sketch
of their routes and one of their durations. Sketches merge, so any period is
answered from the summaries of its dates without reading trips again, and a
file that is loaded again replaces its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.columns import DO_ID, DURATION_MINUTES, PICKUP_DATE, PU_ID, SOURCE_FILE
from farebox.sources.sinks import read_or_empty, write_replacing_partitions

#: Size of the route sketch, as a power of two: a standard error of 1.6%.
ROUTE_BITS = 12
#: Size of the duration sketch: ranks are right to about 0.4%.
DURATION_ITEMS = 800
SUMMARY_DDL = f"{PICKUP_DATE} date, trips bigint, routes binary, minutes binary, {SOURCE_FILE} string"


def store_summaries(loaded: DataFrame, files: DataFrame, path: str) -> None:
    """Store the summaries of ``loaded`` rows, in place of earlier ones of ``files(filename)``.

    A file without rows gets one summary without a date, which replaces those
    of its earlier content.
    """
    summaries = loaded.groupBy(SOURCE_FILE, PICKUP_DATE).agg(
        F.count(F.lit(1)).alias("trips"),
        F.hll_sketch_agg(F.xxhash64(PU_ID, DO_ID), F.lit(ROUTE_BITS)).alias("routes"),
        F.kll_sketch_agg_double(DURATION_MINUTES, F.lit(DURATION_ITEMS)).alias("minutes"),
    )
    every = files.select(F.col("filename").alias(SOURCE_FILE)).distinct().join(summaries, SOURCE_FILE, "left")
    write_replacing_partitions(every, path, SOURCE_FILE)


def rolling_route_summary(spark: SparkSession, path: str, days: int = 28) -> DataFrame:
    """``(pickup_date, trips, routes, median_minutes)`` of the ``days`` up to each date that has trips.

    ``trips`` is exact, ``routes`` an estimate, and ``median_minutes`` a
    duration that occurs, near the middle.
    """
    merged = [
        F.sum("trips").alias("trips"),
        F.hll_union_agg("routes").alias("routes"),
        F.kll_merge_agg_double("minutes", F.lit(DURATION_ITEMS)).alias("minutes"),
    ]
    stored = read_or_empty(spark, path, SUMMARY_DDL).where(F.col(PICKUP_DATE).isNotNull())
    daily = stored.groupBy(PICKUP_DATE).agg(*merged)
    periods = F.explode(F.sequence(PICKUP_DATE, F.date_add(PICKUP_DATE, days - 1)))
    return (
        daily.withColumn(PICKUP_DATE, periods)
        .join(stored.select(PICKUP_DATE).distinct(), PICKUP_DATE, "left_semi")
        .groupBy(PICKUP_DATE)
        .agg(*merged)
        .select(
            PICKUP_DATE,
            "trips",
            F.hll_sketch_estimate("routes").alias("routes"),
            F.kll_sketch_get_quantile_double("minutes", F.lit(0.5)).alias("median_minutes"),
        )
    )
