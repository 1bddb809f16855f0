"""Usual fares, learnt from comparable trips."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.columns import DISTANCE, DO_ID, DROPOFF, FARE, PICKUP, PU_ID, SOURCE_FILE, VENDOR
from farebox.functions.time import wall_micros
from farebox.operators.dedup import VENDOR_KEY

RATE = "RatecodeID"
#: Widths of the classes of comparable trips, in miles and minutes, finest first.
WIDTHS = ((0.5, 2.0), (1.0, 5.0), (3.0, 15.0))
#: Fares that a class needs to count.
LEAST_FARES = 5


def expected_fares(trips: DataFrame) -> DataFrame:
    """Each trip with its stored fare and the ``expected_fare`` of comparable ones.

    Trips compare if their rate code is the same and distance and duration
    fall in the same class; the median fare of the finest class with enough
    fares counts, else that of all trips, else 0. Trips are split in two halves by vendor,
    pickup time and zones, and each half learns from the other, so neither a
    trip's own fare nor that of its copies has a part in what is expected.
    """
    minutes = (wall_micros(DROPOFF) - wall_micros(PICKUP)) / 6e7
    rows = trips.withColumn("half", F.pmod(F.xxhash64(*VENDOR_KEY), F.lit(2)))
    classes = []
    for level, (miles, span) in enumerate(WIDTHS):
        # A missing or endless value makes a class of its own.
        place = F.struct(F.col(RATE), F.floor(F.col(DISTANCE) / miles).alias("far"), F.floor(minutes / span).alias("long"))
        rows = rows.withColumn(f"class{level}", F.xxhash64(F.lit(level), place))
        classes.append(f"class{level}")
    taught = rows.where(F.abs(FARE) < float("inf")).withColumn("half", 1 - F.col("half"))
    usual = F.percentile_approx(FARE, 0.5)
    medians = (
        taught.select("half", FARE, F.explode(F.array(*classes)).alias("class"))
        .groupBy("half", "class")
        .agg(usual.alias("usual"), F.count(F.lit(1)).alias("fares"))
        .where(F.col("fares") >= LEAST_FARES)
        .drop("fares")
        # Shuffled once more, the few medians are seen to be small and are broadcast,
        # so that no task gathers all trips of a common class.
        .repartition("class")
    )
    for name in classes:
        rows = rows.join(medians.select("half", F.col("class").alias(name), F.col("usual").alias(f"{name}_fare")), ["half", name], "left")
    rows = rows.join(F.broadcast(taught.groupBy("half").agg(usual.alias("any_fare"))), "half", "left")  # two rows at most
    expected = F.coalesce(*(f"{name}_fare" for name in classes), "any_fare", F.lit(0.0))
    return rows.select(SOURCE_FILE, VENDOR, PICKUP, PU_ID, DO_ID, FARE, expected.alias("expected_fare"))
