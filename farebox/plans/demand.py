"""How many trips start in an hour, and how many are on the road at a time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.columns import DROPOFF, PICKUP, PU_ID
from farebox.functions.time import from_wall_micros, wall_micros

HOUR = 3_600_000_000


def hourly_pickups(trips: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``(PULocationID, pickup_hour, trips)``, and the columns ``by``, of trips that each stand once."""
    hour = from_wall_micros(F.floor(wall_micros(PICKUP) / HOUR) * HOUR)
    return trips.groupBy(PU_ID, hour.alias("pickup_hour"), *by).agg(F.count(F.lit(1)).alias("trips"))


def trips_under_way(trips: DataFrame) -> DataFrame:
    """Per pickup zone and clock hour: trips under way, the most at one moment, and their minutes.

    A trip is under way from its pickup up to, but not at, its dropoff, and
    counts in every hour it touches. Starts and ends are summed per moment and
    swept in order within each hour of each zone, so busy zones are dealt by
    the hour.
    """
    hour = F.explode(F.sequence(F.floor(F.col("a") / HOUR), F.floor((F.col("b") - 1) / HOUR)))
    parts = (
        trips.select(PU_ID, wall_micros(PICKUP).alias("a"), wall_micros(DROPOFF).alias("b"))
        .where("b > a")
        .select(PU_ID, "a", "b", hour.alias("hour"))
        .select(PU_ID, "hour", F.greatest("a", F.col("hour") * HOUR).alias("a"), F.least("b", (F.col("hour") + 1) * HOUR).alias("b"))
    )
    starts = F.struct(F.col("a").alias("moment"), F.lit(1).alias("change"), F.lit(1).alias("trips"), (F.col("b") - F.col("a")).alias("busy"))
    ends = F.struct(F.col("b").alias("moment"), F.lit(-1).alias("change"), F.lit(0).alias("trips"), F.lit(0).cast("bigint").alias("busy"))
    moments = (
        parts.select(PU_ID, "hour", F.inline(F.array(starts, ends)))
        .groupBy(PU_ID, "hour", "moment")
        .agg(F.sum("change").alias("change"), F.sum("trips").alias("trips"), F.sum("busy").alias("busy"))
    )
    sweep = Window.partitionBy(PU_ID, "hour").orderBy("moment")
    return (
        moments.withColumn("at_once", F.sum("change").over(sweep))
        .groupBy(PU_ID, "hour")
        .agg(F.sum("trips").alias("trips"), F.max("at_once").alias("peak"), (F.sum("busy") / 6e7).alias("busy_minutes"))
        .select(PU_ID, from_wall_micros(F.col("hour") * HOUR).alias("hour_start"), "trips", "peak", "busy_minutes")
    )
