"""Trips that a vendor delivered again with slightly different times."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.columns import DISTANCE, DO_ID, DROPOFF, PASSENGERS, PICKUP, PU_ID, SOURCE_FILE, TOTAL, VENDOR
from farebox.functions.time import from_wall_micros, wall_micros

SAME = [VENDOR, PU_ID, DO_ID, PASSENGERS, DISTANCE]
#: Length of a span of pickups, as a multiple of the time that two deliveries may differ by.
SPAN = 5


def retimed_trips(trips: DataFrame, seconds: int = 60) -> DataFrame:
    """Pairs of rows that are the same trip but for times at most ``seconds`` apart.

    Vendor, zones, passengers and distance are equal, with nulls equal to
    nulls; amounts may differ. The row picked up earlier is the first. Rows
    with equal pickups are no pair, since the exact key finds them.

    Pickups are dealt to spans of ``SPAN`` times ``seconds``, and those in the
    first ``seconds`` of a span also visit the span before, where the earlier
    row of a pair may lie. So only rows of the same trip details and span meet,
    however often a route is driven. Both sides of the join are the same rows,
    which Spark shuffles once.
    """
    near = seconds * 1_000_000
    width = SPAN * near
    rows = trips.select(*SAME, SOURCE_FILE, TOTAL, wall_micros(PICKUP).alias("start"), wall_micros(DROPOFF).alias("end"))
    span = F.floor(F.col("start") / width)
    visits = F.when(F.col("start") - span * width <= near, F.array(F.lit(False), F.lit(True))).otherwise(F.array(F.lit(False)))
    dealt = rows.withColumn("visits", F.explode(visits)).withColumn("span", span - F.col("visits").cast("int"))
    first, second = dealt.alias("a"), dealt.alias("b")
    later = F.col("b.start") - F.col("a.start")
    alike = F.col("a.span") == F.col("b.span")
    for column in SAME:
        alike &= F.col(f"a.{column}").eqNullSafe(F.col(f"b.{column}"))
    # Two visitors meet in their own span too.
    alike &= ~(F.col("a.visits") & F.col("b.visits"))
    close = (later > 0) & (later <= near) & (F.abs(F.col("b.end") - F.col("a.end")) <= near)
    return first.join(second, alike & close).select(
        *(F.col(f"a.{c}").alias(c) for c in (VENDOR, PU_ID, DO_ID)),
        from_wall_micros(F.col("a.start")).alias("first_pickup"),
        from_wall_micros(F.col("b.start")).alias("second_pickup"),
        F.col(f"a.{SOURCE_FILE}").alias("first_file"),
        F.col(f"b.{SOURCE_FILE}").alias("second_file"),
        F.col(f"a.{TOTAL}").alias("first_total"),
        F.col(f"b.{TOTAL}").alias("second_total"),
    )
