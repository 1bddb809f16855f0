"""Audits of what the inbox delivers: rows the load drops, refunds, and missing spans."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.columns import DO_ID, PICKUP, PU_ID, SOURCE_FILE, TOTAL, VENDOR
from farebox.functions.time import wall_micros
from farebox.operators.dedup import vendor_key_order
from farebox.operators.filters import (
    both_times_present,
    nonnegative_total,
    plausible_speed,
    positive_measures,
    zone_ids_in_range,
)
from farebox.plans.strict import cast_columns, parse_timestamps, rows_of_accepted_files


def dropped_trips(trips: DataFrame, listing: DataFrame) -> DataFrame:
    """Raw rows of accepted files that the strict load drops, with the ``reason``.

    Values stay as delivered. ``reason`` is the first rule that removes the row,
    named as in ``quality_drop_report``. With the rows that the load keeps before
    its zone join they make up the input: of equal rows one survives the
    deduplication, and the others are dropped as duplicates.
    """
    accepted = rows_of_accepted_files(trips, listing)
    raw = F.struct(*(F.col(c) for c in trips.columns))
    read = accepted.transform(parse_timestamps).transform(cast_columns)
    early = (
        F.when(~both_times_present(), "null_time")
        .when(~F.coalesce(positive_measures(), F.lit(False)), "not_positive")
        .when(~F.coalesce(zone_ids_in_range(), F.lit(False)), "out_of_range")
    )
    late = F.when(~F.coalesce(nonnegative_total(), F.lit(False)), "negative_total").when(
        ~F.coalesce(plausible_speed(), F.lit(False)), "too_fast"
    )
    key, order = vendor_key_order(read)
    # Rows that fail an early rule never meet in a group, so they are dealt over all tasks.
    stored = accepted.withColumn("__raw", raw).transform(parse_timestamps).transform(cast_columns).withColumn("__early", early)
    place = F.row_number().over(Window.partitionBy(*key).orderBy(*order))
    passing = stored.where("__early IS NULL").withColumn("reason", F.when(place > 1, "duplicate").otherwise(late))
    dropped = stored.where("__early IS NOT NULL").withColumn("reason", F.col("__early")).unionByName(passing)
    return dropped.where("reason IS NOT NULL").select("__raw.*", "reason")


def match_refunds(trips: DataFrame, listing: DataFrame) -> DataFrame:
    """Refunds beside the charges of the same trip and amount, from all accepted files.

    A trip is its vendor, pickup time and zone pair. Rows that files repeat
    count once, and each charge offsets one refund; ``unmatched`` refunds have
    none left. NaN and zero totals are neither.
    """
    rows = rows_of_accepted_files(trips, listing).transform(parse_timestamps)
    known = rows.where(F.col(PICKUP).isNotNull() & F.col(PU_ID).isNotNull() & F.col(DO_ID).isNotNull())
    money = known.where((F.col(TOTAL) != 0) & ~F.isnan(TOTAL)).drop(SOURCE_FILE).distinct()
    refunds, charges = F.count_if(F.col(TOTAL) < 0), F.count_if(F.col(TOTAL) > 0)
    return (
        money.groupBy(VENDOR, PICKUP, PU_ID, DO_ID, F.abs(TOTAL).alias("amount"))
        .agg(refunds.alias("refunds"), charges.alias("charges"))
        .where("refunds > 0")
        .withColumn("unmatched", F.greatest(F.col("refunds") - F.col("charges"), F.lit(0)).cast("bigint"))
    )


def vendor_delivery_gaps(trips: DataFrame, listing: DataFrame, min_hours: float = 1.0) -> DataFrame:
    """Spans of more than ``min_hours`` between successive pickups of a vendor.

    Pickups are first summed up in spans of ``min_hours``, within which no gap
    fits, so a vendor with most of the trips is ordered by these spans and not
    by its trips. ``trips_before`` counts the rows since the gap before.
    """
    micros = round(min_hours * 3_600_000_000)
    rows = rows_of_accepted_files(trips, listing).transform(parse_timestamps).where(F.col(PICKUP).isNotNull())
    spans = rows.groupBy(VENDOR, F.floor(wall_micros(PICKUP) / micros).alias("span")).agg(
        F.min(PICKUP).alias("first"), F.max(PICKUP).alias("last"), F.count(F.lit(1)).alias("n")
    )
    in_time = Window.partitionBy(VENDOR).orderBy("span")
    since = wall_micros("first") - wall_micros("before")
    marked = (
        spans.withColumn("before", F.lag("last").over(in_time))
        .withColumn("gap", F.coalesce(since > micros, F.lit(False)))
        .withColumn("gap_hours", since / 3.6e9)
        .withColumn("trips_so_far", F.sum("n").over(in_time) - F.col("n"))
    )
    gaps = marked.where("gap")
    earlier = F.coalesce(F.lag("trips_so_far").over(Window.partitionBy(VENDOR).orderBy("span")), F.lit(0))
    return gaps.select(
        VENDOR,
        F.col("before").alias("gap_start"),
        F.col("first").alias("gap_end"),
        "gap_hours",
        (F.col("trips_so_far") - earlier).alias("trips_before"),
    )
