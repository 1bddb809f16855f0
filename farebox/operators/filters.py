"""Row filters of the two trip pipelines.

Each filter keeps rows whose predicate is true; SQL three-valued logic means a
null in a tested column fails. NaN counts as greater than every number in
Spark, so a NaN distance passes the positivity tests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.columns import (
    DISTANCE,
    DO_ID,
    DROPOFF,
    MAX_MPH,
    MAX_ZONE_ID,
    MIN_ZONE_ID,
    PASSENGERS,
    PICKUP,
    PU_ID,
    TOTAL,
)
from farebox.functions.time import duration_hours


def both_times_present() -> Column:
    return F.col(PICKUP).isNotNull() & F.col(DROPOFF).isNotNull()


def positive_measures() -> Column:
    return (F.col(PASSENGERS) > 0) & (F.col(DISTANCE) > 0)


def zone_ids_in_range(low: int = MIN_ZONE_ID, high: int = MAX_ZONE_ID) -> Column:
    return F.col(PU_ID).between(low, high) & F.col(DO_ID).between(low, high)


def nonnegative_total() -> Column:
    return F.col(TOTAL) >= 0


def plausible_speed(max_mph: float = MAX_MPH) -> Column:
    """True when the duration is not positive, or the speed is at most ``max_mph``.

    Hours and speed are computed in the same order as the load always has
    (seconds / 3600.0, then distance / hours) so a trip at exactly the limit
    passes; ``try_divide`` keeps zero durations from raising under ANSI.
    """
    hours = duration_hours(PICKUP, DROPOFF)
    return (hours <= 0) | (F.try_divide(F.col(DISTANCE), hours) <= max_mph)


def lenient_measures() -> Column:
    return (
        F.col(PASSENGERS).isNotNull()
        & (F.col(PASSENGERS) > 0)
        & F.col(DISTANCE).isNotNull()
        & (F.col(DISTANCE) >= 0)
    )


def times_in_order() -> Column:
    return F.col(PICKUP) <= F.col(DROPOFF)


def filter_not_null(df: DataFrame) -> DataFrame:
    """Keep trips with both pickup and dropoff times."""
    return df.where(both_times_present())


def filter_positive(df: DataFrame) -> DataFrame:
    """Keep trips with positive passenger count and positive distance."""
    return df.where(positive_measures())


def filter_id_range(df: DataFrame, low: int = MIN_ZONE_ID, high: int = MAX_ZONE_ID) -> DataFrame:
    """Keep trips whose two zone ids lie in ``[low, high]``."""
    return df.where(zone_ids_in_range(low, high))


def filter_nonnegative_total(df: DataFrame) -> DataFrame:
    """Drop trips with a negative or missing total amount."""
    return df.where(nonnegative_total())


def filter_speed(df: DataFrame, max_mph: float = MAX_MPH) -> DataFrame:
    """Drop trips faster than ``max_mph``; non-positive durations are exempt."""
    return df.where(plausible_speed(max_mph))


def filter_lenient_measures(df: DataFrame) -> DataFrame:
    """The refresh's rule: passengers > 0 and distance >= 0, both present."""
    return df.where(lenient_measures())


def filter_time_order(df: DataFrame) -> DataFrame:
    """Keep trips whose dropoff is not before their pickup."""
    return df.where(times_in_order())
