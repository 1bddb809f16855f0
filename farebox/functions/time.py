"""Time arithmetic on zone-less trip timestamps.

Trip times are local wall-clock readings of the taxi meter. They are kept as
``timestamp_ntz`` so that no session time zone or daylight-saving change ever
shifts them; every duration below is therefore the same in every session.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, TimestampNTZType, TimestampType

# Text accepted as a wall time: date, a space, time, optional fraction.
WALL_TIME_TEXT = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?$"


def to_wall_time(column: str | Column, stored_type: DataType) -> Column:
    """Turn a stored trip time into ``timestamp_ntz`` without any zone shift.

    ``timestamp_ntz`` passes through; an instant (``timestamp``) becomes its
    UTC wall time, independent of the session zone; text of the form
    ``yyyy-MM-dd HH:mm:ss[.f]`` is parsed as wall time and any other text or
    type gives null.
    """
    c = F.col(column) if isinstance(column, str) else column
    if isinstance(stored_type, TimestampNTZType):
        return c
    if isinstance(stored_type, TimestampType):
        epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
        return F.timestamp_add("MICROSECOND", F.unix_micros(c), epoch)
    if isinstance(stored_type, StringType):
        return F.when(c.rlike(WALL_TIME_TEXT), c.try_cast("timestamp_ntz"))
    return F.lit(None).cast("timestamp_ntz")


def duration_seconds(pickup: str | Column, dropoff: str | Column) -> Column:
    """Whole epoch seconds of dropoff minus whole epoch seconds of pickup.

    Each side is cut down to the second before subtracting, so 00:00:00.9 to
    00:00:01.1 is one second. Null when either time is null.
    """
    return F.unix_timestamp(dropoff) - F.unix_timestamp(pickup)


def wall_micros(time: str | Column) -> Column:
    """Microseconds from 1970 to a zone-less time, as a clock that is never put forward or back counts them."""
    c = F.col(time) if isinstance(time, str) else time
    since = c - F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return (since.cast("interval second").cast("decimal(20,6)") * 1_000_000).cast("bigint")


def from_wall_micros(micros: str | Column) -> Column:
    """The zone-less time that ``wall_micros`` counts."""
    return F.timestamp_add("MICROSECOND", F.col(micros) if isinstance(micros, str) else micros, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def duration_hours(pickup: str | Column, dropoff: str | Column) -> Column:
    """Whole-second duration divided by 3600.0."""
    return duration_seconds(pickup, dropoff) / F.lit(3600.0)


def average_mph(distance: str | Column, hours: Column) -> Column:
    """Distance over hours where hours is positive, else null; never an error."""
    d = F.col(distance) if isinstance(distance, str) else distance
    return F.when(hours > 0, F.try_divide(d, hours))


def duration_minutes_exact(pickup: str | Column, dropoff: str | Column) -> Column:
    """Whole-second duration divided by 60.0, unrounded."""
    return duration_seconds(pickup, dropoff) / F.lit(60.0)


def duration_minutes_rounded(pickup: str | Column, dropoff: str | Column) -> Column:
    """Whole-second duration in minutes, rounded half away from zero to 2 places."""
    return F.round(duration_seconds(pickup, dropoff) / F.lit(60), 2)


def pickup_date(pickup: str | Column) -> Column:
    """Calendar date of a zone-less pickup time."""
    return F.to_date(pickup)


def utc_instant(run_time: datetime) -> Column:
    """A literal ``timestamp`` for an aware or naive-UTC Python datetime."""
    if run_time.tzinfo is None:
        run_time = run_time.replace(tzinfo=timezone.utc)
    return F.lit(run_time.astimezone(timezone.utc)).cast("timestamp")


def iso_utc_text(run_time: datetime) -> Column:
    """``run_time`` as UTC text ``yyyy-MM-dd'T'HH:mm:ss.SSSSSS`` with no offset.

    Formatted on the driver so the text does not depend on the session zone.
    """
    if run_time.tzinfo is not None:
        run_time = run_time.astimezone(timezone.utc).replace(tzinfo=None)
    return F.lit(run_time.strftime("%Y-%m-%dT%H:%M:%S.%f"))


def run_id_text(run_time: datetime) -> str:
    """A run id, the UTC start time as ``yyyyMMdd'T'HHmmss'Z'``."""
    if run_time.tzinfo is not None:
        run_time = run_time.astimezone(timezone.utc)
    return run_time.strftime("%Y%m%dT%H%M%SZ")
