"""Column expressions used by the trip operators.

Everything here returns a ``pyspark.sql.Column`` built from built-in Spark
functions, so it stays inside whole-stage code generation.
"""

from farebox.functions.casts import cast_trip_measures, safe_cast
from farebox.functions.time import (
    average_mph,
    duration_hours,
    duration_minutes_exact,
    duration_minutes_rounded,
    duration_seconds,
    iso_utc_text,
    pickup_date,
    to_wall_time,
)

__all__ = [
    "average_mph",
    "cast_trip_measures",
    "duration_hours",
    "duration_minutes_exact",
    "duration_minutes_rounded",
    "duration_seconds",
    "iso_utc_text",
    "pickup_date",
    "safe_cast",
    "to_wall_time",
]
