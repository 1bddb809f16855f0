"""Column functions on hand-picked values, in a session zone with daylight saving."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, DoubleType, StringType

from farebox.functions.casts import safe_cast
from farebox.functions.time import (
    average_mph,
    duration_hours,
    duration_minutes_exact,
    duration_minutes_rounded,
    duration_seconds,
    iso_utc_text,
    pickup_date,
    run_id_text,
)


def _times(spark, pairs):
    return spark.createDataFrame(pairs, "a timestamp_ntz, b timestamp_ntz")


def test_whole_seconds_are_cut_before_subtracting(spark):
    df = _times(
        spark,
        [
            (datetime(2024, 1, 1, 0, 0, 0, 900000), datetime(2024, 1, 1, 0, 0, 1, 100000)),
            (datetime(2024, 1, 1, 0, 0, 1, 100000), datetime(2024, 1, 1, 0, 0, 0, 900000)),
            # Across the spring clock change in New York: wall times, no shift.
            (datetime(2024, 3, 10, 1, 30), datetime(2024, 3, 10, 3, 10)),
            (None, datetime(2024, 1, 1)),
        ],
    )
    got = [r[0] for r in df.select(duration_seconds("a", "b")).collect()]
    assert got == [1, -1, 6000, None]


def test_minutes_round_half_away_from_zero(spark):
    base = datetime(2024, 1, 1, 12, 0, 0)
    df = spark.createDataFrame(
        [(base, base.replace(second=45)), (base.replace(second=45), base), (base, base)],
        "a timestamp_ntz, b timestamp_ntz",
    )
    rows = df.select(duration_minutes_rounded("a", "b"), duration_minutes_exact("a", "b")).collect()
    assert [tuple(r) for r in rows] == [(0.75, 0.75), (-0.75, -0.75), (0.0, 0.0)]
    seven_and_a_half = spark.createDataFrame([(7.5,), (-7.5,)], "s double")
    assert [r[0] for r in seven_and_a_half.select(F.round(F.col("s") / 60, 2)).collect()] == [0.13, -0.13]


def test_speed_is_null_without_a_positive_duration(spark):
    base = datetime(2024, 1, 1, 12, 0, 0)
    df = spark.createDataFrame(
        [(base, base.replace(minute=30), 50.0), (base, base, 5.0), (base, base.replace(minute=30), float("nan"))],
        "a timestamp_ntz, b timestamp_ntz, d double",
    )
    hours = duration_hours("a", "b")
    rows = [r[0] for r in df.select(average_mph("d", hours)).collect()]
    assert rows[0] == 100.0 and rows[1] is None and rows[2] != rows[2]


def test_pickup_date_and_run_texts(spark):
    df = _times(spark, [(datetime(2024, 3, 10, 23, 59, 59), None)])
    assert df.select(pickup_date("a")).first()[0].isoformat() == "2024-03-10"
    when = datetime(2026, 1, 15, 12, 0, 0, 123456)
    assert spark.range(1).select(iso_utc_text(when)).first()[0] == "2026-01-15T12:00:00.123456"
    assert run_id_text(when) == "20260115T120000Z"


def test_safe_casts_truncate_and_null_what_cannot_convert(spark):
    df = spark.createDataFrame(
        [(Decimal("1.95"), "2.7", "x", 1.9), (Decimal("-1.95"), " 3 ", None, -1.9)],
        "dec decimal(10,2), txt string, bad string, dbl double",
    )
    rows = df.select(
        safe_cast("dec", DecimalType(10, 2), "int"),
        safe_cast("txt", StringType(), "int"),
        safe_cast("bad", StringType(), "double"),
        safe_cast("dbl", DoubleType(), "int"),
    ).collect()
    assert [tuple(r) for r in rows] == [(1, 2, None, 1), (-1, 3, None, -1)]
