"""Reports on a few trips made up for these tests, with the expected rows written by hand."""

from datetime import date, datetime, timedelta

import pytest

from farebox.columns import TRIP_SCHEMA_DDL
from farebox.plans import reports

FOOTER = [
    ("tpep_pickup_datetime", "timestamp_ntz"), ("tpep_dropoff_datetime", "timestamp_ntz"), ("fare_amount", "double"),
    ("trip_distance", "double"), ("PULocationID", "int"), ("DOLocationID", "int"), ("passenger_count", "bigint"),
    ("VendorID", "int"), ("total_amount", "double"),
]


def trip(file, pickup, minutes=10, passengers=1, miles=2.0, zones=(10, 20), total=9.0, vendor=1):
    start = datetime.fromisoformat(pickup) if pickup else None
    end = start + timedelta(minutes=minutes) if start else None
    return (vendor, start, end, passengers, miles, 1, "N", *zones, 1, 7.0, 0.0, total, file)


@pytest.fixture(scope="module")
def tables(spark):
    rows = [
        trip("a", "2025-03-01 08:00"),
        trip("a", "2025-03-01 08:00", total=12.0),  # the same trip, dearer
        trip("a", "2025-03-02 08:30", zones=(10, 21)),
        trip("a", "2025-03-02 09:15", zones=(10, 21)),
        trip("a", "2025-02-27 09:45", zones=(10, 21)),
        trip("a", None),
        trip("a", "2025-03-01 10:00", passengers=0),
        trip("a", "2025-03-01 10:00", miles=0.0),  # only the lenient rules keep this one
        trip("a", "2025-03-01 11:00", zones=(264, 20)),  # and this one
        trip("a", "2025-03-01 12:00", total=-9.0),
        trip("a", "2025-04-01 13:00", minutes=1, miles=5.0),  # 300 miles an hour
        trip("b", None),
        trip("rejected", "2025-03-01 08:00"),
    ]
    trips = spark.createDataFrame(rows, f"{TRIP_SCHEMA_DDL}, source_file string")
    listing = spark.createDataFrame(
        [(f"{n}.parquet", f"{n}.parquet", 9, None, FOOTER if n != "rejected" else None) for n in ("a", "b", "c", "rejected")],
        "path string, filename string, size_bytes bigint, modified_at timestamp, "
        "footer array<struct<column_name string, data_type string>>",
    )
    zones = spark.createDataFrame([(10, "B", "Ten"), (20, "B", "Twenty"), (20, "B", "twenty"), (264, "U", None)], "LocationID bigint, Borough string, Zone string")
    return trips.selectExpr("* EXCEPT (source_file)", "source_file || '.parquet' AS source_file"), listing, zones


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_quality_drop_report(tables):
    trips, listing, _ = tables
    # raw, null time, not positive, out of range, duplicate, negative total, too fast, kept
    assert rows_of(reports.quality_drop_report(trips, listing)) == [
        ("a.parquet", 11, 1, 2, 1, 1, 1, 1, 4), ("b.parquet", 1, 1, 0, 0, 0, 0, 0, 0), ("c.parquet", 0, 0, 0, 0, 0, 0, 0, 0),
    ]


def test_strict_lenient_diff(tables):
    trips, listing, _ = tables
    # The lenient key holds the total, so both copies of the first trip stay, and the rejected file's copy goes.
    assert rows_of(reports.strict_lenient_diff(trips, listing)) == [
        ("a.parquet", 4, 8, -4), ("b.parquet", 0, 0, 0), ("rejected.parquet", 0, 0, 0),
    ]


def test_lookup_key_audit(tables):
    trips, _, zones = tables
    assert rows_of(reports.lookup_key_audit(trips, zones)) == [
        (20, "repeated", 2, 0, 10), (21, "missing", 0, 0, 3), (264, "out_of_range", 1, 1, 0),
    ]


def test_peak_hour_demand(tables):
    trips, listing, _ = tables
    # Two trips at eight and two at nine: the earlier hour wins.
    assert rows_of(reports.peak_hour_demand(trips, listing)) == [(10, 8, 2, 4)]


def test_late_row_share(tables):
    trips, listing, _ = tables
    assert rows_of(reports.late_row_share(trips, listing)) == [
        ("a.parquet", date(2025, 3, 1), 10, 1, 1, 0.1), ("b.parquet", None, 0, 0, 0, None), ("c.parquet", None, 0, 0, 0, None),
    ]
