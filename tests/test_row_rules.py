"""Row-level rules on small hand-made trips, including the odd ones.

Each case says whether the strict load (A) and the lenient refresh (B) keep
it when it is the only file. The trips are made up for the test.
"""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from farebox.operators.dedup import dedup_amount_key, dedup_vendor_key
from farebox.plans.lenient import clean_lenient
from farebox.plans.strict import cast_columns, clean_and_deduplicate, filter_impossible_trips

NAN = float("nan")
# id, vendor, pickup, seconds, passengers, distance, PU, DO, total, keep_a, keep_b
CASES = [
    ("G1", 1, "2024-01-01 08:00:00", 600, 0.0, 1.2, 10, 20, 8.50, 0, 0),
    ("G2", 2, "2024-01-01 09:00:00", 1200, 1.0, 3.5, 300, 20, 12.75, 0, 1),
    ("G3", 1, "2024-01-01 10:00:00", 900, 1.0, 2.1, 10, 20, -5.00, 0, 0),
    ("G4", 1, "2024-01-01 11:00:00", 1800, 1.0, 120.0, 10, 20, 250.00, 0, 1),
    ("G5", 2, "2024-01-01 12:00:00", 1800, 1.0, 5.0, 10, 20, 18.00, 1, 1),
    ("R01", 1, "2024-01-02 01:00:00", 1800, 1.0, 0.0, 10, 20, 18.00, 0, 1),
    ("R02", 1, "2024-01-02 02:00:00", 0, 1.0, 5.0, 10, 20, 18.00, 1, 1),
    ("R03", 1, "2024-01-02 03:00:00", -300, 1.0, 5.0, 10, 20, 18.00, 1, 0),
    ("R04", 1, "2024-01-02 04:00:00", 1800, 1.0, 50.0, 10, 20, 18.00, 1, 1),
    ("R05", 1, "2024-01-02 05:00:00", 1800, 1.0, 50.01, 10, 20, 18.00, 0, 1),
    ("R06", 1, "2024-01-02 06:00:00", 1800, 1.0, 5.0, 10, 20, None, 0, 0),
    ("R07", 1, "2024-01-02 07:00:00", 1800, 1.0, 5.0, 10, 20, 0.00, 1, 1),
    ("R08", 1, "2024-01-02 08:00:00", 1800, None, 5.0, 10, 20, 18.00, 0, 0),
    ("R09", 1, "2024-01-02 09:00:00", 1800, 0.5, 5.0, 10, 20, 18.00, 0, 1),
    ("R10", 1, "2024-01-02 10:00:00", 1800, 1.0, 5.0, 1, 263, 18.00, 1, 1),
    ("R11", 1, "2024-01-02 11:00:00", 1800, 1.0, 5.0, 10, 264, 18.00, 0, 1),
    ("R12", 1, "2024-01-02 12:00:00", 1800, 1.0, 5.0, None, 20, 18.00, 0, 1),
    ("R13", None, "2024-01-02 13:00:00", 1800, 1.0, 5.0, 10, 20, 18.00, 1, 1),
    ("R14", 1, "2024-01-02 14:00:00", None, 1.0, 5.0, 10, 20, 18.00, 0, 0),
    ("R15", 1, "2024-01-02 15:00:00", 1800, 1.0, NAN, 10, 20, 18.00, 0, 1),
    ("R16", 1, "2024-01-02 16:00:00", 1800, 1.0, 5.0, 50, 20, 18.00, 1, 1),
    ("K1a", 1, "2024-01-03 01:00:00", 1800, 1.0, 5.0, 10, 20, 18.00, 1, 1),
    ("K1b", 1, "2024-01-03 01:00:00", 1800, 1.0, 5.0, 10, 20, 18.00, 0, 0),
    ("K2a", 1, "2024-01-03 02:00:00", 1800, 1.0, 5.0, 10, 20, 18.00, 0, 1),
    ("K2b", 1, "2024-01-03 02:00:00", 1800, 1.0, 5.0, 10, 20, 20.00, 1, 1),
    ("K3a", 1, "2024-01-03 03:00:00", 1800, 1.0, 5.0, 10, 20, 18.00, 1, 1),
    ("K3b", 2, "2024-01-03 03:00:00", 1800, 1.0, 5.0, 10, 20, 18.00, 1, 0),
    ("K4a", 1, "2024-01-03 04:00:00", 1800, 1.0, 5.0, 10, 20, -18.00, 0, 0),
    ("K4b", 1, "2024-01-03 04:00:00", 1800, 1.0, 5.0, 10, 20, 18.00, 1, 1),
    ("K5a", 1, "2024-01-03 05:00:00", 1800, 1.0, 90.0, 10, 20, 30.00, 0, 1),
    ("K5b", 1, "2024-01-03 05:00:00", 1800, 1.0, 5.0, 10, 20, 18.00, 0, 1),
]

SCHEMA = (
    "VendorID int, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
    "passenger_count double, trip_distance double, PULocationID int, DOLocationID int, "
    "total_amount double, source_file string, trip_id string"
)


def _rows():
    for cid, vendor, pickup, secs, pax, dist, pu, do, total, _, _ in CASES:
        start = datetime.fromisoformat(pickup)
        end = None if secs is None else start + timedelta(seconds=secs)
        yield (vendor, start, end, pax, dist, pu, do, total, "one.parquet", cid)


@pytest.fixture(scope="module")
def trips(spark):
    return spark.createDataFrame(list(_rows()), SCHEMA)


def _ids(df) -> set[str]:
    return {r["trip_id"] for r in df.select("trip_id").collect()}


def test_strict_rules_keep_expected_rows(trips):
    kept = filter_impossible_trips(clean_and_deduplicate(trips))
    assert _ids(kept) == {c[0] for c in CASES if c[9]}


def test_lenient_rules_keep_expected_rows(trips):
    assert _ids(clean_lenient(trips)) == {c[0] for c in CASES if c[10]}


def test_fraction_of_a_passenger_truncates_to_zero(trips):
    row = cast_columns(trips).where("trip_id = 'R09'").first()
    assert row["passenger_count"] == 0


def test_dedup_is_idempotent_and_ignores_partitioning(trips):
    once = dedup_vendor_key(trips)
    twice = dedup_vendor_key(once)
    shuffled = dedup_vendor_key(trips.repartition(5, "trip_id").orderBy(F.rand(7)))
    assert sorted(_ids(once)) == sorted(_ids(twice)) == sorted(_ids(shuffled))
    amount = dedup_amount_key(trips)
    assert _ids(amount) == _ids(dedup_amount_key(amount.repartition(3)))


def test_same_trip_in_two_files_is_kept_twice_by_the_load_once_by_the_refresh(spark, trips):
    other = trips.where("trip_id = 'G5'").withColumn("source_file", F.lit("two.parquet"))
    both = trips.unionByName(other)
    strict = filter_impossible_trips(clean_and_deduplicate(both)).where("trip_id = 'G5'")
    assert strict.count() == 2
    assert clean_lenient(both).where("trip_id = 'G5'").count() == 1


def test_results_do_not_depend_on_ansi_mode(spark, trips):
    expected = _ids(filter_impossible_trips(clean_and_deduplicate(trips)))
    before = spark.conf.get("spark.sql.ansi.enabled")
    try:
        spark.conf.set("spark.sql.ansi.enabled", "false")
        assert _ids(filter_impossible_trips(clean_and_deduplicate(trips))) == expected
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


def test_text_times_and_oversized_counts_become_null(spark):
    df = spark.createDataFrame(
        [("2024-01-01 08:00:00.5", "not a time", 3_000_000_000, "7.9")],
        "tpep_pickup_datetime string, tpep_dropoff_datetime string, passenger_count bigint, trip_distance string",
    )
    from farebox.plans.strict import parse_timestamps

    row = cast_columns(parse_timestamps(df)).first()
    assert row["tpep_pickup_datetime"] == datetime(2024, 1, 1, 8, 0, 0, 500000)
    assert row["tpep_dropoff_datetime"] is None
    assert row["passenger_count"] is None
    assert row["trip_distance"] == 7.9
