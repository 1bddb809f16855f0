"""Current trips, hourly demand from a stream, retimed trips, rolling summaries and usual fares."""

from __future__ import annotations

import os
import shutil
from collections import defaultdict
from datetime import date, datetime, timedelta, timezone
from statistics import median

import pytest
from pyspark.sql import functions as F

from farebox import jobs
from farebox.plans.current_trips import deliveries, merge_rows, read_current_trips
from farebox.plans.fares import expected_fares
from farebox.plans.resends import retimed_trips
from farebox.plans.rolling import rolling_route_summary, store_summaries
from farebox.plans.strict import loaded_rows, strict_rows
from farebox.sources.sinks import copy_replacing_partitions
from farebox.sources.tables import read_table
from tests.conftest import spark_bag

RUN_TIME = datetime(2027, 1, 1, tzinfo=timezone.utc)
KEY = ["VendorID", "tpep_pickup_datetime", "PULocationID", "DOLocationID"]
NOON = datetime(2025, 3, 9, 12)


@pytest.fixture(scope="module")
def strict(spark, sf001):
    return strict_rows(read_table(spark, sf001, "trip_records"), read_table(spark, sf001, "inbox_files")).toPandas()


def winners(strict, listing):
    """Per trip the row of the file modified last."""
    times = {r["filename"]: r["modified_at"] for r in listing.where(~F.col("path").contains("/")).collect()}
    best = {}
    for row in strict.astype(object).where(strict.notna(), None).to_dict("records"):
        key, rank = tuple(row[k] for k in KEY), (times[row["source_file"]], row["source_file"])
        if key not in best or rank > best[key][0]:
            best[key] = rank, row["source_file"]
    return {key: name for key, (_, name) in best.items()}


def test_merged_table_holds_the_latest_delivery_of_each_trip(spark, sf001, strict, tmp_path):
    got = jobs.merge_trip_corrections(spark, sf001, RUN_TIME, str(tmp_path))
    assert got.columns == list(strict.columns)
    rows = got.select(*KEY, "source_file").collect()
    assert {tuple(r)[:4]: r["source_file"] for r in rows} == winners(strict, read_table(spark, sf001, "inbox_files"))
    assert len(rows) == got.select(*KEY).distinct().count()
    ledger = spark.read.parquet(str(tmp_path / "ledger"))
    before = ledger.count()
    assert before and before == ledger.select("filename").distinct().count()
    again = jobs.merge_trip_corrections(spark, sf001, RUN_TIME, str(tmp_path))
    assert spark_bag(again.select(*KEY, "source_file")) == spark_bag(spark.createDataFrame(rows, again.select(*KEY, "source_file").schema))
    assert spark.read.parquet(str(tmp_path / "ledger")).count() == before


def test_merges_leave_other_dates_alone_and_may_come_in_any_order(spark, tmp_path):
    schema = "VendorID int, tpep_pickup_datetime timestamp_ntz, PULocationID int, DOLocationID int, total_amount double, source_file string, delivered_at timestamp, pickup_date date"

    def delivery(name, hour, trips):
        rows = [(v, NOON + timedelta(days=d), 1, 2, total, name, RUN_TIME + timedelta(hours=hour), (NOON + timedelta(days=d)).date()) for v, d, total in trips]
        return spark.createDataFrame(rows, schema)

    files = [delivery("a", 1, [(None, 0, 1.0), (1, 0, 1.0), (1, 1, 1.0)]), delivery("b", 2, [(None, 0, 2.0)]), delivery("c", 2, [(1, 0, 3.0), (None, 0, 3.0)])]
    results = []
    for order in ((0, 1, 2), (2, 1, 0)):
        out = str(tmp_path / f"trips-{order[0]}")
        for i in order:
            other = os.path.join(out, "pickup_date=2025-03-10")
            before = sorted(os.listdir(other)) if os.path.exists(other) else None
            merge_rows(spark, files[i], out, out + "-journal")
            if i and before:
                assert sorted(os.listdir(other)) == before
        results.append(spark_bag(read_current_trips(spark, out, files[0]).select("VendorID", "pickup_date", "total_amount")))
    assert results[0] == results[1]
    assert {r[2] for r in results[0]} == {1.0, 3.0} and len(results[0]) == 3


def test_retimed_pairs_equal_brute_force(spark):
    """Made-up trips around the edges of a minute, with missing values."""
    rows = []
    for vendor in (None, 1):
        for distance in (float("nan"), None, 2.0):
            for n, start in enumerate((0, 0, 0.000001, 59.9, 60, 60.1, 119.9, 120)):
                pickup = NOON + timedelta(seconds=start)
                rows.append((vendor, pickup, pickup + timedelta(seconds=600 + 31 * (n % 3)), 1, distance, 3, 4, float(n), f"f{n}"))
    columns = "VendorID int, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, passenger_count int, trip_distance double, PULocationID int, DOLocationID int, total_amount double, source_file string"
    minute = timedelta(seconds=60)
    expected = sorted(
        (str(a[0]), a[1], b[1], a[8], b[8])
        for a in rows
        for b in rows
        if a[0] == b[0] and repr(a[4]) == repr(b[4]) and timedelta(0) < b[1] - a[1] <= minute and abs(b[2] - a[2]) <= minute
    )
    got = retimed_trips(spark.createDataFrame(rows, columns)).collect()
    assert sorted((str(r[0]), r["first_pickup"], r["second_pickup"], r["first_file"], r["second_file"]) for r in got) == expected


def test_rolling_summary_is_near_the_exact_figures(spark, sf001, tmp_path):
    loaded = loaded_rows(*(read_table(spark, sf001, t) for t in ("trip_records", "inbox_files", "taxi_zones")), RUN_TIME)
    trips = loaded.select("pickup_date", "PULocationID", "DOLocationID", "trip_duration_minutes").collect()
    by_date = defaultdict(list)
    for day, *trip in trips:
        by_date[day].append(trip)
    got = jobs.rolling_route_summary(spark, sf001, work_dir=str(tmp_path)).collect()
    assert {r["pickup_date"] for r in got} == set(by_date)
    near = 0
    for r in got:
        period = [t for n in range(28) for t in by_date.get(r["pickup_date"] - timedelta(days=n), ())]
        minutes = [t[2] for t in period]
        assert r["trips"] == len(period) and r["median_minutes"] in minutes
        assert sum(m < r["median_minutes"] for m in minutes) <= 0.52 * len(period)
        assert sum(m > r["median_minutes"] for m in minutes) <= 0.52 * len(period)
        routes = len({(t[0], t[1]) for t in period})
        near += abs(r["routes"] - routes) <= 0.05 * routes
    assert near >= 0.95 * len(got)


def test_summaries_of_a_file_are_replaced(spark, tmp_path):
    path, day = str(tmp_path / "summaries"), date(2025, 1, 1)
    schema = "source_file string, pickup_date date, PULocationID int, DOLocationID int, trip_duration_minutes double"
    files = spark.createDataFrame([("a",), ("b",)], "filename string")
    rows = spark.createDataFrame([("a", day, 1, 2, 5.0), ("b", day, 1, 2, 7.0), ("b", day + timedelta(days=28), 1, 3, 9.0)], schema)
    store_summaries(rows, files, path)
    assert spark_bag(rolling_route_summary(spark, path).select("pickup_date", "trips", "routes")) == [(day, 2, 1), (day + timedelta(days=28), 1, 1)]
    store_summaries(rows.limit(0), files.where("filename = 'b'"), path)
    assert [tuple(r) for r in rolling_route_summary(spark, path).collect()] == [(day, 1, 1, 5.0)]


def test_usual_fares_are_near_and_owe_nothing_to_the_trip(spark, sf001):
    got = jobs.expected_fares(spark, sf001).toPandas()
    known = got[got.fare_amount.notna()]
    spread = (known.fare_amount - known.fare_amount.median()).abs().median()
    assert (known.fare_amount - known.expected_fare).abs().median() <= spread / 4
    assert got.expected_fare.notna().all()


def test_a_changed_fare_leaves_its_own_expectation(spark):
    """One trip's fare is made absurd, in every file that has the trip; others are missing."""
    rows = spark.createDataFrame(
        [(None if n == 1 else n % 3, NOON + timedelta(minutes=n), NOON + timedelta(minutes=n + 9), float("nan") if n == 2 else 2.0, None if n == 3 else 1, 4, 5, None if n == 4 else 10.0 + n % 5, f) for n in range(40) for f in "ab"],
        "VendorID int, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, trip_distance double, RatecodeID bigint, PULocationID int, DOLocationID int, fare_amount double, source_file string",
    )
    own = F.date_format("tpep_pickup_datetime", "mm") == "07"
    changed = rows.withColumn("fare_amount", F.when(own, 1e9).otherwise(F.col("fare_amount")))
    before, after = (expected_fares(r).where(own).select("expected_fare").collect() for r in (rows, changed))
    assert len(before) == 2 and before == after
    assert expected_fares(rows).where("expected_fare IS NULL OR isnan(expected_fare)").count() == 0
    assert expected_fares(rows.limit(1)).first()["expected_fare"] == 0.0


def test_trips_of_a_common_class_are_not_gathered_to_learn_their_fare(spark, capsys):
    """Made-up trips, all of one class: their fares take far more room than the one median that is joined."""
    trips = spark.range(20_000).selectExpr(
        "1 AS VendorID", "timestamp_ntz'2025-03-09 12:00:00' + make_dt_interval(0, 0, 0, id) AS tpep_pickup_datetime",
        "timestamp_ntz'2025-03-09 12:09:00' + make_dt_interval(0, 0, 0, id) AS tpep_dropoff_datetime", "2.0D AS trip_distance",
        "1L AS RatecodeID", "3 AS PULocationID", "4 AS DOLocationID", "id / 100 AS fare_amount", "'f' AS source_file",
    )
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "20k")
    try:
        usual = expected_fares(trips)
        assert all(abs(r["expected_fare"] - 100) < 5 for r in usual.collect())
        usual.explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    final = capsys.readouterr().out.split("== Initial Plan ==")[0]
    assert "Final Plan" in final and "BroadcastHashJoin" in final and "SortMergeJoin" not in final


def test_retimed_search_shuffles_its_rows_once(spark, capsys):
    """Made-up trips; both sides of the join read the same shuffled rows."""
    trips = spark.range(1000).selectExpr(
        "1 AS VendorID", "timestamp_ntz'2025-03-09 12:00:00' + make_dt_interval(0, 0, 0, id * 7) AS tpep_pickup_datetime",
        "timestamp_ntz'2025-03-09 13:00:00' AS tpep_dropoff_datetime", "1 AS passenger_count", "2.0D AS trip_distance",
        "3 AS PULocationID", "4 AS DOLocationID", "5.0D AS total_amount", "'f' AS source_file",
    )
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        pairs = retimed_trips(trips)
        assert len(pairs.collect()) == sum(min(8, 999 - i) for i in range(1000))
        pairs.explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "ReusedExchange" in capsys.readouterr().out


def test_copied_partitions_replace_their_own_without_a_shuffle(spark, tmp_path):
    """Each task writes the folders it reads, so a folder keeps its number of files."""
    copy, output = str(tmp_path / "copy"), str(tmp_path / "output")
    rows = spark.range(40).selectExpr("id", "id % 4 AS day")
    rows.where("day < 3").repartition(1).write.partitionBy("day").parquet(copy)
    rows.selectExpr("-id AS id", "day").write.partitionBy("day").parquet(output)
    spark.sparkContext.setJobGroup("copying", "copying")
    copy_replacing_partitions(spark.read.schema("id bigint, day bigint").parquet(copy), output, "day")
    tracker = spark.sparkContext.statusTracker()
    assert [len(tracker.getJobInfo(j).stageIds) for j in tracker.getJobIdsForGroup("copying")] == [1]
    expected = rows.selectExpr("IF(day < 3, id, -id) AS id", "day")
    assert spark_bag(spark.read.schema("id bigint, day bigint").parquet(output)) == spark_bag(expected)
