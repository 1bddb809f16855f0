"""Reloading changed files, refreshing touched dates, merging small files, and setting dropped rows aside."""

from __future__ import annotations

import os
from collections import Counter
from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from farebox import jobs
from farebox import sql_equivalents as sql
from farebox.plans import compaction
from farebox.plans.load import LoadTargets, changed_files, compact, read_output
from farebox.plans.strict import strict_rows
from farebox.sources.sinks import partition_files
from farebox.sources.tables import read_table
from tests.conftest import duck, spark_bag, sql_bag

RUN_TIME = datetime(2027, 1, 1, tzinfo=timezone.utc)


def at(hour: int) -> datetime:
    return datetime(2026, 1, 1, tzinfo=timezone.utc) + timedelta(hours=hour)


def test_only_files_that_still_differ_have_changed(spark):
    """Made-up checksums: one letter per content."""
    names = ["same", "changed", "restored", "unseen", "tie", "gone", "new"]
    listing = spark.createDataFrame([(f"{n}.parquet", f"{n}.parquet", 1, at(0)) for n in names if n != "gone"], "path string, filename string, size_bytes long, modified_at timestamp")
    ledger = spark.createDataFrame([(f"{n}.parquet", 1, at(h)) for n in names if n != "new" for h in (1, 5)], "filename string, row_count long, processed_at timestamp")
    seen = {
        "same": [(1, "a"), (9, "a")],
        "changed": [(0, "z"), (5, "a"), (6, "b")],
        "restored": [(4, "a"), (6, "b"), (7, "a")],
        "unseen": [(6, "a"), (7, "b")],
        "tie": [(5, "a"), (5, "b"), (8, "b"), (8, "a")],
        "gone": [(1, "a"), (9, "b")],
        "new": [(1, "a"), (9, "b")],
    }
    checksums = spark.createDataFrame([(f"{n}.parquet", c, at(h)) for n, v in seen.items() for h, c in v], "filename string, checksum string, seen_at timestamp")
    assert {r[0] for r in changed_files(listing, ledger, checksums).collect()} == {"changed.parquet"}


def test_reload_replaces_the_rows_of_changed_files(spark, sf001, tmp_path):
    first = jobs.reload_changed_files(spark, sf001, RUN_TIME, str(tmp_path))
    files = {r[0] for r in first.select("source_file").distinct().collect()}
    assert files and first.count() > 0
    targets = LoadTargets(*(str(tmp_path / t) for t in ("trips", "ledger", "rejections")))
    assert spark_bag(read_output(spark, targets)) == spark_bag(first)
    committed = spark.read.parquet(targets.ledger)
    assert files <= {r[0] for r in committed.collect()}
    assert committed.count() == committed.select("filename").distinct().count()
    assert jobs.reload_changed_files(spark, sf001, RUN_TIME, str(tmp_path)).count() == 0


def test_touched_dates_equal_the_whole_refresh(spark, sf001, tmp_path):
    whole = jobs.measured_refresh(spark, sf001, run_time=RUN_TIME, work_dir=str(tmp_path / "whole"))
    got = jobs.refresh_touched_dates(spark, sf001, run_time=RUN_TIME, work_dir=str(tmp_path / "part"))
    new = jobs.discover_new_files(spark, sf001).select(F.col("filename").alias("source_file"))
    touched = read_table(spark, sf001, "trip_records").join(new, "source_file", "left_semi").select(F.to_date("tpep_pickup_datetime").alias("pickup_date")).distinct()
    assert got.columns == whole.columns
    assert spark_bag(got) == spark_bag(whole.join(touched, "pickup_date", "left_semi").select(*whole.columns))
    assert spark.read.parquet(str(tmp_path / "part" / "runs")).count() == 1


def test_touched_dates_read_no_other_file(spark, sf001, tmp_path):
    """Rows of files without touched dates are altered after these are indexed; the result stays the same."""
    from farebox.plans.refresh import RefreshTargets, refresh_touched_dates

    schema = read_table(spark, sf001, "trip_records").schema
    row = {f.name: None for f in schema} | dict(passenger_count=1, trip_distance=2.0, PULocationID=1, DOLocationID=2, total_amount=9.0)

    def trip(name, day, total=9.0):
        pickup = datetime(2025, 3, day, 8)
        return tuple((row | dict(source_file=name, tpep_pickup_datetime=pickup, tpep_dropoff_datetime=pickup + timedelta(minutes=9), total_amount=total)).values())

    def refresh(rows, part):
        return refresh_touched_dates(
            spark, spark.createDataFrame(rows, schema), spark.createDataFrame([("new",)], "filename string"), read_table(spark, sf001, "taxi_zones"),
            read_table(spark, sf001, "run_log"), RefreshTargets(str(tmp_path / part), str(tmp_path / f"{part}-runs")), str(tmp_path / "dates"), "inbox", RUN_TIME,
        )

    rows = [trip("new", 1), trip("new", 3, -1.0), trip("old", 1), trip("old", 1, 5.0), trip("old", 2), trip("other", 2)]
    assert [r.total_amount for r in refresh(rows, "a").orderBy("total_amount").collect()] == [5.0, 9.0]
    # The index says that "other" has nothing of these dates, so its new row isn't even looked at.
    assert refresh([*rows, trip("other", 1, 7.0)], "b").count() == 2
    assert {r[0] for r in refresh(rows, "b").select("pickup_date").distinct().collect()} == {date(2025, 3, 1)}


def test_dropped_and_kept_trips_make_up_the_input(spark, sf001):
    dropped = jobs.quarantine_dropped_trips(spark, sf001)
    per_reason = Counter((r["source_file"], r["reason"]) for r in dropped.select("source_file", "reason").collect())
    _, expected = sql_bag(duck(sf001), sql.DROPPED_TRIPS_PER_FILE)
    assert {(f, reason): n for f, reason, n in expected} == per_reason
    trips, listing = read_table(spark, sf001, "trip_records"), read_table(spark, sf001, "inbox_files")
    kept = strict_rows(trips, listing).select(*(F.col(c).cast(t) for c, t in trips.dtypes))
    both = dropped.drop("reason").unionByName(kept)
    assert both.exceptAll(jobs.scan_files(spark, sf001)).count() == 0
    assert both.count() == jobs.scan_files(spark, sf001).count()


@pytest.fixture()
def scattered(spark, tmp_path):
    """An output of made-up trips in odd file names, each partition spread over three files."""
    targets = LoadTargets(*(str(tmp_path / t) for t in ("trips", "ledger", "rejections")))
    names = ["a b.parquet", "c+d%.parquet", "e=1.parquet"]
    for load in range(3):
        columns = {"tpep_pickup_datetime": "timestamp_ntz'2025-01-01 08:00:00'", "trip_distance": str(load), "ingested_at": "timestamp'2026-01-01 00:00:00'"}
        rows = spark.createDataFrame([(n,) for n in names for _ in range(2)], "source_file string").coalesce(1)
        empty = read_output(spark, targets).schema
        full = rows.select(*(F.expr(columns[f.name]).cast(f.dataType).alias(f.name) if f.name in columns else F.lit(None).cast(f.dataType).alias(f.name) if f.name != "source_file" else F.col(f.name) for f in empty))
        full.write.mode("append").partitionBy("source_file").parquet(targets.output)
    return targets, str(tmp_path / "journal")


def files_of(spark, targets):
    return {r["file"] for r in partition_files(spark, targets.output, "source_file").collect()}


def test_compaction_leaves_one_file_per_partition(spark, scattered):
    targets, journal = scattered
    before = spark_bag(read_output(spark, targets))
    assert len(files_of(spark, targets)) == 9
    assert spark_bag(compact(spark, targets, journal)) == before
    once = files_of(spark, targets)
    assert len(once) == 3
    compact(spark, targets, journal)
    assert files_of(spark, targets) == once


def test_compaction_keeps_files_open_instead_of_sorting_rows(spark, scattered, monkeypatch):
    """A sort would hold a whole partition in one task's memory."""
    targets, journal = scattered
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    usual, seen = spark.conf.get(setting, "0"), []
    partition_by = DataFrameWriter.partitionBy

    def noting(writer, *columns):
        seen.append(int(spark.conf.get(setting, "0")))
        return partition_by(writer, *columns)

    monkeypatch.setattr(DataFrameWriter, "partitionBy", noting)
    compact(spark, targets, journal)
    assert len(seen) == 2 and min(seen) >= 3
    assert spark.conf.get(setting, "0") == usual


def test_partitions_of_the_target_size_are_left_alone(spark, scattered):
    targets, journal = scattered
    before = files_of(spark, targets)
    compact(spark, targets, journal, target_bytes=10)
    assert files_of(spark, targets) == before


@pytest.mark.parametrize("stop", [1, 2, 3, 4])
def test_compaction_recovers_from_a_stop(spark, scattered, monkeypatch, stop):
    """Stop before the copy is logged, before and while partitions are replaced, and before that is logged."""
    targets, journal = scattered
    before = spark_bag(read_output(spark, targets))
    steps = []
    write, log = compaction._replace, compaction.log_step

    def stopping(step):
        def run(*args):
            steps.append(step)
            if len(steps) == stop and step is write and stop == 3:
                # The first partition's folder is gone, and nothing has taken its place yet.
                gone = sorted(os.path.dirname(f).removeprefix("file:") for f in files_of(spark, targets))[0]
                os.rename(gone, str(gone).replace("/trips/", "/moved-"))
            if len(steps) == stop:
                raise KeyboardInterrupt
            return step(*args)

        return run

    monkeypatch.setattr(compaction, "_replace", stopping(write))
    monkeypatch.setattr(compaction, "log_step", stopping(log))
    with pytest.raises(KeyboardInterrupt):
        compact(spark, targets, journal)
    monkeypatch.undo()
    assert spark_bag(compact(spark, targets, journal)) == before
    assert len(files_of(spark, targets)) == 3
