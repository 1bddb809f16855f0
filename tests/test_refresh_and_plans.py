"""Date-partition overwrite, run history, and the shape of the physical plans."""

from __future__ import annotations

import contextlib
import io
import re
from datetime import datetime, timezone

from pyspark.sql import functions as F

from farebox import jobs
from farebox.functions.time import utc_instant
from farebox import sql_equivalents as sql
from tests.conftest import duck
from farebox.plans.load import LoadTargets, plan_incremental_load, read_output, run_incremental_load, store_new_files
from farebox.plans.refresh import refresh_stages
from farebox.plans.runs import StageRecord, append_run, compare_runs, run_summary
from farebox.sources.sinks import write_replacing_partitions
from farebox.sources.tables import read_table

RUN_TIME = datetime(2026, 1, 15, 12, 0, 0, tzinfo=timezone.utc)


def test_overwrite_replaces_only_the_batch_dates(spark, tmp_path):
    path = str(tmp_path / "by_date")
    old = spark.createDataFrame(
        [("2025-01-01", "old"), ("2025-01-01", "old"), ("2025-01-02", "old")], "d string, tag string"
    ).withColumn("d", F.to_date("d"))
    write_replacing_partitions(old, path, "d")
    batch = spark.createDataFrame([("2025-01-01", "new")], "d string, tag string").withColumn("d", F.to_date("d"))
    write_replacing_partitions(batch, path, "d")
    write_replacing_partitions(batch, path, "d")  # a rerun adds nothing
    got = sorted((str(r["d"]), r["tag"]) for r in spark.read.parquet(path).collect())
    assert got == [("2025-01-01", "new"), ("2025-01-02", "old")]


def test_refresh_records_exact_stage_counts(spark, sf001, tmp_path):
    counts = {r["stage"]: r["row_count"] for r in jobs.stage_row_counts(spark, sf001, RUN_TIME).collect()}
    rows = jobs.measured_refresh(spark, sf001, run_time=RUN_TIME, work_dir=str(tmp_path)).count()
    con = duck(sf001)
    assert counts["read_parquet"] == spark.read.parquet(f"{sf001}/trip_records.parquet").count()
    assert counts["clean_and_dedup"] == con.execute(f"SELECT count(*) FROM ({sql.LENIENTLY_CLEANED_TRIPS})").fetchall()[0][0]
    assert counts["enrich_join"] == counts["derive_fields"] == rows
    joined = con.execute(
        f"SELECT count(*) FROM ({sql.LENIENTLY_CLEANED_TRIPS}) t "
        "LEFT JOIN taxi_zones p ON t.PULocationID = p.LocationID "
        "LEFT JOIN taxi_zones d ON t.DOLocationID = d.LocationID"
    ).fetchall()[0][0]
    assert counts["enrich_join"] == joined
    assert counts["write_parquet"] is None


def test_run_history_append_summary_and_comparison(spark, tmp_path):
    path = str(tmp_path / "runs")
    empty = spark.createDataFrame([], "run_seq bigint, run_id string, run_type string, total_elapsed_seconds double, "
                                  "stages array<struct<stage:string,elapsed_seconds:double,row_count:bigint,notes:string>>")
    assert compare_runs(empty).count() == 0
    first = append_run(spark, path, empty, "initial", RUN_TIME, 9.5,
                       [StageRecord("read", 1.0, 10), StageRecord("clean", 2.0, 8), StageRecord("clean", 3.0, 8)])
    second = append_run(spark, path, first, "incremental", RUN_TIME, 4.0,
                        [StageRecord("read", 0.5, 5), StageRecord("write", 1.5, None)])
    assert [r["run_seq"] for r in second.orderBy("run_seq").collect()] == [1, 2]
    assert second.where("run_seq = 1").first()["run_id"] == "20260115T120000Z"
    summary = [(r["position"], r["stage"], r["elapsed_seconds"]) for r in run_summary(second, 1).orderBy("position").collect()]
    assert summary == [(1, "read", 1.0), (2, "clean", 2.0), (3, "clean", 3.0), (4, "TOTAL", 9.5)]
    table = [tuple(r) for r in compare_runs(second).orderBy("ordinal").collect()]
    assert table == [(1, "read", 1.0, 0.5), (2, "clean", 3.0, None), (3, "write", None, 1.5), (4, "TOTAL", 9.5, 4.0)]
    assert spark.read.parquet(path).count() == 2


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_dedup_limits_each_key_before_its_shuffle(spark, sf001):
    plan = _plan(jobs.clean_and_deduplicate(spark, sf001))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_zone_joins_broadcast_the_lookup_and_no_python_runs_on_trips(spark, sf001):
    plan = _plan(jobs.enrich_with_zones(spark, sf001, RUN_TIME))
    assert plan.count("BroadcastHashJoin") >= 2
    assert "Python" not in plan and "ArrowEval" not in plan


def test_refresh_shuffles_no_zone_names(spark, sf001):
    trips, zones = (read_table(spark, sf001, t) for t in ("trip_records", "taxi_zones"))
    joins, dealt_out = _plan(refresh_stages(trips, zones, "inbox", RUN_TIME, for_write=True)[-1]).split("REBALANCE_PARTITIONS_BY_COL")
    assert joins.count("BroadcastHashJoin") == 2
    assert "WindowGroupLimit" in dealt_out


def test_filters_reach_the_parquet_scan(spark, sf001):
    plan = _plan(jobs.filter_positive(spark, sf001).select("trip_distance"))
    assert "PushedFilters: [IsNotNull(passenger_count), IsNotNull(trip_distance)" in plan


def test_timed_stages_report_positive_times_and_the_exact_counts(spark, sf001):
    timed = {r["stage"]: (r["elapsed_seconds"], r["row_count"]) for r in jobs.stage_elapsed_timing(spark, sf001, RUN_TIME).collect()}
    counted = {r["stage"]: r["row_count"] for r in jobs.stage_row_counts(spark, sf001, RUN_TIME).collect()}
    assert set(timed) == set(counted)
    for stage, (seconds, rows) in timed.items():
        assert seconds is not None and seconds >= 0
        assert rows == counted[stage]


def test_replaying_a_stopped_load_replaces_its_rows(spark, sf001, tmp_path):
    targets = LoadTargets(*(str(tmp_path / name) for name in ("output", "ledger", "rejections")))
    tables = [read_table(spark, sf001, t) for t in ("trip_records", "inbox_files", "taxi_zones", "load_ledger")]
    later = datetime(2026, 1, 16, tzinfo=timezone.utc)
    first = run_incremental_load(spark, *tables, targets, RUN_TIME, write_ledger=False).count()
    again = run_incremental_load(spark, *tables, targets, later)
    assert again.count() == read_output(spark, targets).count() == first
    assert again.where(F.col("ingested_at") != utc_instant(later)).count() == 0


def test_second_load_in_the_same_folder_finds_nothing_new(spark, sf001, tmp_path):
    folder = str(tmp_path)
    assert jobs.incremental_trip_load(spark, sf001, RUN_TIME, folder).count() > 0
    later = datetime(2026, 1, 16, tzinfo=timezone.utc)
    assert jobs.incremental_trip_load(spark, sf001, later, folder).count() == 0
    assert jobs.ledger_append(spark, sf001, later, folder).count() == 0


def test_runs_in_the_same_folder_are_numbered_on(spark, sf001, tmp_path):
    known = read_table(spark, sf001, "run_log").agg(F.max("run_seq")).first()[0]
    for number in (1, 2):
        history = jobs.run_log_append(spark, sf001, run_time=RUN_TIME, work_dir=str(tmp_path))
        assert history.agg(F.max("run_seq")).first()[0] == known + number


def test_new_files_are_joined_without_shuffling_trips_by_file(spark, sf001):
    tables = [read_table(spark, sf001, t) for t in ("trip_records", "inbox_files", "taxi_zones", "load_ledger")]
    new = store_new_files(spark, tables[1], tables[3])
    plan = _plan(plan_incremental_load(tables[0], new, tables[2], new.limit(0), RUN_TIME).output)
    assert "BroadcastHashJoin [source_file" in plan
    assert not re.search(r"hashpartitioning\(source_file#\d+, \d+\)", plan)
