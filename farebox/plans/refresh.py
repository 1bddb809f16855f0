"""The measured refresh: rebuild enriched trips from the whole inbox.

Every run reads every inbox file, so overwriting the pickup-date partitions
it produces is safe: a date that appears in the batch is complete in it.
(Given only new files, one late row would wipe out the rest of its day.)

Stage row counts come with the one partitioned write (see
``run_measured_refresh``); Spark fuses the stages, so a run has two wall
times: that of counting the input, kept for ``read_parquet``, and that of the
fused write, kept for ``write_parquet``. When every stage's time is wanted,
``time_stages=True`` writes each stage to a table of its own under the
session's checkpoint folder and times it alone, at the cost of those writes.
"""

from __future__ import annotations

import os
import time
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from farebox.columns import INGESTED_AT, PICKUP, PICKUP_DATE, REFRESH_STAGES, SOURCE_FILE
from farebox.functions.time import iso_utc_text, pickup_date
from farebox.operators.lookup import first_match_flag, join_zones, join_zones_boroughs
from farebox.plans.lenient import clean_lenient, derive_fields
from farebox.plans.runs import StageRecord, append_run, compare_runs, run_summary
from farebox.plans.strict import parse_timestamps
from farebox.sources.sinks import append_rows, partition_files, read_or_empty, write_replacing_partitions
from farebox.sources.tables import spread_if_narrow
from farebox.sources.workspace import new_work_folder

_DAY = "__day"


@dataclass(frozen=True)
class RefreshTargets:
    """Where a refresh writes: the date-partitioned trips and the run table."""

    output: str
    runs: str


@dataclass(frozen=True)
class RefreshResult:
    rows: DataFrame  # the rows this run wrote, read back
    stages: list[StageRecord]
    total_elapsed_seconds: float
    history: DataFrame  # the run table after this run was appended
    summary: DataFrame  # run_summary of this run
    comparison: DataFrame  # compare_runs over the new history


def refresh_stages(
    trips: DataFrame,
    zones: DataFrame,
    inbox: str,
    run_time: datetime,
    for_write: bool = False,
) -> list[DataFrame]:
    """The four row stages of a refresh, each built on the previous one.

    With ``for_write`` the zone joins add the flags that let the written rows
    be traced back to the trips before the joins (see
    ``farebox.operators.lookup.join_zones``), and the clean trips are
    rebalanced by pickup date. Doing that before the joins shuffles no zone
    names; as the lookup is broadcast, the joins leave the rows where they are.
    """
    read = trips.drop(SOURCE_FILE) if SOURCE_FILE in trips.columns else trips
    clean = clean_lenient(read)
    if for_write:
        clean = clean.withColumn(_DAY, pickup_date(PICKUP)).hint("rebalance", _DAY).drop(_DAY)
    enrich = join_zones(clean, zones, with_borough=True, mark_first_match=for_write)
    derive = derive_fields(enrich, inbox, run_time)
    return [read, clean, enrich, derive]


def _write(df: DataFrame, path: str) -> None:
    write_replacing_partitions(df, path, PICKUP_DATE)


def _write_counted(derive: DataFrame, path: str) -> dict:
    """Write a refresh built ``for_write``; return its counts and the range of its dates.

    The counts are ``trips`` (after the dedup) and ``written``, taken in the writing tasks, after the last shuffle, so a
    retried task or a lost executor cannot count a row twice: rows written
    is a plain count, and trips after the dedup counts the rows whose two
    zone joins both took their first lookup match.
    """
    flags = [first_match_flag("pickup"), first_match_flag("dropoff")]
    observation = Observation("refresh_counts")
    metrics = [
        F.count(F.lit(1)).alias("written"),
        F.count_if(F.col(flags[0]) & F.col(flags[1])).alias("trips"),
        F.min(PICKUP_DATE).alias("first_date"),
        F.max(PICKUP_DATE).alias("last_date"),
    ]
    write_replacing_partitions(derive, path, PICKUP_DATE, observation=(observation, metrics), drop=flags, rebalance=False)
    return observation.get


def run_measured_refresh(
    spark: SparkSession,
    trips: DataFrame,
    zones: DataFrame,
    history: DataFrame,
    targets: RefreshTargets,
    inbox: str,
    run_time: datetime,
    run_type: str = "initial",
    time_stages: bool = False,
) -> RefreshResult:
    """Run one refresh: write the batch by date, then append the run to ``targets.runs``.

    ``trips`` are the rows of every inbox file (no schema gate, no ledger);
    ``history`` is the run table before this run. The written rows do not
    depend on ``run_type`` or on earlier runs. Stage row counts are exact:
    the rows read come from a count of the input (Parquet answers it from
    file footers), the rest from metrics of the writing tasks.
    """
    start = time.perf_counter()
    if time_stages:
        spread = spread_if_narrow(trips)
        dates = F.lit(True)
        stages = _timed_stages(spread, zones, inbox, run_time, targets.output)
        columns = refresh_stages(spread, zones, inbox, run_time)[-1]
    else:
        rows_read = trips.count()
        counted = time.perf_counter()
        derive = refresh_stages(spread_if_narrow(trips), zones, inbox, run_time, for_write=True)[-1]
        counts = _write_counted(derive, targets.output)
        dates = F.col(PICKUP_DATE).between(F.lit(counts["first_date"]), F.lit(counts["last_date"]))
        stages = [
            StageRecord(REFRESH_STAGES[0], round(counted - start, 6), rows_read),
            StageRecord(REFRESH_STAGES[1], None, counts["trips"]),
            StageRecord(REFRESH_STAGES[2], None, counts["written"]),
            StageRecord(REFRESH_STAGES[3], None, counts["written"]),
            StageRecord(REFRESH_STAGES[4], round(time.perf_counter() - counted, 6), None),
        ]
        columns = derive.drop(first_match_flag("pickup"), first_match_flag("dropoff"))
    total = round(time.perf_counter() - start, 6)
    new_history = append_run(spark, targets.runs, history, run_type, run_time, total, stages)
    rows = (
        spark.read.schema(columns.schema)
        .parquet(targets.output)
        .where(dates & (F.col(INGESTED_AT) == iso_utc_text(run_time)))
        .select(*columns.columns)
    )
    return RefreshResult(
        rows=rows,
        stages=stages,
        total_elapsed_seconds=total,
        history=new_history,
        summary=run_summary(new_history),
        comparison=compare_runs(new_history),
    )


def _indexed_dates(spark: SparkSession, trips: DataFrame, path: str) -> DataFrame:
    """``source_file, pickup_date``: the dates each file has trips of, kept at ``path``.

    Only files that the stored index lacks are read, and of them only the
    pickup times. A file without pickup times has one row with a null date.
    """
    indexed = read_or_empty(spark, path, "source_file string, pickup_date date")
    unknown = trips.join(indexed.select(SOURCE_FILE).distinct(), SOURCE_FILE, "left_anti").transform(parse_timestamps)
    dates = unknown.groupBy(SOURCE_FILE, pickup_date(PICKUP).alias(PICKUP_DATE)).agg(F.count(F.lit(1)).alias("n"))
    append_rows(dates.drop("n"), path)
    return read_or_empty(spark, path, "source_file string, pickup_date date")


def refresh_touched_dates(
    spark: SparkSession,
    trips: DataFrame,
    new_files: DataFrame,
    zones: DataFrame,
    history: DataFrame,
    targets: RefreshTargets,
    index: str,
    inbox: str,
    run_time: datetime,
    run_type: str = "incremental",
) -> DataFrame:
    """Refresh the pickup dates that ``new_files(filename)`` touch, and return the rows written.

    A date is touched when any row of a new file has it, before cleaning. The
    rows are those that a refresh of the whole inbox gives for these dates, since
    repeated trips have equal pickup times. An index of each file's dates, kept
    at ``index``, tells which files hold rows of touched dates, and only these are
    read. Every other date keeps its rows. A touched date on which no trip is
    left is emptied. Without new files nothing is written.
    """
    dates = _indexed_dates(spark, trips, index)
    is_new = new_files.select(F.col("filename").alias(SOURCE_FILE))
    touched = sorted(r[0] for r in dates.join(is_new, SOURCE_FILE, "left_semi").select(PICKUP_DATE).distinct().collect() if r[0])
    if not touched:
        empty = refresh_stages(trips.limit(0), zones, inbox, run_time)[-1]
        return spark.createDataFrame([], empty.schema)
    days = spark.createDataFrame([(d,) for d in touched], "__day date")
    files = dates.join(days, F.col(PICKUP_DATE) == F.col("__day"), "left_semi").select(SOURCE_FILE).distinct()
    held = trips.where(F.col(SOURCE_FILE).isin([r[0] for r in files.collect()]))
    on_days = held.join(F.broadcast(days), pickup_date(PICKUP) == F.col("__day"), "left_semi")
    result = run_measured_refresh(spark, on_days, zones, history, targets, inbox, run_time, run_type)
    left = {r[0] for r in result.rows.select(PICKUP_DATE).distinct().collect()}
    stale = partition_files(spark, targets.output, PICKUP_DATE).where(F.col(PICKUP_DATE).isin([str(d) for d in touched if d not in left]))
    for row in stale.select(F.regexp_extract("file", "^(.*)/", 1).alias("folder")).distinct().collect():
        result.rows.drop(PICKUP_DATE).limit(0).write.mode("overwrite").parquet(row["folder"])
    return result.rows


def _timed_stages(
    trips: DataFrame, zones: DataFrame, inbox: str, run_time: datetime, output: str
) -> list[StageRecord]:
    """Write and time each stage on its own, with its rows counted by the writing tasks.

    Each stage reads the table of the one before, so its time covers its own
    work only.
    """
    steps = [
        ("read_parquet", lambda df: df.drop(SOURCE_FILE) if SOURCE_FILE in df.columns else df),
        ("clean_and_dedup", clean_lenient),
        ("enrich_join", lambda df: join_zones_boroughs(df, zones)),
        ("derive_fields", lambda df: derive_fields(df, inbox, run_time)),
    ]
    folder = new_work_folder(trips.sparkSession, "timed-stages")
    records = []
    current = trips
    for name, step in steps:
        path, rows = os.path.join(folder, name), Observation(name)
        t0 = time.perf_counter()
        step(current).observe(rows, F.count(F.lit(1)).alias("rows")).write.parquet(path)
        records.append(StageRecord(name, round(time.perf_counter() - t0, 3), rows.get["rows"]))
        current = trips.sparkSession.read.parquet(path)
    t0 = time.perf_counter()
    _write(current, output)
    records.append(StageRecord("write_parquet", round(time.perf_counter() - t0, 3), None))
    return records


def stage_row_counts(stages: list[StageRecord], spark: SparkSession) -> DataFrame:
    """``ordinal, stage, row_count`` of a run's stage records."""
    return spark.createDataFrame(
        [(i + 1, s.stage, s.row_count) for i, s in enumerate(stages)],
        "ordinal int, stage string, row_count bigint",
    )
