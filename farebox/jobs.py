"""Runnable jobs: each takes a session and the folder holding the tables.

Every job reads what it needs from the table layout of
``farebox.sources.tables`` (``trip_records``, ``inbox_files``, ``taxi_zones``,
``load_ledger``, ``run_log``) and returns a DataFrame. Jobs that write put
their tables in a new folder under the session's checkpoint folder unless a
``work_dir`` is given. ``run_time`` is the load time stamped on rows and
ledger entries; it defaults to the current UTC time.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.columns import DISTANCE, DROPOFF, PICKUP, REFRESH_STAGES, REJECTIONS_SCHEMA_DDL, RUNS_SCHEMA_DDL
from farebox.functions import time as tfn
from farebox.operators import dedup, filters, lineage, lookup
from farebox.operators.ordering import with_global_ordinal
from farebox.operators.union import union_batches as _union
from farebox.plans import audits, contract, current_trips, demand, fares, ledger, lenient, load, refresh, reports, rolling, runs, strict
from farebox.sources.sinks import append_rows, read_or_empty
from farebox.sources.tables import read_table, read_trip_table
from farebox.sources.workspace import new_work_folder

# Name the measured refresh records as its source when none is given.
DEFAULT_INBOX = "inbox"


def _now() -> datetime:
    return datetime.now(timezone.utc).replace(microsecond=0)


def _trips(spark: SparkSession, folder: str) -> DataFrame:
    return read_trip_table(spark, folder)


def _listing(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "inbox_files")


def _zones(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "taxi_zones")


def _ledger(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "load_ledger")


def _runs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "run_log")


def _load_targets(spark: SparkSession, work_dir: str | None, label: str) -> load.LoadTargets:
    base = work_dir or new_work_folder(spark, label)
    return load.LoadTargets(
        output=os.path.join(base, "trips"),
        ledger=os.path.join(base, "ledger"),
        rejections=os.path.join(base, "rejections"),
    )


def _refresh_targets(spark: SparkSession, work_dir: str | None, label: str) -> refresh.RefreshTargets:
    base = work_dir or new_work_folder(spark, label)
    return refresh.RefreshTargets(output=os.path.join(base, "trips"), runs=os.path.join(base, "runs"))


# ---- column functions on every trip row ---------------------------------


def duration_seconds(spark: SparkSession, folder: str) -> DataFrame:
    """Each trip with its whole-second duration."""
    return _trips(spark, folder).withColumn("duration_seconds", tfn.duration_seconds(PICKUP, DROPOFF))


def average_speed(spark: SparkSession, folder: str) -> DataFrame:
    """Each trip with its duration in hours and average miles per hour."""
    hours = tfn.duration_hours(PICKUP, DROPOFF)
    return _trips(spark, folder).withColumns(
        {"duration_hours": hours, "avg_mph": tfn.average_mph(DISTANCE, hours)}
    )


def duration_minutes_exact(spark: SparkSession, folder: str) -> DataFrame:
    """Each trip with its unrounded duration in minutes, as the refresh writes it."""
    return _trips(spark, folder).withColumn(
        "trip_duration_minutes", tfn.duration_minutes_exact(PICKUP, DROPOFF)
    )


def duration_minutes_rounded(spark: SparkSession, folder: str) -> DataFrame:
    """Each trip with its duration in minutes to two places, as the load writes it."""
    return _trips(spark, folder).withColumn(
        "trip_duration_minutes", tfn.duration_minutes_rounded(PICKUP, DROPOFF)
    )


def pickup_date(spark: SparkSession, folder: str) -> DataFrame:
    """Each trip with the calendar date of its pickup."""
    return _trips(spark, folder).withColumn("pickup_date", tfn.pickup_date(PICKUP))


def cast_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Trips with passenger count and zone ids as int and distance as double."""
    return strict.cast_columns(_trips(spark, folder))


def parse_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    """Trips with both times as zone-less timestamps."""
    return strict.parse_timestamps(_trips(spark, folder))


# ---- filters -------------------------------------------------------------


def filter_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Trips with both pickup and dropoff times."""
    return filters.filter_not_null(_trips(spark, folder))


def filter_positive(spark: SparkSession, folder: str) -> DataFrame:
    """Trips with a positive passenger count and a positive distance (NaN distance passes)."""
    return filters.filter_positive(_trips(spark, folder))


def filter_id_range(spark: SparkSession, folder: str) -> DataFrame:
    """Trips whose two zone ids lie in the fixed range 1 to 263."""
    return filters.filter_id_range(_trips(spark, folder))


def filter_nonnegative_total(spark: SparkSession, folder: str) -> DataFrame:
    """Trips whose total amount is present and not negative."""
    return filters.filter_nonnegative_total(_trips(spark, folder))


def filter_speed(spark: SparkSession, folder: str) -> DataFrame:
    """Trips at most 100 mph on average; trips with a non-positive duration are exempt."""
    return filters.filter_speed(_trips(spark, folder))


def filter_lenient_measures(spark: SparkSession, folder: str) -> DataFrame:
    """The refresh's rule: passengers present and positive, distance present and not negative."""
    return filters.filter_lenient_measures(_trips(spark, folder))


def filter_time_order(spark: SparkSession, folder: str) -> DataFrame:
    """Trips whose dropoff is not before their pickup."""
    return filters.filter_time_order(_trips(spark, folder))


def filter_impossible_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Trips that pass both the total and the speed rule; columns unchanged."""
    return strict.filter_impossible_trips(_trips(spark, folder))


# ---- deduplication and cleaning ------------------------------------------


def dedup_vendor_key(spark: SparkSession, folder: str) -> DataFrame:
    """One trip per file, vendor, pickup time and zone pair; the greatest total survives."""
    return dedup.dedup_vendor_key(_trips(spark, folder))


def dedup_amount_key(spark: SparkSession, folder: str) -> DataFrame:
    """One trip per both times, zone pair and total, across all files."""
    return dedup.dedup_amount_key(_trips(spark, folder))


def clean_and_deduplicate(spark: SparkSession, folder: str) -> DataFrame:
    """The strict load rules up to and including the per-file dedup."""
    return strict.clean_and_deduplicate(_trips(spark, folder))


def clean_lenient(spark: SparkSession, folder: str) -> DataFrame:
    """The refresh's lenient rules, then the dedup across all files."""
    return lenient.clean_lenient(_trips(spark, folder))


# ---- lookup and output shape ---------------------------------------------


def scan_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """The zone lookup as stored."""
    return _zones(spark, folder)


def lookup_role_projection(spark: SparkSession, folder: str, role: str = "pickup") -> DataFrame:
    """The zone lookup renamed for the pickup (or dropoff) role."""
    return lookup.lookup_role_projection(_zones(spark, folder), role)


def join_zones(spark: SparkSession, folder: str) -> DataFrame:
    """Trips with pickup and dropoff zone names, unmatched trips kept."""
    return lookup.join_zones(_trips(spark, folder), _zones(spark, folder))


def join_zones_boroughs(spark: SparkSession, folder: str) -> DataFrame:
    """Trips with pickup and dropoff zone and borough names, unmatched trips kept."""
    return lookup.join_zones_boroughs(_trips(spark, folder), _zones(spark, folder))


def enrich_with_zones(spark: SparkSession, folder: str, run_time: datetime | None = None) -> DataFrame:
    """Strictly cleaned trips as the load's twelve output columns."""
    cleaned = strict.filter_impossible_trips(strict.clean_and_deduplicate(_trips(spark, folder)))
    return strict.enrich_with_zones(cleaned, _zones(spark, folder), run_time or _now())


def derive_fields(
    spark: SparkSession, folder: str, inbox: str = DEFAULT_INBOX, run_time: datetime | None = None
) -> DataFrame:
    """Leniently cleaned, zone-joined trips with the refresh's derived columns."""
    trips = _trips(spark, folder)
    joined = lookup.join_zones_boroughs(lenient.clean_lenient(trips), _zones(spark, folder))
    return lenient.derive_fields(joined.drop("source_file"), inbox, run_time or _now())


def select_available(spark: SparkSession, folder: str) -> DataFrame:
    """The load's output columns that the trip table has, in output order."""
    return lineage.select_available(_trips(spark, folder))


def default_ingested_at(spark: SparkSession, folder: str, run_time: datetime | None = None) -> DataFrame:
    """Trips with a load time added, since the table carries none."""
    return lineage.default_ingested_at(_trips(spark, folder), run_time or _now())


def add_lineage(spark: SparkSession, folder: str, run_time: datetime | None = None) -> DataFrame:
    """Scanned rows of accepted files tagged with their file name and the load time."""
    return lineage.add_lineage(scan_files(spark, folder), run_time or _now())


# ---- inbox, contract and ledger ------------------------------------------


def list_inbox(spark: SparkSession, folder: str) -> DataFrame:
    """The Parquet files directly in the inbox, without markers, empty files or subfolders."""
    return ledger.list_inbox(_listing(spark, folder))


def validate_required_columns(spark: SparkSession, folder: str) -> DataFrame:
    """For each readable inbox file, the first required column its footer lacks."""
    return contract.validate_required_columns(_listing(spark, folder))


def validate_column_types(spark: SparkSession, folder: str) -> DataFrame:
    """For each readable inbox file with one, the first contract column of a wrong type."""
    return contract.validate_column_types(_listing(spark, folder))


def inbox_schema_audit(
    spark: SparkSession, folder: str, run_time: datetime | None = None, work_dir: str | None = None
) -> DataFrame:
    """Verdict and first failing reason of every inbox file; rejections are logged."""
    audit = contract.inbox_schema_audit(_listing(spark, folder))
    targets = _load_targets(spark, work_dir, "schema-audit")
    append_rows(ledger.rejection_rows(audit, run_time or _now()), targets.rejections)
    return audit


def discover_new_files(spark: SparkSession, folder: str) -> DataFrame:
    """Inbox files not yet in the ledger, numbered in name order."""
    return ledger.discover_new_files(_listing(spark, folder), _ledger(spark, folder))


def ledger_state(spark: SparkSession, folder: str) -> DataFrame:
    """Files processed, the last processed file and the last update time."""
    return ledger.ledger_state(_ledger(spark, folder))


def file_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows of every accepted inbox file, new or not."""
    return reports.accepted_file_row_counts(_trips(spark, folder), _listing(spark, folder))


def order_new_files(spark: SparkSession, folder: str) -> DataFrame:
    """The ledger's last processed file after loading the accepted new files."""
    listing = _listing(spark, folder)
    book = _ledger(spark, folder)
    accepted_new = contract.accepted_files(listing).join(
        ledger.new_files(listing, book), "filename", "left_semi"
    )
    return ledger.last_processed_after(accepted_new, book)


def rejection_log(
    spark: SparkSession, folder: str, run_time: datetime | None = None, work_dir: str | None = None
) -> DataFrame:
    """Rejections one load run appends; returns the rows it appended."""
    run_time = run_time or _now()
    audit = load.audit_new_files(_listing(spark, folder), _ledger(spark, folder))
    targets = _load_targets(spark, work_dir, "rejections")
    append_rows(ledger.rejection_rows(audit, run_time), targets.rejections)
    logged = read_or_empty(spark, targets.rejections, REJECTIONS_SCHEMA_DDL)
    return logged.where(F.col("timestamp") == tfn.utc_instant(run_time))


def ledger_append(
    spark: SparkSession, folder: str, run_time: datetime | None = None, work_dir: str | None = None
) -> DataFrame:
    """Ledger rows one load run commits, after writing its data."""
    targets = _load_targets(spark, work_dir, "ledger-append")
    run_time = run_time or _now()
    load.run_incremental_load(
        spark,
        _trips(spark, folder),
        _listing(spark, folder),
        _zones(spark, folder),
        _ledger(spark, folder).unionByName(load.read_ledger(spark, targets.ledger)),
        targets,
        run_time,
    )
    committed = load.read_ledger(spark, targets.ledger)
    return committed.where(F.col("processed_at") == tfn.utc_instant(run_time))


def ledger_commit_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger commits in time order with the gap since the previous one and the load rate."""
    return ledger.ledger_commit_intervals(_ledger(spark, folder))


def ledger_drift_check(spark: SparkSession, folder: str) -> DataFrame:
    """Each ledger file against the inbox now: missing, changed, committed twice or ok."""
    counts = reports.accepted_file_row_counts(_trips(spark, folder), _listing(spark, folder))
    return ledger.ledger_drift_check(_ledger(spark, folder), counts)


# ---- scans and union -----------------------------------------------------


def scan_files(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the accepted inbox files."""
    return strict.rows_of_accepted_files(_trips(spark, folder), _listing(spark, folder))


def scan_directory(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of every Parquet file directly in the inbox, with no schema gate."""
    return lineage.rows_of_files(_trips(spark, folder), ledger.list_inbox(_listing(spark, folder)))


def union_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted files split in two batches by name, the second missing two columns, unioned.

    With an odd number of files the middle one belongs to the second batch.
    """
    listing = _listing(spark, folder)
    names = contract.accepted_files(listing)
    files = names.count()
    halves = with_global_ordinal(names, ["filename"]).select(
        "filename", (F.col("ordinal") * 2 <= F.lit(files)).alias("first_half")
    )
    rows = scan_files(spark, folder).join(
        halves.withColumnRenamed("filename", "source_file"), "source_file"
    )
    first = rows.where("first_half").drop("first_half").select(*_trips(spark, folder).columns)
    second = rows.where("NOT first_half").drop("first_half", "tip_amount", "RatecodeID")
    return _union(first, second)


# ---- pipelines -----------------------------------------------------------


def incremental_trip_load(
    spark: SparkSession, folder: str, run_time: datetime | None = None, work_dir: str | None = None
) -> DataFrame:
    """Load the new, valid inbox files once; return the rows this run wrote."""
    targets = _load_targets(spark, work_dir, "incremental-load")
    return load.run_incremental_load(
        spark,
        _trips(spark, folder),
        _listing(spark, folder),
        _zones(spark, folder),
        _ledger(spark, folder).unionByName(load.read_ledger(spark, targets.ledger)),
        targets,
        run_time or _now(),
    )


def sink_append(
    spark: SparkSession, folder: str, run_time: datetime | None = None, work_dir: str | None = None
) -> DataFrame:
    """Write a load's rows to the output and read the whole output back."""
    targets = _load_targets(spark, work_dir, "sink-append")
    load.run_incremental_load(
        spark,
        _trips(spark, folder),
        _listing(spark, folder),
        _zones(spark, folder),
        _ledger(spark, folder).unionByName(load.read_ledger(spark, targets.ledger)),
        targets,
        run_time or _now(),
    )
    return load.read_output(spark, targets)


def _refresh(
    spark: SparkSession,
    folder: str,
    run_time: datetime | None,
    work_dir: str | None,
    label: str,
    run_type: str = "initial",
    inbox: str = DEFAULT_INBOX,
    time_stages: bool = False,
) -> tuple[refresh.RefreshResult, refresh.RefreshTargets]:
    targets = _refresh_targets(spark, work_dir, label)
    result = refresh.run_measured_refresh(
        spark,
        read_table(spark, folder, "trip_records"),
        _zones(spark, folder),
        _runs(spark, folder).unionByName(read_or_empty(spark, targets.runs, RUNS_SCHEMA_DDL)),
        targets,
        inbox,
        run_time or _now(),
        run_type=run_type,
        time_stages=time_stages,
    )
    return result, targets


def measured_refresh(
    spark: SparkSession,
    folder: str,
    run_type: str = "initial",
    inbox: str = DEFAULT_INBOX,
    run_time: datetime | None = None,
    work_dir: str | None = None,
) -> DataFrame:
    """Rebuild enriched trips from the whole inbox; return the rows this run wrote."""
    result, _ = _refresh(spark, folder, run_time, work_dir, "measured-refresh", run_type, inbox)
    return result.rows


def sink_partition_overwrite(
    spark: SparkSession, folder: str, run_time: datetime | None = None, work_dir: str | None = None
) -> DataFrame:
    """Write a refresh by pickup date and read the whole output back."""
    result, targets = _refresh(spark, folder, run_time, work_dir, "partition-overwrite")
    return spark.read.schema(result.rows.schema).parquet(targets.output).select(*result.rows.columns)


def stage_row_counts(spark: SparkSession, folder: str, run_time: datetime | None = None) -> DataFrame:
    """Row counts after each stage of a refresh, taken with its one partitioned write."""
    result, _ = _refresh(spark, folder, run_time, None, "stage-counts")
    return refresh.stage_row_counts(result.stages, spark)


def stage_elapsed_timing(spark: SparkSession, folder: str, run_time: datetime | None = None) -> DataFrame:
    """Wall time and rows of each refresh stage, each materialised and timed alone."""
    result, _ = _refresh(spark, folder, run_time, None, "stage-timing", time_stages=True)
    return spark.createDataFrame(
        [(i + 1, s.stage, s.elapsed_seconds, s.row_count) for i, s in enumerate(result.stages)],
        "ordinal int, stage string, elapsed_seconds double, row_count bigint",
    )


# ---- run history ---------------------------------------------------------


def run_log_append(
    spark: SparkSession,
    folder: str,
    run_type: str = "initial",
    run_time: datetime | None = None,
    total_elapsed_seconds: float = 0.0,
    stages: Sequence[runs.StageRecord] | None = None,
    work_dir: str | None = None,
) -> DataFrame:
    """The run history after appending one run (by default the five refresh stages, untimed)."""
    records = stages if stages is not None else [runs.StageRecord(s, None) for s in REFRESH_STAGES]
    path = os.path.join(work_dir or new_work_folder(spark, "run-log"), "runs")
    history = _runs(spark, folder).unionByName(read_or_empty(spark, path, RUNS_SCHEMA_DDL))
    return runs.append_run(
        spark, path, history, run_type, run_time or _now(), total_elapsed_seconds, records
    )


def run_summary(spark: SparkSession, folder: str, run_seq: int | None = None) -> DataFrame:
    """The latest run's stages in order, then its wall time as a TOTAL row."""
    return runs.run_summary(_runs(spark, folder), run_seq)


def compare_runs(spark: SparkSession, folder: str) -> DataFrame:
    """The latest initial and incremental runs side by side, per stage and in total."""
    return runs.compare_runs(_runs(spark, folder))


def latest_run_per_type(spark: SparkSession, folder: str) -> DataFrame:
    """The last appended run of each run type."""
    return runs.latest_run_per_type(_runs(spark, folder))


def stage_time_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Stage timings and row counts per run type and stage over the whole history."""
    return runs.stage_time_trend(_runs(spark, folder))


def run_throughput(spark: SparkSession, folder: str) -> DataFrame:
    """Rows read by each run and its read rate per wall-clock second."""
    return runs.run_throughput(_runs(spark, folder))


# ---- reports -------------------------------------------------------------


def quality_drop_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per accepted file: raw rows, rows each strict rule removes in order, rows kept."""
    return reports.quality_drop_report(_trips(spark, folder), _listing(spark, folder))


def vendor_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per vendor over the accepted files: raw rows, rows each strict rule removes, rows kept."""
    return reports.vendor_quality_report(_trips(spark, folder), _listing(spark, folder))


def late_row_share(spark: SparkSession, folder: str) -> DataFrame:
    """Per accepted file: its main pickup month and the rows that fall before or after it."""
    return reports.late_row_share(_trips(spark, folder), _listing(spark, folder))


def strict_lenient_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Per source file: trips the strict and the lenient rules keep, and the difference."""
    return reports.strict_lenient_diff(_trips(spark, folder), _listing(spark, folder))


def duplicate_trip_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated trips in a file: copies, distinct totals, refunds and exact copies."""
    return reports.duplicate_trip_groups(_trips(spark, folder))


def partitions_touched_by_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Pickup dates the new accepted files would write to, with raw rows per date."""
    return reports.partitions_touched_by_batch(
        _trips(spark, folder), _listing(spark, folder), _ledger(spark, folder)
    )


def lookup_key_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Zone ids missing from the lookup, repeated in it, or outside the load's range."""
    return reports.lookup_key_audit(_trips(spark, folder), _zones(spark, folder))


def peak_hour_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Each pickup zone's busiest hour of day among the strictly cleaned trips."""
    return reports.peak_hour_demand(_trips(spark, folder), _listing(spark, folder))


# Threshold used when the caller gives none, in dollars.
DEFAULT_HIGH_VALUE_THRESHOLD = 100.0


def high_value_trips(
    spark: SparkSession, folder: str, threshold: float = DEFAULT_HIGH_VALUE_THRESHOLD
) -> DataFrame:
    """Strictly cleaned trips whose total reaches ``threshold`` dollars."""
    return reports.high_value_trips(_trips(spark, folder), _listing(spark, folder), threshold)


def _loaded_inputs(spark: SparkSession, folder: str):
    return _trips(spark, folder), _listing(spark, folder), _zones(spark, folder), _now()


def daily_borough_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Loaded trips per pickup date and pickup borough: count, mean distance, mean minutes."""
    return reports.daily_borough_summary(_trips(spark, folder), _listing(spark, folder), _zones(spark, folder))


def zone_pair_daily_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Loaded trips per pickup date and zone pair, with the number of files they came from."""
    return reports.zone_pair_daily_counts(*_loaded_inputs(spark, folder))


def approx_duration_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile duration per pickup zone of the loaded trips."""
    return reports.approx_duration_quantiles(*_loaded_inputs(spark, folder))


def approx_distinct_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Loaded trips per pickup date and an estimate of the distinct zone pairs driven."""
    return reports.approx_distinct_routes(*_loaded_inputs(spark, folder))


def compare_fresh_runs(spark: SparkSession, folder: str, run_time: datetime | None = None) -> DataFrame:
    """Measured times of an initial and an incremental refresh, run one after the other, side by side."""
    targets = _refresh_targets(spark, None, "fresh-runs")
    for run_type in runs.COMPARED_TYPES:
        result = refresh.run_measured_refresh(
            spark,
            read_table(spark, folder, "trip_records"),
            _zones(spark, folder),
            read_or_empty(spark, targets.runs, RUNS_SCHEMA_DDL),
            targets,
            DEFAULT_INBOX,
            run_time or _now(),
            run_type=run_type,
        )
    return result.comparison


# ---- audits of the deliveries ----------------------------------------------


def quarantine_dropped_trips(spark: SparkSession, folder: str, work_dir: str | None = None) -> DataFrame:
    """Raw trips that the strict rules drop, each with the rule it failed, written to a table of their own."""
    path = os.path.join(work_dir or new_work_folder(spark, "quarantine"), "dropped")
    audits.dropped_trips(_trips(spark, folder), _listing(spark, folder)).write.parquet(path)
    return spark.read.parquet(path)


def match_refunds(spark: SparkSession, folder: str) -> DataFrame:
    """Refunds with the charges they take back, whichever files hold them."""
    return audits.match_refunds(_trips(spark, folder), _listing(spark, folder))


def vendor_delivery_gaps(spark: SparkSession, folder: str, min_hours: float = 1.0) -> DataFrame:
    """Spans of more than ``min_hours`` in which a vendor delivered no trip."""
    return audits.vendor_delivery_gaps(_trips(spark, folder), _listing(spark, folder), min_hours)


def trips_under_way(spark: SparkSession, folder: str) -> DataFrame:
    """Trips under way per pickup zone and hour, and the most at one moment."""
    return demand.trips_under_way(strict.strict_rows(_trips(spark, folder), _listing(spark, folder)))


def expected_fares(spark: SparkSession, folder: str) -> DataFrame:
    """Each strictly cleaned trip with its fare and the usual fare of comparable trips."""
    return fares.expected_fares(strict.strict_rows(_trips(spark, folder), _listing(spark, folder)))


# ---- keeping the outputs up to date ----------------------------------------


def merge_trip_corrections(
    spark: SparkSession, folder: str, run_time: datetime | None = None, work_dir: str | None = None
) -> DataFrame:
    """Merge new files into the table of current trips, where the latest delivery of a trip counts; return the table."""
    base = work_dir or new_work_folder(spark, "current-trips")
    targets = current_trips.MergeTargets(*(os.path.join(base, t) for t in ("trips", "journal", "ledger", "rejections")))
    return current_trips.merge_new_files(
        spark,
        _trips(spark, folder),
        _listing(spark, folder),
        _ledger(spark, folder).unionByName(load.read_ledger(spark, targets.ledger)),
        targets,
        run_time or _now(),
    )


def rolling_route_summary(spark: SparkSession, folder: str, days: int = 28, work_dir: str | None = None) -> DataFrame:
    """Trips, routes and median minutes of the last ``days`` at each date, from summaries stored per file."""
    path = os.path.join(work_dir or new_work_folder(spark, "summaries"), "summaries")
    listing = _listing(spark, folder)
    rows = strict.loaded_rows(_trips(spark, folder), listing, _zones(spark, folder), _now())
    rolling.store_summaries(rows, contract.accepted_files(listing), path)
    return rolling.rolling_route_summary(spark, path, days)


def reload_changed_files(
    spark: SparkSession, folder: str, run_time: datetime | None = None, work_dir: str | None = None
) -> DataFrame:
    """Load files again that were rewritten since their last commit; return the rows that replace their old ones."""
    targets = _load_targets(spark, work_dir, "reload")
    return load.reload_changed_files(
        spark,
        _trips(spark, folder),
        _listing(spark, folder),
        _zones(spark, folder),
        _ledger(spark, folder).unionByName(load.read_ledger(spark, targets.ledger)),
        read_table(spark, folder, "file_checksums"),
        targets,
        run_time or _now(),
    )


def refresh_touched_dates(
    spark: SparkSession,
    folder: str,
    run_type: str = "incremental",
    inbox: str = DEFAULT_INBOX,
    run_time: datetime | None = None,
    work_dir: str | None = None,
) -> DataFrame:
    """Rebuild the pickup dates that new files touch; return the rows written."""
    base = work_dir or new_work_folder(spark, "touched-dates")
    targets = refresh.RefreshTargets(output=os.path.join(base, "trips"), runs=os.path.join(base, "runs"))
    return refresh.refresh_touched_dates(
        spark,
        _trips(spark, folder),
        ledger.new_files(_listing(spark, folder), _ledger(spark, folder)),
        _zones(spark, folder),
        _runs(spark, folder).unionByName(read_or_empty(spark, targets.runs, RUNS_SCHEMA_DDL)),
        targets,
        os.path.join(base, "file-dates"),
        inbox,
        run_time or _now(),
        run_type,
    )


# ---- state of the outputs --------------------------------------------------


def rejection_history(spark: SparkSession, folder: str) -> DataFrame:
    """How often, when and why each rejected file was rejected."""
    return reports.rejection_history(read_table(spark, folder, "load_rejections"))


def output_file_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Parquet files and bytes of each output partition."""
    return reports.output_file_layout(read_table(spark, folder, "output_files"))


def uncommitted_output(spark: SparkSession, folder: str) -> DataFrame:
    """Data files in the load's output that no ledger entry covers."""
    return reports.uncommitted_output(read_table(spark, folder, "output_files"), _ledger(spark, folder))


def trips_in_two_files(spark: SparkSession, folder: str) -> DataFrame:
    """Trips that two accepted inbox files both deliver, per pair of files."""
    return reports.trips_in_two_files(_trips(spark, folder), _listing(spark, folder))
