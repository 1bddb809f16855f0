"""Every job with a SQL statement of its result agrees with DuckDB at sf0.01."""

from __future__ import annotations

import math
import os
from datetime import datetime, timezone

import pytest

from farebox import jobs
from farebox import sql_equivalents as sql
from tests.conftest import duck, spark_bag, sql_bag

CASES = {
    "duration_seconds": (jobs.duration_seconds, sql.TRIP_DURATION_SECONDS),
    "average_speed": (jobs.average_speed, sql.TRIP_AVERAGE_SPEED),
    "duration_minutes_exact": (jobs.duration_minutes_exact, sql.TRIP_MINUTES_UNROUNDED),
    "duration_minutes_rounded": (jobs.duration_minutes_rounded, sql.TRIP_MINUTES_ROUNDED),
    "pickup_date": (jobs.pickup_date, sql.TRIP_PICKUP_DATES),
    "cast_columns": (jobs.cast_columns, sql.TRIPS_WITH_SAFE_CASTS),
    "parse_timestamps": (jobs.parse_timestamps, sql.TRIPS_WITH_WALL_TIMES),
    "filter_not_null": (jobs.filter_not_null, sql.TRIPS_WITH_BOTH_TIMES),
    "filter_positive": (jobs.filter_positive, sql.TRIPS_WITH_POSITIVE_MEASURES),
    "filter_id_range": (jobs.filter_id_range, sql.TRIPS_WITH_ZONES_IN_RANGE),
    "filter_nonnegative_total": (jobs.filter_nonnegative_total, sql.TRIPS_WITH_NONNEGATIVE_TOTAL),
    "filter_speed": (jobs.filter_speed, sql.TRIPS_AT_PLAUSIBLE_SPEED),
    "filter_lenient_measures": (jobs.filter_lenient_measures, sql.TRIPS_WITH_LENIENT_MEASURES),
    "filter_time_order": (jobs.filter_time_order, sql.TRIPS_IN_TIME_ORDER),
    "filter_impossible_trips": (jobs.filter_impossible_trips, sql.POSSIBLE_TRIPS),
    "dedup_vendor_key": (jobs.dedup_vendor_key, sql.ONE_TRIP_PER_VENDOR_KEY),
    "dedup_amount_key": (jobs.dedup_amount_key, sql.ONE_TRIP_PER_AMOUNT_KEY),
    "clean_and_deduplicate": (jobs.clean_and_deduplicate, sql.STRICTLY_CLEANED_TRIPS),
    "clean_lenient": (jobs.clean_lenient, sql.LENIENTLY_CLEANED_TRIPS),
    "join_zones": (jobs.join_zones, sql.TRIPS_WITH_ZONES),
    "join_zones_boroughs": (jobs.join_zones_boroughs, sql.TRIPS_WITH_ZONES_AND_BOROUGHS),
    "select_available": (jobs.select_available, sql.AVAILABLE_OUTPUT_COLUMNS),
    "scan_lookup": (jobs.scan_lookup, sql.ZONE_LOOKUP),
    "lookup_role_projection": (jobs.lookup_role_projection, sql.PICKUP_ROLE_LOOKUP),
    "list_inbox": (jobs.list_inbox, sql.INBOX_PARQUET_FILES),
    "validate_required_columns": (jobs.validate_required_columns, sql.FIRST_MISSING_COLUMNS),
    "validate_column_types": (jobs.validate_column_types, sql.FIRST_INVALID_TYPES),
    "inbox_schema_audit": (jobs.inbox_schema_audit, sql.INBOX_VERDICTS),
    "discover_new_files": (jobs.discover_new_files, sql.NEW_INBOX_FILES),
    "ledger_state": (jobs.ledger_state, sql.LEDGER_SUMMARY),
    "file_row_counts": (jobs.file_row_counts, sql.ACCEPTED_FILE_ROW_COUNTS),
    "order_new_files": (jobs.order_new_files, sql.LAST_PROCESSED_AFTER_LOAD),
    "scan_files": (jobs.scan_files, sql.ACCEPTED_FILE_ROWS),
    "scan_directory": (jobs.scan_directory, sql.INBOX_ROWS),
    "union_batches": (jobs.union_batches, sql.TWO_BATCHES_UNIONED),
    "quality_drop_report": (jobs.quality_drop_report, sql.STRICT_RULE_DROPS_PER_FILE),
    "strict_lenient_diff": (jobs.strict_lenient_diff, sql.STRICT_VS_LENIENT_PER_FILE),
    "rejection_history": (jobs.rejection_history, sql.REJECTION_RUNS_PER_FILE),
    "output_file_layout": (jobs.output_file_layout, sql.PARQUET_FILES_PER_PARTITION),
    "uncommitted_output": (jobs.uncommitted_output, sql.OUTPUT_WITHOUT_LEDGER_ENTRY),
    "trips_in_two_files": (jobs.trips_in_two_files, sql.TRIPS_SHARED_BY_TWO_FILES),
    "duplicate_trip_groups": (jobs.duplicate_trip_groups, sql.REPEATED_TRIP_GROUPS),
    "partitions_touched_by_batch": (jobs.partitions_touched_by_batch, sql.DATES_TOUCHED_BY_NEW_FILES),
    "lookup_key_audit": (jobs.lookup_key_audit, sql.LOOKUP_ID_ISSUES),
    "peak_hour_demand": (jobs.peak_hour_demand, sql.BUSIEST_HOUR_PER_ZONE),
    "high_value_trips": (jobs.high_value_trips, sql.STRICT_TRIPS_OF_AT_LEAST_100),
    "daily_borough_summary": (jobs.daily_borough_summary, sql.DAILY_BOROUGH_TOTALS),
    "zone_pair_daily_counts": (jobs.zone_pair_daily_counts, sql.DAILY_ZONE_PAIR_COUNTS),
    "ledger_commit_intervals": (jobs.ledger_commit_intervals, sql.COMMIT_GAPS),
    "ledger_drift_check": (jobs.ledger_drift_check, sql.LEDGER_DRIFT),
    "run_summary": (jobs.run_summary, sql.LATEST_RUN_STAGES),
    "latest_run_per_type": (jobs.latest_run_per_type, sql.LATEST_RUN_OF_EACH_TYPE),
    "compare_runs": (jobs.compare_runs, sql.INITIAL_VS_INCREMENTAL),
    "stage_time_trend": (jobs.stage_time_trend, sql.STAGE_TIMING_BY_TYPE),
    "run_throughput": (jobs.run_throughput, sql.READ_RATE_PER_RUN),
    "vendor_quality_report": (jobs.vendor_quality_report, sql.STRICT_RULE_DROPS_PER_VENDOR),
    "late_row_share": (jobs.late_row_share, sql.ROWS_OUTSIDE_MAIN_MONTH),
    "match_refunds": (jobs.match_refunds, sql.REFUNDS_AND_CHARGES),
    "vendor_delivery_gaps": (jobs.vendor_delivery_gaps, sql.HOURS_WITHOUT_TRIPS),
    "trips_under_way": (jobs.trips_under_way, sql.TRIPS_UNDER_WAY_PER_HOUR),
}

RUN_TIME = datetime(2026, 1, 15, 12, 0, 0, tzinfo=timezone.utc)
RUN_TIME_TEXT = "2026-01-15 12:00:00"


def _close(a: list, b: list) -> bool:
    if len(a) != len(b):
        return False
    for ra, rb in zip(a, b):
        for x, y in zip(ra, rb):
            if isinstance(x, float) and isinstance(y, float):
                if abs(x - y) > 1e-5 * max(1.0, abs(x)):
                    return False
            elif x != y:
                return False
    return True


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, sf001, con, name):
    job, statement = CASES[name]
    df = job(spark, sf001)
    columns, expected = sql_bag(con, statement)
    assert df.columns == columns
    assert _close(spark_bag(df), expected)


@pytest.fixture(scope="module")
def odd(data_root):
    """A small copy of the tables with extra nulls, repeated rows and repeated keys."""
    folder = os.path.join(data_root, "odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd tables next to the scale folders")
    return folder


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql_on_odd_rows(spark, odd, name):
    job, statement = CASES[name]
    columns, expected = sql_bag(duck(odd), statement)
    df = job(spark, odd)
    assert df.columns == columns
    assert _close(spark_bag(df), expected)


def test_incremental_load_matches_sql(spark, sf001, con, tmp_path):
    df = jobs.incremental_trip_load(spark, sf001, run_time=RUN_TIME, work_dir=str(tmp_path))
    columns, expected = sql_bag(con, sql.new_files_loaded_at(RUN_TIME_TEXT))
    assert df.columns == columns
    assert _close(spark_bag(df), expected)


def test_ledger_append_matches_sql(spark, sf001, con, tmp_path):
    df = jobs.ledger_append(spark, sf001, run_time=RUN_TIME, work_dir=str(tmp_path))
    columns, expected = sql_bag(con, sql.ledger_rows_at(RUN_TIME_TEXT))
    assert df.columns == columns
    assert spark_bag(df) == expected


def test_measured_refresh_matches_sql(spark, sf001, con, tmp_path):
    df = jobs.measured_refresh(spark, sf001, inbox="data/inbox", run_time=RUN_TIME, work_dir=str(tmp_path))
    columns, expected = sql_bag(con, sql.refreshed_trips_at("data/inbox", RUN_TIME_TEXT))
    assert df.columns == columns
    assert _close(spark_bag(df), expected)


STAMPED = {
    "enrich_with_zones": (lambda s, f: jobs.enrich_with_zones(s, f, RUN_TIME), sql.strict_trips_enriched_at(RUN_TIME_TEXT)),
    "derive_fields": (
        lambda s, f: jobs.derive_fields(s, f, inbox="data/inbox", run_time=RUN_TIME),
        sql.lenient_trips_derived_at("data/inbox", RUN_TIME_TEXT),
    ),
    "default_ingested_at": (lambda s, f: jobs.default_ingested_at(s, f, RUN_TIME), sql.trips_stamped_at(RUN_TIME_TEXT)),
    "add_lineage": (lambda s, f: jobs.add_lineage(s, f, RUN_TIME), sql.accepted_rows_stamped_at(RUN_TIME_TEXT)),
}


@pytest.mark.parametrize("name", sorted(STAMPED))
def test_stamped_job_matches_sql(spark, sf001, con, name):
    job, statement = STAMPED[name]
    df = job(spark, sf001)
    columns, expected = sql_bag(con, statement)
    assert df.columns == columns
    assert _close(spark_bag(df), expected)


def test_rejection_log_matches_sql(spark, sf001, con, tmp_path):
    df = jobs.rejection_log(spark, sf001, run_time=RUN_TIME, work_dir=str(tmp_path))
    columns, expected = sql_bag(con, sql.rejections_at(RUN_TIME_TEXT))
    assert df.columns == columns
    assert spark_bag(df) == expected


def test_distinct_routes_within_five_percent(spark, sf001, con):
    estimates = {r["pickup_date"]: (r["trips"], r["routes"]) for r in jobs.approx_distinct_routes(spark, sf001).collect()}
    exact = dict(
        (d, (n, k))
        for d, n, k in con.execute(
            "SELECT pickup_date, count(*), count(DISTINCT (PULocationID, DOLocationID)) "
            f"FROM ({sql.LOADED_TRIPS}) GROUP BY ALL"
        ).fetchall()
    )
    assert set(estimates) == set(exact)
    for day, (trips, routes) in estimates.items():
        assert trips == exact[day][0]
        assert abs(routes - exact[day][1]) <= 0.05 * exact[day][1]


def test_duration_quantiles_are_actual_values_of_near_rank(spark, sf001, con):
    got = jobs.approx_duration_quantiles(spark, sf001).collect()
    con.execute(
        "CREATE OR REPLACE TEMP TABLE durations AS SELECT PULocationID, trip_duration_minutes AS m "
        f"FROM ({sql.LOADED_TRIPS}) WHERE trip_duration_minutes IS NOT NULL"
    )
    for r in got:
        n = con.execute("SELECT count(*) FROM durations WHERE PULocationID = ?", [r["PULocationID"]]).fetchall()[0][0]
        assert r["trips"] == n
        for q, value in ((0.5, r["p50_minutes"]), (0.9, r["p90_minutes"])):
            below, upto = con.execute(
                "SELECT count(*) FILTER (WHERE m < ?), count(*) FILTER (WHERE m <= ?) FROM durations WHERE PULocationID = ?",
                [value, value, r["PULocationID"]],
            ).fetchall()[0]
            assert upto > below, "the estimate must be one of the zone's durations"
            target = math.ceil(q * n)
            assert below + 1 - 0.01 * n <= target <= upto + 0.01 * n
