"""The incremental load's strict trip rules.

Order matters and is kept: times are parsed and measures cast, rows with
missing times, non-positive measures or out-of-range zones are dropped, then
duplicates are removed per file, and only then are amount and speed tested.
Because the dedup key leaves out the amount, a refund that wins its group
removes the charge with it; that is the load's rule, not an accident here.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from farebox.columns import DROPOFF, DURATION_MINUTES, PICKUP, PICKUP_DATE
from farebox.functions.casts import cast_trip_measures
from farebox.functions.time import duration_minutes_rounded, pickup_date, to_wall_time
from farebox.operators.dedup import dedup_vendor_key
from farebox.operators.filters import (
    both_times_present,
    nonnegative_total,
    plausible_speed,
    positive_measures,
    zone_ids_in_range,
)
from farebox.operators.lineage import default_ingested_at, rows_of_files, select_available
from farebox.operators.lookup import join_zones
from farebox.plans.contract import accepted_files


def parse_timestamps(df: DataFrame) -> DataFrame:
    """Both trip times as ``timestamp_ntz``; stored timestamps pass through."""
    types = {f.name: f.dataType for f in df.schema.fields}
    return df.withColumns({c: to_wall_time(c, types[c]) for c in (PICKUP, DROPOFF) if c in types})


def cast_columns(df: DataFrame) -> DataFrame:
    """Passenger count and zone ids to int, distance to double, failures to null."""
    return cast_trip_measures(df)


def clean_and_deduplicate(df: DataFrame, per_file: bool = True) -> DataFrame:
    """Parse, cast, drop incomplete or out-of-range rows, then dedup per file."""
    cleaned = (
        df.transform(parse_timestamps)
        .transform(cast_columns)
        .where(both_times_present() & positive_measures() & zone_ids_in_range())
    )
    return dedup_vendor_key(cleaned, per_file=per_file)


def filter_impossible_trips(df: DataFrame) -> DataFrame:
    """Drop negative or missing totals and trips faster than 100 mph."""
    return df.where(nonnegative_total() & plausible_speed())


def enrich_with_zones(df: DataFrame, zones: DataFrame, run_time: datetime) -> DataFrame:
    """Zone names, rounded duration, pickup date and lineage, as the twelve output columns."""
    joined = join_zones(df, zones, with_borough=False)
    derived = joined.withColumns(
        {
            DURATION_MINUTES: duration_minutes_rounded(PICKUP, DROPOFF),
            PICKUP_DATE: pickup_date(PICKUP),
        }
    )
    return select_available(default_ingested_at(derived, run_time))


def rows_of_accepted_files(trips: DataFrame, listing: DataFrame) -> DataFrame:
    """Trip rows whose ``source_file`` is an inbox file the contract accepts.

    A left semi join against one row per accepted file; adaptive execution
    broadcasts the file list when it is small and shuffles it otherwise.
    """
    return rows_of_files(trips, accepted_files(listing))


def strict_rows(trips: DataFrame, listing: DataFrame) -> DataFrame:
    """Rows of accepted files through ``clean_and_deduplicate`` and ``filter_impossible_trips``."""
    return (
        rows_of_accepted_files(trips, listing)
        .transform(clean_and_deduplicate)
        .transform(filter_impossible_trips)
    )


def loaded_rows(
    trips: DataFrame, listing: DataFrame, zones: DataFrame, run_time: datetime
) -> DataFrame:
    """What the incremental load writes when every accepted inbox file is new."""
    return enrich_with_zones(strict_rows(trips, listing), zones, run_time)

