"""Reports over the inbox, the trips and the lookup.

All of them aggregate with Spark's two-phase (partial, then final)
aggregation, so a hot key - one file, zone or date holding a large share of
the rows - is reduced on the map side before it is shuffled.
"""

from __future__ import annotations

from datetime import datetime

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.columns import (
    DISTANCE,
    DO_ID,
    DROPOFF,
    DURATION_MINUTES,
    MAX_ZONE_ID,
    MIN_ZONE_ID,
    PICKUP,
    PICKUP_DATE,
    PU_ID,
    SOURCE_FILE,
    TOTAL,
)
from farebox.functions.time import duration_minutes_rounded, pickup_date
from farebox.operators.dedup import VENDOR_KEY, dedup_vendor_key
from farebox.operators.lineage import rows_of_files
from farebox.operators.filters import (
    both_times_present,
    nonnegative_total,
    plausible_speed,
    positive_measures,
    zone_ids_in_range,
)
from farebox.operators.lookup import join_zones_boroughs
from farebox.plans.contract import accepted_files
from farebox.plans.lenient import clean_lenient
from farebox.plans.ledger import file_row_counts, new_files
from farebox.plans.strict import (
    cast_columns,
    loaded_rows,
    parse_timestamps,
    rows_of_accepted_files,
    strict_rows,
)

def _count_or_zero(name: str):
    return F.coalesce(F.col(name), F.lit(0)).cast("bigint")


# Strict load steps in the order they remove rows.
DROP_STEPS = ["null_time", "not_positive", "out_of_range", "duplicate", "negative_total", "too_fast"]


def _strict_step_counts(rows: DataFrame, by: str) -> DataFrame:
    """Per value of ``by``: rows first removed by each strict step, and rows kept.

    ``rows`` are raw trip rows; ``by`` must be constant within a dedup group
    (the file or the vendor), so survivors can be credited to it. Output
    columns: ``by``, then one count per step (null when zero) and
    ``passing``, the rows that reached the dedup.
    """
    staged = rows.transform(parse_timestamps).transform(cast_columns).withColumn(
        "step",
        F.when(~both_times_present(), "null_time")
        .when(~F.coalesce(positive_measures(), F.lit(False)), "not_positive")
        .when(~F.coalesce(zone_ids_in_range(), F.lit(False)), "out_of_range"),
    )
    passing = staged.where(F.col("step").isNull()).drop("step")
    late_step = (
        F.when(~F.coalesce(nonnegative_total(), F.lit(False)), "negative_total")
        .when(~F.coalesce(plausible_speed(), F.lit(False)), "too_fast")
        .otherwise("kept")
    )
    survivors = dedup_vendor_key(passing).select(by, late_step.alias("step"))
    # Early drops and the rows reaching the dedup come from one pass that
    # reads only the tested columns; the dedup branch reads whole rows.
    early = staged.select(by, F.coalesce("step", F.lit("passing")).alias("step"))
    return (
        early.unionByName(survivors)
        .groupBy(by)
        .pivot("step", DROP_STEPS[:3] + ["negative_total", "too_fast", "kept", "passing"])
        .count()
    )


def _drop_columns() -> list:
    n = _count_or_zero
    early = n("null_time") + n("not_positive") + n("out_of_range")
    return [
        (early + n("passing")).alias("raw_rows"),
        n("null_time").alias("null_time"),
        n("not_positive").alias("not_positive"),
        n("out_of_range").alias("out_of_range"),
        (n("passing") - n("negative_total") - n("too_fast") - n("kept")).alias("duplicate"),
        n("negative_total").alias("negative_total"),
        n("too_fast").alias("too_fast"),
        n("kept").alias("kept"),
    ]


def quality_drop_report(trips: DataFrame, listing: DataFrame) -> DataFrame:
    """Per accepted file: raw rows, rows first removed by each strict step, rows kept.

    Files without rows appear with zeros.
    """
    counts = _strict_step_counts(rows_of_accepted_files(trips, listing), SOURCE_FILE)
    files = accepted_files(listing).withColumnRenamed("filename", SOURCE_FILE)
    return files.join(counts, SOURCE_FILE, "left").select(SOURCE_FILE, *_drop_columns())


def vendor_quality_report(trips: DataFrame, listing: DataFrame) -> DataFrame:
    """Per vendor code over the accepted files: raw rows, rows each strict step removes, rows kept.

    A null vendor is its own row. The vendor is part of the dedup key, so
    every duplicate is credited to the vendor of its group.
    """
    counts = _strict_step_counts(rows_of_accepted_files(trips, listing), "VendorID")
    return counts.select("VendorID", *_drop_columns())


def late_row_share(trips: DataFrame, listing: DataFrame) -> DataFrame:
    """Per accepted file: its main pickup month and the rows before and after it.

    The main month is the calendar month holding most of the file's rows
    with a pickup time (ties go to the earlier month). Rows before it are
    late deliveries, which widen the set of dates a date overwrite touches.
    A file without any pickup time has no main month, no rows and no share.
    """
    rows = rows_of_accepted_files(trips, listing).transform(parse_timestamps)
    months = (
        rows.where(F.col(PICKUP).isNotNull())
        .groupBy(SOURCE_FILE, F.trunc(F.to_date(PICKUP), "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    main = months.groupBy(SOURCE_FILE).agg(
        F.max_by("month", F.struct("n", F.datediff(F.lit("9999-12-31").cast("date"), "month"))).alias(
            "main_month"
        )
    )
    per_file = months.join(main, SOURCE_FILE).groupBy(SOURCE_FILE, "main_month").agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.sum(F.when(F.col("month") < F.col("main_month"), F.col("n")).otherwise(0)).cast("bigint").alias(
            "late_rows"
        ),
        F.sum(F.when(F.col("month") > F.col("main_month"), F.col("n")).otherwise(0)).cast("bigint").alias(
            "future_rows"
        ),
    )
    files = accepted_files(listing).select(F.col("filename").alias(SOURCE_FILE))
    return (
        files.join(per_file, SOURCE_FILE, "left")
        .fillna(0, ["rows", "late_rows", "future_rows"])
        .withColumn("late_share", F.try_divide("late_rows", "rows"))
    )


def strict_lenient_diff(trips: DataFrame, listing: DataFrame) -> DataFrame:
    """Per source file: trips kept by the strict rules, by the lenient rules, and the gap."""
    strict = strict_rows(trips, listing).groupBy(SOURCE_FILE).agg(F.count(F.lit(1)).alias("s"))
    lenient = clean_lenient(trips).groupBy(SOURCE_FILE).agg(F.count(F.lit(1)).alias("l"))
    files = trips.select(SOURCE_FILE).distinct()
    joined = files.join(strict, SOURCE_FILE, "left").join(lenient, SOURCE_FILE, "left")
    s = F.coalesce("s", F.lit(0)).cast("bigint")
    l_ = F.coalesce("l", F.lit(0)).cast("bigint")
    return joined.select(
        SOURCE_FILE, s.alias("strict_rows"), l_.alias("lenient_rows"), (s - l_).alias("difference")
    )


def duplicate_trip_groups(trips: DataFrame) -> DataFrame:
    """Groups of raw rows sharing file, vendor, pickup time and zone pair, if repeated.

    A first pass counts rows by key and reads the key columns only. Whole rows
    are then compared for the repeated keys alone: their multiplicity gives
    the exact copies, and the key is aggregated over the distinct rows.
    """
    key = [SOURCE_FILE] + VENDOR_KEY
    repeated = trips.groupBy(*key).agg(F.count(F.lit(1)).alias("__rows")).where("__rows > 1").drop("__rows")
    names = {c: f"__repeated_{c}" for c in key}
    same = reduce(and_, (F.col(c).eqNullSafe(F.col(names[c])) for c in key))
    rows = trips.join(repeated.withColumnsRenamed(names), same, "left_semi")
    whole = rows.groupBy(*trips.columns).agg(F.count(F.lit(1)).alias("m"))
    return (
        whole.groupBy(*key)
        .agg(
            F.sum("m").alias("copies"),
            F.count(F.lit(1)).alias("distinct_rows"),
            F.count_distinct(TOTAL).alias("distinct_totals"),
            F.coalesce(F.bool_or(F.col(TOTAL) < 0), F.lit(False)).alias("has_refund"),
        )
        .where(F.col("copies") > 1)
        .select(
            *key,
            F.col("copies").cast("bigint").alias("copies"),
            "distinct_totals",
            "has_refund",
            (F.col("copies") - F.col("distinct_rows")).cast("bigint").alias("exact_copies"),
        )
    )


def partitions_touched_by_batch(trips: DataFrame, listing: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per new accepted file and pickup date: the raw rows that would land there."""
    accepted_new = accepted_files(listing).join(new_files(listing, ledger), "filename", "left_semi")
    rows = rows_of_files(trips, accepted_new).transform(parse_timestamps)
    return (
        rows.where(F.col(PICKUP).isNotNull())
        .groupBy(SOURCE_FILE, F.to_date(PICKUP).alias(PICKUP_DATE))
        .agg(F.count(F.lit(1)).alias("raw_rows"))
    )


def lookup_key_audit(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Zone ids with an issue: missing from the lookup, repeated in it, or out of range.

    Trips are read once: each row contributes its pickup and its dropoff id
    as two (id, role) pairs, counted in one partial aggregation.
    """
    lookup = zones.groupBy(F.col("LocationID").cast("bigint").alias("location_id")).agg(
        F.count(F.lit(1)).alias("lookup_rows")
    )
    uses = trips.select(
        F.inline(
            F.array(
                F.struct(F.col(PU_ID).cast("bigint").alias("location_id"), F.lit(1).alias("pu"), F.lit(0).alias("do")),
                F.struct(F.col(DO_ID).cast("bigint").alias("location_id"), F.lit(0).alias("pu"), F.lit(1).alias("do")),
            )
        )
    )
    used = (
        uses.where(F.col("location_id").isNotNull())
        .groupBy("location_id")
        .agg(F.sum("pu").alias("pickup_trips"), F.sum("do").alias("dropoff_trips"))
    )
    ids = lookup.join(used, "location_id", "full")
    n = _count_or_zero
    issue = (
        F.when(n("lookup_rows") == 0, "missing")
        .when(n("lookup_rows") > 1, "repeated")
        .when(~F.col("location_id").between(MIN_ZONE_ID, MAX_ZONE_ID), "out_of_range")
    )
    return ids.select(
        "location_id",
        issue.alias("issue"),
        n("lookup_rows").alias("lookup_rows"),
        n("pickup_trips").alias("pickup_trips"),
        n("dropoff_trips").alias("dropoff_trips"),
    ).where(F.col("issue").isNotNull())


def peak_hour_demand(trips: DataFrame, listing: DataFrame) -> DataFrame:
    """Each pickup zone's busiest hour of day among the strict rows; ties go to the earlier hour."""
    hourly = (
        strict_rows(trips, listing)
        .where(F.col(PU_ID).isNotNull())
        .groupBy(PU_ID, F.hour(PICKUP).alias("hour"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    # Most trips first, then the earlier hour, as one number so the
    # aggregation stays hash-based: n * 24 + (23 - hour).
    rank = F.col("n") * 24 + (23 - F.col("hour"))
    return hourly.groupBy(PU_ID).agg(
        F.max_by("hour", rank).cast("int").alias("peak_hour"),
        F.max("n").alias("peak_trips"),
        F.sum("n").cast("bigint").alias("zone_trips"),
    )


def high_value_trips(trips: DataFrame, listing: DataFrame, threshold: float) -> DataFrame:
    """Strict rows whose total amount reaches ``threshold``; NaN totals excluded."""
    total = F.col(TOTAL)
    return strict_rows(trips, listing).where((total >= F.lit(float(threshold))) & ~F.isnan(total))


def daily_borough_summary(trips: DataFrame, listing: DataFrame, zones: DataFrame) -> DataFrame:
    """Loaded trips per pickup date and pickup borough: count, mean distance, mean minutes.

    The borough comes from the lookup row that also gives the pickup zone, so
    the trips of all boroughs add up to the loaded rows.
    """
    joined = join_zones_boroughs(strict_rows(trips, listing), zones)
    distance = F.when(~F.isnan(DISTANCE), F.col(DISTANCE))
    return joined.groupBy(pickup_date(PICKUP).alias(PICKUP_DATE), "pickup_borough").agg(
        F.count(F.lit(1)).alias("trips"),
        F.avg(distance).alias("mean_distance"),
        F.avg(duration_minutes_rounded(PICKUP, DROPOFF)).alias("mean_minutes"),
    )


def zone_pair_daily_counts(
    trips: DataFrame, listing: DataFrame, zones: DataFrame, run_time: datetime
) -> DataFrame:
    """Loaded trips per pickup date and zone pair, with the number of files they came from."""
    return (
        loaded_rows(trips, listing, zones, run_time)
        .groupBy(PICKUP_DATE, PU_ID, DO_ID)
        .agg(F.count(F.lit(1)).alias("trips"), F.count_distinct(SOURCE_FILE).alias("distinct_files"))
    )


def approx_duration_quantiles(
    trips: DataFrame,
    listing: DataFrame,
    zones: DataFrame,
    run_time: datetime,
    accuracy: int = 1_000,
) -> DataFrame:
    """Median and 90th percentile duration per pickup zone, by mergeable quantile sketches.

    ``percentile_approx`` returns actual values whose rank error is at most
    ``n / accuracy``; its sketches merge across partitions, so no zone's
    durations are ever gathered in one place.
    """
    loaded = loaded_rows(trips, listing, zones, run_time).where(F.col(DURATION_MINUTES).isNotNull())
    q = F.percentile_approx(DURATION_MINUTES, [0.5, 0.9], accuracy)
    return (
        loaded.groupBy(PU_ID)
        .agg(F.count(F.lit(1)).alias("trips"), q.alias("q"))
        .select(PU_ID, "trips", F.col("q")[0].alias("p50_minutes"), F.col("q")[1].alias("p90_minutes"))
    )


def approx_distinct_routes(
    trips: DataFrame,
    listing: DataFrame,
    zones: DataFrame,
    run_time: datetime,
    rsd: float = 0.01,
) -> DataFrame:
    """Trips and an estimate of distinct zone pairs per pickup date (HyperLogLog++)."""
    return (
        loaded_rows(trips, listing, zones, run_time)
        .groupBy(PICKUP_DATE)
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.approx_count_distinct(F.struct(PU_ID, DO_ID), rsd).alias("routes"),
        )
    )


def accepted_file_row_counts(trips: DataFrame, listing: DataFrame) -> DataFrame:
    """Raw rows of every accepted inbox file, new or not; 0 for a file without rows."""
    return file_row_counts(trips, accepted_files(listing))


def rejection_history(rejections: DataFrame) -> DataFrame:
    """Per rejected file: the runs that rejected it, the first and last of them, and the latest reason.

    All rows of one run carry its start time, so repeated rows and several
    reasons of one run count once. Of the last run's reasons the smallest is
    given. Names are compared exactly.
    """
    per_run = rejections.groupBy("filename", "timestamp").agg(F.min("reason").alias("reason"))
    return per_run.groupBy("filename").agg(
        F.count(F.lit(1)).alias("runs"),
        F.min("timestamp").alias("first_rejected_at"),
        F.max("timestamp").alias("last_rejected_at"),
        F.max_by("reason", "timestamp").alias("latest_reason"),
    )


def _partition_text(value: Column) -> Column:
    """A partition value as Spark writes it in a folder name, unescaped; null for its null folder."""
    plain = F.url_decode(F.replace(F.regexp_replace(value, "%(?![0-9A-Fa-f]{2})", "%25"), F.lit("+"), F.lit("%2B")))
    return F.when(value != "__HIVE_DEFAULT_PARTITION__", plain)


def output_file_layout(output_files: DataFrame) -> DataFrame:
    """Per partition of each output dataset: its Parquet files and their total size.

    Only files that readers of the dataset see count: those right in a
    partition folder, without hidden or temporary names in their path.
    """
    parts = F.split("path", "/")
    seen = (F.size(parts) == 3) & parts[2].endswith(".parquet") & parts[1].contains("=")
    return (
        output_files.where(seen & ~F.exists(parts, lambda p: p.rlike("^[_.]")))
        .groupBy(
            parts[0].alias("dataset"),
            F.substring_index(parts[1], "=", 1).alias("partition_column"),
            _partition_text(F.regexp_extract(parts[1], "(?s)^[^=]*=(.*)$", 1)).alias("partition_value"),
        )
        .agg(F.count(F.lit(1)).alias("files"), F.sum("size_bytes").alias("total_bytes"))
    )


def uncommitted_output(output_files: DataFrame, ledger: DataFrame, dataset: str = "trips_loaded") -> DataFrame:
    """Data files of the load's output that no committed load covers, and why.

    A file lies in the folder of a write that never finished, or belongs to
    an inbox file that the ledger lacks. Nothing is deleted.
    """
    parts = F.split("path", "/")
    folders = F.slice(parts, 1, F.size(parts) - 1)
    source = F.element_at(F.filter(folders, lambda p: p.startswith(f"{SOURCE_FILE}=")), 1)
    files = output_files.where(
        F.col("path").startswith(f"{dataset}/")
        & F.col("path").endswith(".parquet")
        & ~F.element_at(parts, -1).rlike("^[_.]")
    ).select(
        "path",
        "size_bytes",
        F.exists(folders, lambda p: p.rlike("^[_.]")).alias("unfinished"),
        source.isNotNull().alias("of_file"),
        _partition_text(F.substring(source, len(SOURCE_FILE) + 2, 2**31 - 1)).alias("__file"),
    )
    known = ledger.select(F.col("filename").alias("__file"), F.lit(True).alias("committed")).distinct()
    return (
        files.join(known, "__file", "left")
        .where(F.col("unfinished") | (F.col("of_file") & F.col("committed").isNull()))
        .select("path", "size_bytes", F.when(F.col("unfinished"), "unfinished write").otherwise("not committed").alias("cause"))
    )


def trips_in_two_files(trips: DataFrame, listing: DataFrame) -> DataFrame:
    """Pairs of accepted files that deliver the same trips, with how many and their share of each file.

    A trip is its vendor, pickup time and zone pair, which the strict rules
    leave once per file. The files of a trip are gathered per trip, so pairs
    grow with the files that share a trip, not with the trips of a file.
    """
    rows = strict_rows(trips, listing).select(SOURCE_FILE, *VENDOR_KEY)
    sizes = rows.groupBy(SOURCE_FILE).agg(F.count(F.lit(1)).alias("trips"))
    files = rows.groupBy(*VENDOR_KEY).agg(F.array_sort(F.collect_set(SOURCE_FILE)).alias("files")).where("size(files) > 1")
    shared = (
        files.groupBy("files")
        .agg(F.count(F.lit(1)).alias("n"))
        .select("files", "n", F.posexplode("files").alias("place", "first_file"))
        .select("n", "first_file", F.explode(F.slice("files", F.col("place") + 2, F.size("files"))).alias("second_file"))
        .groupBy("first_file", "second_file")
        .agg(F.sum("n").alias("shared_trips"))
    )
    for side in ("first", "second"):
        size = sizes.select(F.col(SOURCE_FILE).alias(f"{side}_file"), F.col("trips").alias(f"{side}_trips"))
        shared = shared.join(size, f"{side}_file").withColumn(f"{side}_share", F.col("shared_trips") / F.col(f"{side}_trips"))
    return shared.select("first_file", "second_file", "shared_trips", "first_share", "second_share")
