"""The incremental load: each new, valid inbox file loaded exactly once.

One run plans all new files together and writes once:

1. new files are inbox files whose names are not in the ledger; their listing
   with footers is stored first, and everything below reads that copy, so a
   file that changes meanwhile has one verdict in the whole run;
2. each is judged by the schema contract from its footer; rejected files are
   logged and retried on every later run, since they never enter the ledger;
3. rows of accepted files are cleaned and deduplicated per file, impossible
   trips dropped, zone names added (``farebox.plans.strict``);
4. the rows are written partitioned by ``source_file`` with dynamic
   partition overwrite, so replaying a file replaces its rows;
5. only then are the ledger rows (raw row count per accepted file) appended.

A stop between steps 4 and 5 leaves the files out of the ledger; the next
run finds them new again and step 4 rewrites their partitions instead of
adding them twice, or empties them if the file has no valid rows any more.
The design assumes one writer per output.
"""

from __future__ import annotations

import os
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.columns import (
    LEDGER_SCHEMA_DDL,
    LOAD_OUTPUT_COLUMNS,
    LOAD_OUTPUT_SCHEMA_DDL,
    REJECTIONS_SCHEMA_DDL,
    SOURCE_FILE,
)
from farebox.operators.lineage import rows_of_files
from farebox.plans.compaction import TARGET_BYTES, compact_output
from farebox.plans.contract import accepted_files, inbox_schema_audit
from farebox.plans.ledger import file_row_counts, ledger_rows, list_inbox, new_files, rejection_rows
from farebox.plans.strict import clean_and_deduplicate, enrich_with_zones, filter_impossible_trips
from farebox.sources.inbox import read_inbox_listing, scan_files
from farebox.sources.sinks import (
    append_rows,
    partition_files,
    read_or_empty,
    read_partitioned,
    write_replacing_partitions,
)
from farebox.sources.workspace import new_work_folder


@dataclass(frozen=True)
class LoadTargets:
    """Where a load writes: the enriched trips, the ledger and the rejections."""

    output: str
    ledger: str
    rejections: str


@dataclass(frozen=True)
class LoadPlan:
    """The lazy plan of one load run; nothing here has been executed."""

    audit: DataFrame  # filename, accepted, reason of each new file
    accepted: DataFrame  # filename of each accepted new file
    batch_rows: DataFrame  # raw trip rows of the accepted new files
    output: DataFrame  # the enriched rows the run writes
    ledger_rows: DataFrame  # filename, row_count, processed_at
    rejections: DataFrame  # filename, reason, timestamp


def audit_new_files(listing: DataFrame, ledger: DataFrame) -> DataFrame:
    """``filename, accepted, reason`` of each inbox file not yet in the ledger."""
    return inbox_schema_audit(listing).join(new_files(listing, ledger), "filename", "left_semi")


def store_new_files(spark: SparkSession, listing: DataFrame, ledger: DataFrame) -> DataFrame:
    """The listing of the files not yet in the ledger, written once and read back.

    Spark knows the stored table's size, so it broadcasts file names from the
    start instead of shuffling trips by file.
    """
    return _stored_listing(spark, listing.join(ledger.select("filename"), "filename", "left_anti").select(*listing.columns))


def _stored_listing(spark: SparkSession, listing: DataFrame) -> DataFrame:
    path = os.path.join(new_work_folder(spark, "new-files"), "listing")
    listing.write.parquet(path)
    return spark.read.parquet(path)


def plan_incremental_load(
    trips: DataFrame,
    listing: DataFrame,
    zones: DataFrame,
    ledger: DataFrame,
    run_time: datetime,
    only_new: bool = False,
) -> LoadPlan:
    """Build the load's plan from the trip rows, the listing, the lookup and the ledger.

    ``trips`` holds the rows of the inbox files with ``source_file`` set to
    the file's base name: either a table of them or the result of
    ``farebox.sources.inbox.scan_files``. ``only_new`` tells that ``trips``
    has rows of accepted new files only and needs no filter.
    """
    audit = audit_new_files(listing, ledger)
    accepted = audit.where("accepted").select("filename")
    batch_rows = trips if only_new else rows_of_files(trips, accepted)
    output = enrich_with_zones(
        filter_impossible_trips(clean_and_deduplicate(batch_rows)), zones, run_time
    )
    return LoadPlan(
        audit=audit,
        accepted=accepted,
        batch_rows=batch_rows,
        output=output,
        ledger_rows=ledger_rows(_raw_counts(batch_rows, listing, accepted), run_time),
        rejections=rejection_rows(audit, run_time),
    )


def _raw_counts(batch_rows: DataFrame, listing: DataFrame, accepted: DataFrame) -> DataFrame:
    """Raw rows per accepted file: from the footers when the listing has them, else counted."""
    if "row_count" in listing.columns:
        counts = listing.select("filename", "row_count")
        return accepted.join(counts, "filename", "left").select(
            "filename", F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count")
        )
    return file_row_counts(batch_rows, accepted)


def write_batch(spark: SparkSession, plan: LoadPlan, targets: LoadTargets) -> None:
    """Step 4: write the batch, replacing any earlier rows of the same files.

    Only a stopped load has left rows of these files. If one of them has no
    valid row now, the batch has no partition to replace its old rows with,
    and that partition is overwritten with nothing.
    """
    before = {r["file"] for r in _output_files(spark, plan, targets).collect()}
    write_replacing_partitions(plan.output, targets.output, SOURCE_FILE)
    if before:
        left = _output_files(spark, plan, targets).where(F.col("file").isin(list(before)))
        nothing = plan.output.drop(SOURCE_FILE).limit(0)
        for row in left.select(F.regexp_extract("file", "^(.*)/", 1).alias("folder")).distinct().collect():
            nothing.write.mode("overwrite").parquet(row["folder"])


def _output_files(spark: SparkSession, plan: LoadPlan, targets: LoadTargets) -> DataFrame:
    """``file``: data files that the output has of the plan's accepted files."""
    return rows_of_files(partition_files(spark, targets.output, SOURCE_FILE), plan.accepted).select("file")


def commit(plan: LoadPlan, targets: LoadTargets) -> None:
    """Step 5: log rejections and append the ledger rows, after the data."""
    append_rows(plan.rejections, targets.rejections)
    append_rows(plan.ledger_rows, targets.ledger)


def read_output(spark: SparkSession, targets: LoadTargets) -> DataFrame:
    """The whole output table in the load's column order."""
    return read_partitioned(spark, targets.output, LOAD_OUTPUT_SCHEMA_DDL, LOAD_OUTPUT_COLUMNS)


def compact(spark: SparkSession, targets: LoadTargets, journal: str, target_bytes: int = TARGET_BYTES) -> DataFrame:
    """Merge the small files of the output's partitions; return the whole output, unchanged in its rows."""
    return compact_output(spark, targets.output, journal, SOURCE_FILE, LOAD_OUTPUT_SCHEMA_DDL, LOAD_OUTPUT_COLUMNS, target_bytes)


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """The ledger table; a ledger not yet written is empty."""
    return read_or_empty(spark, path, LEDGER_SCHEMA_DDL)


def read_rejections(spark: SparkSession, path: str) -> DataFrame:
    return read_or_empty(spark, path, REJECTIONS_SCHEMA_DDL)


def run_incremental_load(
    spark: SparkSession,
    trips: DataFrame,
    listing: DataFrame,
    zones: DataFrame,
    ledger: DataFrame,
    targets: LoadTargets,
    run_time: datetime,
    write_ledger: bool = True,
) -> DataFrame:
    """Run one load and return the rows it wrote, read back from the output.

    With no new file the run writes nothing and returns no rows. With
    ``write_ledger=False`` the run stops after the data write, as a crash
    before the commit would.
    """
    new = store_new_files(spark, listing, ledger)
    return _load(spark, trips, new, zones, targets, run_time, write_ledger, only_new=False)


def _load(
    spark: SparkSession,
    trips: DataFrame,
    new: DataFrame,
    zones: DataFrame,
    targets: LoadTargets,
    run_time: datetime,
    write_ledger: bool,
    only_new: bool,
) -> DataFrame:
    """Load the stored new files and return the rows written."""
    plan = plan_incremental_load(trips, new, zones, new.limit(0), run_time, only_new)
    if plan.audit.isEmpty():
        return spark.createDataFrame([], LOAD_OUTPUT_SCHEMA_DDL)
    write_batch(spark, plan, targets)
    if write_ledger:
        commit(plan, targets)
    # Every row of these files is of this run; the join prunes the folders of all others.
    return rows_of_files(read_output(spark, targets), plan.accepted)


def changed_files(listing: DataFrame, ledger: DataFrame, checksums: DataFrame) -> DataFrame:
    """``filename`` of the loaded inbox files whose content differs from what was committed.

    What counts as committed is the checksum last seen at or before the
    file's latest commit, and as current the one last seen of all; at equal
    times the greater one. So a file that was rewritten and then restored
    hasn't changed, nor has one that was never seen before its commit.
    """
    commits = ledger.groupBy("filename").agg(F.max("processed_at").alias("processed_at"))
    seen = F.struct("seen_at", "checksum")
    versions = (
        checksums.join(commits, "filename")
        .groupBy("filename")
        .agg(
            F.max(F.when(F.col("seen_at") <= F.col("processed_at"), seen))["checksum"].alias("committed"),
            F.max(seen)["checksum"].alias("current"),
        )
        .where("committed <> current")
    )
    return list_inbox(listing).select("filename").join(versions, "filename", "left_semi")


def reload_changed_files(
    spark: SparkSession,
    trips: DataFrame,
    listing: DataFrame,
    zones: DataFrame,
    ledger: DataFrame,
    checksums: DataFrame,
    targets: LoadTargets,
    run_time: datetime,
) -> DataFrame:
    """Load the changed files again and return the rows written.

    The rows replace all earlier output rows of their files; other files keep
    theirs. A changed file that the contract now rejects is logged and keeps
    its old rows. The new commit makes ``run_time`` the time from which later
    changes count, so it must not be before any ``seen_at``.
    """
    changed = listing.join(changed_files(listing, ledger, checksums), "filename", "left_semi")
    new = _stored_listing(spark, changed.select(*listing.columns))
    return _load(spark, trips, new, zones, targets, run_time, write_ledger=True, only_new=False)


def load_inbox(
    spark: SparkSession,
    inbox_dir: str,
    zones: DataFrame,
    targets: LoadTargets,
    run_time: datetime,
    write_ledger: bool = True,
) -> DataFrame:
    """Run one load over a physical inbox folder, with the ledger at ``targets.ledger``.

    Lists the folder, reads the new files' footers once and scans the accepted
    ones, each group of equal footers under its own schema.
    """
    return load_listed_files(spark, inbox_dir, read_inbox_listing(spark, inbox_dir), zones, targets, run_time, write_ledger)


def load_listed_files(
    spark: SparkSession,
    inbox_dir: str,
    listing: DataFrame,
    zones: DataFrame,
    targets: LoadTargets,
    run_time: datetime,
    write_ledger: bool = True,
) -> DataFrame:
    """Load those files of ``listing``, entries of ``inbox_dir``, that the ledger lacks."""
    ledger = read_ledger(spark, targets.ledger)
    new = store_new_files(spark, listing, ledger)
    trips = scan_files(spark, inbox_dir, new.join(accepted_files(new), "filename", "left_semi"))
    return _load(spark, trips, new, zones, targets, run_time, write_ledger, only_new=True)
