"""A table of current trips: the latest delivery of each, whichever file brought it.

The table is partitioned by pickup date, and a merge reads and writes only the
dates that the new rows touch. As in a compaction, the merged dates are
first written to a copy that a journal names, so a stop while folders are
being replaced loses no rows. Which delivery wins doesn't depend on the order
of merges, so merging rows again changes nothing.
"""

from __future__ import annotations

import os
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.columns import PICKUP, PICKUP_DATE, SOURCE_FILE
from farebox.functions.time import pickup_date
from farebox.operators.dedup import VENDOR_KEY, keep_first
from farebox.operators.lineage import rows_of_files
from farebox.plans.compaction import log_step, recover
from farebox.plans.ledger import file_row_counts, ledger_rows, list_inbox, rejection_rows
from farebox.plans.load import audit_new_files, store_new_files
from farebox.plans.strict import strict_rows
from farebox.sources.sinks import append_rows, copy_replacing_partitions, partition_files, read_partitioned, write_replacing_partitions
from farebox.sources.workspace import new_work_folder

#: When the file of a row was last modified.
DELIVERED_AT = "delivered_at"


@dataclass(frozen=True)
class MergeTargets:
    """Where merges write: the current trips, their journal, the ledger and the rejections."""

    trips: str
    journal: str
    ledger: str
    rejections: str


def deliveries(trips: DataFrame, listing: DataFrame) -> DataFrame:
    """The strict rows of the accepted files of ``listing``, with their file's time and the pickup date."""
    times = list_inbox(listing).select(F.col("filename").alias(SOURCE_FILE), F.col("modified_at").alias(DELIVERED_AT))
    rows = strict_rows(trips, listing)
    return rows.join(times, SOURCE_FILE).select(*rows.columns, DELIVERED_AT, pickup_date(PICKUP).alias(PICKUP_DATE))


def merge_rows(spark: SparkSession, rows: DataFrame, output: str, journal: str) -> DataFrame:
    """Merge ``deliveries`` into the table at ``output``; return the ``pickup_date`` of those touched.

    Of each trip the row of the file modified last stays, at equal times that
    of the greater name.
    """
    schema, columns = ", ".join(f"`{name}` {kind}" for name, kind in rows.dtypes), rows.columns
    recover(spark, output, journal, PICKUP_DATE, schema, columns)
    work = new_work_folder(spark, "merge")
    rows.write.parquet(arrived := os.path.join(work, "arrived"))
    new = spark.read.parquet(arrived)
    new.select(PICKUP_DATE).distinct().coalesce(1).write.parquet(days := os.path.join(work, "dates"))
    touched = spark.read.parquet(days)
    if touched.isEmpty():
        return touched
    stored = read_partitioned(spark, output, schema, columns).join(touched, PICKUP_DATE, "left_semi")
    latest = [F.desc(DELIVERED_AT), F.desc(SOURCE_FILE)]
    copy = os.path.join(work, "merged")
    write_replacing_partitions(keep_first(stored.unionByName(new), VENDOR_KEY, latest), copy, PICKUP_DATE)
    log_step(spark, journal, copy, "copied")
    copy_replacing_partitions(read_partitioned(spark, copy, schema, columns), output, PICKUP_DATE)
    log_step(spark, journal, copy, "done")
    return touched


def read_current_trips(spark: SparkSession, output: str, rows: DataFrame) -> DataFrame:
    """The whole table, with the types and columns of the ``deliveries`` ``rows``."""
    schema = ", ".join(f"`{name}` {kind}" for name, kind in rows.dtypes)
    return read_partitioned(spark, output, schema, rows.columns)


def merge_new_files(
    spark: SparkSession,
    trips: DataFrame,
    listing: DataFrame,
    ledger: DataFrame,
    targets: MergeTargets,
    run_time: datetime,
) -> DataFrame:
    """Merge the files that the ledger lacks and return all current trips.

    A table not yet written starts with the files that the ledger has. The
    ledger gets a row for each merged file, after its data, and each file that
    the contract rejects is logged.
    """
    if partition_files(spark, targets.trips, PICKUP_DATE).isEmpty():
        known = listing.join(ledger.select("filename"), "filename", "left_semi").select(*listing.columns)
        merge_rows(spark, deliveries(trips, known), targets.trips, targets.journal)
    new = store_new_files(spark, listing, ledger)
    rows = deliveries(trips, new)
    audit = audit_new_files(new, ledger.limit(0))
    if not audit.isEmpty():
        merge_rows(spark, rows, targets.trips, targets.journal)
        accepted = audit.where("accepted").select("filename")
        append_rows(rejection_rows(audit, run_time), targets.rejections)
        append_rows(ledger_rows(file_row_counts(rows_of_files(trips, accepted), accepted), run_time), targets.ledger)
    return read_current_trips(spark, targets.trips, rows).drop(DELIVERED_AT, PICKUP_DATE)
