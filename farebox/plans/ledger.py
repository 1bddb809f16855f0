"""The inbox listing and the load ledger.

The ledger is an append-only table ``(filename, row_count, processed_at)``:
one row per committed file, written only after that file's data. A file's
identity is its base name, compared exactly. Everything here works on
metadata tables (one row per file or per commit), never on trip rows, except
``file_row_counts`` which counts trip rows with a map-side partial count.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.columns import SOURCE_FILE
from farebox.functions.time import utc_instant
from farebox.operators.ordering import with_global_ordinal


def list_inbox(listing: DataFrame, keep_footer: bool = False) -> DataFrame:
    """Parquet files directly in the inbox: no subfolder, no marker, not empty.

    A listing row qualifies when its relative ``path`` has no ``/``, its
    ``filename`` ends in ``.parquet`` (case-sensitive) and does not start with
    ``_`` or ``.``, and ``size_bytes > 0``. Names are kept exactly as listed.
    """
    name = F.col("filename")
    files = listing.where(
        ~F.col("path").contains("/")
        & name.endswith(".parquet")
        & ~name.startswith("_")
        & ~name.startswith(".")
        & (F.col("size_bytes") > 0)
    )
    cols = ["filename", "size_bytes", "modified_at"] + (["footer"] if keep_footer else [])
    return files.select(*cols)


def new_files(listing: DataFrame, ledger: DataFrame, keep_footer: bool = False) -> DataFrame:
    """Inbox files whose name appears nowhere in the ledger (a left anti join)."""
    return list_inbox(listing, keep_footer).join(
        ledger.select("filename"), "filename", "left_anti"
    )


def discover_new_files(listing: DataFrame, ledger: DataFrame) -> DataFrame:
    """New inbox files numbered from 1 in code-point order of their names."""
    return with_global_ordinal(new_files(listing, ledger).select("filename"), ["filename"])


def ledger_state(ledger: DataFrame) -> DataFrame:
    """One row: distinct files processed, the last processed file, last update.

    The last file is the one with the latest ``processed_at``, ties going to
    the greater name. An empty ledger gives ``0, null, null``.
    """
    latest = F.max_by("filename", F.struct("processed_at", "filename"))
    return ledger.agg(
        F.count_distinct("filename").alias("processed_files"),
        latest.alias("last_processed"),
        F.max("processed_at").alias("last_update"),
    )


def file_row_counts(trips: DataFrame, files: DataFrame) -> DataFrame:
    """Raw rows per file of ``files`` (column ``filename``); 0 for a file without rows.

    Only ``source_file`` is read from the trips; the count aggregates
    partially on the map side, so a file holding a third of all rows still
    ships one partial count per map task.
    """
    counts = trips.groupBy(F.col(SOURCE_FILE).alias("filename")).agg(F.count(F.lit(1)).alias("n"))
    return files.select("filename").join(counts, "filename", "left").select(
        "filename", F.coalesce("n", F.lit(0)).cast("bigint").alias("row_count")
    )


def ledger_rows(counts: DataFrame, run_time: datetime) -> DataFrame:
    """Ledger rows for a run: ``filename, row_count, processed_at = run_time``."""
    return counts.select("filename", "row_count", utc_instant(run_time).alias("processed_at"))


def rejection_rows(audit: DataFrame, run_time: datetime) -> DataFrame:
    """Rejection rows for a run: ``filename, reason, timestamp = run_time``."""
    return audit.where(~F.col("accepted")).select(
        "filename", "reason", utc_instant(run_time).alias("timestamp")
    )


def last_processed_after(accepted_new: DataFrame, ledger: DataFrame) -> DataFrame:
    """The ledger's last processed file once ``accepted_new`` files are loaded.

    Files load in name order, so it is the greatest accepted new name, or the
    ledger's current value when nothing loads. Exactly one row.
    """
    loaded = accepted_new.select(
        F.col("filename").alias("newest"), F.lit(None).cast("string").alias("before"), F.lit(1).alias("n")
    )
    before = ledger_state(ledger).select(
        F.lit(None).cast("string").alias("newest"), F.col("last_processed").alias("before"), F.lit(0).alias("n")
    )
    return loaded.unionByName(before).agg(
        F.coalesce(F.max("newest"), F.max("before")).alias("last_processed"),
        F.sum("n").cast("bigint").alias("files_loaded"),
    )


def ledger_commit_intervals(ledger: DataFrame) -> DataFrame:
    """Commits in time order with the gap since the previous one and the load rate.

    Ties in ``processed_at`` are broken by filename then row count. The gap
    is in seconds with microseconds; the rate is null for the first commit or
    a zero gap.
    """
    micros = ledger.withColumn("__micros", F.unix_micros("processed_at"))
    ordered = with_global_ordinal(
        micros, ["processed_at", "filename", "row_count"], previous=["__micros"]
    )
    gap = (F.col("__micros") - F.col("previous___micros")) / 1e6
    return ordered.select(
        "ordinal",
        "filename",
        "row_count",
        "processed_at",
        gap.alias("seconds_since_previous"),
        F.when(gap != 0, F.col("row_count") / gap).alias("rows_per_second"),
    )


def ledger_drift_check(ledger: DataFrame, current_counts: DataFrame) -> DataFrame:
    """Each ledger file against the inbox: gone, changed, committed twice, or ok.

    ``current_counts`` holds ``filename, row_count`` of the accepted inbox
    files (see ``file_row_counts``). The ledger's count is that of the
    latest commit, ties going to the greater count.
    """
    per_file = ledger.groupBy("filename").agg(
        F.count(F.lit(1)).alias("commits"),
        F.max_by("row_count", F.struct("processed_at", "row_count")).alias("ledger_rows"),
    )
    current = current_counts.select("filename", F.col("row_count").alias("current_rows"))
    joined = per_file.join(current, "filename", "left")
    status = (
        F.when(F.col("current_rows").isNull(), "missing")
        .when(F.col("current_rows") != F.col("ledger_rows"), "changed")
        .when(F.col("commits") > 1, "repeated")
        .otherwise("ok")
    )
    return joined.select("filename", "commits", "ledger_rows", "current_rows", status.alias("status"))
