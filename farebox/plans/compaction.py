"""Merging the small files that many loads leave in a partitioned output.

Spark replaces a partition by deleting its folder and then moving the new one
in place, so a stop in between would lose its rows. A compaction therefore has
three steps:

1. the merged rows of all partitions concerned are written to a folder of
   their own;
2. a journal entry says that this copy is complete;
3. the partitions are replaced from the copy, and the journal says so.

If a run finds a complete copy that was never marked as done, it first puts
back the partitions that are gone from the output. One that still has files has
either its old rows or all of its new ones. Run it before the next load, and
with no other writer at work.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.sources.sinks import append_rows, partition_files, read_or_empty, read_partitioned, unsorted_writes
from farebox.sources.workspace import new_work_folder

TARGET_BYTES = 128 * 1024 * 1024
JOURNAL_DDL = "copy string, step string"


def _replace(rows: DataFrame, output: str, partition_by: str) -> None:
    """Write each partition of ``rows`` as one file, in place of its folder in ``output``."""
    with unsorted_writes(rows.sparkSession):
        (
            rows.repartition(partition_by)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .option("maxRecordsPerFile", 0)
            .partitionBy(partition_by)
            .parquet(output)
        )


def log_step(spark: SparkSession, journal: str, copy: str, step: str) -> None:
    """Note that ``copy`` is complete (``copied``) or no longer needed (``done``)."""
    append_rows(spark.createDataFrame([(copy, step)], JOURNAL_DDL).coalesce(1), journal)


def recover(spark: SparkSession, output: str, journal: str, partition_by: str, schema_ddl: str, columns: Sequence[str]) -> None:
    """Put back the partitions that a stopped compaction has removed and not yet replaced."""
    steps = read_or_empty(spark, journal, JOURNAL_DDL)
    stopped = steps.groupBy("copy").agg(F.bool_or(F.col("step") == "done").alias("done")).where("NOT done")
    for row in stopped.collect():
        there = partition_files(spark, output, partition_by).select(partition_by).distinct()
        copied = read_partitioned(spark, row["copy"], schema_ddl, columns)
        _replace(copied.join(there, copied[partition_by].eqNullSafe(there[partition_by]), "left_anti"), output, partition_by)
        log_step(spark, journal, row["copy"], "done")


def compact_output(
    spark: SparkSession,
    output: str,
    journal: str,
    partition_by: str,
    schema_ddl: str,
    columns: Sequence[str],
    target_bytes: int = TARGET_BYTES,
) -> DataFrame:
    """Merge the files of each partition that total less than ``target_bytes``; return the whole output.

    Rows are unchanged. Partitions of one file, and larger ones, are left
    alone, so a second run writes nothing.
    """
    recover(spark, output, journal, partition_by, schema_ddl, columns)
    files = partition_files(spark, output, partition_by)
    small = files.groupBy(partition_by).agg(F.count(F.lit(1)).alias("files"), F.sum("bytes").alias("bytes"))
    work = new_work_folder(spark, "compaction")
    chosen = os.path.join(work, "partitions")
    small.where((F.col("files") > 1) & (F.col("bytes") < target_bytes)).select(F.col(partition_by).alias("__value")).write.parquet(chosen)
    values = spark.read.parquet(chosen)
    if not values.isEmpty():
        copy = os.path.join(work, "copy")
        rows = read_partitioned(spark, output, schema_ddl, columns)
        _replace(rows.join(values, F.col(partition_by).eqNullSafe(F.col("__value")), "left_semi"), copy, partition_by)
        log_step(spark, journal, copy, "copied")
        _replace(read_partitioned(spark, copy, schema_ddl, columns), output, partition_by)
        log_step(spark, journal, copy, "done")
    return read_partitioned(spark, output, schema_ddl, columns)
