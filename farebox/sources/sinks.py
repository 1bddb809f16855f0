"""Parquet sinks.

``write_replacing_partitions`` is the one write both loaders use. With
dynamic partition overwrite Spark replaces exactly the partition folders
present in the batch and leaves every other folder alone, so:

* partitioned by ``source_file`` it is an append that a replay cannot
  duplicate: rerunning a file rewrites that file's rows;
* partitioned by ``pickup_date`` it replaces whole dates, which is what a
  refresh of the complete inbox wants.

Before writing, rows are rebalanced on the partition column (the
``rebalance`` hint): adaptive execution hash-partitions them by that column,
then splits partitions larger than the advisory size and merges small ones.
A hot partition value (one file or one date holding a third of the rows) is
therefore written by several tasks instead of one, while small values share
a task, so the write makes few files per partition folder. Unlike a range
repartition it needs no sampling pass over the data.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


_OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"


@contextmanager
def unsorted_writes(spark: SparkSession, open_files: int = 100) -> Iterator[None]:
    """Partitioned writes within keep up to ``open_files`` files open per task instead of sorting its rows.

    A sort holds all rows of a task in memory, an open file only its current
    row group. So a task can write a large partition as one file.
    """
    before = spark.conf.get(_OPEN_FILES, "0")
    spark.conf.set(_OPEN_FILES, open_files)
    try:
        yield
    finally:
        spark.conf.set(_OPEN_FILES, before)


def copy_replacing_partitions(copy: DataFrame, path: str, partition_by: str) -> None:
    """Write the rows of a table already partitioned by ``partition_by``, replacing only its partitions.

    Each task writes the partitions that it reads, so nothing is shuffled.
    """
    with unsorted_writes(copy.sparkSession):
        copy.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(partition_by).parquet(path)


def write_replacing_partitions(
    df: DataFrame,
    path: str,
    partition_by: str,
    observation: tuple[Observation, Sequence[Column]] | None = None,
    drop: Sequence[str] = (),
    rebalance: bool = True,
) -> None:
    """Write ``df`` partitioned by ``partition_by``, replacing only its partitions.

    ``observation`` (an ``Observation`` and its metric columns) is taken in
    the writing tasks themselves, after the last shuffle: Spark applies
    metrics of a job's final stage once per partition, so they stay exact
    when tasks or executors fail and are retried. ``drop`` names helper
    columns that are observed but not written. Without ``rebalance`` the rows
    are written as they lie, for callers that have rebalanced them already.
    """
    laid_out = df.hint("rebalance", partition_by) if rebalance else df
    if observation is not None:
        laid_out = laid_out.observe(observation[0], *observation[1])
    if drop:
        laid_out = laid_out.drop(*drop)
    (
        laid_out.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_by)
        .parquet(path)
    )


def append_rows(df: DataFrame, path: str) -> None:
    """Append rows to a Parquet table, creating it when absent."""
    df.write.mode("append").parquet(path)


def read_or_empty(spark: SparkSession, path: str, schema_ddl: str) -> DataFrame:
    """Read a Parquet table under ``schema_ddl``; a table not yet written is empty."""
    try:
        return spark.read.schema(schema_ddl).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return spark.createDataFrame([], schema_ddl)
        raise


def read_partitioned(
    spark: SparkSession, path: str, schema_ddl: str, columns: Sequence[str]
) -> DataFrame:
    """Read a partitioned output back with its declared types and column order.

    Giving the schema keeps Spark from inferring partition value types from
    folder names, and the final ``select`` restores the column order that
    the partitioned layout moves to the end.
    """
    return read_or_empty(spark, path, schema_ddl).select(*columns)


def partition_files(spark: SparkSession, path: str, partition_by: str) -> DataFrame:
    """``(partition_by, file, bytes)``: the data files with rows in a partitioned output, none if it isn't written yet.

    No stored column is read. Spark gives file names URL-encoded; ``file`` is
    the plain path.
    """
    column = f"`{partition_by}` string"
    try:
        stored = spark.read.schema(column).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return spark.createDataFrame([], f"{column}, file string, bytes bigint")
        raise
    plain = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    return stored.select(partition_by, plain.alias("file"), F.col("_metadata.file_size").alias("bytes")).distinct()
