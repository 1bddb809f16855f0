"""The tables a loader works on, stored as Parquet files in one folder.

``trip_records``  every row of every readable top-level inbox file, with
                  ``source_file`` naming the file
``inbox_files``   the inbox listing with each file's footer schema
``taxi_zones``    the zone lookup
``load_ledger``   files committed by earlier loads
``run_log``       measured refresh runs with their stage records
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TABLES = ("trip_records", "inbox_files", "taxi_zones", "load_ledger", "run_log")


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table of the layout from ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def spread_if_narrow(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over the cluster's cores when its scan has fewer splits.

    A table stored as a few large, unsplittable files (one row group each)
    is scanned by that many tasks only, leaving every per-row step before
    the first shuffle on a handful of cores. Large tables have many splits,
    and then this is a no-op rather than an extra shuffle.
    """
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
        splits = df.rdd.getNumPartitions()
    except Exception:  # a remote (Spark Connect) session exposes neither
        return df
    return df if splits >= cores else df.repartition(cores)


def read_trip_table(spark: SparkSession, folder: str) -> DataFrame:
    """The ``trip_records`` table, spread over the cores when its scan is narrow."""
    return spread_if_narrow(read_table(spark, folder, "trip_records"))
