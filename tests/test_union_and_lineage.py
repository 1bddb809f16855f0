"""Union by name, output projection and lineage columns on small frames."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import functions as F

from farebox.functions.time import utc_instant
from farebox.operators.lineage import add_lineage, default_ingested_at, rows_of_files, select_available

RUN_TIME = datetime(2026, 1, 15, 12, 0, 0, tzinfo=timezone.utc)


def test_select_available_skips_absent_columns_in_output_order(spark):
    df = spark.createDataFrame([(1.5, "f.parquet", 7)], "trip_distance double, source_file string, extra int")
    assert select_available(df).columns == ["trip_distance", "source_file"]


def test_existing_load_time_is_kept_and_lineage_overwrites(spark):
    earlier = datetime(2025, 1, 1, tzinfo=timezone.utc)
    df = spark.createDataFrame([(1,)], "id int").withColumn("ingested_at", utc_instant(earlier))
    kept = default_ingested_at(df, RUN_TIME)
    assert kept.where(F.col("ingested_at") == utc_instant(earlier)).count() == 1
    tagged = add_lineage(df.drop("ingested_at"), RUN_TIME, source_file="data/inbox")
    assert tagged.columns == ["id", "ingested_at", "source_file"]
    assert tagged.where(F.col("ingested_at") == utc_instant(RUN_TIME)).count() == 1


def test_rows_of_files_keeps_each_row_once_whatever_the_list(spark):
    trips = spark.createDataFrame([("a.parquet", 1), ("b.parquet", 2), ("a.parquet", 3)], "source_file string, n int")
    files = spark.createDataFrame([("a.parquet",), ("a.parquet",), ("c.parquet",)], "filename string")
    kept = rows_of_files(trips, files)
    assert kept.columns == ["source_file", "n"]
    assert sorted(r["n"] for r in kept.collect()) == [1, 3]
