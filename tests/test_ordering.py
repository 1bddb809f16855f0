"""Global positions computed in parallel agree with a plain sort."""

from __future__ import annotations

from pyspark.sql import functions as F

from farebox.operators.ordering import with_global_ordinal


def test_positions_and_previous_values_match_a_sort(spark):
    df = spark.range(0, 2000).select(
        (F.col("id") * 7919 % 2000).alias("k"), (F.col("id") % 13).alias("v")
    ).repartition(6)
    got = with_global_ordinal(df, ["k"], previous=["k"]).collect()
    by_pos = sorted((r["ordinal"], r["k"], r["previous_k"]) for r in got)
    assert [p for p, _, _ in by_pos] == list(range(1, 2001))
    assert [k for _, k, _ in by_pos] == list(range(2000))
    assert [prev for _, _, prev in by_pos] == [None] + list(range(1999))


def test_empty_input_gives_no_rows(spark):
    empty = spark.createDataFrame([], "name string")
    assert with_global_ordinal(empty, ["name"]).count() == 0
