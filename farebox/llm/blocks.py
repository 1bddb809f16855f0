"""Searching every row of a vector table for a large set of queries, in blocks.

Rows and queries are dealt into blocks of bounded size by a hash, and each
task compares one block of rows with one block of queries. No task holds all
rows or all queries, and each sends on only the best few rows per query.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_BLOCK = 32_768
QUERIES_PER_BLOCK = 1_024


def finite_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``(vec_id, vector, dims)`` of the rows with an id and finite components only."""
    vector = F.col(vector_col).cast("array<double>")
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == math.inf))
    return (
        df.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).alias("vector"), odd.alias("odd"))
        .where("vec_id IS NOT NULL AND size(vector) > 0 AND NOT odd")
        .select("vec_id", "vector", F.size("vector").alias("dims"))
    )


def best_per_query(
    rows: DataFrame,
    queries: DataFrame,
    search: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame],
    score_type: str,
    k: int,
) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` best rows of each query.

    ``search`` gets a block of ``rows`` and a block of ``queries`` of one
    vector length, and returns ``(query_id, vec_id, score)`` with each query's
    ``k`` best of that block or more. Ties go to the smaller ``vec_id``. A
    repeated query is searched once.
    """
    queries = queries.dropDuplicates(["vec_id", "vector"])
    row_blocks = max(1, math.ceil(rows.count() / ROWS_PER_BLOCK))
    query_blocks = max(1, math.ceil(queries.count() / QUERIES_PER_BLOCK))

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))

    def own(n: int) -> Column:
        return F.pmod(F.xxhash64("vec_id", "vector"), F.lit(n).cast("long"))

    keys = ["dims", "row_block", "query_block"]
    dealt_rows = rows.withColumn("row_block", own(row_blocks)).withColumn("query_block", every(query_blocks))
    dealt_queries = queries.withColumn("query_block", own(query_blocks)).withColumn("row_block", every(row_blocks))
    found = (
        dealt_rows.groupBy(*keys)
        .cogroup(dealt_queries.groupBy(*keys))
        .applyInPandas(search, f"query_id long, vec_id long, score {score_type}")
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
