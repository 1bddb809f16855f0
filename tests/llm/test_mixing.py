"""Targets, quotas and shards of the source mix."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from farebox.llm.mixing import count_words, mix_sources, shuffled_shards, source_targets, split_quotas

SCHEMA = "doc_id long, text string, source string, target string, left int"


def targets_by_hand(sizes, weights=(3, 1, 2), share=1.5, most=2):
    """Close the sources that exceed their limit and share the rest again, until none does."""
    weight = {s: weights[i % len(weights)] for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    left, full = dict(sizes), {}
    while left:
        each = (sum(sizes.values()) * share - sum(full.values())) / sum(weight[s] for s in left)
        over = {s: most * sizes[s] for s in left if each * weight[s] > most * sizes[s]}
        if not over:
            return full | {s: each * weight[s] for s in left}
        full |= over
        left = {s: n for s, n in left.items() if s not in over}
    return full


@pytest.mark.parametrize(
    "sizes", [{"a": 100, "b": 100, "c": 100}, {"a": 1, "b": 900, "c": 5, "d": 70, None: 300}, {"a": 7}, {"a": 0, "b": 10}]
)
def test_targets(spark, sizes):
    table = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    got = {r.source: r.target for r in source_targets(table, (3, 1, 2), 1.5, 2).collect()}
    want = targets_by_hand(sizes)
    assert got.keys() == want.keys()
    assert all(abs(got[s] - want[s]) < 1e-6 for s in want)


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, "word " * (1 + i * 7 % 90), f"s{i % 3 if i % 5 else 0}", "x", 1) for i in range(900)]
    rows += [(1000, None, "s1", "x", 1), (1001, "", None, "x", 1), (1002, "a b c", None, "x", 1), (None, "a b", "s2", "x", 1)]
    return spark.createDataFrame(rows + rows[:3], SCHEMA)


def test_mix_comes_near_its_targets(docs):
    mixed = mix_sources(docs, shard_words=5_000)
    assert mixed.columns == [*docs.columns, "mix"]
    rows = mixed.select("source", "mix.*").toPandas()
    assert len(rows) == docs.count()
    sums = rows.groupby(rows.source.fillna("")).agg({"size": "sum", "source_size": "first", "target": "first", "taken": "sum"})
    assert (sums["size"] == sums.source_size).all()
    assert (abs(sums.taken - sums.target) <= 0.005 * sums.target).all()
    assert rows.taken.isin([0, *rows["size"], *(2 * rows["size"])]).all() and (rows.taken <= 2 * rows["size"]).all()
    again = mix_sources(docs, shard_words=5_000).select("source", "mix.*")
    assert again.exceptAll(mixed.select("source", "mix.*")).count() == 0


def test_very_long_documents_are_passed_over(spark):
    """Made-up sources, each with one document that holds most of its words."""
    rows = [(s * 1000 + i, "w " * (1 + i * 13 % 50 if i else 9_000), f"s{s:02}", "x", 1) for s in range(18) for i in range(250)]
    sums = (
        mix_sources(spark.createDataFrame(rows, SCHEMA)).groupBy("source").agg(F.sum("mix.taken").alias("taken"), F.first("mix.target").alias("target"), F.first("mix.source_size").alias("size")).toPandas()
    )
    # The long document counts whole, so the others may leave a gap below its size.
    rest, short = sums.target % sums["size"], sums["size"] - 9_000
    best = rest.where((rest <= short) | (rest >= 9_000), short)
    assert (abs(sums.taken - (sums.target - rest + best)) <= 0.02 * sums.target).all()


def test_shards_hold_every_copy_once(docs):
    mixed = mix_sources(docs, shard_words=5_000)
    out = shuffled_shards(mixed)
    assert out.columns == docs.columns
    assert out.agg(F.sum(count_words("text"))).first()[0] == mixed.agg(F.sum("mix.taken")).first()[0]
    words = mixed.select("mix.size", F.explode("mix.shards").alias("shard")).groupBy("shard").sum("size").toPandas()
    assert len(words) == 16
    assert words["sum(size)"].max() < 2.5 * words["sum(size)"].mean()


def test_tree_deals_all_blocks_evenly():
    split = split_quotas([1000, 0, 13, 500], 8, seed=1)
    assert split.shape == (8, 4) and (split >= 0).all()
    assert split.sum(axis=0).tolist() == [1000, 0, 13, 500]
    assert np.ptp(split.sum(axis=1)) <= 3


def test_empty_table_and_word_counts(spark, docs):
    assert mix_sources(docs.limit(0)).count() == 0
    texts = spark.createDataFrame([(None,), ("",), (" \t",), (" a\x0bb\n c ",), ("a b",)], "text string")
    assert [r[0] for r in texts.select(count_words("text")).collect()] == [0, 0, 0, 3, 1]
