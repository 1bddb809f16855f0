"""Both vector searches against brute force, on small rows that hold odd ones too."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from farebox.llm.bit_slices import add_slices, to_bitmaps, to_rows, top_rows, top_scores
from farebox.llm.rotated_codes import nearest_by_codes

SCHEMA = "vec_id long, embedding array<float>, score string, rank int"


@pytest.fixture(scope="module")
def vectors():
    random = np.random.default_rng(1)
    rows = [(i, random.normal(size=8).astype(np.float32).tolist()) for i in range(300)]
    rows[7] = (7, rows[3][1])  # ties
    rows[9] = (9, [0.0] * 8)
    return [
        *rows, (400, None), (401, []), (402, [math.nan] * 8), (403, [math.inf] + [0.0] * 7),
        (404, [None] + [1.0] * 7), (None, [1.0] * 8), (500, [1.0, 2.0]), (510, [2.0, 1.0]),
    ]


def as_table(spark, rows):
    return spark.createDataFrame([(i, v, "extra", 1) for i, v in rows], SCHEMA)


def expected(vectors, every, k, measure, zero_counts):
    """Brute force over the vectors that take part."""
    usable = [
        (i, np.array(v, float))
        for i, v in vectors
        if i is not None and v and all(x is not None and math.isfinite(x) for x in v) and (zero_counts or any(v))
    ]
    found = []
    for q, a in usable:
        if q % every == 0:
            near = sorted((-measure(a, b), i) for i, b in usable if i != q and len(a) == len(b))[:k]
            found += [(q, rank + 1, i, -s) for rank, (s, i) in enumerate(near)]
    return sorted(found)


def test_codes_find_the_nearest(spark, vectors):
    got = sorted(map(tuple, nearest_by_codes(as_table(spark, vectors), F.col("vec_id") % 10 == 0, k=6).collect()))
    want = expected(vectors, 10, 6, lambda a, b: float((a * b).sum()), zero_counts=False)
    assert [g[:3] for g in got] == [w[:3] for w in want]
    assert np.allclose([g[3] for g in got], [w[3] for w in want], rtol=1e-12)


def test_bit_slices_give_exact_scores(spark, vectors):
    def whole(a, b):
        return int(np.floor(256 * a) @ np.floor(256 * b))

    got = sorted(map(tuple, top_scores(as_table(spark, vectors), F.col("vec_id") % 10 == 0, k=4).collect()))
    assert got == expected(vectors, 10, 4, whole, zero_counts=True)


@pytest.mark.parametrize("search", [nearest_by_codes, top_scores])
def test_empty_table_and_single_row(spark, search):
    for rows in ([], [(20, [1.0, 2.0])]):
        assert search(as_table(spark, rows), F.col("vec_id") % 10 == 0).count() == 0


def test_slices_add_like_numbers():
    random = np.random.default_rng(2)
    numbers = random.integers(0, 1000, (7, 100))
    slices = {bit: [to_bitmaps((numbers >> bit) & 1 == 1)] for bit in range(10)}
    total = sum((1 << bit) * np.isin(np.arange(100), to_rows(s)) for bit, s in enumerate(add_slices(slices)))
    assert (total == numbers.sum(axis=0)).all()


def test_top_rows_keeps_all_ties():
    values = np.array([5, 1, 5, 3, 5, 0])
    total = [to_bitmaps((values >> bit) & 1 == 1) for bit in range(3)]
    assert top_rows(total, to_bitmaps(np.ones(6, bool)), 2).tolist() == [0, 2, 4]


@pytest.mark.parametrize("search", [nearest_by_codes, top_scores])
def test_a_repeated_query_row_keeps_all_its_neighbours(spark, search):
    rows = [(i, [float(i), 1.0, 0.5]) for i in range(12)] + [(0, [0.0, 1.0, 0.5])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = search(table, F.col("vec_id") == 0, k=6).collect()
    assert len({r.vec_id for r in found}) == len(found) == 6
