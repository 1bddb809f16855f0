"""Components of near-copies against all pairs compared."""

import math
import random

import pytest

from farebox.llm.components import connected_components
from farebox.llm.near_duplicates import list_count, near_duplicates
from farebox.llm.shingles import shingle_hashes

SCHEMA = "doc_id long, text string, component_id string, kept int"


def all_pairs(texts, width, percent):
    sets = {i: set(shingle_hashes(t, width).tolist()) for i, t in texts}
    root = {i: i for i in sets}

    def find(i):
        return i if root[i] == i else find(root[i])

    for i, a in sets.items():
        for j, b in sets.items():
            if i < j and a and b and 100 * len(a & b) >= percent * len(a | b):
                low, high = sorted((find(i), find(j)))
                root[high] = low
    return {i: find(i) for i in sets}


def edited(words, changes, source):
    words = words.copy()
    for _ in range(changes):
        words[source.randrange(len(words))] = f"new{source.randrange(10**6)}"
    return words


@pytest.mark.parametrize(("width", "percent"), [(3, 85), (5, 80)])
def test_equals_all_pairs(spark, width, percent):
    source = random.Random(4)
    texts = []
    for length in (3, 7, 9, 20, 60, 400):
        base = [f"w{source.randrange(10**6)}" for _ in range(length)]
        texts += [edited(base, changes, source) for changes in (0, 0, 1, 1, 2, 3, 5, 8)]
        texts += [base[: length - cut] for cut in range(1, min(12, length - 1))]
    rows = [(i, " ".join(words)) for i, words in enumerate(texts)]
    table = spark.createDataFrame([(*r, "x", 0) for r in rows], SCHEMA)
    got = {r.doc_id: r for r in near_duplicates(table, width, percent).collect()}
    want = all_pairs(rows, width, percent)
    assert {i: r.component_id for i, r in got.items()} == want
    assert all(r.kept == (want[i] == i) for i, r in got.items())


def test_odd_rows(spark):
    long = " ".join(f"w{i}" for i in range(50_000))
    rows = [(1, None), (2, ""), (3, " \t\n"), (4, "One two"), (5, "ONE\ttwo "), (6, long), (7, long + " end"), (7, long), (None, "One two")]
    table = spark.createDataFrame([(*r, "x", 0) for r in rows], SCHEMA)
    got = sorted(map(tuple, near_duplicates(table, 3, 85).collect()), key=str)
    assert got == sorted(
        [
            (1, 0, 1, True), (2, 0, 2, True), (3, 0, 3, True), (4, 1, 4, True), (5, 1, 4, False),
            (6, 49_998, 6, True), (7, 49_999, 6, False), (7, 49_998, 6, False), (None, 1, 4, True),
        ],
        key=str,
    )


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_links_within_a_quoted_passage(spark):
    """Short near-copies that many longer, otherwise unlike documents quote."""
    source = random.Random(7)

    def words(n):
        return [f"w{source.randrange(10**9)}" for _ in range(n)]

    texts = []
    for _ in range(8):
        passage = words(11)
        texts += [passage + words(8) for _ in range(60)] + [passage, passage[:-1]]
    source.shuffle(texts)
    rows = [(i, " ".join(t)) for i, t in enumerate(texts)]
    table = spark.createDataFrame([(*r, "x", 0) for r in rows], SCHEMA)
    got = {r.doc_id: r.component_id for r in near_duplicates(table).collect()}
    want = all_pairs(rows, 5, 80)
    assert sum(i != c for i, c in want.items()) == 8
    assert got == want


@pytest.mark.parametrize("percent", [80, 85])
def test_similar_sets_meet_in_a_list(percent):
    for a in range(1, 49):
        for b in range(a, 100 * a // percent + 1):
            common = math.ceil(percent * (a + b) / (100 + percent))
            if common <= a:
                sketch = min(b, 48)
                shared = common - (b - sketch)
                assert shared > a - list_count(a, percent, 48)
                assert shared > sketch - list_count(sketch, percent, 48)
    assert list_count(1, percent, 48) == 1
    assert list_count(48, percent, 48) < 30


def test_components_of_a_long_path(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(1, 60)] + [(80, 70), (90, 90), (5, None)], "a long, b long")
    got = dict(map(tuple, connected_components(edges).collect()))
    assert got == {i: 1 for i in range(1, 61)} | {70: 70, 80: 70}
