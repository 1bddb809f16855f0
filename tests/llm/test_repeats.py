"""Removal of repeated passages against a comparison of all runs of bytes."""

import random
from collections import Counter

import pytest

from farebox.llm.repeats import remove_repeats

SCHEMA = "doc_id long, text string, removed int, spans string"


def brute_force(texts, width):
    data = [(t or "").encode() for t in texts]
    runs = Counter(d[i : i + width] for d in data for i in range(len(d) - width + 1))
    result = []
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - width + 1):
            if runs[d[i : i + width]] > 1:
                gone[i : i + width] = b"\1" * width
        spans = [run for run in bytes(gone).split(b"\0") if run]
        result.append((len(spans), sum(gone), bytes(b for b, g in zip(d, gone) if not g)))
    return result


def check(spark, texts, width):
    table = spark.createDataFrame([(i, t, 0, "x") for i, t in enumerate(texts)], SCHEMA)
    got = {r.doc_id: r for r in remove_repeats(table, width).collect()}
    for i, (spans, gone, kept) in enumerate(brute_force(texts, width)):
        assert (len(got[i].removed), sum(s.end - s.start for s in got[i].removed), bytes(got[i].kept)) == (spans, gone, kept), i


@pytest.mark.parametrize("width", [200, 50, 33, 7])
def test_equals_brute_force(spark, width):
    source = random.Random(width)

    def some(n):
        return "".join(source.choice("abcdeé ") for _ in range(n))

    passages = [some(source.randrange(width - 2, 4 * width)) for _ in range(12)]
    texts = [None, "", "short", some(width), "a" * (width - 1), "b" * width, "c" * (width + 1), "d" * (3 * width), "d" * (2 * width)]
    texts += ["xyz" * width, "yzx" * width + some(9), "é" * width, some(20 * width)]
    for _ in range(60):
        text = some(source.randrange(3 * width))
        for passage in source.sample(passages, source.randrange(4)):
            cut = source.randrange(len(passage))
            text += passage[cut if source.random() < 0.4 else 0 :] + some(source.randrange(width))
        texts.append(text)
    texts += texts[-3:] + [texts[-1][:-1] + "!"]
    check(spark, texts, width)


def test_repeated_ids_and_a_missing_id(spark):
    text = "".join(random.Random(1).choices("abcdefgh", k=400))
    rows = [(1, text, 0, ""), (1, "other", 0, ""), (None, text[:250] + "!" * 90, 0, "")]
    got = [(r.doc_id, len(r.kept)) for r in remove_repeats(spark.createDataFrame(rows, SCHEMA)).collect()]
    assert sorted(got, key=str) == [(1, 150), (1, 5), (None, 90)]


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], SCHEMA)).count() == 0


def test_long_texts_are_refined_in_parts(spark, monkeypatch):
    monkeypatch.setattr("farebox.llm.repeats.PIECE", 64)
    source = random.Random(3)
    passage = "".join(source.choice("abcdef") for _ in range(500))
    texts = ["".join(source.choice("abcdef") for _ in range(n)) + passage + "z" * n for n in (3, 90, 170)]
    check(spark, texts, 50)
