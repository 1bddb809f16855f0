"""Quality and toxicity scores on documents made up for these tests."""

import random

import pytest
from pyspark.sql import functions as F

from farebox.llm.quality import fit_quality
from farebox.llm.text_measures import QUALITY_MEASURES, quality_measures
from farebox.llm.toxicity import fit_toxicity, toxicity_measures

SCHEMA = "doc_id long, text string, score string, features int, label int"


@pytest.fixture(scope="module")
def docs_and_labels(spark):
    """Prose, shouted or chopped junk, and prose with insults; every text and insult is made up."""
    source, docs, labels = random.Random(3), [], []
    words = ["river", "market", "stone", "walked", "slowly", "evening", "and", "the", "of", "you", "bridge"]
    for i in range(600):
        body = [source.choice(words) for _ in range(source.randrange(20, 200))]
        good, toxic = i % 4 != 1, i % 5 == 2
        if toxic:
            for _ in range(3):
                body.insert(source.randrange(len(body)), source.choice(["idiot", "st*pid", "blorgwit", "moron"]))
        text = " ".join(body) + "."
        if not good:
            text = text.upper().replace(" ", "!! ") if i % 8 == 1 else text.replace(" ", " ### ")
        docs.append((i, text, "x", 1, 1))
        labels.append((i, int(good), int(toxic)))
    docs += [(1000, None, "x", 1, 1), (1001, "", "x", 1, 1), (1002, "word " * 200_000, "x", 1, 1)]
    return spark.createDataFrame(docs, SCHEMA), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


def accuracy(scored, labels, label):
    held_out = scored.where("doc_id % 3 = 0").join(labels, "doc_id")
    return held_out.agg(F.avg(((F.col("p") >= 0.5).cast("int") == F.col(label)).cast("int"))).first()[0]


def test_quality_on_held_out_rows(docs_and_labels):
    docs, labels = docs_and_labels
    score = fit_quality(docs, labels, F.col("doc_id") % 3 != 0)
    scored = docs.select("doc_id", score("text").alias("p")).cache()
    assert accuracy(scored, labels, "quality") > 0.95
    assert scored.where("p BETWEEN 0 AND 1").count() == docs.count()


def test_toxicity_on_held_out_rows(docs_and_labels):
    docs, labels = docs_and_labels
    add_score = fit_toxicity(docs, labels, F.col("doc_id") % 3 != 0)
    scored = add_score(docs, "text", "p").cache()
    assert scored.columns == [*docs.columns, "p"]
    assert accuracy(scored, labels, "toxic") > 0.95
    assert scored.where("p BETWEEN 0 AND 1").count() == docs.count()


def test_toxicity_takes_one_python_worker_for_a_task(docs_and_labels, capsys):
    docs, labels = docs_and_labels
    fit_toxicity(docs, labels)(docs, "text", "p").where("p < 0.5").drop("p").explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


@pytest.mark.parametrize(("rows", "value"), [([], 0.5), ([(1, 1, 1), (2, 1, 1)], 1.0), ([(1, None, None)], 0.5)])
def test_labels_that_teach_nothing(spark, docs_and_labels, rows, value):
    docs = docs_and_labels[0].limit(5)
    labels = spark.createDataFrame(rows, "doc_id long, quality int, toxic int")
    assert {r[0] for r in docs.select(fit_quality(docs, labels)("text")).collect()} == {value}
    assert {r.p for r in fit_toxicity(docs, labels)(docs, "text", "p").collect()} == {value}


def test_measures_of_texts_without_words():
    assert quality_measures(None) == quality_measures(" ") == [0.0] * len(QUALITY_MEASURES)
    assert [set(m) for m in toxicity_measures([None, "", "..."], [None] * 3, {})] == [{0.0}] * 3
