"""Toxic documents, by gradient-boosted trees over dense measures of the text.

The measures are densities of abusive words, how many of them stand near a
second-person pronoun, capitals, loud punctuation, and words disguised by
digits or signs inside (``1d1ot``, ``st*pid``), which are also looked up as
what they stand for. Beside the listed abusive words there is a second
lexicon: words and word beginnings, since abuse is inflected too, that labelled
toxic documents hold far more often than others do. Isotonic regression turns the trees' score into a probability.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.llm.calibration import isotonic_model, labelled_texts
from farebox.llm.toxic_words import INSULTS, SECOND_PERSON, THREATS, words_of
from farebox.sources.workspace import checkpoint_folder

MAX_LABELLED_ROWS = 20_000
TREES = 15
DEPTH = 3
#: Letters of a word's beginnings that stand for its inflected forms.
STEMS = (4, 5, 6)
#: Log-likelihood ratio from which a word belongs to toxic documents, and most such words.
LEAST_EVIDENCE = 22.0
MAX_LEARNED_WORDS = 5_000
#: Words between a pronoun and an abusive word that count as near.
NEAR = 4

_TOKEN = re.compile(r"[^\s.,;:?\"“”()\[\]{}<>]+")
_DISGUISED = re.compile(r"[^\W\d_]['’-]?[\d@$*#!|+]+[^\W\d_]|^[\d@$|!]+[^\W\d_]{2}|(?:[^\W\d_][-_*]){2,}[^\W\d_]$")
_PLAIN = str.maketrans({"0": "o", "1": "i", "!": "i", "|": "i", "3": "e", "4": "a", "@": "a", "5": "s", "$": "s", "7": "t", "+": "t"})
_EDGE = "!'’*#$%&|+~^=/\\-_"
_SIGNS = re.compile(r"[-_*#'’]+")


def _without_vowels(words: frozenset[str]) -> dict[str, str]:
    """Words of five letters or more by their consonants, to find starred-out vowels."""
    return {re.sub("[aeiouäöüáéíóúèê]", "", w[1:]) + w[0]: w for w in words if len(w) > 4}


def small_words(text: str | None) -> list[str]:
    """The words of a text in lower case, without signs around them."""
    return [w.strip(_EDGE).lower() for w in _TOKEN.findall(text)] if text else []


def _with_stems(word: str) -> list[str]:
    """A word and its beginnings, which a dash marks."""
    return [word, *(word[:n] + "-" for n in STEMS if len(word) > n)]


def _evidence(toxic: Column, clean: Column, all_toxic: int, all_clean: int) -> Column:
    """Log-likelihood ratio of a word's share in toxic documents; 0 if it is no greater there."""
    usual = (toxic + clean) / (all_toxic + all_clean)
    part = F.when(clean > 0, clean * F.log(clean / (usual * all_clean))).otherwise(0.0)
    return F.when(toxic > usual * all_toxic, 2 * (toxic * F.log(toxic / (usual * all_toxic)) + part)).otherwise(0.0)


def learned_words(known: DataFrame) -> dict[str, tuple[float, float]]:
    """Words and word beginnings typical of toxic documents among ``known(text, label)``.

    Each maps to the evidence for it, and to what of that is left without one
    of the toxic documents that have it. Equal texts count once.
    """
    texts = known.select("text", "label").distinct()
    sizes = dict(texts.groupBy("label").count().collect())
    toxic, clean = sizes.get(1.0, 0), sizes.get(0.0, 0)
    if not toxic or not clean:
        return {}
    words = F.pandas_udf(
        lambda texts: texts.map(lambda t: list({s for w in set(small_words(t)) for s in _with_stems(w)})), "array<string>"
    )
    rows = (
        texts.select("label", F.explode(words("text")).alias("word"))
        .groupBy("word")
        .agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean"))
        .where("toxic > 1")
        .withColumn("evidence", _evidence(F.col("toxic"), F.col("clean"), toxic, clean))
        .withColumn("without_one", _evidence(F.col("toxic") - 1, F.col("clean"), toxic, clean))
        .where(F.col("evidence") >= LEAST_EVIDENCE)
        .orderBy(F.desc("evidence"), "word")
        .limit(MAX_LEARNED_WORDS)
    )
    return {r["word"]: (r["evidence"], r["without_one"]) for r in rows.collect()}


def toxicity_measures(texts: pd.Series, labels: pd.Series, learned: dict[str, tuple[float, float]]) -> pd.Series:
    """For each text an array of measures; all 0 for texts without words.

    ``labels`` is 1 for toxic documents that ``learned`` was taken from, so
    that they don't vouch for their own words, else null.
    """
    evidence = {word: found for word, (found, _) in learned.items()}
    without_own = {word: left for word, (_, left) in learned.items() if left >= LEAST_EVIDENCE}
    insults, threats, pronouns = words_of(INSULTS), words_of(THREATS), words_of(SECOND_PERSON)
    starred = _without_vowels(insults)

    def plain(word: str) -> str:
        """What a disguised word stands for, or the word itself."""
        bare = _SIGNS.sub("", word.translate(_PLAIN))
        if "*" in word and bare and bare not in insults:
            return starred.get(re.sub("[aeiouäöüáéíóúèê]", "", bare[1:]) + bare[0], bare)
        return bare

    def measure(text: str | None, label: float | None) -> list[float]:
        words = _TOKEN.findall(text) if text else []
        if not words:
            return [0.0] * 15
        small = small_words(text)
        odd = {i: plain(w.lower()) for i, w in enumerate(words) if not w.isalpha() and _DISGUISED.search(w)}
        hidden = {i for i, w in odd.items() if w in insults}
        hits = hidden.copy()
        if not insults.isdisjoint(small):
            hits |= {i for i, w in enumerate(small) if w in insults}
        marked = without_own if label == 1 else evidence
        typical = {}
        for word in set(small):
            if found := [marked[s] for s in _with_stems(word) if s in marked]:
                typical[word] = max(found)
        times = sum(w in typical for w in small) if typical else 0
        strength = sorted(typical.values())
        aimed = sum(not pronouns.isdisjoint(small[max(0, i - NEAR) : i + NEAR + 1]) for i in hits)
        harm = sum(w in threats for w in small) if not threats.isdisjoint(small) else 0
        n = len(words)
        return [
            1000 * len(hits) / n,
            np.log1p(len(hits)),
            len({odd.get(i, small[i]) for i in hits}),
            1000 * aimed / n,
            1000 * harm / n,
            1000 * len(hidden) / n,
            1000 * times / n,
            np.log1p(times),
            len(typical),
            strength[-1] if strength else 0.0,
            sum(strength) / np.sqrt(n),
            len(odd) / n,
            sum(map(str.isupper, words)) / n,
            (text.count("!") + text.count("?")) / n,
            np.log1p(n),
        ]

    return pd.Series([measure(t, y) for t, y in zip(texts, labels)], dtype=object)


def fit_toxicity(docs: DataFrame, labels: DataFrame, learn_from: Column | None = None, max_rows: int = MAX_LABELLED_ROWS):
    """A function that adds to a table the toxicity of its texts, from 0 to 1.

    The function takes the table, the name of its text column and the name of
    the new column; other columns stay as they are. It learns from
    ``labels(doc_id, toxic)`` of the rows that ``learn_from``, a condition on
    ``doc_id``, selects, about ``max_rows`` at most. Null and empty texts are
    scored by measures of 0. If the labels are all alike, every score is that
    label; without labels it is 0.5.
    """
    checkpoint_folder(docs.sparkSession)
    texts = labelled_texts(docs, labels, "toxic", F.lit(True) if learn_from is None else learn_from, max_rows)
    learned = learned_words(texts)
    measures = F.pandas_udf(lambda text, label: toxicity_measures(text, label, learned), "array<double>")
    known = texts.select(array_to_vector(measures("text", "label")).alias("features"), "label", "part").checkpoint()
    fitted = known.where("part > 0")
    classes = [r[0] for r in fitted.select("label").distinct().collect()]
    if len(classes) < 2:
        return lambda df, text_col, name: df.withColumn(name, F.lit(classes[0] if classes else 0.5))

    trees = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, stepSize=0.3, seed=5).fit(fitted)

    def raw(df: DataFrame) -> DataFrame:
        """The trees' own score; ``df`` holds ``features``."""
        return trees.transform(df).withColumn("score", F.get(vector_to_array("probability"), F.lit(1)))

    # Calibrated by Spark itself: a second Python function would take a second worker for every task.
    curve = isotonic_model(raw(known).select("score", "label", "part")).setPredictionCol("calibrated")

    def add_score(df: DataFrame, text_col: str, name: str) -> DataFrame:
        kept = df.select(F.struct(*df.columns).alias("row"), array_to_vector(measures(text_col, F.lit(None).cast("double"))).alias("features"))
        return curve.transform(raw(kept)).select("row.*", F.col("calibrated").alias(name))

    return add_score
