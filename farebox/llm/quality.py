"""Document quality: a ridge score over random Fourier features of text measures.

The features approximate a Gaussian kernel, so a linear fit follows curved
boundaries between good and bad text. Each partition of the labelled rows
sums its part of the normal equations, which are then solved at once; rows
kept aside turn the score into a probability by isotonic regression.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.llm.calibration import isotonic_steps, labelled_texts
from farebox.llm.text_measures import QUALITY_MEASURES, quality_measures
from farebox.sources.workspace import checkpoint_folder

FEATURES = 256
RIDGE = 1e-3
MAX_LABELLED_ROWS = 40_000
#: Partitions of the labelled rows, each of which sends one matrix to the driver.
SUMS = 16


class KernelFeatures:
    """Random Fourier features of standardised measures, and a constant."""

    def __init__(self, mean: np.ndarray, deviation: np.ndarray, features: int, seed: int = 11):
        random = np.random.default_rng(seed)
        self.mean, self.deviation = mean, np.maximum(deviation, 1e-6)
        self.direction = random.standard_normal((len(mean), features)) / np.sqrt(len(mean))
        self.phase = random.uniform(0, 2 * np.pi, features)

    def __call__(self, measures: np.ndarray) -> np.ndarray:
        standard = ((measures - self.mean) / self.deviation).clip(-6, 6)
        waves = np.cos(standard @ self.direction + self.phase) * np.sqrt(2 / len(self.phase))
        return np.hstack([waves, np.ones((len(waves), 1))])


def _normal_equations(rows: DataFrame, features: KernelFeatures) -> tuple[np.ndarray, np.ndarray]:
    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        size = len(features.phase) + 1
        left, right = np.zeros((size, size)), np.zeros(size)
        for batch in batches:
            waves = features(np.stack(batch["measures"]))
            left += waves.T @ waves
            right += waves.T @ batch["label"].to_numpy()
        yield pd.DataFrame({"left": [left.tobytes()], "right": [right.tobytes()]})

    parts = rows.coalesce(SUMS).mapInPandas(add, "left binary, right binary").collect()
    left = sum(np.frombuffer(p["left"]) for p in parts)
    return left.reshape(len(features.phase) + 1, -1), sum(np.frombuffer(p["right"]) for p in parts)


def fit_quality(docs: DataFrame, labels: DataFrame, learn_from: Column | None = None, max_rows: int = MAX_LABELLED_ROWS):
    """A function from a text column to its quality, from 0 to 1.

    It learns from ``labels(doc_id, quality)`` of the rows that ``learn_from``,
    a condition on ``doc_id``, selects, about ``max_rows`` at most. Null and
    empty texts are scored like any other, by measures of 0. If the labels
    are all alike, every score is that label; without labels it is 0.5.
    """
    checkpoint_folder(docs.sparkSession)
    measure = F.pandas_udf(lambda texts: texts.map(quality_measures), "array<double>")
    known = labelled_texts(docs, labels, "quality", F.lit(True) if learn_from is None else learn_from, max_rows)
    known = known.select(measure("text").alias("measures"), "label", "part").checkpoint()
    each = [F.get("measures", F.lit(i)) for i in range(len(QUALITY_MEASURES))]
    share, *moments = known.agg(F.avg("label"), *map(F.avg, each), *map(F.stddev_pop, each)).first()
    if share in (None, 0.0, 1.0):
        return lambda text: F.lit(0.5 if share is None else share)

    features = KernelFeatures(np.array(moments[: len(each)]), np.array(moments[len(each) :]), FEATURES)
    left, right = _normal_equations(known.where("part > 0"), features)
    weights = np.linalg.solve(left + RIDGE * max(1.0, left[-1, -1]) * np.eye(len(left)), right)

    def predict(texts: pd.Series) -> np.ndarray:
        return features(np.array([quality_measures(t) for t in texts]).reshape(len(texts), -1)) @ weights

    aside = F.pandas_udf(lambda measures: pd.Series(features(np.stack(measures)) @ weights), "double")
    at, to = isotonic_steps(known.select(aside("measures").alias("score"), "label", "part"))

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(np.interp(predict(texts), at, to)) if len(texts) else pd.Series([], dtype=float)

    return score
