"""What the two document classifiers share: labelled rows and calibrated scores."""

from __future__ import annotations

import numpy as np
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled_texts(docs: DataFrame, labels: DataFrame, label_col: str, learn_from: Column, max_rows: int) -> DataFrame:
    """``(text, label, part)`` of labelled documents, about ``max_rows`` at most.

    ``learn_from`` is a condition on ``doc_id``. More labels than ``max_rows``
    are thinned by a hash of the id, so their table is small enough to
    broadcast. ``part``, from 0 to 3, splits the rows at random.
    """
    known = labels.select(F.col("doc_id"), F.col(label_col).cast("double").alias("label")).where(
        learn_from & F.col("label").isin(0.0, 1.0)
    )
    share = min(1.0, max_rows / max(1, known.count()))
    thinned = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    return docs.select("doc_id", "text").join(F.broadcast(thinned), "doc_id").select(
        "text", "label", F.pmod(F.crc32(F.concat(F.lit("part "), F.col("doc_id").cast("string"))), F.lit(4)).alias("part")
    )


def isotonic_model(scored: DataFrame) -> IsotonicRegressionModel:
    """A rising curve from ``score`` to the share of ``label`` 1.

    It comes from the rows of ``part`` 0, which the scores weren't fitted
    to, or from all rows if there are too few labels for that part.
    """
    aside = scored.where("part = 0")
    return IsotonicRegression(featuresCol="score", labelCol="label").fit(scored if aside.isEmpty() else aside)


def isotonic_steps(scored: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The steps of ``isotonic_model``, to interpolate between."""
    model = isotonic_model(scored)
    return model.boundaries.toArray(), model.predictions.toArray()
