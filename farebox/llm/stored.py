"""Intermediate tables that several later steps read."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame


def stored(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write ``df`` as a table ``name`` of a work folder and read it back."""
    path = os.path.join(folder, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
