"""Lineage and output-shape operators."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.columns import INGESTED_AT, LOAD_OUTPUT_COLUMNS, SOURCE_FILE
from farebox.functions.time import utc_instant


def add_lineage(df: DataFrame, run_time: datetime, source_file: str | None = None) -> DataFrame:
    """Set ``source_file`` and ``ingested_at = run_time`` on every row.

    With ``source_file=None`` the rows keep the base name their scan gave
    them (see ``farebox.sources.inbox.scan_files``); otherwise every row gets
    the given text.
    """
    cols = {INGESTED_AT: utc_instant(run_time)}
    if source_file is not None:
        cols[SOURCE_FILE] = F.lit(source_file)
    elif SOURCE_FILE not in df.columns:
        raise ValueError("input has no source_file column and none was given")
    return df.withColumns(cols)


def default_ingested_at(df: DataFrame, run_time: datetime) -> DataFrame:
    """Add ``ingested_at = run_time`` only when the input lacks the column."""
    if INGESTED_AT in df.columns:
        return df
    return df.withColumn(INGESTED_AT, utc_instant(run_time))


def select_available(df: DataFrame, columns: Sequence[str] = tuple(LOAD_OUTPUT_COLUMNS)) -> DataFrame:
    """Project ``columns`` in order, skipping any the input lacks."""
    present = set(df.columns)
    return df.select(*[c for c in columns if c in present])


def rows_of_files(df: DataFrame, files: DataFrame, name_column: str = "filename") -> DataFrame:
    """Rows of ``df`` whose ``source_file`` is one of ``files``' names, columns unchanged.

    A left semi join: each row is kept at most once however often a name is
    listed, and the small file list is broadcast by adaptive execution.
    """
    names = files.select(F.col(name_column).alias("__file_name"))
    return df.join(names, F.col(SOURCE_FILE) == F.col("__file_name"), "left_semi")
