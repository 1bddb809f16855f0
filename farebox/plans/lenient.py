"""The measured refresh's lenient trip rules and derived columns.

The refresh reads values as stored (no casts), keeps rows with passengers,
a non-negative distance, ordered times and a non-negative total, and then
removes duplicates across all files on both times, the zone pair and the
total, so the same trip delivered in two files counts once while a charge
and its refund both stay.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.columns import DROPOFF, DURATION_MINUTES, INGESTED_AT, PICKUP, PICKUP_DATE, SOURCE_FILE
from farebox.functions.time import duration_minutes_exact, iso_utc_text, pickup_date
from farebox.operators.dedup import dedup_amount_key
from farebox.operators.filters import lenient_measures, nonnegative_total, times_in_order


def clean_lenient(df: DataFrame) -> DataFrame:
    """Lenient filters, then one row per both times, zone pair and total."""
    kept = df.where(lenient_measures() & times_in_order() & nonnegative_total())
    return dedup_amount_key(kept)


def derive_fields(df: DataFrame, inbox: str, run_time: datetime) -> DataFrame:
    """Unrounded duration, pickup date, the inbox as source and an ISO load time.

    Input columns stay first and unchanged; an input ``source_file`` is
    replaced by the inbox name, at the end.
    """
    base = df.drop(SOURCE_FILE) if SOURCE_FILE in df.columns else df
    return base.withColumns(
        {
            DURATION_MINUTES: duration_minutes_exact(PICKUP, DROPOFF),
            PICKUP_DATE: pickup_date(PICKUP),
        }
    ).withColumns({SOURCE_FILE: F.lit(inbox), INGESTED_AT: iso_utc_text(run_time)})

