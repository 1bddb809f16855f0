"""The schema contract on hand-made footers, including odd types."""

from __future__ import annotations

from datetime import datetime

import pytest

from farebox.columns import LISTING_SCHEMA_DDL
from farebox.plans.contract import (
    inbox_schema_audit,
    validate_column_types,
    validate_required_columns,
)

GOOD = [
    ("VendorID", "int"),
    ("tpep_pickup_datetime", "timestamp_ntz"),
    ("tpep_dropoff_datetime", "timestamp_ntz"),
    ("passenger_count", "bigint"),
    ("trip_distance", "double"),
    ("PULocationID", "int"),
    ("DOLocationID", "int"),
    ("fare_amount", "double"),
    ("total_amount", "double"),
]


def _with(changes: dict[str, str | None]):
    footer = []
    for name, t in GOOD:
        if name in changes:
            if changes[name] is None:
                continue
            t = changes[name]
        footer.append({"column_name": name, "data_type": t})
    return footer


ENTRIES = {
    "good.parquet": _with({}),
    "decimal.parquet": _with({"fare_amount": "decimal(38,18)", "PULocationID": "smallint"}),
    "array.parquet": _with({"trip_distance": "array<double>"}),
    "interval.parquet": _with({"PULocationID": "interval day to second"}),
    "lower.parquet": _with({"PULocationID": None}) + [{"column_name": "pulocationid", "data_type": "int"}],
    "text_pickup.parquet": _with({"tpep_pickup_datetime": "string"}),
    "int_fare_no_pu.parquet": _with({"fare_amount": "bigint", "PULocationID": None}),
    "no_total.parquet": _with({"total_amount": None}),
    "broken.parquet": None,
}

EXPECTED = {
    "good.parquet": None,
    "decimal.parquet": None,
    "array.parquet": "Column trip_distance has invalid type: array<double>",
    "interval.parquet": "Column PULocationID has invalid type: interval day to second",
    "lower.parquet": "Missing required column: PULocationID",
    "text_pickup.parquet": "Column tpep_pickup_datetime has invalid type: string",
    "int_fare_no_pu.parquet": "Column fare_amount has invalid type: bigint",
    "no_total.parquet": "Missing required column: total_amount",
    "broken.parquet": "Unreadable Parquet file",
}


@pytest.fixture(scope="module")
def listing(spark):
    when = datetime(2025, 1, 1)
    rows = [(name, name, 100, when, footer) for name, footer in ENTRIES.items()]
    rows += [
        ("notes.txt", "notes.txt", 10, when, None),
        ("_SUCCESS", "_SUCCESS", 0, when, None),
        ("archive/old.parquet", "old.parquet", 100, when, _with({})),
        ("zero.parquet", "zero.parquet", 0, when, None),
    ]
    return spark.createDataFrame(rows, LISTING_SCHEMA_DDL)


def test_verdicts_and_first_reasons(listing):
    got = {r["filename"]: (r["accepted"], r["reason"]) for r in inbox_schema_audit(listing).collect()}
    assert got == {name: (reason is None, reason) for name, reason in EXPECTED.items()}


def test_required_columns_in_order(listing):
    got = {r["filename"]: r["missing_column"] for r in validate_required_columns(listing).collect()}
    assert got["int_fare_no_pu.parquet"] == "PULocationID"
    assert got["lower.parquet"] == "PULocationID"
    assert got["no_total.parquet"] == "total_amount"
    assert got["good.parquet"] is None
    assert "broken.parquet" not in got


def test_type_failures_skip_absent_columns(listing):
    got = {r["filename"]: (r["column_name"], r["data_type"]) for r in validate_column_types(listing).collect()}
    assert got == {
        "array.parquet": ("trip_distance", "array<double>"),
        "interval.parquet": ("PULocationID", "interval day to second"),
        "text_pickup.parquet": ("tpep_pickup_datetime", "string"),
        "int_fare_no_pu.parquet": ("fare_amount", "bigint"),
    }
