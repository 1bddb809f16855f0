"""The keyed dedup against a brute-force version on generated rows.

Rows are generated with nulls, NaN and repeated keys; the survivor rule is
re-stated here in plain Python and both must keep the same bag of rows.
"""

from __future__ import annotations

import math
from datetime import datetime, timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from farebox.operators.dedup import dedup_amount_key, dedup_vendor_key

SCHEMA = (
    "VendorID int, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
    "passenger_count bigint, trip_distance double, PULocationID int, DOLocationID int, "
    "total_amount double, source_file string"
)
COLUMNS = [c.strip().split(" ")[0] for c in SCHEMA.split(",")]
T0 = datetime(2025, 1, 1, 8, 0, 0)

def maybe(strategy):
    return st.one_of(st.none(), strategy)


doubles = st.sampled_from([1.0, 2.5, 7.0, -3.0, float("nan")])
row = st.tuples(
    maybe(st.sampled_from([1, 2])),
    maybe(st.sampled_from([T0, T0 + timedelta(minutes=5)])),
    maybe(st.sampled_from([T0 + timedelta(minutes=20), T0 + timedelta(minutes=30)])),
    maybe(st.sampled_from([0, 1, 2])),
    maybe(doubles),
    maybe(st.sampled_from([10, 11])),
    maybe(st.sampled_from([20])),
    maybe(doubles),
    st.sampled_from(["a.parquet", "b.parquet"]),
)


def _asc(x):
    if x is None:
        return (2,)
    if isinstance(x, float) and math.isnan(x):
        return (1,)
    return (0, x)


def _desc(x):
    if x is None:
        return (2,)
    if isinstance(x, float) and math.isnan(x):
        return (0,)
    return (1, -x)


def _same(x):
    return ("nan",) if isinstance(x, float) and math.isnan(x) else (x,)


def brute_force(rows, key, first_desc=None):
    idx = {c: i for i, c in enumerate(COLUMNS)}
    groups = {}
    for r in rows:
        groups.setdefault(tuple(_same(r[idx[c]]) for c in key), []).append(r)
    rest = [c for c in COLUMNS if c not in key and c != first_desc]

    def order(r):
        head = (_desc(r[idx[first_desc]]),) if first_desc else ()
        return head + tuple(_asc(r[idx[c]]) for c in rest)

    return [min(g, key=order) for g in groups.values()]


def _bag(rows):
    return sorted((tuple(_same(v) for v in r) for r in rows), key=repr)


SETTINGS = settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(st.lists(row, max_size=25))
def test_vendor_key_dedup_matches_brute_force(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    got = [tuple(r) for r in dedup_vendor_key(df).collect()]
    key = ["source_file", "VendorID", "tpep_pickup_datetime", "PULocationID", "DOLocationID"]
    assert _bag(got) == _bag(brute_force(rows, key, first_desc="total_amount"))


@SETTINGS
@given(st.lists(row, max_size=25))
def test_amount_key_dedup_matches_brute_force(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    got = [tuple(r) for r in dedup_amount_key(df).collect()]
    key = ["tpep_pickup_datetime", "tpep_dropoff_datetime", "PULocationID", "DOLocationID", "total_amount"]
    assert _bag(got) == _bag(brute_force(rows, key))
