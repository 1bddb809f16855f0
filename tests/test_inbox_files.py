"""Loading a real inbox folder: first run, rerun, new file, bad files, replay.

All files are written by the test with made-up trips.
"""

from __future__ import annotations

import os
from datetime import datetime, timedelta, timezone

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from farebox.functions.time import utc_instant

from farebox.plans.load import LoadTargets, load_inbox, read_ledger, read_output, read_rejections

T0 = datetime(2025, 3, 1, 8, 0, 0)


def _trips(n: int, id_type, pax_type=pa.int64(), with_pickup=True, offset=0) -> pa.Table:
    cols = {
        "VendorID": pa.array([1 + i % 2 for i in range(n)], pa.int32()),
        "tpep_pickup_datetime": pa.array([T0 + timedelta(minutes=i + offset) for i in range(n)], pa.timestamp("us")),
        "tpep_dropoff_datetime": pa.array([T0 + timedelta(minutes=i + offset + 12) for i in range(n)], pa.timestamp("us")),
        "passenger_count": pa.array([1 + i % 3 for i in range(n)], pax_type),
        "trip_distance": pa.array([2.5 for _ in range(n)], pa.float64()),
        "PULocationID": pa.array([1 + i % 200 for i in range(n)], id_type),
        "DOLocationID": pa.array([2 + i % 200 for i in range(n)], id_type),
        "fare_amount": pa.array([10.0 for _ in range(n)], pa.float64()),
        "total_amount": pa.array([12.5 for _ in range(n)], pa.float64()),
    }
    if not with_pickup:
        del cols["tpep_pickup_datetime"]
    return pa.table(cols)


def _write_trips(path: str, n: int, passengers: float, **extra: float) -> None:
    """Trips that all have one passenger count, and further columns of one value each."""
    kind = pa.int64() if isinstance(passengers, int) else pa.float64()
    table = _trips(n, pa.int32())
    place = table.column_names.index("passenger_count")
    table = table.set_column(place, "passenger_count", pa.array([passengers] * n, kind))
    for name, value in extra.items():
        table = table.append_column(name, pa.array([value] * n, pa.float64()))
    pq.write_table(table, path)


@pytest.fixture()
def inbox(tmp_path):
    folder = tmp_path / "inbox"
    folder.mkdir()
    pq.write_table(_trips(30, pa.int32()), folder / "a.parquet")
    pq.write_table(_trips(20, pa.int64(), pa.float64(), offset=100), folder / "b c+d%.parquet")
    pq.write_table(_trips(0, pa.int32()), folder / "empty.parquet")
    pq.write_table(_trips(5, pa.int32(), with_pickup=False), folder / "no_pickup.parquet")
    (folder / "broken.parquet").write_bytes(b"made-up bytes that are not Parquet")
    (folder / "notes.txt").write_text("not data")
    (folder / "_SUCCESS").write_bytes(b"")
    (folder / "archive").mkdir()
    pq.write_table(_trips(7, pa.int32()), folder / "archive" / "old.parquet")
    return str(folder)


@pytest.fixture()
def zones(spark):
    return spark.createDataFrame([(i, f"Borough {i % 5}", f"Zone {i}") for i in range(1, 266)],
                                 "LocationID bigint, Borough string, Zone string")


def _targets(tmp_path) -> LoadTargets:
    return LoadTargets(str(tmp_path / "out"), str(tmp_path / "ledger"), str(tmp_path / "rejections"))


def test_first_run_rerun_and_new_file(spark, inbox, zones, tmp_path):
    targets = _targets(tmp_path)
    t1 = datetime(2026, 1, 1, tzinfo=timezone.utc)
    written = load_inbox(spark, inbox, zones, targets, t1)
    assert written.count() == 50
    files = {r["source_file"] for r in written.select("source_file").distinct().collect()}
    assert files == {"a.parquet", "b c+d%.parquet"}
    ledger = {r["filename"]: r["row_count"] for r in read_ledger(spark, targets.ledger).collect()}
    assert ledger == {"a.parquet": 30, "b c+d%.parquet": 20, "empty.parquet": 0}
    reasons = {r["filename"]: r["reason"] for r in read_rejections(spark, targets.rejections).collect()}
    assert reasons == {
        "no_pickup.parquet": "Missing required column: tpep_pickup_datetime",
        "broken.parquet": "Unreadable Parquet file",
    }

    # A rerun loads nothing, but logs the rejected files again.
    assert load_inbox(spark, inbox, zones, targets, t1 + timedelta(hours=1)).count() == 0
    assert read_output(spark, targets).count() == 50
    assert read_rejections(spark, targets.rejections).count() == 4

    # A new file arrives: only it is loaded.
    pq.write_table(_trips(11, pa.int32(), offset=500), os.path.join(inbox, "c.parquet"))
    assert load_inbox(spark, inbox, zones, targets, t1 + timedelta(hours=2)).count() == 11
    assert read_output(spark, targets).count() == 61


def test_replay_after_a_stop_before_the_commit(spark, inbox, zones, tmp_path):
    targets = _targets(tmp_path)
    t1 = datetime(2026, 1, 1, tzinfo=timezone.utc)
    t2 = t1 + timedelta(hours=1)
    load_inbox(spark, inbox, zones, targets, t1, write_ledger=False)
    assert read_ledger(spark, targets.ledger).count() == 0
    load_inbox(spark, inbox, zones, targets, t2)
    out = read_output(spark, targets)
    assert out.count() == 50
    assert out.where(F.col("ingested_at") == utc_instant(t2)).count() == 50
    assert read_ledger(spark, targets.ledger).count() == 3


def test_command_line_load_then_refresh(spark, inbox, zones, tmp_path):
    from farebox.__main__ import main
    from farebox.plans.load import read_ledger

    zones_path = str(tmp_path / "zones.parquet")
    zones.write.parquet(zones_path)
    state = str(tmp_path / "state")
    assert main(["load", "--inbox", inbox, "--zones", zones_path, "--state", state, "--run-time", "2026-01-01T08:00:00"]) == 0
    stamped = read_ledger(spark, os.path.join(state, "ledger")).where(
        F.col("processed_at") == utc_instant(datetime(2026, 1, 1, 8, tzinfo=timezone.utc))
    )
    assert stamped.count() == 3
    assert read_ledger(spark, os.path.join(state, "ledger")).count() == 3
    assert main(["refresh", "--inbox", inbox, "--zones", zones_path, "--state", state, "--run-type", "incremental"]) == 0
    runs = spark.read.parquet(os.path.join(state, "runs")).collect()
    assert [r["run_type"] for r in runs] == ["incremental"]
    counts = {s["stage"]: s["row_count"] for s in runs[0]["stages"]}
    assert counts["read_parquet"] == 55  # every readable file, with no schema gate


def test_loading_in_several_runs_equals_loading_once(spark, inbox, zones, tmp_path):
    from farebox.plans.load import load_inbox, read_output

    t = datetime(2026, 1, 1, tzinfo=timezone.utc)
    once = _targets(tmp_path / "once")
    load_inbox(spark, inbox, zones, once, t)

    # The same files delivered in two waves, loaded by two runs.
    staged = tmp_path / "staged"
    staged.mkdir()
    names = sorted(n for n in os.listdir(inbox) if n.endswith(".parquet"))
    for n in names:
        os.rename(os.path.join(inbox, n), staged / n)
    twice = _targets(tmp_path / "twice")
    for wave in (names[: len(names) // 2], names[len(names) // 2 :]):
        for n in wave:
            os.rename(staged / n, os.path.join(inbox, n))
        load_inbox(spark, inbox, zones, twice, t)

    a = read_output(spark, once).drop("ingested_at")
    b = read_output(spark, twice).drop("ingested_at")
    assert a.count() == b.count() == 50
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_changed_file_is_ignored_and_repaired_file_is_loaded(spark, inbox, zones, tmp_path):
    targets = _targets(tmp_path)
    t = datetime(2026, 1, 1, tzinfo=timezone.utc)
    load_inbox(spark, inbox, zones, targets, t)

    # A loaded file rewritten under its old name is not loaded again ...
    pq.write_table(_trips(3, pa.int32(), offset=900), os.path.join(inbox, "a.parquet"))
    # ... while a rejected file, once repaired, loads on the next run.
    pq.write_table(_trips(5, pa.int32(), offset=700), os.path.join(inbox, "no_pickup.parquet"))
    written = load_inbox(spark, inbox, zones, targets, t + timedelta(hours=1))
    assert {r["source_file"] for r in written.select("source_file").distinct().collect()} == {"no_pickup.parquet"}
    ledger = {r["filename"]: r["row_count"] for r in read_ledger(spark, targets.ledger).collect()}
    assert ledger["a.parquet"] == 30 and ledger["no_pickup.parquet"] == 5
    assert read_output(spark, targets).count() == 55


def test_file_that_arrives_during_a_load_is_loaded_by_the_next(spark, inbox, zones, tmp_path, monkeypatch):
    import farebox.plans.load as load

    late = os.path.join(inbox, "late.parquet")
    with open(os.path.join(inbox, sorted(n for n in os.listdir(inbox) if n.endswith(".parquet"))[0]), "rb") as whole:
        content = whole.read()
    with open(late, "wb") as half:
        half.write(content[: len(content) // 2])
    write = load.write_batch

    def write_while_the_upload_ends(*args):
        with open(late, "wb") as file:
            file.write(content)
        write(*args)

    monkeypatch.setattr(load, "write_batch", write_while_the_upload_ends)
    targets = _targets(tmp_path)
    t = datetime(2026, 1, 1, tzinfo=timezone.utc)
    load_inbox(spark, inbox, zones, targets, t)
    assert "late.parquet" not in {r["filename"] for r in read_ledger(spark, targets.ledger).collect()}
    monkeypatch.undo()
    assert {r["source_file"] for r in load_inbox(spark, inbox, zones, targets, t).collect()} == {"late.parquet"}


def test_file_emptied_between_a_stop_and_the_rerun_leaves_no_old_rows(spark, zones, tmp_path):
    """The first attempt wrote rows; the file that replaced it has none that pass the rules."""
    inbox = tmp_path / "inbox of one"
    inbox.mkdir()
    targets = _targets(tmp_path)
    t = datetime(2026, 1, 1, tzinfo=timezone.utc)
    for passengers, rows, commit in ((1, 12, False), (0, 0, True)):
        _write_trips(str(inbox / "a+b 1%.parquet"), 12, passengers=passengers)
        assert load_inbox(spark, str(inbox), zones, targets, t, write_ledger=commit).count() == rows
    assert read_output(spark, targets).count() == 0
    assert [r["row_count"] for r in read_ledger(spark, targets.ledger).collect()] == [12]
