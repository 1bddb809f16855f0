"""The run history of the measured refresh.

Runs are rows of ``run_seq, run_id, run_type, total_elapsed_seconds, stages``
with ``stages`` an ordered array of ``(stage, elapsed_seconds, row_count,
notes)`` structs. ``run_seq`` gives the append order; ``run_id`` only has
one-second precision and may repeat, so it never decides which run is later.
The queries flatten the arrays with ``posexplode`` or read them with
higher-order functions; none of them collects runs to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.columns import RUNS_SCHEMA_DDL
from farebox.functions.time import run_id_text
from farebox.operators.dedup import keep_first
from farebox.sources.sinks import append_rows

RUN_COLUMNS = ["run_seq", "run_id", "run_type", "total_elapsed_seconds", "stages"]
COMPARED_TYPES = ("initial", "incremental")


@dataclass(frozen=True)
class StageRecord:
    """One stage of a run: its name, seconds, rows (may be unknown) and notes."""

    stage: str
    elapsed_seconds: float | None
    row_count: int | None = None
    notes: str = ""


def append_run(
    spark: SparkSession,
    runs_path: str,
    history: DataFrame,
    run_type: str,
    run_time: datetime,
    total_elapsed_seconds: float,
    stages: Sequence[StageRecord],
) -> DataFrame:
    """Append one run to the table at ``runs_path``; return the history after it.

    ``history`` is the run table as it stands (usually read from
    ``runs_path``). The new run gets ``run_seq`` one above the greatest
    existing value, 1 for an empty history.
    """
    next_seq = history.agg(F.coalesce(F.max("run_seq"), F.lit(0)) + 1).first()[0]
    row = (
        int(next_seq),
        run_id_text(run_time),
        run_type,
        float(total_elapsed_seconds),
        [
            (s.stage, None if s.elapsed_seconds is None else float(s.elapsed_seconds), s.row_count, s.notes)
            for s in stages
        ],
    )
    new_run = spark.createDataFrame([row], RUNS_SCHEMA_DDL)
    append_rows(new_run, runs_path)
    return history.select(*RUN_COLUMNS).unionByName(new_run)


def _elements(runs: DataFrame, *keep: str) -> DataFrame:
    return runs.select(*keep, F.posexplode("stages").alias("pos", "s"))


def run_summary(runs: DataFrame, run_seq: int | None = None) -> DataFrame:
    """One run's stages in recorded order, then a ``TOTAL`` row with its wall time.

    ``run_seq=None`` picks the latest run. TOTAL is the run's total, not the
    sum of its stages.
    """
    if run_seq is None:
        chosen = runs.join(runs.agg(F.max("run_seq").alias("run_seq")), "run_seq")
    else:
        chosen = runs.where(F.col("run_seq") == F.lit(run_seq))
    stages = _elements(chosen, "run_seq").select(
        (F.col("pos") + 1).cast("int").alias("position"),
        F.col("s.stage").alias("stage"),
        F.col("s.elapsed_seconds").alias("elapsed_seconds"),
        F.col("s.row_count").alias("row_count"),
    )
    total = chosen.select(
        (F.size("stages") + 1).cast("int").alias("position"),
        F.lit("TOTAL").alias("stage"),
        F.col("total_elapsed_seconds").alias("elapsed_seconds"),
        F.lit(None).cast("bigint").alias("row_count"),
    )
    return stages.unionByName(total)


def latest_run_per_type(runs: DataFrame) -> DataFrame:
    """The run with the greatest ``run_seq`` of each ``run_type`` (compared exactly)."""
    latest = keep_first(runs, ["run_type"], [F.col("run_seq").desc()])
    return latest.select("run_type", "run_seq", "run_id", "total_elapsed_seconds", "stages")


def compare_runs(runs: DataFrame, types: tuple[str, str] = COMPARED_TYPES) -> DataFrame:
    """The latest run of each of two types side by side, per stage and in total.

    Rows follow the first run's stages in order of first appearance, then
    stages only the second run has; a repeated stage keeps its last record.
    A ``TOTAL`` row closes the table. An empty history gives no rows.
    """
    first, second = types
    latest = latest_run_per_type(runs.where(F.col("run_type").isin(first, second)))
    per_stage = (
        _elements(latest, "run_type")
        .groupBy("run_type", F.col("s.stage").alias("stage"))
        .agg(F.min("pos").alias("first_pos"), F.max_by("s.elapsed_seconds", "pos").alias("secs"))
    )
    a = per_stage.where(F.col("run_type") == first).select(
        "stage", F.col("first_pos").alias("a_pos"), F.col("secs").alias("a_secs")
    )
    b = per_stage.where(F.col("run_type") == second).select(
        "stage", F.col("first_pos").alias("b_pos"), F.col("secs").alias("b_secs")
    )
    stages = a.join(b, "stage", "full").select(
        F.when(F.col("a_pos").isNotNull(), 0).otherwise(1).alias("grp"),
        F.coalesce("a_pos", "b_pos").alias("pos"),
        "stage",
        F.col("a_secs").alias(f"{first}_seconds"),
        F.col("b_secs").alias(f"{second}_seconds"),
    )

    def total_of(rtype: str) -> Column:
        is_type = F.col("run_type") == rtype
        return F.max_by(F.when(is_type, F.col("total_elapsed_seconds")), F.when(is_type, F.col("run_seq")))

    total = (
        runs.agg(
            F.count(F.lit(1)).alias("n"),
            total_of(first).alias(f"{first}_seconds"),
            total_of(second).alias(f"{second}_seconds"),
        )
        .where(F.col("n") > 0)
        .select(
            F.lit(2).alias("grp"),
            F.lit(0).alias("pos"),
            F.lit("TOTAL").alias("stage"),
            f"{first}_seconds",
            f"{second}_seconds",
        )
    )
    ordered = Window.orderBy("grp", "pos")
    return stages.unionByName(total).select(
        F.row_number().over(ordered).cast("int").alias("ordinal"),
        "stage",
        f"{first}_seconds",
        f"{second}_seconds",
    )


def stage_time_trend(runs: DataFrame) -> DataFrame:
    """Per run type and stage over all runs: records, runs, mean and max seconds, mean rows."""
    return (
        _elements(runs, "run_seq", "run_type")
        .groupBy("run_type", F.col("s.stage").alias("stage"))
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count_distinct("run_seq").alias("runs"),
            F.avg("s.elapsed_seconds").alias("mean_seconds"),
            F.max("s.elapsed_seconds").alias("max_seconds"),
            F.avg("s.row_count").alias("mean_rows"),
        )
    )


def run_throughput(runs: DataFrame, read_stage: str = "read_parquet") -> DataFrame:
    """Rows read by each run and its read rate per wall-clock second.

    ``rows_read`` is the row count of the run's last ``read_stage`` record;
    ``stage_seconds`` sums all stage records, which need not equal the total.
    Computed per run with array functions, so no shuffle.
    """
    reads = F.filter("stages", lambda s: s["stage"] == F.lit(read_stage))
    rows_read = F.when(F.size(reads) > 0, F.element_at(reads, -1)["row_count"])
    has_time = F.exists("stages", lambda s: s["elapsed_seconds"].isNotNull())
    summed = F.aggregate(
        "stages", F.lit(0.0), lambda acc, s: acc + F.coalesce(s["elapsed_seconds"], F.lit(0.0))
    )
    total = F.col("total_elapsed_seconds")
    return runs.select(
        "run_seq",
        "run_type",
        rows_read.alias("rows_read"),
        F.when(total > 0, rows_read / total).alias("rows_per_second"),
        F.when(has_time, summed).alias("stage_seconds"),
    )
