"""Run selection from run manifests.

A run may have no manifest (it crashed), one, or several copies written late. Every job that picks
"the latest complete run" or "every completed run" goes through these functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COMPLETE = "complete"


def manifest_runs(manifests: DataFrame) -> DataFrame:
    """One row per run with its start, first and last write, copy count and outcome.

    The outcome is 'complete' if any copy says so, else that of the last written copy (ties to the
    smallest outcome).
    """
    return manifests.groupBy("run_id").agg(
        F.min("started_at").alias("started_at"),
        F.min("written_at").alias("first_written"),
        F.max("written_at").alias("last_written"),
        F.count(F.lit(1)).alias("copies"),
        F.max(F.col("outcome") == COMPLETE).alias("_any_complete"),
        F.min_by("outcome", F.struct(F.negative(F.unix_micros("written_at")), "outcome")).alias("_last"),
    ).select(
        "run_id", "started_at", "first_written", "last_written", "copies",
        F.when(F.col("_any_complete"), F.lit(COMPLETE)).otherwise(F.col("_last")).alias("outcome"),
    )


def completed_runs(manifests: DataFrame) -> DataFrame:
    """``(run_id, started_at)`` of every run with a 'complete' manifest row.

    ``started_at`` is the run's least start over all its manifest rows. The result has one row per
    run, a size bounded by the number of runs rather than by the data.
    """
    runs = manifest_runs(manifests)
    return runs.where(F.col("outcome") == COMPLETE).select("run_id", "started_at")


def complete_manifest_runs(manifests: DataFrame) -> DataFrame:
    """``(run_id, started_at)`` of every completed run, its least start over its 'complete' manifest rows alone."""
    return manifests.where(F.col("outcome") == COMPLETE).groupBy("run_id").agg(F.min("started_at").alias("started_at"))


def latest_complete_run(manifests: DataFrame):
    """``(run_id, started_at)`` of the latest complete run, or None when there is none.

    Latest means the greatest ``started_at`` among complete manifest rows, ties to the greater
    run_id. The one value is fetched to the driver so it can be pushed into scans as a literal.
    """
    row = (manifests.where(F.col("outcome") == COMPLETE)
           .agg(F.max(F.struct("started_at", "run_id")).alias("m")).first())
    if row is None or row["m"] is None:
        return None
    return row["m"]["run_id"], row["m"]["started_at"]


def last_two_complete_runs(manifests: DataFrame) -> list[int]:
    """Run ids of the latest complete run and the one before it in the same order (newest first)."""
    rows = (manifests.where(F.col("outcome") == COMPLETE)
            .groupBy("run_id").agg(F.max("started_at").alias("started_at"))
            .orderBy(F.col("started_at").desc(), F.col("run_id").desc())
            .limit(2).collect())
    return [r["run_id"] for r in rows]
