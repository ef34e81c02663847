"""Manifest-driven refresh of the published table.

Run manifests are read as a stream; a manifest with outcome 'complete' is the only trigger, so a
partial set of bodies is never published. The guards of all runs a micro-batch triggers are
evaluated in one pass; the newest passing run then goes through the full guarded publish, since any
older one would be replaced before the batch ends. A run that started before the run already
published is skipped, so a manifest written days late never replaces newer data. Progress lives in two places that together make a restart safe: the stream's
checkpoint (which micro-batches are done) and a create-once mark per handled run in the target store
(which runs of an unfinished micro-batch are done). Target replacement itself is atomic.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from consultlake.jobs.audits import guard_table
from consultlake.jobs.publishing import seeded_store
from consultlake.operators.runs import COMPLETE
from consultlake.plans.publish import publish
from consultlake.plans.store import SnapshotStore
from consultlake.session import new_work_dir
from consultlake.sources.collection import Collection
from consultlake.streaming.sources import stream_table

log = logging.getLogger("consultlake.refresh")


class RefreshStopped(RuntimeError):
    """Raised to stop a refresh midway (used to exercise restarts)."""


def _handle_batch(c: Collection, store: SnapshotStore, stop_after: list[int] | None):
    def handle(batch: DataFrame, batch_id: int) -> None:
        runs = [r for r in (batch.where(F.col("outcome") == COMPLETE)
                            .groupBy("run_id").agg(F.unix_micros(F.min("started_at")).alias("started_us"))
                            .orderBy("started_us", "run_id").collect())
                if not store.marked(f"run-{r['run_id']}")]
        if not runs:
            return
        # One pass decides which of the batch's runs pass every guard.
        ids = [r["run_id"] for r in runs]
        flags = c.spark.createDataFrame([(i, True) for i in ids], "run_id bigint, _complete boolean")
        triggered = c.for_runs(ids)
        # The validity and row-count guards both read the checked bodies; keep them for the pass.
        checked = [triggered.checked_feeds().persist(), triggered.checked_pages().persist()]
        try:
            passing = {r["run_id"] for r in guard_table(triggered, flags).where("would_publish").collect()}
        finally:
            for df in checked:
                df.unpersist()
        current = store.current_meta() or {}
        floor = ((current["started_us"], current["run_id"]) if current.get("run_id") is not None else None)
        newer = [r for r in runs if r["run_id"] in passing
                 and (floor is None or (r["started_us"], r["run_id"]) >= floor)]
        # Of the passing runs, only the newest can be the published table once the batch is done.
        best = max(newer, key=lambda r: (r["started_us"], r["run_id"])) if newer else None
        for run in runs:
            if best is not None and run["run_id"] == best["run_id"]:
                outcome = publish(c, store, run["run_id"])
                log.info("run %s published=%s %s", run["run_id"], outcome.published, outcome.reason)
            else:
                log.info("run %s not published: %s", run["run_id"],
                         "superseded or older than the published run" if run["run_id"] in passing else "a guard fails")
            store.mark(f"run-{run['run_id']}")
            if stop_after is not None:
                stop_after[0] -= 1
                if stop_after[0] <= 0:
                    raise RefreshStopped(f"stopped after run {run['run_id']}")
    return handle


def refresh(spark: SparkSession, folder: str, store: SnapshotStore, checkpoint: str,
            max_files_per_trigger: int | None = None, stop_after: int | None = None) -> None:
    """Consume all available manifests, publishing each complete run that passes its guards."""
    c = Collection(spark, folder)
    manifests = stream_table(spark, c.tables.path("run_manifests"), max_files_per_trigger)
    budget = None if stop_after is None else [stop_after]
    query = (manifests.writeStream.foreachBatch(_handle_batch(c, store, budget))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def snapshot_refresh(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The published table after the manifest stream has been consumed."""
    c = Collection(spark, folder)
    work = new_work_dir(spark, "snapshot_refresh")
    store = seeded_store(spark, c, "snapshot_refresh_target")
    refresh(spark, folder, store, f"{work}/checkpoint", max_files_per_trigger)
    return store.current()


def refresh_restart(spark: SparkSession, folder: str, stop_after: int = 1,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Stop the refresh after ``stop_after`` handled runs, restart it from its checkpoint, finish.

    The result equals :func:`snapshot_refresh`: handled runs are not handled again, none is lost.
    """
    c = Collection(spark, folder)
    work = new_work_dir(spark, "refresh_restart")
    store = seeded_store(spark, c, "refresh_restart_target")
    try:
        refresh(spark, folder, store, f"{work}/checkpoint", max_files_per_trigger, stop_after)
    except Exception as err:
        if "RefreshStopped" not in str(err) and not isinstance(err, RefreshStopped):
            raise
        log.info("refresh stopped; restarting from its checkpoint")
    refresh(spark, folder, store, f"{work}/checkpoint", max_files_per_trigger)
    return store.current()
