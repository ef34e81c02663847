"""The guarded publish of one run.

Order matters and follows the job's contract with its readers: the token guard runs before any
project request is needed, every body of the run must be valid, the consolidated rows are written
once to a staging folder, the summary is logged, and the schema and row-count guards run as actions
on that staged snapshot. Only then does the target's pointer move. Any failure leaves the previous
version of the target current.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from consultlake.operators import guards
from consultlake.operators.consolidate import consolidate, status_summary
from consultlake.operators.runs import latest_complete_run
from consultlake.plans.presets import MAX_ROWS, MIN_ROWS
from consultlake.plans.store import SnapshotStore
from consultlake.plans.whole_runs import last_whole_runs
from consultlake.sources.collection import Collection

log = logging.getLogger("consultlake.publish")


@dataclass
class PublishOutcome:
    run_id: int | None
    published: bool
    reason: str = ""
    rows: int = 0


def run_start_micros(c: Collection, run_id: int) -> int | None:
    """The run's least ``started_at`` as microseconds since the epoch (time-zone free)."""
    row = (c.manifests().where(F.col("run_id") == run_id)
           .agg(F.unix_micros(F.min("started_at")).alias("us")).first())
    return None if row is None else row["us"]


def stage_guarded(store: SnapshotStore, listings: DataFrame, label: str, low: int, high: int) -> tuple[str, int]:
    """Write ``listings`` once beside the target, log their summary and apply the schema and row-count guards to them.

    Returns the staged folder and its rows; raises :class:`GuardError`, the target being as it was.
    """
    staged_path = store.stage(listings)
    staged = store.spark.read.parquet(staged_path)
    for row in status_summary(staged).collect():
        log.info("%s: %s %s %s rows", label, row["source"], row["status"], row["rows"])
    guards.schema_result(staged.columns)
    rows = staged.count()
    guards.row_count_result(rows, low, high)
    return staged_path, rows


def publish(c: Collection, store: SnapshotStore, run_id: int | None = None,
            low: int = MIN_ROWS, high: int = MAX_ROWS,
            collect: Callable[[Collection, int], Collection] | None = None) -> PublishOutcome:
    """Publish run ``run_id`` (default: latest complete) into ``store`` if every guard passes.

    The run's landed bodies are published, or those that ``collect`` fetches for it now.
    """
    if run_id is None:
        latest = latest_complete_run(c.manifests())
        if latest is None:
            return PublishOutcome(None, False, "no complete run")
        run_id = latest[0]
    try:
        run = collect(c, run_id) if collect else c.for_runs([run_id])
    except guards.GuardError as err:
        log.warning("run %s not collected: %s", run_id, err)
        return PublishOutcome(run_id, False, str(err))
    # The run's checked bodies feed both the validity guard and the consolidation; keeping them
    # (in memory, spilling to disk) reads and checks each body once.
    checked = [run.checked_feeds().persist(), run.checked_pages().persist()]
    try:
        guards.enforce_tokens(guards.missing_tokens(run.project_pages(), run.homepages(), run.tokens(),
                                                    run.portals()))
        guards.enforce_valid_bodies(run.quarantine())
        staged_path, rows = stage_guarded(store, consolidate(run.standardized()), f"run {run_id}", low, high)
    except guards.GuardError as err:
        log.warning("run %s not published: %s", run_id, err)
        return PublishOutcome(run_id, False, str(err))
    finally:
        for df in checked:
            df.unpersist()
    store.commit(staged_path, run_id=run_id, started_us=run_start_micros(c, run_id))
    return PublishOutcome(run_id, True, "", rows)


def publish_best_available(c: Collection, store: SnapshotStore, low: int = MIN_ROWS, high: int = MAX_ROWS) -> PublishOutcome:
    """Publish each portal's listings from the last run that landed it whole, if the union passes the guards."""
    sources = last_whole_runs(c)
    for row in c.portals().join(sources, "portal_id", "left").select("portal", "run_id").orderBy("portal").collect():
        log.info("%s: %s", row["portal"], "never landed whole" if row["run_id"] is None else f"run {row['run_id']}")
    try:
        rows = consolidate(c.for_landings(sources).standardized())
        staged_path, n = stage_guarded(store, rows, "best available", low, high)
    except guards.GuardError as err:
        log.warning("best available listings not published: %s", err)
        return PublishOutcome(None, False, str(err))
    store.commit(staged_path, run_id=None, started_us=None)
    return PublishOutcome(None, True, "", n)
