"""Jobs over the history of completed runs: backfill, trends, changes and the current table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from consultlake.functions.rules import Rule
from consultlake.operators import history as hist
from consultlake.operators.audits import body_counts, run_portal_grid
from consultlake.operators import reports
from consultlake.operators.consolidate import published_rows
from consultlake.operators.rule_words import rule_word_candidates
from consultlake.operators.runs import complete_manifest_runs, completed_runs, last_two_complete_runs
from consultlake.operators.standardize import project_agency, project_agency_rule, with_tags
from consultlake.operators.trends import running_at_once, sudden_drops
from consultlake.plans.presets import (PREVIOUS_PROJECT_AGENCY_RULES, PROJECT_AGENCY_RULES, PROJECT_FAMILY,
                                       PUBLISHED_COLUMNS)
from consultlake.plans.run_upserts import CurrentListings
from consultlake.plans.store import SnapshotStore
from consultlake.session import new_work_dir
from consultlake.sources.collection import Collection


def _completed(c: Collection):
    runs = completed_runs(c.manifests())
    return runs, c.for_runs(runs)


def history_rows(c: Collection) -> DataFrame:
    """Consolidated rows of every completed run, with ``run_id`` first."""
    runs, c = _completed(c)
    rows = published_rows(c.standardized()).join(runs.select("run_id"), "run_id", "left_semi")
    return rows.select("run_id", *PUBLISHED_COLUMNS)


def write_history(history: DataFrame, path: str) -> None:
    """Write history partitioned by run; rewriting a run replaces only that run's partition."""
    (history.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("run_id").parquet(path))


def backfill_history(spark: SparkSession, folder: str) -> DataFrame:
    """The consolidated rows of every completed run, written by run and read back."""
    path = new_work_dir(spark, "history")
    rows = history_rows(Collection(spark, folder))
    write_history(rows, path)
    back = spark.read.schema(rows.schema).parquet(path)
    return back.select(F.col("run_id").cast("bigint").alias("run_id"), *PUBLISHED_COLUMNS)


def status_by_run(spark: SparkSession, folder: str) -> DataFrame:
    """Published listing counts per completed run, source and status."""
    c = Collection(spark, folder)
    return reports.status_by_run(history_rows(c), completed_runs(c.manifests()))


def date_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Missing or unreadable dates per completed run and source in the published rows."""
    return reports.date_quality(history_rows(Collection(spark, folder)))


def _sighted(spark: SparkSession, folder: str) -> DataFrame:
    runs, c = _completed(Collection(spark, folder))
    return hist.sightings(c.standardized(), runs)


def listing_status_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Status transitions of each listing between consecutive completed runs it appears in."""
    ch = hist.changes(_sighted(spark, folder), "status")
    return ch.select(*hist.LISTING, "run_id", "status", "previous_run_id", "previous_status")


def agency_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Changes of attributed agency between consecutive completed runs a listing appears in."""
    ch = hist.changes(_sighted(spark, folder), "agency")
    return ch.select(*hist.LISTING, "run_id", F.col("previous_agency").alias("old_agency"),
                     F.col("agency").alias("new_agency"))


def listing_lifetimes(spark: SparkSession, folder: str) -> DataFrame:
    """First and last sighting, runs seen and last status of each listing."""
    return hist.lifetimes(_sighted(spark, folder))


def listing_versions(spark: SparkSession, folder: str) -> DataFrame:
    """One row per version of each listing with its period of validity, from the history of full snapshots."""
    c = Collection(spark, folder)
    runs = complete_manifest_runs(c.manifests())
    return hist.versions(hist.sightings(c.for_runs(runs).standardized(), runs))


def agency_rule_impact(spark: SparkSession, folder: str, old: Sequence[Rule] = PREVIOUS_PROJECT_AGENCY_RULES,
                       new: Sequence[Rule] = PROJECT_AGENCY_RULES) -> DataFrame:
    """Published projects of all completed runs that ``new`` rules give to another agency than ``old`` ones."""
    _, c = _completed(Collection(spark, folder))
    return reports.reassigned(c.project_records(), old, new)


def listing_changes_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Listings added or removed between the two most recent completed runs."""
    c = Collection(spark, folder)
    last_two = last_two_complete_runs(c.manifests())
    if len(last_two) < 2:
        return spark.createDataFrame([], "source string, portal_id bigint, id string, change string")
    latest, previous = last_two
    return hist.presence(c.for_runs(last_two).standardized(), latest, previous)


def current_listings_merge(spark: SparkSession, folder: str) -> DataFrame:
    """One current row per listing, upserting each completed run in run order into a keyed table.

    The completed runs' standardised rows are parsed once and written partitioned by run; each run
    is then read back by partition and upserted into :class:`CurrentListings`, a table that isn't
    rewritten for every run.
    """
    runs, c = _completed(Collection(spark, folder))
    order = runs.orderBy("started_at", "run_id").collect()
    work = new_work_dir(spark, "current_listings")
    staged = f"{work}/runs"
    sighted = hist.sightings(c.standardized(), runs)
    sighted = sighted.select(*hist.MERGE_COLUMNS)
    sighted.write.partitionBy("run_id").option("compression", "zstd").parquet(staged)
    table = CurrentListings(SnapshotStore(spark, f"{work}/table"))
    for run in order:
        rows = spark.read.schema(sighted.schema).parquet(staged).where(F.col("run_id") == run["run_id"])
        table.upsert(rows, run["run_id"])
    current = table.current()
    if current is None:
        return spark.createDataFrame([], hist.CURRENT_SCHEMA)
    return current.select(*hist.CURRENT_COLUMNS)


def current_listings(spark: SparkSession, folder: str) -> DataFrame:
    """The same table as :func:`current_listings_merge`, computed for all runs in one pass."""
    runs, c = _completed(Collection(spark, folder))
    return hist.best_rows(hist.sightings(c.standardized(), runs)).select(*hist.CURRENT_COLUMNS)


def portal_listing_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Open and closed listings per completed run and portal, zero included."""
    runs, c = _completed(Collection(spark, folder))
    portals = c.portals().select("portal_id", "family")
    grid = run_portal_grid(runs.select("run_id"), portals)
    counts = c.standardized().groupBy("run_id", "portal_id").agg(
        F.count(F.when(F.col("status") == "open", F.lit(1))).alias("open"),
        F.count(F.when(F.col("status") == "closed", F.lit(1))).alias("closed"))
    out = grid.join(counts, ["run_id", "portal_id"], "left")
    return out.select("run_id", "portal_id", "family",
                      F.coalesce("open", F.lit(0)).cast("bigint").alias("open"),
                      F.coalesce("closed", F.lit(0)).cast("bigint").alias("closed"))


def portal_drops(spark: SparkSession, folder: str, share: float = 0.5, factor: float = 3.0) -> DataFrame:
    """Completed runs in which a portal lost most of the listings it usually has; the total may still be in bounds."""
    c = Collection(spark, folder)
    runs = complete_manifest_runs(c.manifests())
    c = c.for_runs(runs)
    counts = body_counts(c.checked_feeds(), c.checked_pages()).select("run_id", "portal_id", "published")
    grid = run_portal_grid(runs, c.portals().select("portal_id")).join(counts, ["run_id", "portal_id"], "left")
    return sudden_drops(grid.withColumn("rows", F.coalesce("published", F.lit(0))), share, factor)


def open_consultation_load(spark: SparkSession, folder: str) -> DataFrame:
    """How many consultations each agency runs at the same time, from the current row of every listing."""
    return running_at_once(published_rows(current_listings(spark, folder)))


def agency_rule_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Tag words of projects that no agency rule covers, and the agency that other projects with the word have."""
    current = published_rows(current_listings(spark, folder)).where(F.col("source") == PROJECT_FAMILY)
    path = new_work_dir(spark, "rule_words")
    current.select("tags", "agency").write.parquet(path)
    return rule_word_candidates(spark.read.schema("tags string, agency string").parquet(path))


def dropped_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Standardised records of every run that the open/closed filter drops."""
    return reports.dropped(Collection(spark, folder).standardized())


def agency_rule_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Project records per run by the number of the agency rule that decided them."""
    r = with_tags(Collection(spark, folder).project_records())
    ruled = r.select("run_id",
                     project_agency_rule(F.col("url"), F.col("parent_id"), F.col("tags")).alias("rule"),
                     project_agency(F.col("url"), F.col("parent_id"), F.col("tags")).alias("agency"))
    return ruled.groupBy("run_id", "rule").agg(F.min("agency").alias("agency"),
                                               F.count(F.lit(1)).alias("records"))
