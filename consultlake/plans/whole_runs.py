"""The last run that landed each portal whole, found without checking the bodies of all runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from consultlake.operators.audits import body_counts, page_completeness, tagged_bodies
from consultlake.operators.runs import manifest_runs
from consultlake.session import new_work_dir
from consultlake.sources import landing
from consultlake.sources.collection import Collection

KEYS = ("run_id", "portal_id")


def whole_landings(c: Collection) -> DataFrame:
    """(run_id, portal_id) with bodies that are all valid and no project page missing."""
    feeds, pages = c.checked_feeds(), c.checked_pages()
    partial = page_completeness(landing.page_totals(pages)).select(*KEYS)
    return (body_counts(feeds, pages).where(F.col("invalid_bodies") == 0).select(*KEYS)
            .join(partial, list(KEYS), "left_anti"))


def last_whole_runs(c: Collection) -> DataFrame:
    """(run_id, portal_id), one row for each portal that some run with a manifest landed whole.

    Each portal's runs are ranked from the newest by their ids alone. Then the newest run of every portal is checked,
    the next two of those portals for which it wasn't whole, the next four, and so on, so old bodies are read
    only for portals that have failed for long.
    """
    root, step = new_work_dir(c.spark, "whole_runs"), 0

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{root}/{name}")
        return c.spark.read.schema(df.schema).parquet(f"{root}/{name}")

    newest = Window.partitionBy("portal_id").orderBy(F.col("started_at").desc(), F.col("run_id").desc())
    ranked = stored(tagged_bodies(c.feed_bodies(), c.project_pages(), *KEYS).select(*KEYS).distinct()
                    .join(manifest_runs(c.manifests()).select("run_id", "started_at"), "run_id")
                    .select(*KEYS, F.row_number().over(newest).alias("age")), "ranked")
    found = c.spark.createDataFrame([], ranked.select(*KEYS).schema)
    while True:
        ages = F.col("age").between(2 ** step, 2 ** (step + 1) - 1)
        due = stored(ranked.where(ages).join(found.select("portal_id"), "portal_id", "left_anti"), f"due-{step}")
        if due.isEmpty():
            return found
        whole = (whole_landings(c.for_landings(due)).join(due, list(KEYS))
                 .groupBy("portal_id").agg(F.min_by("run_id", "age").alias("run_id")))
        found = stored(found.unionByName(whole), f"found-{step}")
        step += 1
