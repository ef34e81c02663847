"""One collection folder, parsed and standardised on demand.

``Collection`` wires the landed tables to the landing and standardisation operators so every job
reads them the same way: copies of a body removed, bodies checked once, and, when a job concerns
given runs, the bodies of other runs dropped before any body is parsed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from consultlake.functions.json_check import FEED, PROJECT
from consultlake.operators.standardize import (STANDARD_COLUMNS, standardize_flat,
                                               standardize_projects)
from consultlake.session import new_work_dir
from consultlake.sources import landing
from consultlake.sources.homepages import extract_tokens
from consultlake.sources.tables import Tables, drop_copies


class Collection:
    """Landed tables of one folder; ``runs`` optionally restricts every body scan to those runs.

    A few run ids become a filter of the scan. A DataFrame with ``run_id``, whose length grows with the history,
    is joined instead.
    """

    def __init__(self, spark: SparkSession, folder: str, runs: Sequence[int] | DataFrame | None = None):
        self.spark = spark
        self.tables = Tables(spark, folder)
        self.runs = runs if runs is None or isinstance(runs, DataFrame) else sorted({int(r) for r in runs})
        self._memo: dict[str, DataFrame] = {}

    def for_runs(self, runs: Sequence[int] | DataFrame) -> Collection:
        if isinstance(runs, DataFrame):
            # Written first, so Spark knows how short the list is and needn't shuffle bodies to join it.
            ids, path = runs.select("run_id").distinct(), new_work_dir(self.spark, "runs")
            ids.coalesce(1).write.parquet(path)
            runs = self.spark.read.schema(ids.schema).parquet(path)
        return Collection(self.spark, self.tables.folder, runs)

    def for_landings(self, pairs: DataFrame) -> Collection:
        """This collection with only the bodies of the (``run_id``, ``portal_id``) in ``pairs``, a stored table."""
        keys = ["run_id", "portal_id"]
        return self.with_bodies(**{name: bodies.join(pairs.select(*keys), keys, "left_semi").select(*bodies.columns)
                                   for name, bodies in (("feed_bodies", self.feed_bodies()),
                                                        ("project_pages", self.project_pages()))})

    def with_bodies(self, **tables: DataFrame) -> Collection:
        """This collection with other ``homepages``, ``feed_bodies`` or ``project_pages``, one row per id."""
        other = Collection(self.spark, self.tables.folder, self.runs)
        other._memo.update(tables)
        return other

    def _once(self, name, build):
        if name not in self._memo:
            self._memo[name] = build()
        return self._memo[name]

    def _scan(self, name: str, key: str) -> DataFrame:
        raw = self.tables.read(name)
        if isinstance(self.runs, DataFrame):
            return drop_copies(raw, key).join(self.runs, "run_id", "left_semi").select(*raw.columns)
        return drop_copies(raw if self.runs is None else raw.where(F.col("run_id").isin(self.runs)), key)

    # Registry and manifests are small dimension tables, read whole.
    def portals(self) -> DataFrame:
        return self.tables.read("portals")

    def manifests(self) -> DataFrame:
        return self.tables.read("run_manifests")

    def published(self) -> DataFrame:
        return self.tables.read("published_listings")

    # Landed bodies, one row per id.
    def feed_bodies(self) -> DataFrame:
        return self._once("feed_bodies", lambda: self._scan("feed_bodies", "body_id"))

    def project_pages(self) -> DataFrame:
        return self._once("project_pages", lambda: self._scan("project_pages", "body_id"))

    def homepages(self) -> DataFrame:
        return self._once("homepages", lambda: self._scan("homepages", "page_id"))

    def checked_feeds(self) -> DataFrame:
        return self._once("checked_feeds", lambda: landing.check_bodies(self.feed_bodies(), FEED))

    def checked_pages(self) -> DataFrame:
        return self._once("checked_pages", lambda: landing.check_bodies(self.project_pages(), PROJECT))

    def flat_records(self) -> DataFrame:
        return landing.land_flat_records(self.checked_feeds())

    def project_records(self) -> DataFrame:
        return landing.land_project_records(self.checked_pages(), self.portals())

    def quarantine(self) -> DataFrame:
        return landing.quarantine(self.checked_feeds(), self.checked_pages())

    def tokens(self) -> DataFrame:
        return extract_tokens(self.homepages())

    def standardized_flat(self) -> DataFrame:
        return standardize_flat(self.flat_records())

    def standardized_projects(self) -> DataFrame:
        return standardize_projects(self.project_records())

    def standardized(self) -> DataFrame:
        """Both families in the common schema (``STANDARD_COLUMNS``), all statuses."""
        return self.standardized_flat().select(*STANDARD_COLUMNS).unionByName(
            self.standardized_projects().select(*STANDARD_COLUMNS))
