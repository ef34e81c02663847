"""Reports over listing tables: profiles, multiset diffs, duplicates and per-group counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from consultlake.functions.rules import Rule
from consultlake.functions.text import utc_date
from consultlake.operators.standardize import project_agency, project_status, with_tags
from consultlake.plans.presets import PUBLISHED_COLUMNS, PUBLISHED_STATUSES


def count_rows(name: str = "rows") -> Column:
    return F.count(F.lit(1)).alias(name)


def published_profile(listings: DataFrame) -> DataFrame:
    """Per source: rows, distinct rows, missing names, links and dates, open and closed counts."""
    def nulls(c: str) -> Column:
        return F.count(F.when(F.col(c).isNull(), F.lit(1)))
    distinct_rows = listings.groupBy(*PUBLISHED_COLUMNS).agg(F.lit(1).alias("_one")).groupBy("source").agg(
        F.count(F.lit(1)).alias("distinct_rows"))
    profile = listings.groupBy("source").agg(
        count_rows(),
        nulls("name").alias("no_name"), nulls("url").alias("no_url"),
        nulls("publishdate").alias("no_publishdate"), nulls("expirydate").alias("no_expirydate"),
        F.count(F.when(F.col("status") == "open", F.lit(1))).alias("open"),
        F.count(F.when(F.col("status") == "closed", F.lit(1))).alias("closed"))
    return profile.join(distinct_rows, "source").select(
        "source", "rows", "distinct_rows", "no_name", "no_url", "no_publishdate", "no_expirydate",
        "open", "closed")


def multiset_diff(new: DataFrame, old: DataFrame) -> DataFrame:
    """Tuples whose count differs between ``new`` and ``old``; nulls equal nulls.

    Both sides are tagged and aggregated in one shuffle instead of a null-safe outer join.
    """
    cols = list(PUBLISHED_COLUMNS)
    tagged = (new.select(*cols, F.lit(1).alias("_n"), F.lit(0).alias("_o"))
              .unionByName(old.select(*cols, F.lit(0).alias("_n"), F.lit(1).alias("_o"))))
    counts = tagged.groupBy(*cols).agg(F.sum("_n").alias("new_copies"), F.sum("_o").alias("old_copies"))
    return counts.where(F.col("new_copies") != F.col("old_copies"))


def duplicates(listings: DataFrame) -> DataFrame:
    """Ten-column tuples occurring at least twice, with their count."""
    return (listings.groupBy(*PUBLISHED_COLUMNS).agg(count_rows("copies"))
            .where(F.col("copies") >= 2))


def agency_summary(listings: DataFrame) -> DataFrame:
    return listings.groupBy("agency", "source", "status").agg(count_rows())


def expired_open(listings: DataFrame, run_started_at) -> DataFrame:
    """Open rows whose expiry date lies before the UTC day the run started."""
    start_day = utc_date(F.lit(run_started_at).cast("timestamp"))
    return listings.where((F.col("status") == "open") & (F.col("expirydate") < start_day))


def date_quality(history: DataFrame) -> DataFrame:
    return history.groupBy("run_id", "source").agg(
        count_rows(),
        F.count(F.when(F.col("publishdate").isNull(), F.lit(1))).alias("no_publishdate"),
        F.count(F.when(F.col("expirydate").isNull(), F.lit(1))).alias("no_expirydate"))


def status_by_run(history: DataFrame, completed: DataFrame) -> DataFrame:
    counts = history.groupBy("run_id", "source", "status").agg(count_rows())
    return counts.join(completed, "run_id").select("run_id", "started_at", "source", "status", "rows")


def dropped(standardized: DataFrame) -> DataFrame:
    """Per run, source and status, records whose status is not exactly open or closed."""
    kept = F.col("status").isin(*PUBLISHED_STATUSES)
    return (standardized.where(~F.coalesce(kept, F.lit(False)))
            .groupBy("run_id", "source", "status").agg(count_rows()))


def status_report(listings: DataFrame) -> DataFrame:
    """Rows per (source, status), no filter, nulls first."""
    return (listings.groupBy("source", "status").agg(count_rows())
            .orderBy(F.col("source").asc_nulls_first(), F.col("status").asc_nulls_first()))


def tag_counts(projects: DataFrame) -> DataFrame:
    """Per distinct non-null tag, the number of rows whose list carries it at least once."""
    tags = F.array_distinct(F.filter("tag_list", lambda t: t.isNotNull()))
    return (projects.select(F.explode(tags).alias("tag"))
            .groupBy("tag").agg(count_rows("listings")))


def reassigned(projects: DataFrame, old: Sequence[Rule], new: Sequence[Rule]) -> DataFrame:
    """Published projects whose agency differs between two lists of agency rules, with their records and runs.

    Rows without an id form one group for each portal and pair of agencies.
    """
    named = with_tags(projects).select(
        "run_id", "portal_id", "id", project_status(F.col("tags"), F.col("state")).alias("status"),
        *(project_agency(F.col("url"), F.col("parent_id"), F.col("tags"), rules).alias(name)
          for name, rules in (("old_agency", old), ("new_agency", new))))
    return (named.where(F.col("status").isin(*PUBLISHED_STATUSES) & (F.col("old_agency") != F.col("new_agency")))
            .groupBy("portal_id", "id", "old_agency", "new_agency")
            .agg(count_rows("records"), F.count_distinct("run_id").alias("runs")))
