"""Standardise raw records of both portal families to the common listing schema.

Status and agency come from the ordered rules in :mod:`consultlake.plans.presets`; dates are read
leniently. Every status is kept here; only consolidation filters to open and closed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from consultlake.functions.dates import lenient_date
from consultlake.functions.rules import Rule, classify, rule_number
from consultlake.functions.text import join_tags
from consultlake.plans import presets

STANDARD_COLUMNS = (
    "body_id", "position", "run_id", "portal_id", "id", "source", "name", "description", "status",
    "agency", "tags", "region", "url", "publishdate", "expirydate",
)


def flat_status(status: Column) -> Column:
    """Lower-cased raw status, untrimmed; 'unknown' when missing."""
    return F.lower(F.coalesce(status, F.lit(presets.UNKNOWN_STATUS)))


def flat_agency(url: Column, department: Column,
                rules: Sequence[Rule] = presets.FLAT_AGENCY_RULES) -> Column:
    """Agency from the record's own link, else its department as given, else the default."""
    return classify(rules, {"url": url}, F.coalesce(department, F.lit(presets.DEFAULT_AGENCY)))


def project_status(tags: Column, state: Column,
                   rules: Sequence[Rule] = presets.PROJECT_STATUS_RULES) -> Column:
    """Status from the joined tags and the state; otherwise the lower-cased state or 'unknown'."""
    return classify(rules, {"tags": tags, "state": state},
                    F.coalesce(F.lower(state), F.lit(presets.UNKNOWN_STATUS)))


def project_agency(url: Column, parent_id: Column, tags: Column,
                   rules: Sequence[Rule] = presets.PROJECT_AGENCY_RULES) -> Column:
    """Agency by ordered link, parent-id and tag rules; the default when none holds."""
    return classify(rules, {"url": url, "parent_id": parent_id, "tags": tags},
                    F.lit(presets.DEFAULT_AGENCY))


def project_agency_rule(url: Column, parent_id: Column, tags: Column,
                        rules: Sequence[Rule] = presets.PROJECT_AGENCY_RULES) -> Column:
    """Number of the rule that decides :func:`project_agency` (the default is the last number)."""
    return rule_number(rules, {"url": url, "parent_id": parent_id, "tags": tags})


def standardize_flat(records: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Flat-feed records in the common schema, all statuses kept; ``extra`` columns carried along."""
    return records.select(
        "body_id", "position", "run_id", "portal_id", "id",
        F.lit(presets.FLAT_FAMILY).alias("source"),
        F.col("title").alias("name"),
        F.col("overview").alias("description"),
        flat_status(F.col("status")).alias("status"),
        flat_agency(F.col("url"), F.col("department")).alias("agency"),
        F.lit(None).cast("string").alias("tags"),
        F.lit(presets.REGION).alias("region"),
        "url",
        lenient_date(F.col("startdate")).alias("publishdate"),
        lenient_date(F.col("enddate")).alias("expirydate"),
        *extra,
    )


def with_tags(projects: DataFrame) -> DataFrame:
    """Add the joined ``tags`` column in its own step, so later rules read it by name."""
    return projects.withColumn("tags", join_tags(F.col("tag_list")))


def standardize_projects(records: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Project records in the common schema, all statuses kept; ``extra`` columns carried along."""
    tagged = with_tags(records)
    return tagged.select(
        "body_id", "position", "run_id", "portal_id", "id",
        F.lit(presets.PROJECT_FAMILY).alias("source"),
        "name", "description",
        project_status(F.col("tags"), F.col("state")).alias("status"),
        project_agency(F.col("url"), F.col("parent_id"), F.col("tags")).alias("agency"),
        "tags",
        F.lit(presets.REGION).alias("region"),
        "url",
        lenient_date(F.col("published_at")).alias("publishdate"),
        F.lit(None).cast("date").alias("expirydate"),
        *extra,
    )
