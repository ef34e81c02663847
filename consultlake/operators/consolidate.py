"""Consolidation to the published table and the per-run summary."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from consultlake.plans.presets import PUBLISHED_COLUMNS, PUBLISHED_STATUSES


def published_rows(standardized: DataFrame) -> DataFrame:
    """Keep rows whose status is exactly open or closed. Duplicates stay."""
    return standardized.where(F.col("status").isin(*PUBLISHED_STATUSES))


def consolidate(standardized: DataFrame) -> DataFrame:
    """Published rows projected to the ten published columns, in published order."""
    return published_rows(standardized).select(*PUBLISHED_COLUMNS)


def status_summary(listings: DataFrame) -> DataFrame:
    """Row count per (source, status), sorted by source then status."""
    return (listings.groupBy("source", "status").agg(F.count(F.lit(1)).alias("rows"))
            .orderBy("source", "status"))
