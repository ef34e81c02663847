"""Guards that must pass before a run may replace the published table.

Each guard has a report form (a DataFrame listing what is wrong) and an enforcing form that raises
:class:`GuardError`. Enforcing forms run as actions on the very snapshot that will be published, so
no lazily pruned check can vanish from the plan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from consultlake.plans.presets import MAX_ROWS, MIN_ROWS, PUBLISHED_COLUMNS


class GuardError(RuntimeError):
    """A guard failed; the target must stay as it is."""


def missing_tokens(pages: DataFrame, homepages: DataFrame, tokens: DataFrame,
                   portals: DataFrame) -> DataFrame:
    """(run_id, portal_id, portal) of every project portal and run without a usable token.

    Pairs come from homepages and project pages; a missing homepage counts as no token.
    """
    pairs = pages.select("run_id", "portal_id").unionByName(homepages.select("run_id", "portal_id")).distinct()
    with_token = tokens.where(F.col("token").isNotNull() & (F.col("token") != "")).select(
        "run_id", "portal_id").distinct()
    return (pairs.join(with_token, ["run_id", "portal_id"], "left_anti")
            .join(portals.select("portal_id", "portal"), "portal_id", "left")
            .select("run_id", "portal_id", "portal"))


def enforce_tokens(missing: DataFrame) -> None:
    """Raise naming every portal of the registry without a token; never includes a token value."""
    rows = missing.select("run_id", "portal").orderBy("run_id", "portal").collect()
    if rows:
        names = ", ".join(f"{r['portal']} (run {r['run_id']})" for r in rows)
        raise GuardError(f"token: no usable token for {names}")


def schema_result(columns: Sequence[str], expected: Sequence[str] = PUBLISHED_COLUMNS) -> str:
    """'schema: ok' when names and order match exactly (types are not compared), else raise."""
    if list(columns) != list(expected):
        raise GuardError(f"schema: expected columns {list(expected)}, got {list(columns)}")
    return "schema: ok"


def row_count_within(rows: int, low: int = MIN_ROWS, high: int = MAX_ROWS) -> bool:
    return low <= rows <= high


def row_count_result(rows: int, low: int = MIN_ROWS, high: int = MAX_ROWS) -> str:
    if not row_count_within(rows, low, high):
        raise GuardError(f"rowcount: {rows} rows, outside the bounds {low} to {high}")
    return "rowcount: ok"


def enforce_valid_bodies(quarantined: DataFrame) -> None:
    """Raise with the number of invalid bodies per kind and reason, and the first body of each."""
    rows = (quarantined.groupBy("kind", "reason").agg(F.count(F.lit(1)).alias("n"), F.min("body_id").alias("first"))
            .orderBy("kind", "reason").collect())
    if rows:
        listed = ", ".join(f"{r['n']} {r['kind']} {r['reason']} (first: {r['first']})" for r in rows)
        raise GuardError(f"bodies: invalid landed bodies: {listed}")
