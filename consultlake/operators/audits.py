"""Operational audits of landed data: runs, bodies, portals, links and feed schemas."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from consultlake.functions.json_check import FEED, PROJECT
from consultlake.functions.text import join_tags, url_host
from consultlake.operators.guards import GuardError
from consultlake.operators.standardize import flat_status, project_status
from consultlake.plans.presets import FLAT_FAMILY, PROJECT_FAMILY, PUBLISHED_STATUSES
from consultlake.sources import landing


def run_portal_grid(runs: DataFrame, portals: DataFrame) -> DataFrame:
    """Every (run, portal) pair."""
    return runs.crossJoin(portals)


def tagged_bodies(feeds: DataFrame, pages: DataFrame, *cols: str) -> DataFrame:
    """Both body tables as one, with ``kind`` 'feed' or 'project' (body ids overlap between kinds)."""
    return (feeds.select(F.lit(FEED).alias("kind"), *cols)
            .unionByName(pages.select(F.lit(PROJECT).alias("kind"), *cols)))


def body_counts(checked_feeds: DataFrame, checked_pages: DataFrame) -> DataFrame:
    """Per run and portal: ``bodies``, ``invalid_bodies``, ``records`` and ``published``, those open or closed.

    Statuses are derived and counted inside each body, so bodies are read and checked once and only counts
    are shuffled. The tables hold one row per body.
    """
    def project(element: Column) -> Column:
        found = F.from_json(element, landing.PROJECT_SCHEMA)["attributes"]
        return project_status(join_tags(found["project-tag-list"]), found["state"])

    flat = F.transform(F.from_json("body", landing.FLAT_FEED_SCHEMA), lambda r: flat_status(r["status"]))
    projects = F.transform(F.from_json("body", landing.PROJECT_ENVELOPE_SCHEMA)["data"], project)
    valid = F.col("problem").isNull()
    bodies = checked_feeds.select("run_id", "portal_id", valid.alias("valid"), F.when(valid, flat).alias("statuses")).union(
        checked_pages.select("run_id", "portal_id", valid.alias("valid"), F.when(valid, projects).alias("statuses")))
    total = lambda statuses: F.coalesce(F.sum(F.array_size(statuses)), F.lit(0))
    return bodies.groupBy("run_id", "portal_id").agg(
        F.count(F.lit(1)).alias("bodies"), F.count(F.when(~F.col("valid"), 1)).alias("invalid_bodies"),
        total(F.col("statuses")).alias("records"),
        total(F.filter("statuses", lambda s: s.isin(*PUBLISHED_STATUSES))).alias("published"))


def repeated_records(flat: DataFrame, projects: DataFrame) -> DataFrame:
    """(kind, body_id, id) where one body carries the same non-null id at least twice."""
    records = tagged_bodies(flat, projects, "body_id", "run_id", "portal_id", "id")
    return (records.where(F.col("id").isNotNull())
            .groupBy("kind", "body_id", "id", "run_id", "portal_id").agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2)
            .select("kind", "body_id", "id", "run_id", "portal_id", "copies"))


def foreign_links(flat: DataFrame, portals: DataFrame) -> DataFrame:
    """Flat records whose link is missing or whose host is not their own portal's host."""
    portal_host = F.regexp_replace(F.col("portal"), r"^https://", "")
    joined = flat.join(portals.select("portal_id", portal_host.alias("portal_host")), "portal_id", "left")
    host = url_host(F.col("url"))
    other = host.isNull() | (F.lower(host) != F.lower(F.col("portal_host"))) | F.col("portal_host").isNull()
    return joined.where(F.col("url").isNull() | other).select(
        "body_id", "position", "run_id", "portal_id", "url",
        F.when(F.col("url").isNull(), F.lit("missing")).otherwise(F.lit("other_host")).alias("reason"))


def distinct_listings_estimate(flat: DataFrame, projects: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per portal: exact record count and a HyperLogLog++ estimate of distinct ids.

    The sketch keeps a fixed few kilobytes per portal and merges map-side, so a portal holding a
    third of all rows costs no more memory than a small one.
    """
    ids = flat.select("portal_id", "id").unionByName(projects.select("portal_id", "id"))
    return ids.groupBy("portal_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.approx_count_distinct("id", rsd).cast("double").alias("listings"))


def body_size_quantiles(feeds: DataFrame, pages: DataFrame, accuracy: int = 100_000) -> DataFrame:
    """Per kind and portal: body count and approximate median and 95th percentile of length."""
    bodies = tagged_bodies(feeds, pages, "portal_id", "http_status", "body")
    sized = bodies.where((F.col("http_status") == 200) & F.col("body").isNotNull()).select(
        "kind", "portal_id", F.length("body").alias("size"))
    q = F.percentile_approx("size", [0.5, 0.95], accuracy)
    return sized.groupBy("kind", "portal_id").agg(F.count(F.lit(1)).alias("bodies"), q.alias("q")).select(
        "kind", "portal_id", "bodies", F.col("q")[0].cast("double").alias("p50"),
        F.col("q")[1].cast("double").alias("p95"))


def feed_field_inventory(fields: DataFrame) -> DataFrame:
    """Per top-level field name: records carrying it non-null and distinct portals among them."""
    return fields.groupBy("field").agg(
        F.count(F.lit(1)).alias("records"), F.count_distinct("portal_id").alias("portals"))


def validate_portals(portals: DataFrame) -> DataFrame:
    """First failed registry check per portal, or null; ``ok`` when none fails."""
    portal, feed_url, scope, family = (F.col(c) for c in ("portal", "feed_url", "token_scope", "family"))
    prefix = F.concat(portal, F.lit("/"))
    problem = (
        F.when(~F.coalesce(family.isin(FLAT_FAMILY, PROJECT_FAMILY), F.lit(False)), F.lit("family"))
        .when(~F.coalesce(portal.rlike(r"\Ahttps://[^/?#\s]+\z"), F.lit(False)), F.lit("origin"))
        .when(~F.coalesce(feed_url.startswith(prefix), F.lit(False)), F.lit("feed_url"))
        .when((family == PROJECT_FAMILY) & (scope.isNull() | ~F.coalesce(scope.startswith(prefix), F.lit(False))),
              F.lit("scope"))
        .when((family == FLAT_FAMILY) & scope.isNotNull(), F.lit("scope"))
    )
    return portals.select("portal_id", "family", problem.isNull().alias("ok"), problem.alias("problem"))


def enforce_valid_portals(portals: DataFrame) -> None:
    """Raise :class:`GuardError` naming every portal that fails a registry check."""
    invalid = validate_portals(portals).where(~F.col("ok")).orderBy("portal_id").collect()
    if invalid:
        raise GuardError("portals: " + ", ".join(f"{r['portal_id']} ({r['problem']})" for r in invalid))


def manifest_time(manifests: DataFrame) -> DataFrame:
    return manifests.groupBy("run_id").agg(F.min("written_at").alias("manifest_at"))


def late_bodies(feeds: DataFrame, pages: DataFrame, manifests: DataFrame) -> DataFrame:
    """Bodies fetched after their run's first manifest write, with whole minutes late."""
    bodies = tagged_bodies(feeds, pages, "body_id", "run_id", "fetched_at")
    late = bodies.join(manifest_time(manifests), "run_id").where(F.col("fetched_at") > F.col("manifest_at"))
    micros = F.unix_micros("fetched_at") - F.unix_micros("manifest_at")
    return late.select("kind", "body_id", "run_id", F.floor(micros / F.lit(60_000_000)).cast("bigint").alias("minutes_late"))


def run_completeness(homepages: DataFrame, counts: DataFrame, manifests: DataFrame) -> DataFrame:
    """Per run in any table: manifest copies, completeness, bodies, invalid bodies and homepages.

    ``counts`` are those of :func:`body_counts`; ``homepages`` holds one row per page.
    """
    m = manifests.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("manifest_rows"), F.max(F.col("outcome") == "complete").alias("complete"))
    b = counts.groupBy("run_id").agg(F.sum("bodies").alias("bodies"), F.sum("invalid_bodies").alias("invalid_bodies"))
    h = homepages.groupBy("run_id").agg(F.count(F.lit(1)).alias("homepages"))
    out = m.join(b, "run_id", "full").join(h, "run_id", "full")
    return out.select(
        "run_id",
        F.coalesce("manifest_rows", F.lit(0)).cast("bigint").alias("manifest_rows"),
        F.coalesce("complete", F.lit(False)).alias("complete"),
        F.coalesce("bodies", F.lit(0)).cast("bigint").alias("bodies"),
        F.coalesce("invalid_bodies", F.lit(0)).cast("bigint").alias("invalid_bodies"),
        F.coalesce("homepages", F.lit(0)).cast("bigint").alias("homepages"))


def page_completeness(totals: DataFrame) -> DataFrame:
    """(run, portal) pairs with fewer distinct valid pages than ``ceil(total / per_page)``."""
    agg = totals.groupBy("run_id", "portal_id").agg(
        F.max("total").alias("total"), F.max("per_page").alias("per_page"),
        F.count_distinct("page").alias("valid_pages"))
    expected = F.greatest(F.ceil(F.col("total") / F.col("per_page")), F.lit(1)).cast("bigint")
    return (agg.select("run_id", "portal_id", expected.alias("expected_pages"),
                       F.col("valid_pages").cast("bigint").alias("valid_pages"))
            .where(F.col("valid_pages") < F.col("expected_pages")))
