"""Jobs that fetch from recorded responses instead of the network, and audit where credentials went."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from consultlake.jobs.publishing import seeded_store
from consultlake.operators.audits import enforce_valid_portals
from consultlake.operators.guards import enforce_tokens, missing_tokens
from consultlake.plans.publish import publish
from consultlake.sources.collection import Collection
from consultlake.sources.fetch import first_requests
from consultlake.sources.homepages import extract_tokens
from consultlake.sources.replay import replay, scope_exits
from consultlake.sources.requests import authorized_requests

WHOLE_LIST = "?per_page=10000"


def landed_requests(c: Collection) -> DataFrame:
    """The requests behind the landed tables: feeds, homepages, and project pages of portals with a token."""
    portals = c.portals()
    none = F.lit(None).cast("string")

    def once(table: str, kind: str, url) -> DataFrame:
        pairs = c.tables.read(table).select("run_id", "portal_id").distinct()
        return pairs.join(portals, "portal_id").select(
            "run_id", "portal_id", F.lit(kind).alias("kind"), url.alias("url"), F.lit(None).cast("int").alias("page"),
            none.alias("scope"))

    projects = authorized_requests(c.project_pages(), c.tokens(), portals).join(
        portals.select("portal_id", "token_scope"), "portal_id").select(
        "run_id", "portal_id", F.lit("project").alias("kind"), "url", "page", F.col("token_scope").alias("scope"))
    return (once("feed_bodies", "feed", F.col("feed_url"))
            .union(once("homepages", "homepage", F.concat("portal", F.lit("/")))).union(projects))


def fetch_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Answer every landed request from the recordings, with its last URL, redirects and credential."""
    c = Collection(spark, folder)
    enforce_valid_portals(c.portals())
    return replay(landed_requests(c), c.tables.read("recorded_responses")).drop("scope").select(
        "run_id", "portal_id", "kind", "url", "page", "final_url", "redirects", "authorized", "http_status", "body")


def token_scope_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Requests with a credential that a redirect led out of its scope, and whether it was sent along."""
    c = Collection(spark, folder)
    return scope_exits(c.tables.read("recorded_responses"), c.portals())


def collect_recorded(c: Collection, run_id: int) -> Collection:
    """Fetch one run from its recordings: feeds and homepages, then the project lists of portals with a token.

    Raises :class:`consultlake.operators.guards.GuardError` before any request when the registry is invalid, and
    before any project request when a portal has no token. One answer per portal, so its id serves as body id.
    """
    portals = c.portals()
    enforce_valid_portals(portals)
    recordings = c.tables.read("recorded_responses").where(F.col("run_id") == run_id)
    first = replay(first_requests(portals, run_id), recordings)
    body = [F.col("portal_id").alias("body_id"), "run_id", "portal_id", "http_status", "body"]
    homepages = first.where("kind = 'homepage'").select(
        F.col("portal_id").alias("page_id"), "run_id", "portal_id", "http_status", F.col("body").alias("content"))
    enforce_tokens(missing_tokens(homepages, homepages, extract_tokens(homepages), portals))
    lists = portals.join(homepages.select("portal_id", "run_id"), "portal_id").select(
        "run_id", "portal_id", F.concat("feed_url", F.lit(WHOLE_LIST)).alias("url"), F.col("token_scope").alias("scope"))
    return c.with_bodies(homepages=homepages, feed_bodies=first.where("kind = 'feed'").select(*body),
                         project_pages=replay(lists, recordings).select(*body))


def collect_and_publish(spark: SparkSession, folder: str, run_id: int | None = None) -> DataFrame:
    """Run the whole job from the portal registry on recorded answers; returns the published table after it."""
    c = Collection(spark, folder)
    store = seeded_store(spark, c, "collect")
    publish(c, store, run_id, collect=collect_recorded)
    return store.current()
