"""Fetching portal responses on executors and landing them with status and time.

Requests are rows; each task fetches its rows with a plain HTTP client inside ``mapInPandas`` and
returns the raw bodies, so fetching scales with the cluster while the driver only sees counts.
Requests are spread by (host, salt): at most ``per_host`` tasks talk to one host at a time.
Authorization headers travel as column values, are sent only to URLs inside the portal's scope,
and are dropped when a redirect leaves that scope. A run fetches in three steps: flat feeds and
homepages, then (after the token guard) page 1 of every project portal, then its remaining pages.
"""

from __future__ import annotations

import datetime
import sys
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# transport(url, authorization, scope, timeout) -> (http_status, content_type, body)
Transport = Callable[[str, "str | None", "str | None", float], tuple]

REQUEST_COLUMNS = ("kind", "run_id", "portal_id", "page", "per_page", "url", "authorization", "scope")

RESPONSE_SCHEMA = T.StructType([
    T.StructField("kind", T.StringType()), T.StructField("run_id", T.LongType()),
    T.StructField("portal_id", T.LongType()), T.StructField("page", T.IntegerType()),
    T.StructField("per_page", T.IntegerType()), T.StructField("url", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()), T.StructField("http_status", T.IntegerType()),
    T.StructField("content_type", T.StringType()), T.StructField("body", T.StringType()),
])


class _ScopedRedirects(urllib.request.HTTPRedirectHandler):
    """Follow redirects, sending the bearer header only to targets inside the credential scope."""

    def __init__(self, authorization, scope):
        super().__init__()
        self.authorization, self.scope = authorization, scope

    def redirect_request(self, req, fp, code, msg, headers, newurl):
        new = super().redirect_request(req, fp, code, msg, headers, newurl)
        if new is not None:
            new.headers.pop("Authorization", None)
            if self.authorization and self.scope and newurl.startswith(self.scope):
                new.add_unredirected_header("Authorization", self.authorization)
        return new


def http_transport(url, authorization, scope, timeout):
    """GET ``url`` with the standard library; 599 stands for a request without an answer."""
    request = urllib.request.Request(url, headers={"Accept": "application/json"})
    if authorization and scope and url.startswith(scope):
        request.add_unredirected_header("Authorization", authorization)
    opener = urllib.request.build_opener(_ScopedRedirects(authorization, scope))
    try:
        with opener.open(request, timeout=timeout) as resp:
            return resp.status, resp.headers.get("Content-Type"), resp.read().decode("utf-8", "replace")
    except urllib.error.HTTPError as err:
        return err.code, err.headers.get("Content-Type") if err.headers else None, None
    except (urllib.error.URLError, TimeoutError, OSError):
        return 599, None, None


def fetch(requests: DataFrame, transport: Transport = http_transport, per_host: int = 4,
          timeout: float = 60.0) -> DataFrame:
    """Fetch every request row on executors; returns one response row per request."""
    host = F.regexp_extract("url", r"://([^/?#:]*)", 1)
    salt = F.pmod(F.xxhash64("url"), F.lit(per_host))
    spread = requests.select(*REQUEST_COLUMNS).repartition(host, salt)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for row in batch.itertuples(index=False):
                status, ctype, body = transport(row.url, row.authorization, row.scope, timeout)
                out.append({"kind": row.kind, "run_id": row.run_id, "portal_id": row.portal_id,
                            "page": row.page, "per_page": row.per_page, "url": row.url,
                            "fetched_at": datetime.datetime.now(datetime.timezone.utc),
                            "http_status": status, "content_type": ctype, "body": body})
            yield pd.DataFrame(out, columns=[f.name for f in RESPONSE_SCHEMA])

    return spread.mapInPandas(run, RESPONSE_SCHEMA)


def first_requests(portals: DataFrame, run_id: int) -> DataFrame:
    """Flat feeds and project homepages of every portal (no credentials needed)."""
    is_flat = F.col("family") == "citizenspace"
    return portals.select(
        F.when(is_flat, F.lit("feed")).otherwise(F.lit("homepage")).alias("kind"),
        F.lit(run_id).cast("bigint").alias("run_id"), "portal_id",
        F.lit(None).cast("int").alias("page"), F.lit(None).cast("int").alias("per_page"),
        F.when(is_flat, F.col("feed_url")).otherwise(F.concat("portal", F.lit("/"))).alias("url"),
        F.lit(None).cast("string").alias("authorization"), F.lit(None).cast("string").alias("scope"))


def page_requests(portals: DataFrame, tokens: DataFrame, run_id: int, pages: DataFrame) -> DataFrame:
    """Project page requests ``(portal_id, page, per_page)`` with the portal's bearer header."""
    url = F.concat(F.col("feed_url"), F.lit("?per_page="), F.col("per_page").cast("string"),
                   F.lit("&page="), F.col("page").cast("string"))
    joined = pages.join(tokens.select("portal_id", "token"), "portal_id").join(
        portals.select("portal_id", "feed_url", "token_scope"), "portal_id")
    return joined.select(
        F.lit("project").alias("kind"), F.lit(run_id).cast("bigint").alias("run_id"), "portal_id",
        F.col("page").cast("int").alias("page"), F.col("per_page").cast("int").alias("per_page"),
        url.alias("url"), F.concat(F.lit("Bearer "), F.col("token")).alias("authorization"),
        F.col("token_scope").alias("scope"))


def fetch_responses(portals: DataFrame, run_id: int, transport: Transport = http_transport,
                    per_page: int = 100, **options) -> dict[str, DataFrame]:
    """Fetch one run for every portal; returns landed ``feed_bodies``, ``homepages``, ``project_pages``.

    Raises :class:`consultlake.operators.guards.GuardError` before any request when the registry has an
    invalid portal, and before any project request when a project portal's homepage yields no token. Each step is
    fetched once and written by the caller; the returned frames are evaluated lazily, so land them before reading them twice.
    """
    from consultlake.operators.audits import enforce_valid_portals
    from consultlake.operators.guards import GuardError
    from consultlake.sources.homepages import token_of

    enforce_valid_portals(portals)
    first = fetch(first_requests(portals, run_id), transport, **options).cache()
    homepages = first.where(F.col("kind") == "homepage")
    tokens = homepages.select("portal_id", token_of(F.col("http_status"), F.col("body")).alias("token"))
    project_portals = portals.where(F.col("family") == "engagementhq").select("portal_id", "portal")
    missing = project_portals.join(tokens.where(F.col("token").isNotNull()), "portal_id", "left_anti")
    names = [r["portal"] for r in missing.collect()]
    if names:
        raise GuardError("token: no usable token for " + ", ".join(names))
    one = project_portals.select("portal_id", F.lit(1).alias("page"), F.lit(per_page).alias("per_page"))
    page_one = fetch(page_requests(portals, tokens, run_id, one), transport, **options).cache()
    totals = page_one.select(
        "portal_id", F.get_json_object("body", "$.meta.total").try_cast("bigint").alias("total"))
    rest = (totals.where(F.col("total") > per_page)
            .select("portal_id", F.explode(F.sequence(F.lit(2), F.ceil(F.col("total") / per_page).cast("int")))
                    .alias("page"), F.lit(per_page).alias("per_page")))
    later = fetch(page_requests(portals, tokens, run_id, rest), transport, **options)
    pages = page_one.unionByName(later)
    return {
        "feed_bodies": first.where(F.col("kind") == "feed").select(
            "run_id", "portal_id", "fetched_at", "http_status", "content_type", "body"),
        "homepages": homepages.select("run_id", "portal_id", "fetched_at", "http_status",
                                      F.col("body").alias("content")),
        "project_pages": pages.select("run_id", "portal_id", "page", "per_page", "fetched_at",
                                      "http_status", "body"),
    }
