"""Per-run request lists for project portals, with credentials bound to their scope."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_tokens(tokens: DataFrame) -> DataFrame:
    """One token per (run_id, portal_id): that of the smallest page_id yielding one."""
    usable = tokens.where(F.col("token").isNotNull() & (F.col("token") != ""))
    return usable.groupBy("run_id", "portal_id").agg(
        F.min_by("token", "page_id").alias("token"))


def authorized_requests(pages: DataFrame, tokens: DataFrame, portals: DataFrame) -> DataFrame:
    """``(run_id, portal_id, page, url, authorization)`` for each landed page of a run with a token.

    The bearer header is attached only when the URL starts with the portal's ``token_scope``; the
    token is a column value, never a literal, so it stays out of query plans and logs.
    """
    requested = pages.groupBy("run_id", "portal_id", "page").agg(F.max("per_page").alias("per_page"))
    url = F.concat(F.col("feed_url"), F.lit("?per_page="), F.col("per_page").cast("string"),
                   F.lit("&page="), F.col("page").cast("string"))
    joined = (requested.join(first_tokens(tokens), ["run_id", "portal_id"])
              .join(portals.select("portal_id", "feed_url", "token_scope"), "portal_id")
              .withColumn("url", url))
    in_scope = F.col("token_scope").isNotNull() & F.col("url").startswith(F.col("token_scope"))
    return joined.select(
        "run_id", "portal_id", "page", "url",
        F.when(in_scope, F.concat(F.lit("Bearer "), F.col("token"))).alias("authorization"))

