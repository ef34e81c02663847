"""Answering requests from recorded responses, redirects and credentials included.

Nothing is sent. Every request is looked up among the recordings of its run; where the answer redirects,
the next URL is looked up in turn, and whether it is asked for with a credential is decided anew from the
portal's scope. Chains carry only URLs and recording ids; bodies are joined to them once, at the end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from consultlake.session import new_work_dir
from consultlake.sources.tables import drop_copies


def recorded_answers(recordings: DataFrame) -> DataFrame:
    """``(run_id, url, authorized, response_id, redirect_to)``: what answers a URL with, or without, a credential.

    Of several recordings, the smallest ``response_id`` answers. Header values aren't read.
    """
    sent = F.exists("request_headers", lambda header: F.lower(header["name"]) == "authorization")
    return (recordings.groupBy("run_id", "url", F.coalesce(sent, F.lit(False)).alias("authorized"))
            .agg(F.min(F.struct("response_id", "redirect_to")).alias("first"))
            .select("run_id", "url", "authorized", "first.*"))


def in_scope(url: Column) -> Column:
    """Whether ``url`` may receive the credential of a request with ``scope``; never without a scope."""
    return F.coalesce(url.startswith(F.col("scope")), F.lit(False))


def follow(requests: DataFrame, answers: DataFrame) -> DataFrame:
    """``requests`` (with ``run_id``, ``url`` and ``scope``) with the ``path`` of URLs asked for and ``response_id``.

    ``path`` begins with ``url`` and ends where an answer doesn't redirect, where there is none, or at a URL that
    the path held already; ``response_id`` is null in the last two cases. Each step joins only the requests
    that were redirected by the step before, and is written, so a lost executor doesn't start chains again.
    """
    spark, work = requests.sparkSession, new_work_dir(requests.sparkSession, "replay")
    found = answers.select("run_id", F.col("url").alias("_at"), F.col("authorized").alias("_authorized"),
                           F.col("response_id").alias("_answer"), F.col("redirect_to").alias("_next"))
    last, redirected = F.element_at("path", -1), F.col("_next").isNotNull()
    again = F.coalesce(F.array_contains("path", F.col("_next")), F.lit(False))
    columns = [*requests.columns, "path"]
    pending, ended, step = requests.withColumn("path", F.array("url")), None, 0
    while True:
        asked = pending.withColumns({"_at": last, "_authorized": in_scope(last)}).join(
            found, ["run_id", "_at", "_authorized"], "left")
        moved = asked.select(
            *requests.columns, F.when(redirected, F.array_append("path", F.col("_next"))).otherwise(F.col("path")).alias("path"),
            F.when(~redirected, F.col("_answer")).alias("response_id"), (redirected & ~again).alias("_open"))
        moved.write.parquet(f"{work}/step-{step}")
        moved = spark.read.schema(moved.schema).parquet(f"{work}/step-{step}")
        done = moved.where("NOT _open").select(*columns, "response_id")
        ended = done if ended is None else ended.unionByName(done)
        pending, step = moved.where("_open").select(*columns), step + 1
        if pending.isEmpty():
            return ended


def replay(requests: DataFrame, recordings: DataFrame) -> DataFrame:
    """One landed row per request: its columns, ``final_url``, ``redirects``, ``authorized``, ``http_status`` and ``body``.

    The last three are those of the last URL; status and body are null where nothing answers it. Answers are
    written once and read back, so using them twice can't ask twice.
    """
    chains = follow(requests, recorded_answers(recordings))
    bodies = drop_copies(recordings, "response_id").select("response_id", "http_status", "body")
    last = F.element_at("path", -1)
    landed = chains.join(bodies, "response_id", "left").select(
        *requests.columns, last.alias("final_url"), (F.size("path") - 1).alias("redirects"),
        in_scope(last).alias("authorized"), "http_status", "body")
    path = new_work_dir(requests.sparkSession, "replayed")
    landed.write.parquet(path)
    return requests.sparkSession.read.schema(landed.schema).parquet(path)


def scope_exits(recordings: DataFrame, portals: DataFrame) -> DataFrame:
    """Requests recorded with a credential that were redirected out of the scope of a portal.

    One row per run, portal and URL inside its scope: ``left_to``, the first URL outside, ``redirects`` up to it, and
    ``header_sent``, whether that URL too was recorded with a credential.
    """
    answers = recorded_answers(recordings)
    authorized = answers.where("authorized").select("run_id", "url")
    # The registry has a fixed number of portals, and a URL lies in the scope of one or two of them.
    scopes = portals.where(F.col("token_scope").isNotNull()).select("portal_id", F.col("token_scope").alias("scope"))
    starts = authorized.join(scopes, F.col("url").startswith(F.col("scope")))
    outside = F.get(F.filter("path", lambda url: ~url.startswith(F.col("scope"))), F.lit(0))
    left = (follow(starts, answers).withColumn("left_to", outside).where(F.col("left_to").isNotNull())
            .withColumn("redirects", (F.array_position("path", F.col("left_to")) - 1).cast("int")))
    sent = authorized.select("run_id", F.col("url").alias("left_to"), F.lit(True).alias("_sent"))
    return left.join(sent, ["run_id", "left_to"], "left").select(
        "run_id", "portal_id", "url", "left_to", "redirects", F.coalesce("_sent", F.lit(False)).alias("header_sent"))
