"""Access tokens from landed portal homepages, and the token guard's input."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from consultlake.plans.presets import TOKEN_PATTERNS


def token_of(http_status: Column, content: Column,
             patterns: Sequence[tuple[str, int]] = TOKEN_PATTERNS) -> Column:
    """The first pattern whose leftmost match is non-empty wins; null for failed fetches.

    ``regexp_extract`` looks only at the leftmost match and gives '' when there is none, so an empty
    leftmost match falls through to the next pattern exactly like a missing one.
    """
    found = F.coalesce(*[F.nullif(F.regexp_extract(content, p, g), F.lit("")) for p, g in patterns])
    return F.when((http_status == 200) & content.isNotNull(), found)


def extract_tokens(homepages: DataFrame) -> DataFrame:
    """``(page_id, run_id, portal_id, token)`` for each distinct homepage."""
    return homepages.select("page_id", "run_id", "portal_id",
                            token_of(F.col("http_status"), F.col("content")).alias("token"))


def token_pairs(tokens: DataFrame) -> DataFrame:
    """Per (run_id, portal_id) with a homepage: whether any page yields a token, and page count."""
    return tokens.groupBy("run_id", "portal_id").agg(
        F.max(F.col("token").isNotNull()).alias("has_token"),
        F.count_distinct("page_id").alias("pages"))
