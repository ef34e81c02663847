"""Small text helpers shared by several jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def join_tags(tag_list: Column) -> Column:
    """Join a tag list with ',' keeping order and skipping null elements; null or empty gives ''."""
    return F.coalesce(F.array_join(tag_list, ","), F.lit(""))


def url_host(url: Column) -> Column:
    """Text after the first '://' up to the first '/', '?', '#', ':' or the end; null without '://'."""
    return F.when(F.instr(url, "://") > 0, F.regexp_extract(url, r"://([^/?#:]*)", 1))


def has_text(value: Column, needle: str) -> Column:
    """Case-insensitive substring test; a null value matches nothing.

    ``lower(value).contains(...)`` keeps '%' and '_' in configured needles literal, unlike ILIKE.
    """
    return F.lower(value).contains(needle.lower())


def utc_date(ts: Column) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))
