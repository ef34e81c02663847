"""Allow and block lists for URLs, held in a trie over reversed host labels and path segments.

The trie is broadcast; each URL walks it once, from the last label of its host to the last segment of
its path, and the deepest rule on the way decides.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rules as (verdict, host, path).
DEFAULT_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)


class RuleTrie:
    """Nodes are [children by label, root of the host's paths]; path nodes are [children by segment, ends].

    ``ends`` maps the beginning of a segment at which a rule ends to that rule, so ``/en/1`` also fits
    ``/en/12``. A rule fits its host and all subdomains. Of several rules that fit, the one with the longest
    host wins, then the one with the longest path; of two equal ones, the one that blocks.
    """

    def __init__(self, rules: Iterable[tuple[str, str, str]], max_rules: int = 2_000_000):
        self.root: list = [{}, None]
        for n, (verdict, host, path) in enumerate(rules):
            if n >= max_rules:
                raise ValueError(f"more than {max_rules} rules: the trie is broadcast and must fit in each executor")
            node = self.root
            for label in reversed(host.lower().split(".")):
                node = node[0].setdefault(label, [{}, None])
            node[1] = node[1] or [{}, {}]
            *whole, last = path.split("/")
            node = node[1]
            for segment in whole:
                node = node[0].setdefault(segment, [{}, {}])
            if node[1].get(last, ("",))[0] != "block":
                node[1][last] = (verdict, host + path)

    def find(self, host: str, path: str) -> tuple[str, str] | None:
        """(verdict, rule) of the longest rule that fits, or None."""
        best, node = None, self.root
        segments = path.split("/")
        for label in reversed(host.split(".")):
            node = node[0].get(label)
            if node is None:
                break
            if node[1]:
                best = self._longest(node[1], segments) or best
        return best

    @staticmethod
    def _longest(node: list, segments: list[str]) -> tuple[str, str] | None:
        best = None
        for segment in segments:
            ends = node[1]
            if ends:
                fit = next((ends[segment[:n]] for n in range(len(segment), -1, -1) if segment[:n] in ends), None)
                best = fit or best
            node = node[0].get(segment)
            if node is None:
                break
        return best


def filter_urls(pages: DataFrame, rules: Iterable[tuple[str, str, str]] = DEFAULT_RULES, default: str = "allow",
                id_col: str = "page_id", url_col: str = "url", max_rules: int = 2_000_000) -> DataFrame:
    """One row per page: id, ``host``, ``path``, ``rule`` and ``verdict``.

    The host lies between the first ``://`` and the next ``/``, ``?``, ``#`` or the end, A-Z lower-cased; the path
    follows up to ``?``, ``#`` or the end. Without a rule that fits, ``rule`` is null and ``verdict`` is ``default``,
    but ``block`` where there is no host to judge (a null url or one without ``://``), host and path then being
    empty. Repeated rows stay. The trie is broadcast, so more than ``max_rules`` rules are refused.
    """
    shared = pages.sparkSession.sparkContext.broadcast(RuleTrie(rules, max_rules))

    def judge(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        find = shared.value.find
        for frame in frames:
            found = [find(h, p) or (default if h else "block", None) for h, p in zip(frame["host"], frame["path"])]
            yield frame.assign(rule=[r for _, r in found], verdict=[v for v, _ in found])

    rest = F.when(F.col(url_col).contains("://"), F.substring_index(
        F.regexp_replace(url_col, r"(?s)\A.*?://", ""), "#", 1)).otherwise(F.lit(""))
    rest = F.substring_index(F.coalesce(rest, F.lit("")), "?", 1)
    host = F.substring_index("rest", "/", 1)
    parts = pages.select(F.col(id_col).alias("id"), rest.alias("rest")).select(
        "id", F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz").alias("host"),
        F.substring("rest", F.length(host) + 1, F.length("rest")).alias("path"))
    kind = dict(pages.dtypes)[id_col]
    return parts.mapInPandas(judge, f"id {kind}, host string, path string, rule string, verdict string") \
        .withColumnRenamed("id", id_col)
