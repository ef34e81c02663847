"""What changes over time: portals that suddenly lose their listings, and how many consultations run at once."""

from __future__ import annotations

import sys
from bisect import insort
from collections.abc import Sequence

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Ship this module's functions to Python workers by value, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _middle(at, size: int) -> float:
    """The median of ``size`` numbers of which ``at(k)`` gives the k-th smallest, from 0."""
    return (at((size - 1) // 2) + at(size // 2)) / 2


def _distance(values: Sequence[float], centre: float, k: int) -> float:
    """The k-th smallest distance (from 0) of sorted ``values`` to ``centre``.

    The nearest k + 1 values stand side by side, so a binary search for the first of them is enough.
    """
    low, high = 0, len(values) - k - 1
    while low < high:
        at = (low + high) // 2
        if centre - values[at] > values[at + k + 1] - centre:
            low = at + 1
        else:
            high = at
    return max(centre - values[low], values[low + k] - centre)


def sudden_drops(counts: DataFrame, share: float = 0.5, factor: float = 3.0) -> DataFrame:
    """Runs in which a portal has far fewer rows than in its earlier runs.

    ``counts`` has one row per run and portal: ``run_id``, ``started_at``, ``portal_id`` and ``rows``. ``usual`` is the
    median of the portal's earlier counts and ``spread`` the median of their distances from it; zeros are left
    out of both, so that an outage doesn't lower what is usual. A drop has less than ``share`` of ``usual`` and
    lies more than ``factor`` times ``spread`` below it. A group holds one number per run of its portal.
    """
    def drops(frame: pd.DataFrame) -> pd.DataFrame:
        earlier: list[int] = []
        found = []
        for row in frame.sort_values(["started_at", "run_id"]).itertuples():
            if earlier:
                usual = _middle(earlier.__getitem__, len(earlier))
                spread = _middle(lambda k: _distance(earlier, usual, k), len(earlier))
                if row.rows < share * usual and usual - row.rows > factor * spread:
                    found.append((row.run_id, row.portal_id, row.rows, usual, spread))
            if row.rows:
                insort(earlier, row.rows)
        return pd.DataFrame(found, columns=["run_id", "portal_id", "rows", "usual", "spread"])

    return counts.select("run_id", "started_at", "portal_id", "rows").groupBy("portal_id").applyInPandas(
        drops, "run_id long, portal_id long, rows long, usual double, spread double")


def running_at_once(listings: DataFrame) -> DataFrame:
    """Per agency, the periods in which the same number of its listings is running, by their stated dates.

    A listing runs from ``publishdate`` to ``expirydate``, both included; one without both dates, or with them
    in the wrong order, doesn't count. Starts and ends are summed per agency and day first, so the running total
    is taken over days and not over listings.
    """
    dated = listings.where(F.col("publishdate") <= F.col("expirydate"))
    turns = dated.select("agency", F.explode(F.array(
        F.struct(F.col("publishdate").alias("day"), F.lit(1).alias("change")),
        F.struct(F.date_add("expirydate", 1).alias("day"), F.lit(-1).alias("change")))).alias("turn"))
    days = (turns.groupBy("agency", "turn.day").agg(F.sum("turn.change").alias("change")).where(F.col("change") != 0))
    order = Window.partitionBy("agency").orderBy("day")
    return (days.select("agency", F.col("day").alias("from_date"), F.date_sub(F.lead("day").over(order), 1).alias("to_date"),
                        F.sum("change").over(order).alias("listings"))
            .where(F.col("listings") > 0))
