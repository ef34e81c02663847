"""Sampling documents to target shares of tokens by iterative proportional fitting.

Tokens are summed per cell, a combination of the categories of every dimension. The cells' weights are
raked to the targets of one dimension after another until all hold at once. Each document is then kept
with the probability of its cell. Cells too small for their part are kept whole and the others raked again,
so a few documents of a rare category don't decide how much of all others is kept.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OTHER = "other"
log = logging.getLogger(__name__)
Targets = Mapping[str, Mapping[str, float]]


def _categories(targets: Targets) -> dict[str, F.Column]:
    """Each dimension's value where it has a target of its own, else ``other``."""
    return {d: F.when(F.col(d).cast("string").isin([v for v in shares if v != OTHER]), F.col(d).cast("string"))
            .otherwise(F.lit(OTHER)) for d, shares in targets.items()}


def _goals(available: np.ndarray, shares: np.ndarray, total: float) -> np.ndarray:
    """``total`` dealt out by ``shares``; what a category lacks falls to those that have more."""
    goals, rest = np.zeros(len(shares)), (shares > 0) & (available > 0)
    while rest.any():
        part = total * shares / shares[rest].sum()
        short = rest & (part >= available)
        if not short.any():
            goals[rest] = part[rest]
            break
        goals[short] = available[short]
        total -= available[short].sum()
        rest &= ~short
    return goals


def _rake(tokens: np.ndarray, places: list[np.ndarray], shares: list[np.ndarray], total: float | None = None,
          tolerance: float = 1e-4, max_sweeps: int = 200) -> list[np.ndarray]:
    """Logarithms of factors per category that bring the cells' tokens to the shares of every dimension.

    With a ``total``, that many tokens are kept and no cell more than whole. Stops when no share is off by more
    than ``tolerance``, or after ``max_sweeps`` where the targets can't all hold at once.
    """
    size = total or tokens.sum()
    whole = [np.bincount(at, tokens, len(s)) for at, s in zip(places, shares)]
    goals = [_goals(w if total else np.where(w > 0, np.inf, 0), s, size) for w, s in zip(whole, shares)]
    # A category that is short of its goal is kept whole, whatever the other dimensions ask for.
    logs = [np.where(s > 0, np.where((g >= w) & bool(total), 500.0, 0.0), -np.inf) for s, g, w in zip(shares, goals, whole)]
    for _ in range(max_sweeps):
        off = 0.0
        for d, at in enumerate(places):
            ratio = sum(x[a] for x, a in zip(logs, places))
            now = np.bincount(at, tokens * np.exp(np.minimum(ratio, 0.0 if total else 500.0)), len(shares[d]))
            both = (now > 0) & (goals[d] > 0)
            off = max(off, np.abs(now - goals[d]).max() / size)
            logs[d][both] += np.log(goals[d][both] / now[both])
        if off <= tolerance:
            break
    return logs


def _sample_size(tokens: np.ndarray, wanted: np.ndarray, price: float) -> float:
    """How many tokens to keep when a cell should have the share ``wanted`` of them.

    Up to the first cell that runs out, all shares hold. From there on the sample grows while its logarithm gains
    more than ``price`` times what that of the filled share loses.
    """
    use = wanted > 0
    tokens, wanted = tokens[use], wanted[use] / wanted.sum()
    order = np.argsort(tokens / wanted)
    sizes = (tokens / wanted)[order]
    missing = np.cumsum(wanted[order]) - np.cumsum(tokens[order]) / sizes
    size = sizes[np.argmax(np.log(sizes) + price * np.log(np.maximum(1 - missing, 1e-300)))]
    return float(np.minimum(tokens, size * wanted).sum())


def fit_factors(cells: list[tuple], targets: Targets, price: float = 20.0) -> dict[str, dict[str, float]]:
    """Logarithms of factors per category; their sum is that of a cell's probability, 1 at most.

    ``cells`` are (category of each dimension ..., tokens). Shares are taken in proportion to their sum. A
    dimension without tokens in any category with a share is left as it is. Logs the categories that stay
    below their target.
    """
    names = {d: [*dict.fromkeys([*shares, OTHER])] for d, shares in targets.items()}
    cells = [c for c in cells if c[-1] > 0]
    tokens = np.array([c[-1] for c in cells], dtype=float)
    places, shares, used = [], [], []
    for i, (d, own) in enumerate(targets.items()):
        at = np.array([names[d].index(c[i]) for c in cells], dtype=int)
        share = np.array([own.get(v, 0.0) for v in names[d]])
        if share[at].any():
            places.append(at)
            shares.append(share / share.sum())
            used.append(d)
    factors = {d: dict.fromkeys(values, 0.0) for d, values in names.items()}
    if not used:
        return factors
    ratio = sum(x[at] for x, at in zip(_rake(tokens, places, shares), places))
    wanted = tokens * np.exp(np.minimum(ratio, 500.0))
    if not wanted.any():
        return {d: dict.fromkeys(values, -np.inf) for d, values in names.items()}
    logs = _rake(tokens, places, shares, _sample_size(tokens, wanted, price))
    largest = sum(x[at] for x, at in zip(logs, places)).max()
    if largest < 0:
        logs[0] += 1e-9 - largest  # the fullest cell is kept whole, rounding aside
    kept = tokens * np.exp(np.minimum(sum(x[at] for x, at in zip(logs, places)), 0.0))
    for d, at, share, own in zip(used, places, shares, logs):
        factors[d] = dict(zip(names[d], own.tolist()))
        for value, want, got in zip(names[d], share, np.bincount(at, kept, len(share)) / kept.sum()):
            if want - got > 1e-3:
                log.warning("%s %s has %.4f of the sampled tokens, %.4f less than its target", d, value, got, want - got)
    return factors


def mix_to_targets(docs: DataFrame, targets: Targets, tokens: F.Column, seed: int = 0, id_col: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` with ``n_tokens``, ``probability`` and ``sampled``.

    ``targets`` gives shares per dimension (a column of ``docs``) and category; the category ``other`` stands
    for all values that aren't named, null included, and has a share of 0 unless given. A category too small for
    its share is kept whole, and what it lacks is logged and falls to the others. ``tokens`` measures
    a document; null counts as 0. The draw depends on the id and ``seed`` alone, so a task that runs again
    draws the same documents. An empty table stays empty. Added columns replace those of the same name.
    The driver holds one number for each combination of named categories that occurs.
    """
    named = docs.withColumns({f"_{d}": c for d, c in _categories(targets).items()})
    named = named.withColumn("n_tokens", F.coalesce(tokens, F.lit(0)).cast("long"))
    keys = [f"_{d}" for d in targets]
    cells = named.groupBy(*keys).agg(F.sum("n_tokens")).collect()
    ratio = F.lit(0.0)
    for d, factors in fit_factors([tuple(c) for c in cells], targets).items():
        ratio = ratio + F.element_at(F.create_map(*[F.lit(x) for pair in factors.items() for x in pair]), F.col(f"_{d}"))
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col(id_col)), F.lit(1 << 40)) / F.lit(float(1 << 40))
    return (named.withColumn("probability", F.exp(F.least(ratio, F.lit(0.0))))
            .withColumn("sampled", draw < F.col("probability")).drop(*keys))
