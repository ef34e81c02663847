"""Document quality rules kept as a ledger of failure bits.

Every rule is evaluated once and leaves one bit and its measurements in the ledger. A policy is a set of
rules, so a new version of it is applied, and compared with others, by bitwise operations on the stored
bits: no text is read again.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SYMBOLS = b"#*$%&|<>"
WINDOW = 8
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_stutters")

Rule = tuple[str, Callable[[Column], Column]]

#: Rules as (name, condition on the measures under which a document fails). A rule keeps its place for ever,
#: since its bit is its place; new rules go to the end.
RULES: tuple[Rule, ...] = (
    ("few_words", lambda m: m["n_words"] < 20),
    ("repeated_words", lambda m: 100 * m["n_repeat_words"] > 30 * m["n_words"]),
    ("many_symbols", lambda m: 10 * m["n_symbols"] > m["n_words"]),
    ("repeated_lines", lambda m: (m["n_dup_lines"] >= 3) & (10 * m["n_dup_lines"] > 3 * m["n_lines"])),
    ("short_words", lambda m: m["word_chars"] < 2 * m["n_words"]),
    ("long_words", lambda m: m["word_chars"] > 15 * m["n_words"]),
    ("stuttered_words", lambda m: 5 * m["n_stutters"] > m["n_words"]),
)


@dataclass(frozen=True)
class Policy:
    """A named version of the rules that reject a document."""

    version: str
    rules: tuple[str, ...]

    def mask(self, rules: Sequence[Rule] = RULES) -> int:
        names = [name for name, _ in rules]
        return sum(1 << names.index(rule) for rule in set(self.rules))


BASE = Policy("base", ("few_words", "repeated_words"))
STANDARD = Policy("standard-1", tuple(name for name, _ in RULES))


def _repeated_words(codes: np.ndarray) -> int:
    """Words inside windows of 8 words that occur twice or more, the first occurrence included."""
    if len(codes) <= WINDOW:
        return 0
    rank, width = codes, 1
    while width < WINDOW:  # ranks of 2, 4 and 8 words, each from two ranks of half the width
        pairs = rank[:-width] * (len(codes) + 1) + rank[width:]
        rank = np.unique(pairs, return_inverse=True)[1]
        width *= 2
    starts = np.flatnonzero(np.bincount(rank)[rank] > 1)
    cover = np.zeros(len(codes) + 1, dtype=np.int64)
    np.add.at(cover, starts, 1)
    np.add.at(cover, starts + WINDOW, -1)
    return int((np.cumsum(cover) > 0).sum())


def measure(text: str | None) -> tuple[int, ...]:
    """The values of ``MEASURES`` for one text; words are separated by ASCII white space only."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    words = raw.split()
    lines = [line for line in raw.split(b"\n") if line.strip()]
    starts = np.frombuffer(b"".join(words), np.uint8) & 0xC0 != 0x80  # first bytes of code points
    known: dict[bytes, int] = {}
    codes = np.fromiter((known.setdefault(w, len(known)) for w in words), np.int64, len(words))
    return (len(words), int(starts.sum()), len(raw) - len(raw.translate(None, SYMBOLS)),
            len(lines) - len(set(lines)), _repeated_words(codes), len(lines),
            int((codes[1:] == codes[:-1]).sum()))


def measures(text: Column) -> Column:
    """The measures of each text as a struct."""
    @F.pandas_udf(", ".join(f"{m} bigint" for m in MEASURES))
    def measured(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([measure(t) for t in texts], columns=list(MEASURES), dtype="int64")

    return measured(text)


def failures(measured: Column, rules: Sequence[Rule] = RULES) -> Column:
    """The failure bits of a struct of measures: bit i is set if rule i fails; a null condition doesn't fail."""
    bits = [F.when(fails(measured), F.lit(1 << i)).otherwise(F.lit(0)).cast("long") for i, (_, fails) in enumerate(rules)]
    return reduce(lambda a, b: a.bitwiseOR(b), bits)


def build_ledger(docs: DataFrame, rules: Sequence[Rule] = RULES, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """One row per document: its id, the measures and ``failed``, their failure bits.

    A null text is an empty one, and measures 0 everywhere. Repeated rows stay, each with its own result;
    other columns are ignored.
    """
    measured = docs.select(F.col(id_col), measures(F.col(text_col)).alias("_measures"))
    return measured.select(id_col, "_measures.*", failures(F.col("_measures"), rules).alias("failed"))


def passes(policy: Policy, failed: Column | None = None, rules: Sequence[Rule] = RULES) -> Column:
    """Whether failure bits (by default the ledger's) hold none of the policy's rules."""
    bits = F.col("failed") if failed is None else failed
    return bits.bitwiseAND(F.lit(policy.mask(rules)).cast("long")) == 0


def ablations(ledger: DataFrame, policies: Sequence[Policy], rules: Sequence[Rule] = RULES) -> DataFrame:
    """Per policy and rule: documents that fail it, and those that only this rule of the policy rejects.

    Works on the counts of distinct failure bits, of which there are at most 2 ** number of rules.
    """
    counts = ledger.groupBy("failed").agg(F.count(F.lit(1)).alias("n"))
    bits = {name: 1 << i for i, (name, _) in enumerate(rules)}
    terms = ledger.sparkSession.createDataFrame(
        [(p.version, rule, bits[rule], p.mask(rules)) for p in policies for rule in dict.fromkeys(p.rules)],
        "version string, rule string, bit long, mask long")
    hit = F.col("failed").bitwiseAND(F.col("bit")) != 0
    alone = F.col("failed").bitwiseAND(F.col("mask")) == F.col("bit")
    return (counts.join(F.broadcast(terms), hit, "right").groupBy("version", "rule")
            .agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n_failed"),
                 F.coalesce(F.sum(F.when(alone, F.col("n"))), F.lit(0)).alias("n_only_this")))
