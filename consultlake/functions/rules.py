"""Ordered-rule classification folded into one ``CASE WHEN`` chain.

A rule names a result and a set of conditions on named columns; the conditions of one rule are ORed
and the first rule that holds decides. Everything stays a single JVM expression, so classifying a
record costs no shuffle and no Python.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from consultlake.functions.text import has_text


@dataclass(frozen=True)
class Rule:
    """One rule: ``result`` when any condition holds.

    ``has``: column -> needles tested as case-insensitive substrings.
    ``equals``: column -> values compared exactly.
    ``equals_ignore_case``: column -> values compared ignoring case, without trimming.
    """

    result: str
    has: Mapping[str, Sequence[str]] = field(default_factory=dict)
    equals: Mapping[str, Sequence[str]] = field(default_factory=dict)
    equals_ignore_case: Mapping[str, Sequence[str]] = field(default_factory=dict)

    def condition(self, columns: Mapping[str, Column]) -> Column:
        tests: list[Column] = []
        for name, needles in self.has.items():
            tests += [has_text(columns[name], n) for n in needles]
        for name, values in self.equals.items():
            tests += [columns[name] == F.lit(v) for v in values]
        for name, values in self.equals_ignore_case.items():
            tests += [F.lower(columns[name]) == F.lit(v.lower()) for v in values]
        if not tests:
            return F.lit(False)
        # A null test is not true, so OR-ing keeps "null matches nothing".
        return reduce(lambda a, b: a | b, tests)


def without(rule: Rule, column: str, needles: Sequence[str]) -> Rule:
    """``rule`` without some of the substrings it looks for in ``column``."""
    return replace(rule, has={c: [n for n in found if c != column or n not in needles] for c, found in rule.has.items()})


def classify(rules: Sequence[Rule], columns: Mapping[str, Column], default: Column) -> Column:
    """The result of the first rule that holds, else ``default``."""
    chain = None
    for rule in rules:
        cond = F.coalesce(rule.condition(columns), F.lit(False))
        chain = F.when(cond, F.lit(rule.result)) if chain is None else chain.when(cond, F.lit(rule.result))
    return default if chain is None else chain.otherwise(default)


def rule_number(rules: Sequence[Rule], columns: Mapping[str, Column]) -> Column:
    """1-based number of the first rule that holds; ``len(rules) + 1`` when none does."""
    chain = None
    for i, rule in enumerate(rules, start=1):
        cond = F.coalesce(rule.condition(columns), F.lit(False))
        chain = F.when(cond, F.lit(i)) if chain is None else chain.when(cond, F.lit(i))
    default = F.lit(len(rules) + 1)
    return default if chain is None else chain.otherwise(default)
