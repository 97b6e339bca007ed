"""Declarative row rules: keep, reject with a reason, and audit.

A rule is a named predicate that must be TRUE for a row to be kept; a null
predicate fails. Rules are tested in order and a rejected row is attributed to
the first rule it fails. All of it is one projection and one filter, so a
cleaning pass is a single scan with no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    name: str
    keep: Column
    description: str = ""


def passes(rule: Rule) -> Column:
    """The rule's predicate with null treated as a failure; never null."""
    return F.coalesce(rule.keep, F.lit(False))


def passes_all(rules: Sequence[Rule]) -> Column:
    cond = F.lit(True)
    for r in rules:
        cond = cond & passes(r)
    return cond


def first_failure(rules: Sequence[Rule]) -> Column:
    """Name of the first rule a row fails, or null when it passes them all."""
    expr = None
    for r in rules:
        cond = ~passes(r)
        expr = F.when(cond, F.lit(r.name)) if expr is None else expr.when(cond, F.lit(r.name))
    return expr if expr is not None else F.lit(None).cast("string")


def keep_rows(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Rows passing every rule, columns unchanged. A filter drops nulls by itself,
    so the bare predicates can go down into the file scan."""
    for r in rules:
        df = df.filter(r.keep)
    return df
