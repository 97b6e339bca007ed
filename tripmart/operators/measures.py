"""Two-phase measures for aggregating below a join.

Reports group a large fact by dimension attributes. Grouping the fact by its
foreign keys first (a partial aggregate on a handful of small keys), joining
that small result to the dimensions and merging there gives the same answer as
joining first, because counts, exact decimal sums and sums of ratios are
decomposable. Each measure therefore has three parts:

* ``partial`` - aggregate columns over fact rows,
* ``merge``   - re-aggregation of those partial columns,
* ``final``   - the reported value from merged columns.

A fact can also be stored as a summary (:func:`summarise`): rows that agree in some keys
become one, with counts and sums. :func:`partial_aggregate` reads either form, so every
report over facts works over summaries too and gives the same result.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.functions.numeric import exact_mean


TRIPS = "trips"  # the column of a summary that counts the fact rows behind a row


def row_ratio(numerator: str, denominator: str) -> Column:
    """The exact ratio of two columns; null where the denominator is 0 or null."""
    return F.col(numerator).cast("decimal(14,6)") / F.nullif(F.col(denominator), F.lit(0))


class Measure:
    """Base class: subclasses define ``parts`` (partial columns by name) and
    ``final``. Every partial column merges by summation."""

    name: str

    def parts(self) -> dict[str, Column]:
        raise NotImplementedError

    def summary_parts(self) -> dict[str, Column]:
        """``parts`` over the rows of a summary."""
        raise NotImplementedError

    def part(self, key: str) -> Column:
        return F.col(f"__{self.name}__{key}")

    def part_names(self) -> list[str]:
        return [f"__{self.name}__{k}" for k in self.parts()]

    def partial(self, of_summary: bool = False) -> list[Column]:
        parts = self.summary_parts() if of_summary else self.parts()
        return [expr.alias(f"__{self.name}__{k}") for k, expr in parts.items()]

    def merge(self) -> list[Column]:
        return [F.sum(n).alias(n) for n in self.part_names()]

    def final(self) -> Column:
        raise NotImplementedError


@dataclass
class Count(Measure):
    """Number of fact rows (0, never null, after an empty merge)."""

    name: str

    def parts(self):
        return {"n": F.count(F.lit(1))}

    def summary_parts(self):
        return {"n": F.sum(TRIPS)}

    def final(self):
        return F.coalesce(self.part("n"), F.lit(0)).cast("bigint").alias(self.name)


@dataclass
class Sum(Measure):
    """Exact decimal sum, rounded half away from zero."""

    name: str
    column: str
    scale: int = 2

    def parts(self):
        return {"s": F.sum(self.column)}

    def summary_parts(self):
        return {"s": F.sum(f"sum_{self.column}")}

    def final(self):
        return F.round(self.part("s"), self.scale).alias(self.name)


@dataclass
class Mean(Measure):
    """Exact mean (decimal sum over non-null count), rounded at the end.

    Integer columns are summed as decimals so that 1.5 stays 1.50.
    """

    name: str
    column: str
    scale: int = 2

    def parts(self):
        v = F.col(self.column).cast("decimal(20,2)")
        return {"s": F.sum(v), "c": F.count(v)}

    def summary_parts(self):
        return {"s": F.sum(f"sum_{self.column}"), "c": F.sum(f"filled_{self.column}")}

    def final(self):
        return exact_mean(self.part("s"), self.part("c"), self.scale).alias(self.name)


@dataclass
class MeanRatio(Measure):
    """Mean over rows of ``numerator / denominator`` times ``factor``; rows
    whose denominator is 0 or null are left out. ``ranked()`` gives the mean for
    ranking: ratios carry 17 decimals and their mean keeps 12, so that means which
    differ only by the rounding of their ratios are equal."""

    name: str
    numerator: str
    denominator: str
    factor: int = 100
    scale: int = 2

    def parts(self):
        ratio = row_ratio(self.numerator, self.denominator)
        return {"s": F.sum(ratio), "c": F.count(ratio)}

    def summary_parts(self):
        stored = f"{self.numerator}_per_{self.denominator}"
        return {"s": F.sum(f"sum_{stored}"), "c": F.sum(f"filled_{stored}")}

    def unrounded(self) -> Column:
        c = self.part("c")
        return self.part("s") / F.when(c != 0, c.cast("decimal(20,0)"))

    def ranked(self) -> Column:
        return F.round(self.unrounded(), 12)

    def final(self):
        return F.round(self.unrounded() * F.lit(self.factor), self.scale).alias(self.name)


def partial_aggregate(df: DataFrame, keys: Sequence[str | Column], measures: Sequence[Measure]) -> DataFrame:
    """Group ``df``, facts or their summary, by ``keys`` and compute the partial columns
    of ``measures``."""
    return df.groupBy(*keys).agg(*[c for m in measures for c in m.partial(TRIPS in df.columns)])


def summarise(df: DataFrame, keys: Sequence[str | Column], columns: Sequence[str], ratios: Sequence[tuple[str, str]], *more: Column) -> DataFrame:
    """One row per value of ``keys``, with what measures over ``columns`` and ``ratios``
    (numerator and denominator) need; ``more`` are further aggregates to keep."""
    values = {c: F.col(c).cast("decimal(20,2)") for c in columns} | {f"{a}_per_{b}": row_ratio(a, b) for a, b in ratios}
    sums = [part for name, v in values.items() for part in (F.sum(v).alias(f"sum_{name}"), F.count(v).alias(f"filled_{name}"))]
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(TRIPS), *sums, *more)


def merge_aggregate(df: DataFrame, keys: Sequence[str | Column], measures: Sequence[Measure]) -> DataFrame:
    """Re-aggregate partial columns by ``keys`` (empty keys: one global row)."""
    return df.groupBy(*keys).agg(*[c for m in measures for c in m.merge()])


def finalize(df: DataFrame, keep: Sequence[str | Column], measures: Sequence[Measure]) -> DataFrame:
    return df.select(*keep, *[m.final() for m in measures])
