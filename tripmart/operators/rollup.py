"""Hierarchical subtotals with labelled levels.

``GROUP BY ROLLUP`` copies every input row once per level (Spark plans it as
an ``Expand``), so the rollup runs on data already aggregated to the finest
grain: a few thousand rows, not the fact. Levels are identified by
``grouping_id``, never by nulls in the keys. A rollup of no rows has no
grand-total row, so one seed row with empty measures is merged into the
grand-total group: an empty input still yields one grand-total row (count 0),
and the plan stays a single branch over the input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from tripmart.operators.measures import Measure


def labelled_rollup(
    partials: DataFrame,
    keys: Sequence[str],
    labels: Sequence[str],
    measures: Sequence[Measure],
    label_col: str = "rollup_level",
) -> DataFrame:
    """Rollup over ``keys`` (coarsest first) of partial measure columns.

    ``labels[i]`` names the level that keeps the first ``len(keys) - i`` keys:
    ``labels[0]`` the finest level, ``labels[-1]`` the grand total. Returns the
    keys, ``label_col`` and the final measures; key columns are null where a
    level rolls them up.
    """
    n = len(keys)
    if len(labels) != n + 1:
        raise ValueError("need one label per rollup level, grand total included")
    grouped = _with_grand_total(partials.rollup(*keys), keys, measures)
    label = None
    for kept in range(n, -1, -1):
        gid = (1 << (n - kept)) - 1
        cond = F.col("__gid") == F.lit(gid)
        text = F.lit(labels[n - kept])
        label = F.when(cond, text) if label is None else label.when(cond, text)
    return grouped.select(*keys, label.alias(label_col), *[m.final() for m in measures])


def cube_totals(partials: DataFrame, keys: Sequence[str], measures: Sequence[Measure]) -> DataFrame:
    """Final measures for every combination of ``keys`` and all their subtotals,
    from partial measure columns. A null key stands for all its values, so the
    keys themselves must hold no nulls."""
    grouped = _with_grand_total(partials.cube(*keys), keys, measures)
    return grouped.select(*keys, *[m.final() for m in measures])


def _with_grand_total(levels: GroupedData, keys: Sequence[str], measures: Sequence[Measure]) -> DataFrame:
    """Merged partial columns per level and ``__gid``, with a grand total in any case."""
    parts = [p for m in measures for p in m.part_names()]
    merged = levels.agg(*[c for m in measures for c in m.merge()], F.grouping_id().alias("__gid"))
    types = {f.name: f.dataType for f in merged.schema.fields}
    seed = merged.sparkSession.range(1).select(
        *[F.lit(None).cast(types[k]).alias(k) for k in keys],
        *[F.lit(None).cast(types[p]).alias(p) for p in parts],
        F.lit((1 << len(keys)) - 1).cast(types["__gid"]).alias("__gid"),
    )
    return merged.unionByName(seed).groupBy(*keys, "__gid").agg(*[F.sum(p).alias(p) for p in parts])
