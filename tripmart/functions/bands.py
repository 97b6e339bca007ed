"""Banding a measure by ascending edges (``CASE WHEN x < edge ...``)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Trip length bands in miles: upper edges and labels, shortest first; the last
# label takes everything from the last edge up.
DISTANCE_EDGES: tuple[float, ...] = (1, 3, 5, 10)
DISTANCE_LABELS: tuple[str, ...] = ("0-1 mi", "1-3 mi", "3-5 mi", "5-10 mi", "10+ mi")


def band_ordinal(c: str | Column, edges: Sequence[float] = DISTANCE_EDGES) -> Column:
    """1 for values below ``edges[0]``, 2 below ``edges[1]``, ...,
    ``len(edges) + 1`` otherwise (null and NaN included, as in SQL CASE)."""
    col = F.col(c) if isinstance(c, str) else c
    expr = None
    for i, edge in enumerate(edges, start=1):
        cond = col < F.lit(edge)
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr.otherwise(F.lit(len(edges) + 1))


def band_label(ordinal: str | Column, labels: Sequence[str] = DISTANCE_LABELS) -> Column:
    """Label of a band ordinal from :func:`band_ordinal`."""
    o = F.col(ordinal) if isinstance(ordinal, str) else ordinal
    return F.element_at(F.array(*[F.lit(x) for x in labels]), o)
