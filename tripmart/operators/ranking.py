"""Ranking and period comparison over aggregated results.

These run after aggregation, on results whose size is bounded by their group
counts, so an unpartitioned window here sees a few hundred rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_desc(value: str | Column, partition_by: Sequence[str] = ()) -> Column:
    """SQL ``RANK() OVER (PARTITION BY ... ORDER BY value DESC)``: 1 plus the
    number of rows in the partition with a larger value; ties share a rank and
    the next rank skips. Returned as bigint."""
    v = F.col(value) if isinstance(value, str) else value
    w = Window.partitionBy(*partition_by).orderBy(v.desc()) if partition_by else Window.orderBy(v.desc())
    return F.rank().over(w).cast("bigint")


def change_from_previous(value: str, partition_by: Sequence[str], order_by: Sequence[str]) -> Column:
    """``value - LAG(value)`` within a partition: the difference from the
    previous row present (gaps are skipped, not filled); null on the first."""
    w = Window.partitionBy(*partition_by).orderBy(*order_by)
    return F.col(value) - F.lag(value).over(w)


def top_k(df: DataFrame, k: int, order: Sequence[Column]) -> DataFrame:
    """The first ``k`` rows in ``order``, cutting through ties (a top-k report)."""
    return df.orderBy(*order).limit(k)
