"""Conforming rows to a table spec: declared column order and types, with
declared defaults for columns the source does not have.

A column that is missing from the source gets its default (``city`` gets
'New York City', ``tip_amount`` gets 0). A column that is present keeps its
values, nulls included: an explicit null is not a missing column and stays a
NOT NULL violation for the checks to report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.schema import TableSpec


def conform(df: DataFrame, spec: TableSpec, cast: bool = True) -> DataFrame:
    """``df`` with exactly the columns of ``spec``, in order."""
    return df.select(*conform_columns(df, spec, cast))


def conform_columns(df: DataFrame, spec: TableSpec, cast: bool = True, skip: tuple[str, ...] = ()) -> list:
    """Column expressions producing ``spec``'s columns (except ``skip``) from ``df``."""
    cols = []
    present = set(df.columns)
    for c in spec.columns:
        if c.name in skip:
            continue
        if c.name in present:
            value = F.col(c.name)
        elif c.default is not None:
            value = F.lit(c.default)
        else:
            raise ValueError(f"{spec.name}: column {c.name!r} is missing and has no default")
        cols.append((value.cast(c.dtype) if cast else value).alias(c.name))
    return cols
