"""Constraint checks as distributed jobs.

Parquet tables do not enforce NOT NULL, CHECK, keys or references, so each
constraint becomes a count of violating rows. All row-level checks on one
table are evaluated in a single aggregate pass and then unpivoted into rows of
``(table_name, constraint_type, constraint_name, violations)``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CHECK_COLUMNS = ["table_name", "constraint_type", "constraint_name", "violations"]


@dataclass(frozen=True)
class RowCheck:
    """A constraint on single rows: ``violated`` is true on a bad row."""

    constraint_type: str
    constraint_name: str
    violated: Column


def row_check_counts(df: DataFrame, table_name: str, checks: Sequence[RowCheck]) -> DataFrame:
    """One pass over ``df`` counting the violating rows of every check."""
    counts = df.agg(
        *[F.count_if(F.coalesce(c.violated, F.lit(False))).alias(f"__v{i}") for i, c in enumerate(checks)]
    )
    entries = F.array(
        *[
            F.struct(
                F.lit(c.constraint_type).alias("constraint_type"),
                F.lit(c.constraint_name).alias("constraint_name"),
                F.col(f"__v{i}").cast("bigint").alias("violations"),
            )
            for i, c in enumerate(checks)
        ]
    )
    return counts.select(F.inline(entries)).select(
        F.lit(table_name).alias("table_name"), "constraint_type", "constraint_name", "violations"
    )


def duplicate_key_count(df: DataFrame, table_name: str, key: Sequence[str], constraint_type: str = "unique") -> DataFrame:
    """Number of distinct key values held by more than one row; rows with a
    null key column are ignored. One grouped aggregate over the key columns."""
    not_null = F.lit(True)
    for k in key:
        not_null = not_null & F.col(k).isNotNull()
    repeated = (
        df.select(*key)
        .filter(not_null)
        .groupBy(*key)
        .agg(F.count(F.lit(1)).alias("__n"))
        .agg(F.count_if(F.col("__n") > 1).cast("bigint").alias("violations"))
    )
    return repeated.select(
        F.lit(table_name).alias("table_name"),
        F.lit(constraint_type).alias("constraint_type"),
        F.lit(",".join(key)).alias("constraint_name"),
        F.coalesce("violations", F.lit(0)).cast("bigint").alias("violations"),
    )


@dataclass(frozen=True)
class Reference:
    """``child_column`` must match ``parent_column`` of ``parent``. Set
    ``small_parent`` when the parent has a known small bound (a dimension), so
    its key set is broadcast; otherwise Spark's size check decides."""

    child_column: str
    parent: DataFrame
    parent_column: str
    small_parent: bool = True


def reference_counts(
    child: DataFrame, table_name: str, refs: Sequence[Reference], extra: Sequence[RowCheck] = ()
) -> DataFrame:
    """Rows of ``child`` whose non-null reference matches no parent key, for
    every reference, in one pass over the child: each parent contributes its
    distinct keys and a match marker through a left join. ``extra`` row
    checks on the child are counted in the same pass (listed first)."""
    joined = child
    for i, r in enumerate(refs):
        keys = r.parent.select(F.col(r.parent_column).alias(f"__k{i}")).distinct().withColumn(f"__m{i}", F.lit(True))
        if r.small_parent:
            keys = F.broadcast(keys)
        joined = joined.join(keys, F.col(r.child_column) == F.col(f"__k{i}"), "left")
    checks = list(extra) + [
        RowCheck("foreign_key", r.child_column, F.col(r.child_column).isNotNull() & F.col(f"__m{i}").isNull())
        for i, r in enumerate(refs)
    ]
    return row_check_counts(joined, table_name, checks)
