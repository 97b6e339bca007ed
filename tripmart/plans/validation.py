"""Warehouse constraint checks, run before any table is replaced.

Each check is a count of violating rows, in the long format
``table_name, constraint_type, constraint_name, violations``:

* ``not_null``    every column of every table must hold a value
* ``check``       calendar ranges, positive location ids, measure ranges
  (on the stored two-decimal values; a null passes)
* ``unique``      six primary keys and two unique keys (null keys ignored)
* ``foreign_key`` the fact's five references (null references ignored)
* ``type_limit``  text longer than its declared length and numbers that
  overflow their declared type, on the values before any cast

Row-level checks on one table share one aggregate pass. Key checks are one
grouped aggregate each; reference checks are one pass over the fact with the
five dimension key sets broadcast (each is small and bounded).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.operators.checks import (
    CHECK_COLUMNS,
    Reference,
    RowCheck,
    duplicate_key_count,
    reference_counts,
    row_check_counts,
)
from tripmart.plans.star import Star
from tripmart.schema import FACT_TRIP, TABLES_BY_NAME, WAREHOUSE_TABLES, RangeCheck, TableSpec

CONSTRAINT_ORDER = ["not_null", "check", "unique", "foreign_key", "type_limit"]

# Largest absolute values that still fit each fact column's declared type.
DECIMAL_LIMITS = {
    "fare_amount": 1e8,
    "tip_amount": 1e8,
    "total_amount": 1e8,
    "trip_distance": 1e8,
    "trip_duration": 1e6,
}
SMALLINT_COLUMNS = ("passenger_count", "payment_id", "service_id")


def _range_violated(rc: RangeCheck) -> Column:
    c = F.col(rc.column)
    ok = F.lit(True)
    if rc.low is not None:
        ok = ok & ((c > F.lit(rc.low)) if rc.low_exclusive else (c >= F.lit(rc.low)))
    if rc.high is not None:
        ok = ok & (c <= F.lit(rc.high))
    return ~ok


def not_null_checks(spec: TableSpec) -> list[RowCheck]:
    return [RowCheck("not_null", c.name, F.col(c.name).isNull()) for c in spec.columns]


def range_checks(spec: TableSpec) -> list[RowCheck]:
    return [RowCheck("check", rc.name, _range_violated(rc)) for rc in spec.checks]


def text_limit_checks(spec: TableSpec) -> list[RowCheck]:
    return [
        RowCheck("type_limit", c.name, F.char_length(F.col(c.name)) > F.lit(c.max_length))
        for c in spec.columns
        if c.max_length is not None
    ]


def fact_limit_checks() -> list[RowCheck]:
    """Overflow of the fact's narrow types, on source values: a decimal whose
    value rounded to 2 places reaches the type's limit, a count or code outside
    smallint once truncated toward zero, and NaN anywhere."""
    checks = []
    for name in ("fare_amount", "tip_amount", "total_amount", "trip_distance", "trip_duration"):
        v = F.col(name).cast("double")
        limit = DECIMAL_LIMITS[name]
        rounded = F.round(v, 2) if limit == 1e8 else v
        checks.append(RowCheck("type_limit", name, F.isnan(v) | (F.abs(rounded) >= F.lit(limit))))
    for name in SMALLINT_COLUMNS:
        v = F.col(name).cast("double")
        checks.append(RowCheck("type_limit", name, F.isnan(v) | (v >= F.lit(32768.0)) | (v <= F.lit(-32769.0))))
    order = {c.name: i for i, c in enumerate(FACT_TRIP.columns)}
    return sorted(checks, key=lambda c: order[c.constraint_name])


ALL_KINDS = tuple(CONSTRAINT_ORDER)


def _row_checks(spec: TableSpec, kinds: tuple[str, ...]) -> list[RowCheck]:
    checks = []
    if "not_null" in kinds:
        checks += not_null_checks(spec)
    if "check" in kinds:
        checks += range_checks(spec)
    if "type_limit" in kinds and spec is not FACT_TRIP:
        checks += text_limit_checks(spec)
    return checks


def _key_checks(star: Star) -> list[DataFrame]:
    tables = star.tables()
    parts = []
    for spec in WAREHOUSE_TABLES:
        for key in (spec.primary_key, *spec.unique_keys):
            parts.append(duplicate_key_count(tables[spec.name], spec.name, list(key)))
    return parts


# Parents whose size is bounded by construction (fixed lists, or hours of the
# pickup window); the zone-list dimensions are left to Spark's size check.
BOUNDED_PARENTS = ("dim_time", "dim_payment", "dim_service")


def _references(star: Star) -> list[Reference]:
    tables = star.tables(with_ids=False)
    return [
        Reference(fk.column, tables[fk.parent], fk.parent_column, small_parent=fk.parent in BOUNDED_PARENTS)
        for fk in FACT_TRIP.foreign_keys
    ]


def foreign_key_checks(star: Star) -> DataFrame:
    return reference_counts(star.keyed_fact, FACT_TRIP.name, _references(star))


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def warehouse_checks(
    star: Star, kinds: tuple[str, ...] = ALL_KINDS, source_values: DataFrame | None = None, fact_limits: bool = True
) -> DataFrame:
    """Constraint counts of the given ``kinds`` for the six tables of ``star``,
    in the long format.

    ``source_values`` holds the fact's values before narrowing (by default the
    star's own source rows); the fact's type-limit checks read it, and are left out
    without ``fact_limits``.
    """
    tables = star.tables(with_ids="not_null" in kinds or "unique" in kinds)
    parts = []
    for spec in WAREHOUSE_TABLES:
        checks = _row_checks(spec, kinds)
        if spec is FACT_TRIP and "foreign_key" in kinds and checks:
            # One pass over the fact for its row checks and its references.
            parts.append(reference_counts(tables[spec.name], spec.name, _references(star), checks))
        elif checks:
            parts.append(row_check_counts(tables[spec.name], spec.name, checks))
        elif spec is FACT_TRIP and "foreign_key" in kinds:
            parts.append(foreign_key_checks(star))
    if "unique" in kinds:
        parts += _key_checks(star)
    if "type_limit" in kinds and fact_limits:
        src = source_values if source_values is not None else star.fact_source
        parts.append(row_check_counts(src, FACT_TRIP.name, fact_limit_checks()))
    return ordered(_union(parts).select(*CHECK_COLUMNS))


def ordered(checks: DataFrame) -> DataFrame:
    """Checks in table load order, then constraint type, then declaration order."""
    table_rank = F.array_position(F.array(*[F.lit(t.name) for t in WAREHOUSE_TABLES]), F.col("table_name"))
    type_rank = F.array_position(F.array(*[F.lit(t) for t in CONSTRAINT_ORDER]), F.col("constraint_type"))
    return checks.orderBy(table_rank, type_rank)


def checks_of_type(star: Star, constraint_type: str, name_column: str) -> DataFrame:
    """One constraint type's counts as ``table_name, <name_column>, violations``."""
    return warehouse_checks(star, (constraint_type,)).select(
        "table_name", F.col("constraint_name").alias(name_column), "violations"
    )


def failed(checks: DataFrame) -> list[tuple[str, str, str, int]]:
    """The checks with violations (a tiny result: at most one row per check)."""
    rows = checks.filter(F.col("violations") > 0).collect()
    return [(r.table_name, r.constraint_type, r.constraint_name, int(r.violations)) for r in rows]


class ConstraintViolation(RuntimeError):
    """Raised when a warehouse build breaks a declared constraint."""
