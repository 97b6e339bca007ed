"""Cleaning of raw trips.

Rules, in the order a rejected row is attributed to them:

1. ``null_keys``        both timestamps and both location ids are present
2. ``pickup_window``    ``start <= pickup < end`` on the wall clock
3. ``distance_range``   ``0 < trip_distance < 200``
4. ``fare_range``       ``0 < fare_amount < 500``
5. ``positive_total``   ``total_amount > 0``
6. ``passenger_range``  ``1 <= passenger_count <= 6``
7. ``duration_range``   ``1 <= trip_duration <= 300`` minutes, unrounded

A null or NaN operand fails its rule. Kept rows get a missing (null or NaN)
tip set to 0; negative tips stay. ``trip_duration`` is derived before any
rule. Vendor, payment and zone codes are not tested here: the warehouse's
reference checks catch unknown codes. The window is the same for every file,
so a late January trip in the February file is kept and audited under
February. Cleaning is one projection and one filter per scan: no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.functions.numeric import is_missing, is_present, rounded_quotient
from tripmart.functions.timeparts import duration_minutes
from tripmart.operators.rules import Rule, first_failure, keep_rows, passes_all
from tripmart.schema import CLEAN_TRIP_COLUMNS, DURATION_COLUMN, SOURCE_COLUMN

# Pickup window of the warehouse: the first quarter of 2024, end exclusive.
PICKUP_START = "2024-01-01 00:00:00"
PICKUP_END = "2024-04-01 00:00:00"

REASONS = (
    "null_keys",
    "pickup_window",
    "distance_range",
    "fare_range",
    "positive_total",
    "passenger_range",
    "duration_range",
)


def _ntz(text: str) -> Column:
    return F.lit(text).cast("timestamp_ntz")


@dataclass(frozen=True)
class CleaningConfig:
    pickup_start: str = PICKUP_START
    pickup_end: str = PICKUP_END
    max_distance: float = 200.0
    max_fare: float = 500.0
    min_passengers: int = 1
    max_passengers: int = 6
    min_minutes: float = 1.0
    max_minutes: float = 300.0

    def window_hours(self) -> int:
        """Number of clock hours in the pickup window: an upper bound on the
        rows of the hourly time dimension."""
        from datetime import datetime

        fmt = "%Y-%m-%d %H:%M:%S"
        delta = datetime.strptime(self.pickup_end, fmt) - datetime.strptime(self.pickup_start, fmt)
        return int(delta.total_seconds() // 3600) + 1


DEFAULT_CONFIG = CleaningConfig()


def cleaning_rules(cfg: CleaningConfig = DEFAULT_CONFIG) -> list[Rule]:
    pickup = F.col("tpep_pickup_datetime")
    dist = F.col("trip_distance")
    fare = F.col("fare_amount")
    total = F.col("total_amount")
    pax = F.col("passenger_count")
    dur = F.col(DURATION_COLUMN)
    return [
        Rule(
            "null_keys",
            pickup.isNotNull()
            & F.col("tpep_dropoff_datetime").isNotNull()
            & F.col("PULocationID").isNotNull()
            & F.col("DOLocationID").isNotNull(),
        ),
        Rule("pickup_window", (pickup >= _ntz(cfg.pickup_start)) & (pickup < _ntz(cfg.pickup_end))),
        Rule("distance_range", is_present(dist) & (dist > 0) & (dist < cfg.max_distance)),
        Rule("fare_range", is_present(fare) & (fare > 0) & (fare < cfg.max_fare)),
        Rule("positive_total", is_present(total) & (total > 0)),
        Rule(
            "passenger_range",
            is_present(pax) & (pax >= cfg.min_passengers) & (pax <= cfg.max_passengers),
        ),
        # Two mentions of the duration, as a filter derives it anew for each; NaN is above every limit.
        Rule("duration_range", (dur >= cfg.min_minutes) & (dur <= cfg.max_minutes)),
    ]


def passes_all_rules(cfg: CleaningConfig = DEFAULT_CONFIG) -> Column:
    """True exactly for rows passing every rule (needs ``trip_duration``)."""
    return passes_all(cleaning_rules(cfg))


def rule_named(name: str, cfg: CleaningConfig = DEFAULT_CONFIG) -> Rule:
    for r in cleaning_rules(cfg):
        if r.name == name:
            return r
    raise KeyError(name)


def with_duration(raw: DataFrame) -> DataFrame:
    """Raw trips plus ``trip_duration`` in fractional minutes (wall clock)."""
    return raw.withColumn(DURATION_COLUMN, duration_minutes("tpep_pickup_datetime", "tpep_dropoff_datetime"))


def fill_tip(df: DataFrame) -> DataFrame:
    """A null or NaN ``tip_amount`` becomes 0; every other value is kept."""
    return df.withColumn("tip_amount", F.when(is_missing("tip_amount"), F.lit(0.0)).otherwise(F.col("tip_amount")))


def keep_by_rule(raw: DataFrame, name: str, cfg: CleaningConfig = DEFAULT_CONFIG) -> DataFrame:
    """Raw rows passing one named rule, columns unchanged."""
    rule = rule_named(name, cfg)
    if name == "duration_range":
        return keep_rows(with_duration(raw), [rule])
    return keep_rows(raw, [rule])


def clean_trips(raw: DataFrame, cfg: CleaningConfig = DEFAULT_CONFIG) -> DataFrame:
    """Rows passing every rule, with duration derived and tips filled."""
    return fill_tip(keep_rows(with_duration(raw), cleaning_rules(cfg))).select(*CLEAN_TRIP_COLUMNS)


def rejected_trips(raw: DataFrame, cfg: CleaningConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every dropped raw row, unchanged (tip not filled), with its duration and
    ``reason``, the first rule it fails."""
    rules = cleaning_rules(cfg)
    return (
        with_duration(raw)
        .withColumn("reason", first_failure(rules))
        .filter(F.col("reason").isNotNull())
        .select(*CLEAN_TRIP_COLUMNS, "reason")
    )


def _outcome_counts(raw: DataFrame, cfg: CleaningConfig) -> DataFrame:
    """One row per source: raw rows, rows failing first at each rule, kept
    rows and kept rows whose tip was filled. One scan and a tiny aggregate."""
    rules = cleaning_rules(cfg)
    reason = first_failure(rules)
    tagged = with_duration(raw).select(SOURCE_COLUMN, reason.alias("__reason"), is_missing("tip_amount").alias("__tip"))
    aggs = [F.count(F.lit(1)).alias("rows_before")]
    aggs += [F.count_if(F.col("__reason") == F.lit(r.name)).alias(r.name) for r in rules]
    aggs += [
        F.count_if(F.col("__reason").isNull()).alias("kept"),
        F.count_if(F.col("__reason").isNull() & F.col("__tip")).alias("tip_filled"),
    ]
    return tagged.groupBy(SOURCE_COLUMN).agg(*aggs)


def _with_sources(counts: DataFrame, sources: Sequence[str] | None) -> DataFrame:
    """Add a zero row for each listed source that has no raw rows."""
    if not sources:
        return counts
    spark: SparkSession = counts.sparkSession
    listed = spark.createDataFrame([(s,) for s in sources], f"{SOURCE_COLUMN} string")
    value_cols = [c for c in counts.columns if c != SOURCE_COLUMN]
    merged = listed.join(counts, SOURCE_COLUMN, "full_outer")
    return merged.select(SOURCE_COLUMN, *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in value_cols])


def _pct(dropped: Column, before: Column) -> Column:
    """``100 * dropped / before`` rounded half away from zero to 1 decimal."""
    return rounded_quotient(dropped.cast("decimal(38,0)") * F.lit(100), before, 1).cast("double")


def audit_from_counts(counts: DataFrame) -> DataFrame:
    """Audit rows from per-source ``rows_before`` and ``kept`` counts, plus the
    total row (``source_file`` null) summed from them."""
    per_file = counts.select(
        SOURCE_COLUMN,
        F.col("rows_before").cast("bigint").alias("rows_before"),
        F.col("kept").cast("bigint").alias("rows_after"),
    )
    total = per_file.agg(
        F.coalesce(F.sum("rows_before"), F.lit(0)).cast("bigint").alias("rows_before"),
        F.coalesce(F.sum("rows_after"), F.lit(0)).cast("bigint").alias("rows_after"),
    ).select(F.lit(None).cast("string").alias(SOURCE_COLUMN), "rows_before", "rows_after")
    both = per_file.unionByName(total)
    dropped = F.col("rows_before") - F.col("rows_after")
    return both.select(
        SOURCE_COLUMN,
        "rows_before",
        "rows_after",
        dropped.alias("rows_dropped"),
        _pct(dropped, F.col("rows_before")).alias("pct_dropped"),
    )


def audit(raw: DataFrame, sources: Sequence[str] | None = None, cfg: CleaningConfig = DEFAULT_CONFIG) -> DataFrame:
    """Raw, kept and dropped rows and the percentage dropped, per source file
    and in a total row whose ``source_file`` is null."""
    counts = _with_sources(_outcome_counts(raw, cfg).select(SOURCE_COLUMN, "rows_before", "kept"), sources)
    return audit_from_counts(counts)


def drop_reasons(raw: DataFrame, sources: Sequence[str] | None = None, cfg: CleaningConfig = DEFAULT_CONFIG) -> DataFrame:
    """Rows per source file and outcome: each rule (first failure), then
    ``kept`` and ``tip_filled``; zero counts included."""
    counts = _with_sources(_outcome_counts(raw, cfg), sources)
    outcomes = list(REASONS) + ["kept", "tip_filled"]
    entries = F.array(
        *[
            F.struct(
                F.lit(name).alias("reason"),
                F.lit(i).cast("int").alias("reason_order"),
                F.coalesce(F.col(name), F.lit(0)).cast("bigint").alias("rows"),
            )
            for i, name in enumerate(outcomes, start=1)
        ]
    )
    return counts.select(SOURCE_COLUMN, F.inline(entries))
