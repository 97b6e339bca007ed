"""The trip fact.

Per clean trip: the time key looked up from the pickup hour, the four other
dimension keys taken from the trip's codes, and the measures fixed to the
warehouse's decimal types. The time lookup is a broadcast hash join against
``dim_time``, whose size is bounded by the pickup window (see
:mod:`tripmart.plans.dimensions`), so the fact is never shuffled for it.
``trip_id`` comes from :func:`tripmart.operators.keys.dense_ids`; reports do
not read it, so they use :func:`fact_rows` and skip the numbering.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.functions.numeric import to_fixed
from tripmart.functions.timeparts import pickup_date, pickup_hour
from tripmart.operators.keys import dense_ids
from tripmart.plans.conform import conform_columns
from tripmart.schema import FACT_TRIP, SOURCE_COLUMN

FACT_CONTENT = [c for c in FACT_TRIP.column_names if c != "trip_id"]
PARTITION_COLUMN = "pickup_month"

# Measure columns: name in clean trips -> (precision, scale) in the fact.
DECIMAL_MEASURES = {
    "fare_amount": (10, 2),
    "tip_amount": (10, 2),
    "total_amount": (10, 2),
    "trip_distance": (10, 2),
    "trip_duration": (8, 2),
}


def _time_keys(dim_time: DataFrame) -> DataFrame:
    return F.broadcast(dim_time.select("pickup_date", "hour", "time_id"))


def _require(time_id: Column) -> Column:
    return F.when(
        time_id.isNull(),
        F.raise_error(F.lit("a clean trip's pickup hour has no row in dim_time")),
    ).otherwise(time_id)


def with_time_id(clean: DataFrame, dim_time: DataFrame) -> DataFrame:
    """Clean trips with ``pickup_date``, ``hour`` and their ``time_id``.

    The job fails on a trip whose hour is missing from ``dim_time`` instead of
    producing a null key.
    """
    ts = F.col("tpep_pickup_datetime")
    dated = clean.withColumn("pickup_date", pickup_date(ts)).withColumn("hour", pickup_hour(ts))
    joined = dated.join(_time_keys(dim_time), ["pickup_date", "hour"], "left")
    return joined.withColumn("time_id", _require(F.col("time_id")))


def time_lookup(clean: DataFrame, dim_time: DataFrame) -> DataFrame:
    """``source_file, tpep_pickup_datetime, pickup_date, hour, time_id`` per clean trip."""
    return with_time_id(clean, dim_time).select(SOURCE_COLUMN, "tpep_pickup_datetime", "pickup_date", "hour", "time_id")


NATURAL_TIME_KEY = ("pickup_date", "hour")


def fact_source(clean: DataFrame, dim_time: DataFrame | None = None) -> DataFrame:
    """Clean trips renamed to fact columns, values still as in the source
    (before any narrowing cast), plus the storage partition ``pickup_month``.

    With ``dim_time`` the time key is ``time_id`` (looked up); without it the
    rows keep the natural hour key ``pickup_date, hour``, which identifies the
    same dimension row and needs no second pass over the trips.
    """
    ts = F.col("tpep_pickup_datetime")
    if dim_time is not None:
        keyed = with_time_id(clean, dim_time)
        cols = [F.col("time_id")]
    else:
        keyed = clean.withColumn("pickup_date", pickup_date(ts)).withColumn("hour", pickup_hour(ts))
        cols = [F.col(c) for c in NATURAL_TIME_KEY]
    renames = {
        "PULocationID": "pickup_location_id",
        "DOLocationID": "dropoff_location_id",
        "payment_type": "payment_id",
        "VendorID": "service_id",
    }
    cols += [F.col(src).alias(dst) for src, dst in renames.items() if src in keyed.columns]
    cols += [F.col(c) for c in ["passenger_count", *DECIMAL_MEASURES] if c in keyed.columns]
    month = F.year("pickup_date") * 100 + F.month("pickup_date")
    return keyed.select(*cols, month.cast("int").alias(PARTITION_COLUMN))


def narrow(source: DataFrame) -> DataFrame:
    """Source values fixed to the fact's types. Measures round half away from
    zero on their shortest decimal text; counts and codes truncate toward
    zero. A value that does not fit becomes null (and is reported by the
    type-limit check) rather than failing mid-write. A column the source lacks
    takes its declared default (tip 0)."""
    cols = []
    for c in source.columns:
        if c in DECIMAL_MEASURES:
            p, s = DECIMAL_MEASURES[c]
            cols.append(to_fixed(c, p, s).alias(c))
        elif c in ("passenger_count", "payment_id", "service_id"):
            cols.append(F.col(c).try_cast("smallint").alias(c))
        else:
            cols.append(F.col(c))
    typed = source.select(*cols)
    if "time_id" in typed.columns:
        return typed.select(*conform_columns(typed, FACT_TRIP, skip=("trip_id",)), PARTITION_COLUMN)
    return typed.select(
        *NATURAL_TIME_KEY, *conform_columns(typed, FACT_TRIP, skip=("trip_id", "time_id")), PARTITION_COLUMN
    )


def fact_rows(clean: DataFrame, dim_time: DataFrame | None = None) -> DataFrame:
    """Fact rows without ``trip_id`` (plus ``pickup_month``), keyed by
    ``time_id`` when ``dim_time`` is given, else by ``pickup_date, hour``."""
    return narrow(fact_source(clean, dim_time))


def number_trips(rows: DataFrame) -> DataFrame:
    """Fact rows with a dense ``trip_id`` from 1 to N. The same rows get the same
    ids in every job."""
    numbered = dense_ids(rows, "trip_id", order_cols=[*FACT_CONTENT, PARTITION_COLUMN])
    return numbered.select(*FACT_TRIP.column_names, PARTITION_COLUMN)


def fact_trip(clean: DataFrame, dim_time: DataFrame) -> DataFrame:
    """The trip fact with ``trip_id`` (and the ``pickup_month`` partition column)."""
    return number_trips(fact_rows(clean, dim_time))
