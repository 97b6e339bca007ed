"""The five dimensions of the trip star.

Size bounds, which decide how they join to the fact:

* ``dim_payment`` and ``dim_service`` are fixed lists (6 and 2 rows).
* the location dimensions hold one row per entry of the zone list (a few
  hundred rows, independent of trip volume).
* ``dim_time`` holds one row per observed pickup hour; cleaning limits pickups
  to a fixed window, so it has at most ``CleaningConfig.window_hours()`` rows
  (2,185 for the first quarter of 2024) however many trips there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.functions.timeparts import iso_day_of_week, pickup_date, pickup_hour
from tripmart.operators.keys import sequential_ids
from tripmart.plans.conform import conform
from tripmart.schema import DIM_PAYMENT, DIM_PICKUP_LOCATION, DIM_SERVICE, DIM_TIME, TableSpec

# Payment codes of the meter feed: (payment_id, payment_type, payment_category).
PAYMENT_ROWS = [
    (1, "Credit card", "Electronic"),
    (2, "Cash", "Cash"),
    (3, "No charge", "Other"),
    (4, "Dispute", "Other"),
    (5, "Unknown", "Other"),
    (6, "Voided trip", "Other"),
]

# Meter vendors: (service_id, vendor_id, vendor_name, service_type).
SERVICE_ROWS = [
    (1, 1, "Creative Mobile Technologies", "Yellow Taxi"),
    (2, 2, "VeriFone Inc.", "Yellow Taxi"),
]

UNKNOWN_NAME = "Unknown"


def _static(spark: SparkSession, spec: TableSpec, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, spec.struct())


def dim_payment(spark: SparkSession) -> DataFrame:
    return _static(spark, DIM_PAYMENT, PAYMENT_ROWS)


def dim_service(spark: SparkSession) -> DataFrame:
    return _static(spark, DIM_SERVICE, SERVICE_ROWS)


def location_rows(zones: DataFrame) -> DataFrame:
    """Zone list rows renamed to the location dimension, names as given: a
    null zone or borough becomes ``Unknown``; ``city`` is not in the source."""
    return zones.select(
        F.col("LocationID").cast("int").alias("location_id"),
        F.coalesce(F.col("Zone"), F.lit(UNKNOWN_NAME)).alias("zone"),
        F.coalesce(F.col("Borough"), F.lit(UNKNOWN_NAME)).alias("borough"),
    )


def dim_location(zones: DataFrame) -> DataFrame:
    """Location dimension: one row per zone list entry, with the declared
    default filled in for the city the source omits. Serves both the pickup
    and the drop-off role."""
    return conform(location_rows(zones), DIM_PICKUP_LOCATION)


def time_grain(clean: DataFrame) -> DataFrame:
    """Distinct wall-clock ``(pickup_date, hour)`` pairs of clean pickups.

    A distinct aggregate: each map task ships at most one row per hour of the
    window, so the shuffle is tiny whatever the trip volume or skew.
    """
    ts = F.col("tpep_pickup_datetime")
    return clean.select(pickup_date(ts).alias("pickup_date"), pickup_hour(ts).alias("hour")).distinct()


def time_keys(clean: DataFrame) -> DataFrame:
    """The time grain numbered 1..N in ``(pickup_date, hour)`` order.

    One ordered window over the grain, which is bounded by the pickup window
    (see module notes), never by the number of trips.
    """
    return sequential_ids(time_grain(clean), ["pickup_date", "hour"], "time_id")


TIME_ATTRIBUTES = ("year", "quarter", "month", "day", "day_of_week", "is_weekend")


def time_attributes(date_col: str = "pickup_date") -> dict:
    """Calendar attributes of the hourly time dimension, as expressions of the
    pickup date: the dimension is built from them, and reports over a freshly
    built star attach them the same way instead of joining on ``time_id``."""
    d = F.col(date_col)
    dow = iso_day_of_week(d)
    return {
        "year": F.year(d).cast("smallint"),
        "quarter": F.quarter(d).cast("smallint"),
        "month": F.month(d).cast("smallint"),
        "day": F.dayofmonth(d).cast("smallint"),
        "day_of_week": dow,
        "is_weekend": dow.isin(6, 7),
    }


def dim_time(clean: DataFrame) -> DataFrame:
    """Hourly time dimension with calendar attributes and ordered ids."""
    keyed = time_keys(clean)
    attrs = time_attributes()
    return keyed.select(
        "time_id",
        "pickup_date",
        *[attrs[a].alias(a) for a in ("year", "quarter", "month", "day")],
        F.col("hour").cast("smallint").alias("hour"),
        *[attrs[a].alias(a) for a in ("day_of_week", "is_weekend")],
    ).select(*DIM_TIME.column_names)
