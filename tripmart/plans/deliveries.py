"""Adding monthly trip files to a stored warehouse as they are delivered.

The fact has one folder per source file, divided by pickup month like that of a full
refresh, so a delivery writes its own trips only, a redelivered file takes the place of
its earlier trips, and every report reads the warehouse as usual. Hours and trips that
are stored already keep their ids; new ones are numbered after the highest so far.

A delivery is staged and checked before the warehouse changes. New hours are stored
before the trips that need them, and hours that lost their last trip go at the end; a
delivery that stops in between can be repeated.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.operators.keys import sequential_ids
from tripmart.plans import dimensions as dims
from tripmart.plans.cleaning import DEFAULT_CONFIG, CleaningConfig, clean_trips
from tripmart.plans.facts import PARTITION_COLUMN, fact_source, narrow, number_trips
from tripmart.plans.star import Star
from tripmart.plans.warehouse import require_valid
from tripmart.schema import DIM_TIME, FACT_TRIP, SOURCE_COLUMN
from tripmart.sources.files import remove_own
from tripmart.sources.trips import read_trips
from tripmart.sources.warehouse import WarehouseStore


@dataclass(frozen=True)
class Delivery:
    """What one delivery changed, and the fact's rows and revenue after it."""

    source_file: str
    rows_removed: int
    rows_added: int
    hours_added: int
    fact_rows: int
    total_revenue: float


def delivered_trips(store: WarehouseStore) -> DataFrame:
    """The stored fact with the source file of every trip."""
    fields = [T.StructField(c.name, c.dtype) for c in FACT_TRIP.columns]
    folders = [T.StructField(SOURCE_COLUMN, T.StringType()), T.StructField(PARTITION_COLUMN, T.IntegerType())]
    return store.spark.read.schema(T.StructType([*fields, *folders])).parquet(store.path("fact_trip")).drop(PARTITION_COLUMN)


def start_warehouse(store: WarehouseStore, zones: DataFrame) -> None:
    """Store the payment, vendor and location dimensions, and no hours or trips yet."""
    spark = store.spark
    locations = dims.dim_location(zones)
    store.write("dim_payment", dims.dim_payment(spark))
    store.write("dim_service", dims.dim_service(spark))
    store.write("dim_pickup_location", locations)
    store.write("dim_dropoff_location", locations)
    store.write("dim_time", spark.createDataFrame([], DIM_TIME.struct()))
    no_trips = spark.createDataFrame([], FACT_TRIP.struct()).withColumn(SOURCE_COLUMN, F.lit("")).withColumn(PARTITION_COLUMN, F.lit(0))
    no_trips.write.partitionBy(SOURCE_COLUMN, PARTITION_COLUMN).parquet(store.path("fact_trip"))


def _highest(df: DataFrame, id_col: str) -> int:
    return df.agg(F.coalesce(F.max(id_col), F.lit(0))).first()[0]


def deliver(
    spark: SparkSession, source_file: str, path: str, warehouse_root: str, staging_root: str, cfg: CleaningConfig = DEFAULT_CONFIG
) -> Delivery:
    """Clean the trips at ``path``, check them and store them as those of
    ``source_file`` (a plain name: it becomes part of a folder's name).

    Raises :class:`~tripmart.plans.validation.ConstraintViolation`, with the
    warehouse unchanged, when a check fails."""
    store = WarehouseStore(spark, warehouse_root)
    stage = WarehouseStore(spark, f"{staging_root.rstrip('/')}/delivery-{uuid.uuid4().hex}")
    clean = clean_trips(read_trips(spark, {source_file: path}), cfg)
    known, stored = store.read("dim_time"), delivered_trips(store)
    last_hour, last_trip = _highest(known, "time_id"), _highest(stored, "trip_id")
    unknown = dims.dim_time(clean).drop("time_id").join(known, ["pickup_date", "hour"], "left_anti")
    numbered = sequential_ids(unknown, ["pickup_date", "hour"], "time_id").withColumn("time_id", F.col("time_id") + last_hour)
    try:
        stage.write("dim_time", known.unionByName(numbered))
        hours = stage.read("dim_time")
        trips = number_trips(narrow(fact_source(clean, hours)))
        stage.write("fact_trip", trips.withColumn("trip_id", F.col("trip_id") + last_trip))
        fact = stage.read("fact_trip", with_partition_columns=True)
        fixed = {name: store.read(name) for name in ("dim_payment", "dim_service", "dim_pickup_location", "dim_dropoff_location")}
        require_valid(Star(**fixed, dim_time=hours, fact=fact.drop("trip_id"), _fact_trip=fact, clean=clean))

        removed = stored.where(F.col(SOURCE_COLUMN) == source_file).count()
        new_hours = hours.where(F.col("time_id") > last_hour)
        added, hours_added = fact.count(), new_hours.count()
        new_hours.write.mode("append").parquet(store.path("dim_time"))
        own_folder = f"{store.path('fact_trip')}/{SOURCE_COLUMN}={source_file}"
        fact.write.mode("overwrite").partitionBy(PARTITION_COLUMN).parquet(own_folder)
        used = delivered_trips(store).select("time_id").distinct()
        if removed and not hours.join(used, "time_id", "left_anti").isEmpty():
            store.write("dim_time", hours.join(used, "time_id", "left_semi"))
    finally:
        remove_own(spark, stage.root)
    after = delivered_trips(store).agg(F.count(F.lit(1)), F.sum("total_amount").cast("double")).first()
    return Delivery(source_file, removed, added, hours_added, after[0], after[1])
