"""Pickups and revenue per zone and hour, kept current while trip files arrive.

Every micro-batch cleans its new files and stores their counts and exact sums per zone and
hour in a folder of its own. The current demand is the sum over all batches: it can be read
at any time, a late trip adds to the hour of its pickup however old that is, and a batch
that is replayed after a stop replaces its own counts.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.functions.numeric import to_fixed
from tripmart.plans.cleaning import DEFAULT_CONFIG, CleaningConfig, clean_trips
from tripmart.plans.dimensions import UNKNOWN_NAME
from tripmart.sources.files import count_files
from tripmart.streaming.clean_stream import read_arrived, start_file_stream, wait_for

COUNTS_SCHEMA = "location_id int, hour_start timestamp_ntz, trip_count bigint, total_revenue decimal(38,2)"

# Updates of the current demand while one run works through the files at hand. Each costs
# a second or two besides its trips.
UPDATES = 8


def hourly_counts(clean: DataFrame) -> DataFrame:
    """Trips and revenue of clean trips per pickup zone and wall-clock hour."""
    pickup = F.col("tpep_pickup_datetime")
    hour_start = F.to_date(pickup).cast("timestamp_ntz") + F.make_dt_interval(hours=F.hour(pickup))
    return clean.groupBy(F.col("PULocationID").cast("int").alias("location_id"), hour_start.alias("hour_start")).agg(
        F.count(F.lit(1)).alias("trip_count"), F.sum(to_fixed("total_amount", 10, 2)).cast("decimal(38,2)").alias("total_revenue")
    )


def demand_batch_writer(counts_dir: str, cfg: CleaningConfig = DEFAULT_CONFIG):
    """The ``foreachBatch`` function: count the trips of the batch's new files."""

    def process(files: DataFrame, batch_id: int) -> None:
        paths = sorted(r.path for r in files.select("path").collect())
        if paths:
            counts = hourly_counts(clean_trips(read_arrived(files.sparkSession, paths), cfg))
            counts.write.mode("overwrite").parquet(f"{counts_dir}/batch_id={batch_id}")

    return process


def run_demand_stream(
    spark: SparkSession, landing_dir: str, counts_dir: str, checkpoint_dir: str, pattern: str = "*.parquet", files_at_once: int | None = None
) -> None:
    """Count every file that has arrived since the last run, ``files_at_once`` between
    two updates of the current demand. By default that number follows the files in the
    folder, so that a run makes at most ``UPDATES`` updates however many files came."""
    if files_at_once is None:
        files_at_once = max(1, math.ceil(count_files(spark, f"{landing_dir.rstrip('/')}/{pattern}") / UPDATES))
    wait_for(start_file_stream(spark, landing_dir, checkpoint_dir, demand_batch_writer(counts_dir), pattern, files_at_once))


def current_demand(spark: SparkSession, counts_dir: str, locations: DataFrame) -> DataFrame:
    """Demand per zone and hour from all trips that have arrived, with the names of
    ``locations`` (``Unknown`` for a zone that it lacks)."""
    counts = spark.read.schema(COUNTS_SCHEMA).parquet(counts_dir)
    sums = counts.groupBy("location_id", "hour_start").agg(F.sum("trip_count").alias("trip_count"), F.sum("total_revenue").cast("double").alias("total_revenue"))
    named = sums.join(locations.select("location_id", "borough", "zone"), "location_id", "left")
    known = lambda c: F.coalesce(c, F.lit(UNKNOWN_NAME)).alias(c)
    return named.select("location_id", known("borough"), known("zone"), "hour_start", "trip_count", "total_revenue")
