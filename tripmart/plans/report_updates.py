"""Keeping the twelve reports up to date while monthly files are delivered.

Each delivered file is read once and stored as a summary: one row per hour, pickup zone,
payment type, vendor and distance band, with counts and exact sums. Every report is built
from the summaries of all files, so a delivery reads no other month's trips, and a
redelivered file takes its earlier trips out by replacing its summary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.functions.bands import DISTANCE_EDGES, band_ordinal
from tripmart.operators.measures import summarise
from tripmart.plans import dimensions as dims
from tripmart.plans.cleaning import clean_trips
from tripmart.plans.facts import NATURAL_TIME_KEY, fact_rows
from tripmart.plans.reports import REPORTS
from tripmart.plans.star import Star
from tripmart.schema import SOURCE_COLUMN
from tripmart.sources.sinks import csv_field
from tripmart.sources.trips import read_trips

KEYS = [*NATURAL_TIME_KEY, "pickup_location_id", "payment_id", "service_id"]
SUMMED = ["fare_amount", "tip_amount", "total_amount", "trip_distance", "trip_duration", "passenger_count"]
LINES = "report string, place long, line string"


def trip_summary(clean: DataFrame) -> DataFrame:
    """The summary of clean trips. The shortest distance of a band stands for it."""
    band = band_ordinal("trip_distance", DISTANCE_EDGES).alias("band")
    return summarise(fact_rows(clean), [*KEYS, band], SUMMED, [("tip_amount", "fare_amount")], F.min("trip_distance").alias("trip_distance"))


def summary_star(summary: DataFrame, zones: DataFrame) -> Star:
    """The star that reports read, with summary rows for facts."""
    spark, location = summary.sparkSession, dims.dim_location(zones)
    hours = summary.select(*NATURAL_TIME_KEY).distinct()
    return Star(dims.dim_payment(spark), dims.dim_service(spark), location, location, hours, summary, NATURAL_TIME_KEY)


def report_lines(star: Star) -> DataFrame:
    """``report, place, line``: the rows of all twelve reports as the lines that the CSV
    export writes, each with its place in the report."""
    lines: DataFrame | None = None
    for name, builder in REPORTS:
        report = builder(star)
        line = F.concat_ws(",", *(csv_field(F.col(f"`{c}`")) for c in report.columns))
        part = report.select(F.lit(name).alias("report"), F.monotonically_increasing_id().alias("place"), line.alias("line"))
        lines = part if lines is None else lines.unionByName(part)
    return lines


def stored_reports(spark: SparkSession, root: str, load_no: int) -> DataFrame:
    """The reports stored by delivery ``load_no``."""
    return spark.read.schema(LINES).parquet(f"{root}/reports/{load_no}")


def update_reports(spark: SparkSession, source_file: str, path: str, zones: DataFrame, root: str, load_no: int) -> DataFrame:
    """Take in the trips at ``path`` as those of ``source_file``, store the reports under
    ``root`` and return ``report, row_count, rows_added, rows_removed`` against those of
    the delivery before. The first delivery to a new ``root`` has number 1."""
    summaries = f"{root}/summaries"
    trip_summary(clean_trips(read_trips(spark, {source_file: path}))).write.mode("overwrite").parquet(f"{summaries}/{SOURCE_COLUMN}={source_file}")
    summary = spark.read.parquet(summaries).drop(SOURCE_COLUMN)
    report_lines(summary_star(summary, zones)).write.mode("overwrite").parquet(f"{root}/reports/{load_no}")
    side = lambda lines, new: lines.select("report", "line", F.lit(new).alias("new"), F.lit(1 - new).alias("old"))
    both = side(stored_reports(spark, root, load_no), 1)
    if load_no > 1:
        both = both.unionByName(side(stored_reports(spark, root, load_no - 1), 0))
    rows = both.groupBy("report", "line").agg(F.sum("new").alias("new"), F.sum("old").alias("old"))
    more = F.col("new") - F.col("old")
    changes = rows.groupBy("report").agg(
        F.sum("new").alias("row_count"), F.sum(F.greatest(more, F.lit(0))).alias("rows_added"), F.sum(F.greatest(-more, F.lit(0))).alias("rows_removed")
    )
    names = spark.createDataFrame([(name,) for name, _ in REPORTS], "report string")
    counts = (F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("row_count", "rows_added", "rows_removed"))
    return names.join(changes, "report", "left").select("report", *counts)
