"""Where and when cabs are needed: zone balance, trips underway, next week's demand.

All three read the trips once and shuffle partial aggregates only, keyed by zone
and hour or by hour and second, so their size follows the calendar and the zone
list rather than the number of trips.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions.timeparts import wall_clock_micros
from tripmart.operators.measures import Count, finalize, merge_aggregate, partial_aggregate
from tripmart.plans.dimensions import UNKNOWN_NAME
from tripmart.plans.star import Star

MINUTE = 60_000_000
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def zone_balance(clean: DataFrame, locations: DataFrame) -> DataFrame:
    """Trips that start and end in each zone by hour of day, and the difference:
    above zero where empty cabs gather, below it where they run short.

    ``clean`` holds clean trips, ``locations`` the location dimension. A zone that
    ``locations`` lacks is named ``Unknown``."""

    def trip_end(zone: str, at: str, starts: bool) -> Column:
        return F.struct(F.col(zone).cast("int").alias("location_id"), F.hour(at).alias("hour"), F.lit(starts).alias("starts"))

    both = F.array(trip_end("PULocationID", "tpep_pickup_datetime", True), trip_end("DOLocationID", "tpep_dropoff_datetime", False))
    counts = (
        clean.select(F.inline(both))
        .groupBy("location_id", "hour")
        .agg(F.count_if("starts").alias("pickups"), F.count_if(~F.col("starts")).alias("dropoffs"))
    )
    names = locations.select("location_id", "borough", "zone").distinct()
    return counts.join(names, "location_id", "left").select(
        "location_id",
        F.coalesce("borough", F.lit(UNKNOWN_NAME)).alias("borough"),
        F.coalesce("zone", F.lit(UNKNOWN_NAME)).alias("zone"),
        "hour",
        "pickups",
        "dropoffs",
        (F.col("dropoffs") - F.col("pickups")).alias("net_cabs"),
    )


def trips_underway(clean: DataFrame) -> DataFrame:
    """For every wall-clock hour with a trip underway: the most trips underway at
    one moment, and the minutes driven.

    A trip counts from its pickup up to, but not including, its drop-off. It is cut
    at full hours (cleaning bounds its length to a few), every part adds one trip at
    its start and takes it away at its end, and a running sum over the moments of
    the hour gives the trips underway."""
    start, end = F.col("start"), F.col("end")
    trips = clean.select(wall_clock_micros("tpep_pickup_datetime").alias("start"), wall_clock_micros("tpep_dropoff_datetime").alias("end"))
    full_hour = lambda at: at - F.pmod(at, F.lit(HOUR))
    parts = trips.select("start", "end", F.explode(F.sequence(full_hour(start), full_hour(end - 1), F.lit(HOUR))).alias("from"))
    parts = parts.select("from", F.greatest("start", "from").alias("start"), F.least("end", F.col("from") + HOUR).alias("end"))
    change = lambda at, trips, busy: F.struct(at.alias("at"), F.lit(trips).alias("trips"), busy.cast("long").alias("busy"))
    changes = parts.select("from", F.inline(F.array(change(start, 1, end - start), change(end, -1, F.lit(0)))))
    moments = changes.groupBy("from", "at").agg(F.sum("trips").alias("trips"), F.sum("busy").alias("busy"))
    so_far = Window.partitionBy("from").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hours = (
        moments.withColumn("underway", F.sum("trips").over(so_far))
        .groupBy("from")
        .agg(F.max("underway").alias("peak_trips"), F.sum("busy").alias("busy"))
    )
    return hours.select(
        F.date_from_unix_date(F.floor(F.col("from") / DAY).cast("int")).alias("trip_date"),
        (F.pmod("from", F.lit(DAY)) / HOUR).cast("int").alias("hour"),
        "peak_trips",
        (F.col("busy") / MINUTE).alias("busy_minutes"),
    )


def demand_forecast(star: Star, first_day: date = date(2024, 3, 25), weeks: int = 12, level_weeks: int = 2) -> DataFrame:
    """Expected and actual trips per pickup borough and hour in the week from
    ``first_day``.

    The forecast spreads a borough's average weekly trips of the last
    ``level_weeks`` over the week the way its trips of the last ``weeks`` were
    spread. Only trips before ``first_day`` enter it. Boroughs without earlier trips
    get 0."""
    m = [Count("trips")]
    keys = ["pickup_date", "hour"]
    per_zone = partial_aggregate(star.attach_time(star.fact, keys), [*keys, "pickup_location_id"], m)
    places = star.dim_pickup_location.select(F.col("location_id").alias("pickup_location_id"), "borough")
    joined = per_zone.join(places, "pickup_location_id")
    hourly = finalize(merge_aggregate(joined, ["borough", *keys], m), ["borough", *keys], m)

    day = F.datediff("pickup_date", F.lit(first_day))
    trips_where = lambda condition: F.sum(F.when(condition, F.col("trips")).otherwise(0))
    cells = (
        hourly.where(day.between(-7 * weeks, 6))
        .groupBy("borough", F.pmod(day, F.lit(7)).alias("day"), F.col("hour").cast("int").alias("hour"))
        .agg(
            trips_where(day >= 0).alias("actual"),
            trips_where(day < 0).alias("past"),
            trips_where(day.between(-7 * level_weeks, -1)).alias("recent"),
        )
    )
    borough = Window.partitionBy("borough")
    share = F.col("past") / F.nullif(F.sum("past").over(borough), F.lit(0))
    expected = cells.select("borough", "day", "hour", "actual", (share * F.sum("recent").over(borough) / level_weeks).alias("expected"))

    week = star.dim_pickup_location.select("borough").distinct()
    week = week.select("borough", F.explode(F.sequence(F.lit(0), F.lit(6))).alias("day"))
    week = week.select("borough", "day", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"))
    return week.join(expected, ["borough", "day", "hour"], "left").select(
        "borough",
        F.date_add(F.lit(first_day), F.col("day")).alias("pickup_date"),
        "hour",
        F.coalesce("actual", F.lit(0)).cast("bigint").alias("actual_trips"),
        F.coalesce("expected", F.lit(0.0)).alias("forecast_trips"),
    )
