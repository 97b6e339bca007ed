"""What a route between two zones usually costs and takes, which trips stand out, and
which could have shared a cab.

A route is a pair of pickup and drop-off zone; direction matters. Trips are counted per
route and value (a fare in cents, a second, a number of passengers) before anything is
sorted, so the rows that a busy route brings into one task are bounded by its possible
values, not by its trips.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions.numeric import to_fixed
from tripmart.functions.timeparts import wall_clock_micros
from tripmart.plans.dimensions import UNKNOWN_NAME
from tripmart.plans.star import Star
from tripmart.schema import SOURCE_COLUMN
from tripmart.session import checkpointed

ROUTE = ["PULocationID", "DOLocationID"]
RANK_ERROR = 1_000  # quantiles are off by at most one in so many trips
MINUTE = 60_000_000
POOLING_WAIT = 5 * MINUTE
CAB_SEATS = 6
TIME_SLICE = 360 * MINUTE
PACE = 5.0  # minutes a mile, where no trip is known


def fare_quantiles(star: Star) -> DataFrame:
    """The median and the 90th percentile of fare and duration per route.

    Each task keeps a bounded sketch per route and measure; sketches are merged, so no
    route's trips are gathered. A value's rank is off by a thousandth at most."""
    both = lambda measure: F.percentile_approx(measure, [0.5, 0.9], RANK_ERROR)
    routes = star.fact.groupBy("pickup_location_id", "dropoff_location_id").agg(
        F.count(F.lit(1)).alias("trip_count"), both("fare_amount").alias("fare"), both("trip_duration").alias("duration")
    )
    named = lambda places, role: places.select(F.col("location_id").alias(f"{role}_location_id"), F.col("zone").alias(f"{role}_zone"))
    zone = lambda role: F.coalesce(f"{role}_zone", F.lit(UNKNOWN_NAME)).alias(f"{role}_zone")
    value = lambda measure, at, name: F.col(measure)[at].cast("double").alias(f"{measure}_{name}")
    return (
        routes.join(named(star.dim_pickup_location, "pickup"), "pickup_location_id", "left")
        .join(named(star.dim_dropoff_location, "dropoff"), "dropoff_location_id", "left")
        .select(
            "pickup_location_id", "dropoff_location_id", zone("pickup"), zone("dropoff"), "trip_count",
            value("fare", 0, "median"), value("fare", 1, "p90"), value("duration", 0, "median"), value("duration", 1, "p90"),
        )
    )


def _twice_median(counts: DataFrame, keys: list[str], value: str, n: str) -> DataFrame:
    """``keys, twice_median, total``: the sum of the two middle values (one value counted
    twice if their number is odd), where each ``value`` occurs ``n`` times."""
    ordered = Window.partitionBy(*keys).orderBy(value)
    up_to = F.sum(n).over(ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    placed = counts.select(*keys, value, up_to.alias("up_to"), F.sum(n).over(Window.partitionBy(*keys)).alias("total"))
    at = lambda place: F.min(F.when(F.col("up_to") * 2 >= place, F.col(value)))
    return placed.groupBy(*keys).agg((at(F.col("total")) + at(F.col("total") + 1)).alias("twice_median"), F.max("total").alias("total"))


def fare_outliers(clean: DataFrame, times: int = 10) -> DataFrame:
    """Trips whose fare is more than ``times`` the route's usual deviation away from its
    usual fare, dearer or cheaper.

    The usual fare is the median of the route's fares, the usual deviation the median of
    their distances from it: unlike a mean, neither moves with the outliers. All is
    compared in whole parts of a cent."""
    cents = (to_fixed("fare_amount", 10, 2) * 100).cast("long")
    counts = clean.groupBy(*ROUTE, cents.alias("cents")).agg(F.count(F.lit(1)).alias("n"))
    usual = _twice_median(counts, ROUTE, "cents", "n").select(*ROUTE, F.col("twice_median").alias("twice_fare"), "total")
    off = F.abs(F.col("cents") * 2 - F.col("twice_fare"))
    away = counts.join(usual, ROUTE).groupBy(*ROUTE, "twice_fare", "total", off.alias("off")).agg(F.sum("n").alias("n"))
    spread = _twice_median(away, [*ROUTE, "twice_fare"], "off", "n").withColumnRenamed("twice_median", "twice_off")
    found = clean.withColumn("cents", cents).join(spread, ROUTE).where(off * 2 > F.col("twice_off") * times)
    return found.select(
        SOURCE_COLUMN, "VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", *ROUTE,
        (F.col("cents") / 100).alias("fare_amount"),
        (F.col("twice_fare") / 200).alias("usual_fare"),
        (F.col("twice_off") / 400).alias("usual_deviation"),
        F.col("total").alias("route_trips"),
    )


def ride_pooling(clean: DataFrame, wait: int = POOLING_WAIT, seats: int = CAB_SEATS) -> DataFrame:
    """Trips per pickup zone and hour of day, and those that could have shared a cab: with
    another trip of the route picked up at most ``wait`` microseconds apart, both
    together on ``seats`` seats.

    A route's day is cut into slices of a few hours. Pickups near a border are seen from
    both sides and counted on their own."""
    at = wall_clock_micros("tpep_pickup_datetime")
    counts = clean.groupBy(*ROUTE, at.alias("at"), F.hour("tpep_pickup_datetime").alias("hour"), "passenger_count").agg(F.count(F.lit(1)).alias("n"))
    slice_of = lambda moment: F.floor(moment / F.lit(TIME_SLICE))
    seen = counts.withColumn("slice", F.explode(F.sequence(slice_of(F.col("at") - wait), slice_of(F.col("at") + wait))))
    near = Window.partitionBy(*ROUTE, "slice").orderBy("at").rangeBetween(-wait, wait)
    small_enough = lambda own: F.sum(F.when(F.col("passenger_count") <= seats - own, F.col("n")).otherwise(0)).over(near)
    others = F.lit(0)
    for own in range(1, seats):
        others = F.when(F.col("passenger_count") == own, small_enough(own)).otherwise(others)
    itself = (F.col("passenger_count") * 2 <= seats).cast("int")
    judged = seen.withColumn("partners", others - itself).where(F.col("slice") == slice_of(F.col("at")))
    return judged.groupBy(F.col("PULocationID").cast("int").alias("location_id"), "hour").agg(
        F.sum("n").alias("trip_count"), F.sum(F.when(F.col("partners") > 0, F.col("n")).otherwise(0)).alias("poolable_trips")
    )


def _distance_band(distance: Column) -> Column:
    """Bands that each reach about a tenth further than the one before."""
    return F.round(F.log(distance.cast("double") + 0.3) * 10).cast("int")


def duration_estimates(clean: DataFrame, first: datetime = datetime(2024, 3, 25), prior_trips: int = 20) -> DataFrame:
    """Estimated and actual duration of every trip picked up from ``first`` on, learned
    from the trips before.

    An estimate is what trips of like distance take, times a factor for the hour of the
    week, for the pickup zone, for the drop-off zone and for the route. Every factor
    compares actual with estimated minutes so far; ``prior_trips`` average trips pull it
    towards 1 where few trips speak for it, and an unknown zone has none. All tables
    learned are bounded by the bands, hours and pairs of zones. Minutes are added up as
    decimals, so the same trips always give the same estimates."""
    pickup = F.col("tpep_pickup_datetime")
    fixed = lambda minutes: minutes.cast("decimal(18,6)")
    band = _distance_band(F.col("trip_distance"))
    trips = clean.select(
        SOURCE_COLUMN, "tpep_pickup_datetime", *ROUTE, "trip_distance", "trip_duration", band.alias("band"), (F.weekday(pickup) * 24 + F.hour(pickup)).alias("week_hour")
    )
    split = F.lit(first.isoformat(sep=" ")).cast("timestamp_ntz")
    past, later = trips.where(pickup < split), trips.where(pickup >= split)
    sums = [F.sum(fixed(F.col("trip_duration"))).alias("minutes"), F.sum(fixed(F.col("trip_distance"))).alias("miles"), F.count(F.lit(1)).alias("n")]
    minutes, miles, n = past.agg(*sums).first()
    pace, pull = (float(minutes) / float(miles), prior_trips * float(minutes) / n) if n else (PACE, prior_trips * PACE)
    minutes, miles = F.col("minutes").cast("double"), F.col("miles").cast("double")
    like = checkpointed(past.groupBy("band").agg(*sums).select("band", ((minutes + pull) / (miles + pull / pace)).alias("band_pace")))
    start = lambda df: df.join(F.broadcast(like), "band", "left").withColumn("estimate", F.col("trip_distance") * F.coalesce("band_pace", F.lit(pace)))
    past, later = start(past), start(later)
    for keys in (["week_hour"], ["PULocationID"], ["DOLocationID"], ROUTE):
        sums = [F.sum(fixed(F.col("trip_duration"))).cast("double").alias("actual"), F.sum(fixed(F.col("estimate"))).cast("double").alias("so_far")]
        factors = checkpointed(past.groupBy(*keys).agg(*sums).select(*keys, ((F.col("actual") + pull) / (F.col("so_far") + pull)).alias("factor")))
        adjust = lambda df: df.join(factors, keys, "left").withColumn("estimate", F.col("estimate") * F.coalesce("factor", F.lit(1.0))).drop("factor")
        past, later = adjust(past), adjust(later)
    return later.select(SOURCE_COLUMN, "tpep_pickup_datetime", *ROUTE, "trip_distance", "trip_duration", F.col("estimate").alias("estimated_duration"))
