"""The twelve OLAP reports and three chart feeds over a :class:`Star`.

Every report aggregates before it joins wherever one dimension is involved:
the fact is grouped by its foreign key (partial counts and exact decimal sums,
combined map-side), and only that small result is joined to the dimension and
re-grouped by the dimension's attributes. Reports over two dimensions attach
both to the fact rows inside the scan stage (hour attributes by expression or
a broadcast of the bounded time dimension; zones by Spark's size-checked
broadcast) and then aggregate. Either way the only shuffle carries per-task
partial aggregates, and windows and sorts run on results bounded by their
group counts.

Report functions return exact values (decimals rounded half away from zero,
the dimension's integer types) in the report's row order; CSV export writes
them as they are. :func:`published_types` gives the published column types
(integers as bigint, decimals as double).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.functions.bands import DISTANCE_EDGES, DISTANCE_LABELS, band_label, band_ordinal
from tripmart.functions.numeric import rounded_quotient
from tripmart.operators.measures import (
    Count,
    Mean,
    MeanRatio,
    Sum,
    finalize,
    merge_aggregate,
    partial_aggregate,
)
from tripmart.operators.ranking import change_from_previous, rank_desc, top_k
from tripmart.operators.rollup import cube_totals, labelled_rollup
from tripmart.plans.star import Star


def _asc(*cols: str):
    return [F.col(c).asc_nulls_last() for c in cols]


def _pickup_locations(star: Star, *cols: str) -> DataFrame:
    """Pickup zone attributes. The zone list is an input of its own, so it is
    not hinted: Spark broadcasts it when its measured size is under the
    broadcast threshold and falls back to a shuffled join otherwise."""
    return star.dim_pickup_location.select(F.col("location_id").alias("pickup_location_id"), *cols)


def time_rollup(star: Star) -> DataFrame:
    """Trips rolled up hour -> day -> month -> grand total (year ignored)."""
    m = [Count("trip_count")]
    hourly = star.attach_time(partial_aggregate(star.fact, star.time_key, m), ["month", "pickup_date", "hour"])
    out = labelled_rollup(hourly, ["month", "pickup_date", "hour"], ["hour", "day_total", "month_total", "grand_total"], m)
    return out.orderBy(*_asc("month", "pickup_date", "hour"))


def revenue_rollup(star: Star) -> DataFrame:
    """Trips and revenue rolled up month -> quarter -> grand total."""
    m = [Count("trip_count"), Sum("total_revenue", "total_amount"), Mean("avg_total_amount", "total_amount")]
    hourly = star.attach_time(partial_aggregate(star.fact, star.time_key, m), ["quarter", "month"])
    out = labelled_rollup(hourly, ["quarter", "month"], ["month", "quarter_total", "grand_total"], m)
    return out.orderBy(*_asc("quarter", "month"))


def _by_pickup_zone(star: Star, measures, attrs: list[str]) -> DataFrame:
    per_zone = partial_aggregate(star.fact, ["pickup_location_id"], measures)
    joined = per_zone.join(_pickup_locations(star, *attrs), "pickup_location_id")
    return finalize(merge_aggregate(joined, attrs, measures), attrs, measures)


def zone_drilldown(star: Star) -> DataFrame:
    """City -> borough -> pickup zone with trips, average fare and total.
    Zones sharing all three names form one row."""
    m = [Count("trip_count"), Mean("avg_fare_amount", "fare_amount"), Mean("avg_total_amount", "total_amount")]
    out = _by_pickup_zone(star, m, ["city", "borough", "zone"])
    return out.orderBy(F.col("city").asc(), F.col("borough").asc(), F.col("trip_count").desc(), F.col("zone").asc())


def borough_duration(star: Star) -> DataFrame:
    """Average duration and distance by pickup borough."""
    m = [
        Count("trip_count"),
        Mean("avg_trip_duration_minutes", "trip_duration"),
        Mean("avg_trip_distance", "trip_distance"),
    ]
    out = _by_pickup_zone(star, m, ["city", "borough"])
    return out.orderBy(F.col("avg_trip_duration_minutes").desc(), F.col("city").asc(), F.col("borough").asc())


def january_slice(star: Star, month: int = 1) -> DataFrame:
    """Trips of one calendar month (of any year) summarised by pickup date."""
    m = [
        Count("trip_count"),
        Sum("total_revenue", "total_amount"),
        Mean("avg_passenger_count", "passenger_count"),
        Mean("avg_trip_distance", "trip_distance"),
    ]
    fact = star.in_month(star.fact, month)
    hourly = star.attach_time(partial_aggregate(fact, star.time_key, m), ["pickup_date"])
    out = finalize(merge_aggregate(hourly, ["pickup_date"], m), ["pickup_date"], m)
    return out.orderBy("pickup_date")


def cash_slice(star: Star, payment_type: str = "Cash") -> DataFrame:
    """Trips of one payment type summarised by month (year ignored)."""
    m = [Count("trip_count"), Sum("total_revenue", "total_amount"), Mean("avg_total_amount", "total_amount")]
    paid = F.broadcast(
        star.dim_payment.filter(F.col("payment_type") == F.lit(payment_type)).select("payment_id", "payment_type")
    )
    fact = star.fact.join(paid.select("payment_id"), "payment_id", "left_semi")
    parts = partial_aggregate(fact, [*star.time_key, "payment_id"], m)
    joined = star.attach_time(parts, ["month"]).join(paid, "payment_id")
    out = finalize(merge_aggregate(joined, ["month", "payment_type"], m), ["month", "payment_type"], m)
    return out.orderBy("month")


def hour_weekday_dice(star: Star) -> DataFrame:
    """Trips and revenue by hour of day and ISO day of week."""
    m = [Count("trip_count"), Sum("total_revenue", "total_amount")]
    hourly = star.attach_time(partial_aggregate(star.fact, star.time_key, m), ["hour", "day_of_week", "is_weekend"])
    merged = merge_aggregate(hourly, ["hour", "day_of_week", "is_weekend"], m)
    day_type = F.when(F.col("is_weekend"), F.lit("Weekend")).otherwise(F.lit("Weekday")).alias("day_type")
    out = finalize(merged, ["hour", "day_of_week", day_type], m)
    return out.orderBy("hour", "day_of_week")


def distance_payment_dice(star: Star) -> DataFrame:
    """Trips by distance band (of the stored two-decimal distance) and payment type."""
    m = [Count("trip_count"), Sum("total_revenue", "total_amount"), Mean("avg_tip_amount", "tip_amount")]
    banded = star.fact.withColumn("__band", band_ordinal("trip_distance", DISTANCE_EDGES))
    parts = partial_aggregate(banded, ["__band", "payment_id"], m)
    joined = parts.join(F.broadcast(star.dim_payment.select("payment_id", "payment_type")), "payment_id")
    merged = finalize(merge_aggregate(joined, ["__band", "payment_type"], m), ["__band", "payment_type"], m)
    out = merged.orderBy("__band", "payment_type")
    return out.select(
        band_label("__band", DISTANCE_LABELS).alias("trip_length_category"),
        "payment_type",
        *[x.name for x in m],
    )


def top_zones(star: Star, k: int = 10) -> DataFrame:
    """The ``k`` pickup (borough, zone) pairs with most trips, ranked over all
    pairs; the cut keeps exactly ``k`` rows even inside a tie."""
    m = [Count("trip_count"), Sum("total_revenue", "total_amount")]
    per_pair = _by_pickup_zone(star, m, ["borough", "zone"])
    ranked = per_pair.withColumn("trip_count_rank", rank_desc("trip_count"))
    return top_k(ranked, k, [F.col("trip_count_rank"), F.col("borough"), F.col("zone")])


def tip_ranking(star: Star) -> DataFrame:
    """Payment types ranked by the mean per-trip tip percentage of the fare."""
    ratio = MeanRatio("avg_tip_percentage", "tip_amount", "fare_amount", factor=100)
    m = [Count("trip_count"), Sum("total_tips", "tip_amount"), Sum("total_fares", "fare_amount"), ratio]
    parts = partial_aggregate(star.fact, ["payment_id"], m)
    joined = parts.join(
        F.broadcast(star.dim_payment.select("payment_id", "payment_type", "payment_category")), "payment_id"
    )
    merged = merge_aggregate(joined, ["payment_type", "payment_category"], m)
    out = merged.select(
        "payment_type",
        "payment_category",
        *[x.final() for x in m],
        rank_desc(ratio.ranked()).alias("tip_percentage_rank"),
    )
    return out.orderBy("tip_percentage_rank", "payment_type")


def peak_hours(star: Star) -> DataFrame:
    """Every hour ranked by trips within each pickup borough."""
    m = [Count("trip_count")]
    hourly = partial_aggregate(star.attach_time(star.fact, ["hour"]), ["hour", "pickup_location_id"], m)
    joined = hourly.join(_pickup_locations(star, "borough"), "pickup_location_id")
    counts = finalize(merge_aggregate(joined, ["borough", "hour"], m), ["borough", "hour"], m)
    ranked = counts.withColumn("borough_hour_rank", rank_desc("trip_count", ["borough"]))
    return ranked.orderBy("borough", "borough_hour_rank", "hour")


def vendor_month_change(star: Star) -> DataFrame:
    """Monthly revenue per vendor, its change from the vendor's previous month
    with trips, and its rank among vendors in the month."""
    m = [Count("trip_count"), Sum("total_revenue", "total_amount")]
    vendors = F.broadcast(star.dim_service.select("service_id", "vendor_name"))
    monthly = partial_aggregate(star.attach_time(star.fact, ["month"]), ["month", "service_id"], m)
    joined = monthly.join(vendors, "service_id")
    merged = finalize(merge_aggregate(joined, ["vendor_name", "month"], m), ["vendor_name", "month"], m)
    out = merged.select(
        "vendor_name",
        "month",
        "trip_count",
        "total_revenue",
        change_from_previous("total_revenue", ["vendor_name"], ["month"]).alias("revenue_change_from_previous_month"),
        rank_desc("total_revenue", ["month"]).alias("monthly_vendor_rank"),
    )
    return out.orderBy("vendor_name", "month")


def trip_cube(star: Star) -> DataFrame:
    """Trips, revenue and averages for every combination of month, pickup borough,
    payment type and vendor, with all subtotals; a null stands for all values."""
    m = [
        Count("trip_count"),
        Sum("total_revenue", "total_amount"),
        Mean("avg_total_amount", "total_amount"),
        Mean("avg_trip_distance", "trip_distance"),
        Mean("avg_trip_duration", "trip_duration"),
    ]
    ids = ["month", "pickup_location_id", "payment_id", "service_id"]
    parts = partial_aggregate(star.attach_time(star.fact, ["month"]), ids, m)
    named = (
        parts.join(_pickup_locations(star, "borough"), "pickup_location_id")
        .join(F.broadcast(star.dim_payment.select("payment_id", "payment_type")), "payment_id")
        .join(F.broadcast(star.dim_service.select("service_id", "vendor_name")), "service_id")
    )
    keys = ["month", "borough", "payment_type", "vendor_name"]
    return cube_totals(named, keys, m).orderBy(*_asc(*keys))


def airport_share(star: Star) -> DataFrame:
    """Per day, the trips and revenue that start at an airport zone (its name holds
    ``Airport``) and their shares of all trips and revenue in percent."""
    m = [Count("trip_count"), Sum("total_revenue", "total_amount")]
    daily = partial_aggregate(star.attach_time(star.fact, ["pickup_date"]), ["pickup_date", "pickup_location_id"], m)
    at_airport = F.col("zone").contains("Airport").alias("at_airport")
    joined = daily.join(_pickup_locations(star, at_airport), "pickup_location_id")
    both = finalize(merge_aggregate(joined, ["pickup_date", "at_airport"], m), ["pickup_date", "at_airport"], m)
    of_airport = lambda c: F.sum(F.when(F.col("at_airport"), F.col(c)).otherwise(0))
    sums = both.groupBy("pickup_date").agg(
        F.sum("trip_count").alias("trip_count"),
        of_airport("trip_count").alias("airport_trips"),
        F.sum("total_revenue").alias("total_revenue"),
        of_airport("total_revenue").alias("airport_revenue"),
    )
    # A quotient of whole numbers: revenue counts in cents.
    share = lambda part, whole: rounded_quotient(F.col(part).cast("decimal(25,2)") * 10_000, F.col(whole) * 100, 2)
    return sums.select(
        "pickup_date",
        "trip_count",
        "airport_trips",
        share("airport_trips", "trip_count").alias("trip_share_pct"),
        "total_revenue",
        "airport_revenue",
        share("airport_revenue", "total_revenue").alias("revenue_share_pct"),
    ).orderBy("pickup_date")


def borough_flows(star: Star) -> DataFrame:
    """Trips, revenue, average distance and duration between each pickup
    borough and drop-off borough (the drop-off role of the zone dimension).

    The fact is first grouped by its (pickup, drop-off) zone pair, so the
    shuffle is bounded by the number of zone pairs, whatever the zone list's
    size or the trip volume; both zone roles then join that small result."""
    m = [
        Count("trip_count"),
        Sum("total_revenue", "total_amount"),
        Mean("avg_trip_distance", "trip_distance"),
        Mean("avg_trip_duration_minutes", "trip_duration"),
    ]
    pairs = partial_aggregate(star.fact, ["pickup_location_id", "dropoff_location_id"], m)
    pickup = _pickup_locations(star, F.col("borough").alias("pickup_borough"))
    dropoff = star.dim_dropoff_location.select(
        F.col("location_id").alias("dropoff_location_id"), F.col("borough").alias("dropoff_borough")
    )
    joined = pairs.join(pickup, "pickup_location_id").join(dropoff, "dropoff_location_id")
    keys = ["pickup_borough", "dropoff_borough"]
    out = finalize(merge_aggregate(joined, keys, m), keys, m)
    return out.orderBy(F.col("trip_count").desc(), "pickup_borough", "dropoff_borough")


def borough_month_change(star: Star) -> DataFrame:
    """Monthly trips and revenue per pickup borough, the change in revenue from
    the borough's previous month with trips, and the borough's rank by revenue
    within the month."""
    m = [Count("trip_count"), Sum("total_revenue", "total_amount")]
    monthly = partial_aggregate(star.attach_time(star.fact, ["month"]), ["month", "pickup_location_id"], m)
    joined = monthly.join(_pickup_locations(star, "borough"), "pickup_location_id")
    merged = finalize(merge_aggregate(joined, ["borough", "month"], m), ["borough", "month"], m)
    out = merged.select(
        "borough",
        "month",
        "trip_count",
        "total_revenue",
        change_from_previous("total_revenue", ["borough"], ["month"]).alias("revenue_change_from_previous_month"),
        rank_desc("total_revenue", ["month"]).alias("monthly_borough_rank"),
    )
    return out.orderBy("borough", "month")


def monthly_revenue_feed(star: Star) -> DataFrame:
    """Chart feed: revenue per month, subtotal rows left out."""
    return revenue_rollup(star).filter(F.col("rollup_level") == "month").select("month", "total_revenue").orderBy("month")


def hourly_demand_feed(star: Star) -> DataFrame:
    """Chart feed: weekday against weekend trip totals per hour."""
    dice = hour_weekday_dice(star)
    return (
        dice.groupBy("hour", "day_type")
        .agg(F.sum("trip_count").cast("bigint").alias("trip_count"))
        .orderBy("hour", "day_type")
    )


def demand_heatmap_feed(star: Star) -> DataFrame:
    """Chart feed: trips per hour (rows) and ISO day of week (dow_1..dow_7)."""
    dice = hour_weekday_dice(star)
    days = list(range(1, 8))
    pivoted = dice.groupBy("hour").pivot("day_of_week", days).agg(F.sum("trip_count"))
    return pivoted.select(
        "hour", *[F.coalesce(F.col(str(d)), F.lit(0)).cast("bigint").alias(f"dow_{d}") for d in days]
    ).orderBy("hour")


# Report file names and builders, in export order.
REPORTS: list[tuple[str, Callable[[Star], DataFrame]]] = [
    ("result_q1", time_rollup),
    ("result_q2", revenue_rollup),
    ("result_q3", zone_drilldown),
    ("result_q4", borough_duration),
    ("result_q5", january_slice),
    ("result_q6", cash_slice),
    ("result_q7", hour_weekday_dice),
    ("result_q8", distance_payment_dice),
    ("result_q9", top_zones),
    ("result_q10", tip_ranking),
    ("result_q11", peak_hours),
    ("result_q12", vendor_month_change),
]


def published_types(df: DataFrame) -> DataFrame:
    """Published column types: integer columns as bigint, decimals as double;
    dates, text and booleans unchanged. Row order is kept."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
            cols.append(F.col(f.name).cast("bigint").alias(f.name))
        elif isinstance(f.dataType, (T.DecimalType, T.FloatType)):
            cols.append(F.col(f.name).cast("double").alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)
