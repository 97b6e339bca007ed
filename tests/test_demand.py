"""Zone balance, trips underway, forecast and cube over made-up trips, worked out by hand."""

from datetime import date, datetime, timedelta

import pytest

from cases import raw_frame, trip, zone_frame
from conftest import data_dir
from tripmart import jobs
from tripmart.plans import cleaning, demand, dimensions, reports
from tripmart.plans.star import build_star


def clean(spark, trips):
    return cleaning.clean_trips(raw_frame(spark, trips))


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_zone_balance_counts_each_end_in_its_own_hour(spark):
    trips = [
        trip(pickup=datetime(2024, 1, 15, 10, 55)),
        trip(pickup=datetime(2024, 2, 1, 10), DOLocationID=1),
        trip(pickup=datetime(2024, 3, 31, 23, 55), PULocationID=9, DOLocationID=1),
    ]
    found = demand.zone_balance(clean(spark, trips), dimensions.dim_location(zone_frame(spark)))
    assert rows(found) == [
        (1, "Eastmere", "Zone 1", 0, 0, 1, 1),
        (1, "Eastmere", "Zone 1", 10, 2, 1, -1),
        (2, "Westvale", "Zone 2", 11, 0, 1, 1),
        (9, "Unknown", "Unknown", 23, 1, 0, -1),
    ]


def test_trips_underway_splits_at_hours_and_does_not_overlap_at_the_ends(spark):
    trips = [
        trip(pickup=datetime(2024, 1, 15, 9, 50), seconds=600),  # ends at 10:00:00
        trip(pickup=datetime(2024, 1, 15, 10, 0), seconds=300),
        trip(pickup=datetime(2024, 1, 15, 10, 5), seconds=90),  # starts as the one before ends
        trip(pickup=datetime(2024, 1, 15, 10, 6), seconds=7200),
        trip(pickup=datetime(2024, 1, 15, 10, 6), seconds=7200),
        trip(pickup=datetime(2024, 3, 31, 23, 30), seconds=3600),
    ]
    assert rows(demand.trips_underway(clean(spark, trips))) == [
        (date(2024, 1, 15), 9, 1, 10.0),
        (date(2024, 1, 15), 10, 3, 114.5),
        (date(2024, 1, 15), 11, 2, 120.0),
        (date(2024, 1, 15), 12, 2, 12.0),
        (date(2024, 3, 31), 23, 1, 30.0),
        (date(2024, 4, 1), 0, 1, 30.0),
    ]


def test_forecast_spreads_recent_trips_like_past_ones(spark):
    week = timedelta(days=7)
    monday = datetime(2024, 3, 25, 8)
    trips = [trip(pickup=monday - n * week) for n in (1, 2, 3) for _ in range(2)]
    trips += [trip(pickup=monday - n * week + timedelta(days=1)) for n in (1, 2, 3)]
    later = [trip(pickup=monday)] * 5
    zones = zone_frame(spark)
    found = {r[:3]: r[3:] for r in rows(demand.demand_forecast(build_star(spark, clean(spark, trips + later), zones)))}
    assert len(found) == 2 * 168
    assert found["Eastmere", date(2024, 3, 25), 8] == (5, pytest.approx(2.0))
    assert found["Eastmere", date(2024, 3, 26), 8] == (0, pytest.approx(1.0))
    assert sum(f for _, f in found.values()) == pytest.approx(3.0)


def test_forecast_beats_repeating_the_last_week(spark):
    """Against the count of the same borough and hour seven days earlier."""
    forecast = {(r[0], r[1], r[2]): (r[3], r[4]) for r in jobs.demand_forecast(spark, data_dir("sf0.01")).collect()}
    star = jobs.star(spark, data_dir("sf0.01"))
    places = star.dim_pickup_location.selectExpr("location_id pickup_location_id", "borough")
    earlier = star.fact.where("pickup_date between '2024-03-18' and '2024-03-24'").join(places, "pickup_location_id")
    repeated = {(r[0], r[1] + timedelta(days=7), r[2]): r[3] for r in earlier.groupBy("borough", "pickup_date", "hour").count().collect()}
    error = sum((f - a) ** 2 for a, f in forecast.values())
    assert error < sum((repeated.get(k, 0) - a) ** 2 for k, (a, _) in forecast.items())


def test_cube_holds_every_subtotal(spark):
    trips = [trip(), trip(total_amount=14.01), trip(PULocationID=2, payment_type=2, VendorID=2, pickup=datetime(2024, 2, 3, 10))]
    found = {tuple(r)[:4]: tuple(r)[4:] for r in reports.published_types(reports.trip_cube(build_star(spark, clean(spark, trips), zone_frame(spark)))).collect()}
    assert len(found) == 2 * 15 + 1  # the two kinds of trips share the grand total only
    assert found[None, None, None, None] == (3, 40.01, 13.34, 2.0, 10.0)
    assert found[1, "Eastmere", None, None] == found[1, None, "Credit card", None] == (2, 27.01, 13.51, 2.0, 10.0)
    assert found[None, None, None, "VeriFone Inc."] == (1, 13.0, 13.0, 2.0, 10.0)


def test_nothing_clean(spark):
    none = clean(spark, [trip(trip_distance=0.0)])
    star = build_star(spark, none, zone_frame(spark))
    assert rows(reports.trip_cube(star)) == [(None, None, None, None, 0, None, None, None, None)]
    assert demand.trips_underway(none).isEmpty()
    assert demand.zone_balance(none, star.dim_pickup_location).isEmpty()
    assert {r[3:] for r in rows(demand.demand_forecast(star))} == {(0, 0.0)}
