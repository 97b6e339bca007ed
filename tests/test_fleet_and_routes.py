"""Idle cabs, zone groups, usual fares, pooling and duration estimates against plain
versions that look at every trip, over made-up trips."""

import statistics
from collections import Counter, defaultdict, deque
from datetime import datetime, timedelta

import numpy as np
import pytest

from cases import random_trips, raw_frame, trip, zone_frame
from conftest import data_dir
from tripmart import jobs
from tripmart.plans import cleaning, fleet, routes
from tripmart.plans.star import build_star

HOUR = timedelta(hours=1)


@pytest.fixture(scope="module")
def clean(spark):
    return cleaning.clean_trips(raw_frame(spark, random_trips(700)))


@pytest.fixture(scope="module")
def trips(clean):
    return clean.collect()


def nothing(spark):
    return cleaning.clean_trips(raw_frame(spark, [trip(trip_distance=0.0)]))


def test_cabs_are_rehired_in_the_order_they_came(spark, clean, trips):
    free, wanted, want = defaultdict(list), defaultdict(list), defaultdict(lambda: [0, 0, timedelta()])
    for t in trips:
        free[t.DOLocationID].append(t.tpep_dropoff_datetime)
        wanted[t.PULocationID].append(t.tpep_pickup_datetime)
        want[t.DOLocationID, t.tpep_dropoff_datetime.hour][0] += 1
    for zone, pickups in wanted.items():
        coming, queue = deque(sorted(free[zone])), deque()
        for at in sorted(pickups):
            while coming and coming[0] <= at:
                queue.append(coming.popleft())
            while queue and queue[0] < at - HOUR:
                queue.popleft()
            if queue:
                came = queue.popleft()
                want[zone, came.hour][1] += 1
                want[zone, came.hour][2] += at - came
    found = {(r.location_id, r.hour): (r.dropoffs, r.rehired, r.avg_idle_minutes) for r in fleet.cab_idle_time(clean).collect()}
    assert found == {k: (n, m, pytest.approx(idle.total_seconds() / 60 / m) if m else None) for k, (n, m, idle) in want.items()}
    assert fleet.cab_idle_time(nothing(spark)).isEmpty()


def test_pooled_trips_share_route_time_and_seats(spark, clean, trips):
    want = defaultdict(lambda: [0, 0])
    for i, a in enumerate(trips):
        shared = any(
            i != j and a.DOLocationID == b.DOLocationID and a.PULocationID == b.PULocationID and a.passenger_count + b.passenger_count <= 6
            and abs(a.tpep_pickup_datetime - b.tpep_pickup_datetime) <= timedelta(minutes=5)
            for j, b in enumerate(trips)
        )
        cell = want[a.PULocationID, a.tpep_pickup_datetime.hour]
        cell[0] += 1
        cell[1] += shared
    found = {(r.location_id, r.hour): [r.trip_count, r.poolable_trips] for r in routes.ride_pooling(clean).collect()}
    assert found == want and routes.ride_pooling(nothing(spark)).isEmpty()


def test_outliers_are_far_from_the_median_of_their_route(spark, clean, trips):
    fares = defaultdict(list)
    for t in trips:
        fares[t.PULocationID, t.DOLocationID].append(round(t.fare_amount * 100))
    want = Counter()
    for t in trips:
        route = fares[t.PULocationID, t.DOLocationID]
        usual = statistics.median(route)
        spread = statistics.median(abs(f - usual) for f in route)
        if abs(t.fare_amount * 100 - usual) > 10 * spread + 1e-6:
            want[t.source_file, t.PULocationID, t.DOLocationID, t.tpep_pickup_datetime, t.fare_amount, usual / 100, spread / 100, len(route)] += 1
    found = routes.fare_outliers(clean).select("source_file", "PULocationID", "DOLocationID", "tpep_pickup_datetime", "fare_amount", "usual_fare", "usual_deviation", "route_trips")
    assert Counter(map(tuple, found.collect())) == want and want
    assert routes.fare_outliers(nothing(spark)).isEmpty()


def test_quantiles_hold_their_share_of_trips(spark, clean):
    star = build_star(spark, clean, zone_frame(spark))
    values = defaultdict(list)
    for t in star.fact.collect():
        values[t.pickup_location_id, t.dropoff_location_id].append((float(t.fare_amount), float(t.trip_duration)))
    found = routes.fare_quantiles(star).collect()
    assert {(r.pickup_location_id, r.dropoff_location_id): r.trip_count for r in found} == {k: len(v) for k, v in values.items()}
    for r in found:
        assert r.pickup_zone == (f"Zone {r.pickup_location_id}" if r.pickup_location_id < 6 else "Unknown")
        route = np.array(values[r.pickup_location_id, r.dropoff_location_id])
        for share, given in ((0.5, (r.fare_median, r.duration_median)), (0.9, (r.fare_p90, r.duration_p90))):
            assert ((route < given).mean(0) <= share + 0.01).all() and ((route <= given).mean(0) >= share - 0.01).all()


def test_zone_groups_are_settled(spark):
    draw = np.random.default_rng(4)
    kinds = draw.dirichlet(np.ones(24) / 2, 7)
    counts = np.array([draw.multinomial(int(n), kinds[i % 7]) for i, n in enumerate(draw.integers(1, 900, 80))])
    counts = np.vstack([counts, counts[:5] * 3])
    found = fleet.group_rhythms(counts, 5)
    assert set(found) == {1, 2, 3, 4, 5} and (found[-5:] == found[:5]).all()
    sums = np.array([counts[found == g].sum(0) for g in range(1, 6)])
    assert (np.diff(sums.sum(1)) <= 0).all()
    away = np.linalg.norm((counts / counts.sum(1, keepdims=True))[:, None] - sums / sums.sum(1, keepdims=True), axis=2)
    assert (away[np.arange(85), found - 1] <= away.min(1) + 1e-9).all()


def test_few_rhythms_have_a_group_each(spark):
    at = lambda hour, zone: trip(pickup=datetime(2024, 1, 15, hour), PULocationID=zone)
    trips = [at(8, 1), at(8, 1), at(8, 2), at(9, 3), at(9, 3), at(9, 3), at(9, 3)]
    found = fleet.zone_groups(spark, cleaning.clean_trips(raw_frame(spark, trips))).collect()
    assert sorted(map(tuple, found)) == [(1, 2, 2), (2, 1, 2), (3, 4, 1)]
    assert fleet.zone_groups(spark, nothing(spark)).isEmpty()


def test_duration_estimates_beat_the_average_pace(spark):
    found = jobs.duration_estimate(spark, data_dir("sf0.01")).collect()
    past = jobs.clean(spark, data_dir("sf0.01")).where("tpep_pickup_datetime < '2024-03-25'").selectExpr("sum(trip_duration) / sum(trip_distance)").first()[0]
    error = sum((r.estimated_duration - r.trip_duration) ** 2 for r in found)
    assert error < 0.9 * sum((r.trip_distance * past - r.trip_duration) ** 2 for r in found)


def test_estimates_without_known_zones_or_earlier_trips(spark):
    late = datetime(2024, 3, 26, 9)
    later = [trip(pickup=late, PULocationID=77, trip_distance=150.0), trip(pickup=late), trip(pickup=late, seconds=3000)]
    for earlier in ([trip()] * 3, []):
        found = routes.duration_estimates(cleaning.clean_trips(raw_frame(spark, earlier + later))).collect()
        assert len(found) == 3 and all(r.estimated_duration > 0 for r in found)
        assert len({r.estimated_duration for r in found if r.PULocationID == 1}) == 1
