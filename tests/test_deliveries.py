"""Deliveries of made-up trips to a stored warehouse."""

from datetime import date, datetime

import pytest

from cases import raw_frame, trip, zone_frame
from tripmart.plans import reports
from tripmart.plans.deliveries import Delivery, deliver, delivered_trips, start_warehouse
from tripmart.plans.star import open_star
from tripmart.plans.validation import ConstraintViolation
from tripmart.plans.warehouse import refresh
from tripmart.sources.warehouse import WarehouseStore


def test_a_redelivered_file_replaces_only_its_own_trips(spark, scratch):
    store = WarehouseStore(spark, f"{scratch}/warehouse")
    start_warehouse(store, zone_frame(spark))

    def send(name, version, trips):
        path = f"{scratch}/{name}-{version}.parquet"
        raw_frame(spark, trips).drop("source_file").write.parquet(path)
        return deliver(spark, name, path, store.root, f"{scratch}/staging")

    def trips_of(name):
        return sorted(tuple(r) for r in delivered_trips(store).where(f"source_file = '{name}'").collect())

    february = datetime(2024, 2, 3, 10)
    assert send("jan", 1, [trip(), trip(), trip(pickup=february)]) == Delivery("jan", 0, 3, 2, 3, 39.0)
    assert send("feb", 1, [trip(pickup=february), trip(pickup=datetime(2024, 2, 4, 7))]) == Delivery("feb", 0, 2, 1, 5, 65.0)
    january, hours = trips_of("jan"), sorted(map(tuple, store.read("dim_time").collect()))

    with pytest.raises(ConstraintViolation):
        send("feb", 2, [trip(pickup=february, PULocationID=99)])
    assert trips_of("jan") == january and len(trips_of("feb")) == 2

    assert send("feb", 3, [trip(pickup=february, total_amount=20.5)]) == Delivery("feb", 2, 1, 0, 4, 59.5)
    assert trips_of("jan") == january
    left = [h for h in hours if (h[1], h[6]) != (date(2024, 2, 4), 7)]  # no trip starts in that hour any more
    assert len(left) == 2 and sorted(map(tuple, store.read("dim_time").collect())) == left
    assert delivered_trips(store).select("trip_id").distinct().count() == 4

    assert send("feb", 4, [trip(trip_distance=0.0)]) == Delivery("feb", 1, 0, 0, 3, 39.0)


def test_reports_read_a_delivered_warehouse_like_a_refreshed_one(spark, scratch):
    first = [trip(pickup=datetime(2024, 1, 1 + i, i), PULocationID=1 + i % 5, payment_type=1 + i % 2) for i in range(12)]
    second = [trip(pickup=datetime(2024, 1 + i % 2, 3 + i, 9), VendorID=2, total_amount=20.25) for i in range(9)]
    sources = {"jan": f"{scratch}/jan.parquet", "feb": f"{scratch}/feb.parquet"}
    zones = f"{scratch}/zones.parquet"
    zone_frame(spark).write.parquet(zones)
    delivered = WarehouseStore(spark, f"{scratch}/delivered")
    start_warehouse(delivered, zone_frame(spark))
    for name, trips in (("jan", second), ("feb", second), ("jan", first)):  # the first January file is replaced
        raw_frame(spark, trips).drop("source_file").write.mode("overwrite").parquet(sources[name])
        deliver(spark, name, sources[name], delivered.root, f"{scratch}/staging")
    refresh(spark, sources, zones, f"{scratch}/refreshed", f"{scratch}/staging")
    stars = [open_star(store) for store in (delivered, WarehouseStore(spark, f"{scratch}/refreshed"))]
    for name, report in reports.REPORTS:
        found, expected = ([tuple(r) for r in report(star).collect()] for star in stars)
        assert found == expected and found, name
    hours = [sorted(tuple(r)[1:] for r in star.dim_time.collect()) for star in stars]
    assert hours[0] == hours[1]
