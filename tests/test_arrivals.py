"""Live demand, report updates and delivery comparison over made-up monthly files."""

import os
import shutil
from datetime import datetime

from cases import random_trips, raw_frame, trip, zone_frame
from tripmart import jobs
from tripmart.plans import cleaning, dimensions
from tripmart.plans.drift import delivery_drift
from tripmart.plans.report_updates import report_lines, stored_reports, update_reports
from tripmart.plans.star import build_star
from tripmart.sources.trips import read_trips
from tripmart.streaming.clean_stream import clean_stream_output, run_clean_stream
from tripmart.streaming.live_demand import current_demand, demand_batch_writer, run_demand_stream


def deliver(spark, path, trips):
    raw_frame(spark, trips).drop("source_file").coalesce(1).write.mode("overwrite").parquet(path)


def test_demand_is_corrected_when_late_trips_arrive(spark, scratch):
    landing, counts, checkpoint = f"{scratch}/in", f"{scratch}/counts", f"{scratch}/checkpoint"
    places = dimensions.dim_location(zone_frame(spark))
    run = lambda: run_demand_stream(spark, landing, counts, checkpoint, "*.parquet/*.parquet")
    demand = lambda: sorted(map(tuple, current_demand(spark, counts, places).collect()))
    early = datetime(2024, 1, 15, 10)
    deliver(spark, f"{landing}/b+c d.parquet", [trip(), trip(total_amount=13.005), trip(pickup=datetime(2024, 3, 10, 2, 59), PULocationID=9)])
    run()
    unknown = (9, "Unknown", "Unknown", datetime(2024, 3, 10, 2), 1, 13.0)
    assert demand() == [(1, "Eastmere", "Zone 1", early, 2, 26.01), unknown]
    deliver(spark, f"{landing}/a.parquet", [trip(pickup=datetime(2024, 1, 15, 10, 59, 59)), trip(trip_distance=0.0)])
    run()
    run()
    assert demand() == [(1, "Eastmere", "Zone 1", early, 3, 39.01), unknown]
    files = spark.read.format("binaryFile").load(f"{landing}/a.parquet/*.parquet").select("path")
    demand_batch_writer(counts)(files, 1)  # replayed after a stop
    assert demand()[0][4] == 3


def test_many_small_files_are_counted_in_a_few_updates(spark, scratch):
    places, one = dimensions.dim_location(zone_frame(spark)), f"{scratch}/one.parquet"
    deliver(spark, one, [trip()])
    part = next(f for f in os.listdir(one) if f.endswith(".parquet"))
    os.mkdir(f"{scratch}/in")
    for i in range(20):
        shutil.copy(f"{one}/{part}", f"{scratch}/in/{i}.parquet")
    run_demand_stream(spark, f"{scratch}/in", f"{scratch}/counts", f"{scratch}/checkpoint")
    assert [r.trip_count for r in current_demand(spark, f"{scratch}/counts", places).collect()] == [20]
    assert 2 <= len([f for f in os.listdir(f"{scratch}/counts") if f.startswith("batch_id=")]) <= 8


def test_stream_names_sources_as_they_are_spelled(spark, scratch):
    deliver(spark, f"{scratch}/in/trips a+b%20.parquet", [trip()])
    run_clean_stream(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/checkpoint", pattern="*.parquet/*.parquet")
    assert [r.source_file for r in clean_stream_output(spark, f"{scratch}/out").collect()] == ["trips a+b%20"]


def test_updated_reports_equal_reports_over_all_trips(spark, scratch):
    zones = zone_frame(spark, [(i, "Eastmere" if i % 2 else "Westvale", f'Zone "{i}", north') for i in range(1, 10)])
    paths = {name: f"{scratch}/{name}.parquet" for name in ("jan", "feb")}
    root, before = f"{scratch}/reports", set()
    for load_no, (name, trips) in enumerate([("jan", random_trips(80)), ("feb", random_trips(60, seed=2)), ("jan", random_trips(50, seed=3))], 1):
        deliver(spark, paths[name], trips)
        changes = {r.report: tuple(r)[1:] for r in update_reports(spark, name, paths[name], zones, root, load_no).collect()}
        so_far = {n: p for n, p in paths.items() if n == "jan" or load_no > 1}
        star = build_star(spark, cleaning.clean_trips(read_trips(spark, so_far)), zones)
        expected = {(r.report, r.line) for r in report_lines(star).collect()}
        assert {(r.report, r.line) for r in stored_reports(spark, root, load_no).collect()} == expected
        for report, counts in changes.items():
            of = lambda lines: {line for r, line in lines if r == report}
            assert counts == (len(of(expected)), len(of(expected) - of(before)), len(of(before) - of(expected)))
        assert len(changes) == 12
        before = expected


def test_drift_of_a_changed_file(spark, scratch):
    first = [trip(fare_amount=float(f), tip_amount=t, store_and_fwd_flag=s) for f, t, s in [(1, None, "N"), (2, 1.0, "N"), (3, float("nan"), "Y"), (4, 1.0, None)]]
    second = [trip(pickup=datetime(2024, 2, 1, 10), fare_amount=f, tip_amount=None, store_and_fwd_flag="y") for f in (3.0, 5.0)]
    deliver(spark, f"{scratch}/a.parquet", first)
    frame = raw_frame(spark, second).drop("source_file").withColumnRenamed("airport_fee", "Airport_fee").selectExpr("* except (VendorID)", "bigint(VendorID) VendorID")
    frame.write.parquet(f"{scratch}/b.parquet")
    deliver(spark, f"{scratch}/c.parquet", [])
    found = {tuple(r)[:2]: tuple(r)[2:] for r in delivery_drift(spark, {n: f"{scratch}/{n}.parquet" for n in "abc"}).collect()}
    assert len(found) == 38
    assert found["b", "fare_amount"] == (False, 0.0, 0.0, 1, 0.5)
    assert found["b", "tip_amount"] == (False, 100.0, 50.0, 0, None)
    assert found["b", "store_and_fwd_flag"] == (False, 0.0, 25.0, 2, 1.0)
    assert found["b", "tpep_pickup_datetime"] == found["b", "trip_distance"] == (False, 0.0, 0.0, 0, 0.0)
    assert found["b", "VendorID"] == found["b", "airport_fee"] == (True, 0.0, 0.0, 0, 0.0)
    assert found["c", "fare_amount"] == (False, None, 0.0, 0, None)


def test_stored_table_is_read_without_loading_again(spark, scratch, monkeypatch):
    for name, path in jobs.monthly_sources(scratch).items():
        deliver(spark, path, [trip(), trip(PULocationID=2)])
    zone_frame(spark).write.parquet(f"{scratch}/zone_lookup.parquet")
    first = sorted(map(tuple, jobs.scan_warehouse_table(spark, scratch).collect()))
    monkeypatch.setattr(jobs, "warehouse_refresh", None)
    assert sorted(map(tuple, jobs.scan_warehouse_table(spark, scratch).collect())) == first
    assert [r[0] for r in first] == [1, 2, 3, 4, 5, 6]
    assert spark.sql("select count(*) from fact_trip join dim_pickup_location on location_id = pickup_location_id where zone = 'Zone 2'").first()[0] == 3
    assert jobs.scan_warehouse_table(spark, scratch, "dim_payment").count() == 6
