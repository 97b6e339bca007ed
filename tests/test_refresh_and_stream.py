"""Full refresh, reruns, failed validation and the cleaning stream."""

import os
import shutil
from dataclasses import replace
from datetime import datetime

import pytest

from cases import raw_frame, trip
from tripmart.plans import cleaning
from tripmart.plans.star import build_star
from tripmart.plans.validation import ConstraintViolation
from tripmart.plans.warehouse import refresh, require_valid, stage_star
from tripmart.sources.trips import read_trips
from tripmart.sources.warehouse import WarehouseStore
from tripmart.sources.zones import read_zones
from tripmart.streaming.clean_stream import clean_batch_writer, clean_stream_output, run_clean_stream

MONTHS = ("trips_2024_01", "trips_2024_02", "trips_2024_03")


def _inputs(spark, folder, extra_rows=()):
    rows = [trip(pickup=datetime(2024, 1 + i % 3, 1 + i % 27, i % 24), fare_amount=5.0 + i % 7) for i in range(60)]
    rows += [trip(), trip()] + list(extra_rows)
    sources = {}
    for m, name in enumerate(MONTHS):
        path = os.path.join(folder, f"{name}.parquet")
        part = [r for i, r in enumerate(rows) if i % 3 == m]
        raw_frame(spark, part).drop("source_file").write.mode("overwrite").parquet(path)
        sources[name] = path
    zones = os.path.join(folder, "zone_lookup.parquet")
    spark.createDataFrame([(i, "Eastmere", f"Zone {i}", "x") for i in range(1, 6)],
                          "LocationID int, Borough string, Zone string, service_zone string").write.parquet(zones)
    return sources, zones


def _snapshot(spark, root):
    store = WarehouseStore(spark, root)
    return {t: sorted(tuple(r) for r in store.read(t).collect()) for t in
            ("dim_payment", "dim_service", "dim_pickup_location", "dim_dropoff_location", "dim_time", "fact_trip")}


def test_refresh_is_repeatable(spark, scratch):
    sources, zones = _inputs(spark, os.path.join(scratch, "in"))
    root = os.path.join(scratch, "wh")
    counts = {r.table_name: r.row_count for r in refresh(spark, sources, zones, root, os.path.join(scratch, "stage")).collect()}
    assert counts["fact_trip"] == 62 and counts["dim_payment"] == 6 and counts["dim_service"] == 2
    first = _snapshot(spark, root)
    refresh(spark, sources, zones, root, os.path.join(scratch, "stage"))
    assert _snapshot(spark, root) == first
    assert os.listdir(os.path.join(scratch, "stage")) == []
    partitions = sorted(os.listdir(os.path.join(root, "fact_trip")))
    assert [p for p in partitions if p.startswith("pickup_month=")] == [
        "pickup_month=202401", "pickup_month=202402", "pickup_month=202403"]


def test_failed_check_replaces_nothing(spark, scratch):
    good_sources, zones = _inputs(spark, os.path.join(scratch, "good"))
    root = os.path.join(scratch, "wh")
    refresh(spark, good_sources, zones, root, os.path.join(scratch, "stage"))
    before = _snapshot(spark, root)
    bad_sources, _ = _inputs(spark, os.path.join(scratch, "bad"), extra_rows=[trip(VendorID=6)])
    with pytest.raises(ConstraintViolation, match="service_id"):
        refresh(spark, bad_sources, zones, root, os.path.join(scratch, "stage"))
    assert _snapshot(spark, root) == before


def test_trips_are_read_again_only_after_a_failed_check(spark, scratch):
    sources, zones = _inputs(spark, os.path.join(scratch, "in"))
    staged = stage_star(build_star(spark, cleaning.clean_trips(read_trips(spark, sources)), read_zones(spark, zones)), WarehouseStore(spark, f"{scratch}/good"))
    require_valid(replace(staged, clean=None))
    sources, zones = _inputs(spark, os.path.join(scratch, "large"), extra_rows=[trip(total_amount=2e8)])
    with pytest.raises(ConstraintViolation, match="fact_trip.total_amount type_limit: 1"):
        refresh(spark, sources, zones, os.path.join(scratch, "wh"), os.path.join(scratch, "stage"))


def test_missing_input_fails_early(spark, scratch):
    sources, zones = _inputs(spark, os.path.join(scratch, "in"))
    sources["trips_2024_02"] = os.path.join(scratch, "in", "absent.parquet")
    with pytest.raises(Exception):
        refresh(spark, sources, zones, os.path.join(scratch, "wh"), os.path.join(scratch, "stage"))
    assert not os.path.exists(os.path.join(scratch, "wh"))


def test_stream_processes_arrivals_once(spark, scratch):
    sources, _ = _inputs(spark, os.path.join(scratch, "in"))
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    shutil.copytree(sources["trips_2024_02"], os.path.join(landing, "trips_2024_02.parquet"))
    run_clean_stream(spark, landing, out, ckpt, pattern="*.parquet/*.parquet")
    first = clean_stream_output(spark, out).count()
    for name in ("trips_2024_01", "trips_2024_03"):
        shutil.copytree(sources[name], os.path.join(landing, f"{name}.parquet"))
    run_clean_stream(spark, landing, out, ckpt, pattern="*.parquet/*.parquet")
    run_clean_stream(spark, landing, out, ckpt, pattern="*.parquet/*.parquet")
    got = clean_stream_output(spark, out)
    expected = cleaning.clean_trips(read_trips(spark, sources))
    assert 0 < first < got.count()
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))


def test_replayed_batch_does_not_duplicate(spark, scratch):
    sources, _ = _inputs(spark, os.path.join(scratch, "in"))
    out = os.path.join(scratch, "out")
    files = spark.createDataFrame([(sources["trips_2024_01"],)], "path string")
    process = clean_batch_writer(out)
    process(files, 0)
    once = clean_stream_output(spark, out).count()
    process(files, 0)
    assert clean_stream_output(spark, out).count() == once


def test_cleaning_run_is_repeatable(spark, scratch):
    from tripmart.jobs import clean_and_write

    sources, _ = _inputs(spark, os.path.join(scratch, "in"))
    out = os.path.join(scratch, "clean")
    first = sorted(map(tuple, clean_and_write(spark, sources, out).collect()), key=str)
    rows = sorted(map(tuple, spark.read.parquet(out).collect()), key=str)
    second = sorted(map(tuple, clean_and_write(spark, sources, out).collect()), key=str)
    assert first == second
    assert sorted(map(tuple, spark.read.parquet(out).collect()), key=str) == rows
    assert sorted(os.listdir(out))[-3:] == ["source_file=trips_2024_01", "source_file=trips_2024_02", "source_file=trips_2024_03"]


def test_stored_tables_keep_types_and_comments(spark, scratch):
    sources, zones = _inputs(spark, os.path.join(scratch, "in"))
    root = os.path.join(scratch, "wh")
    refresh(spark, sources, zones, root, os.path.join(scratch, "stage"))
    stored = spark.read.parquet(os.path.join(root, "dim_time")).schema
    assert stored["time_id"].metadata.get("comment", "").startswith("Surrogate key")
    assert stored["hour"].dataType.simpleString() == "smallint"


def test_reports_agree_on_stored_and_built_stars(spark, scratch):
    from tripmart.plans import reports
    from tripmart.plans.star import build_star, open_star
    from tripmart.sources.zones import read_zones

    extra = [trip(pickup=datetime(2024, 3, 10, 1, 50), PULocationID=3, payment_type=2, tip_amount=None)]
    sources, zones = _inputs(spark, os.path.join(scratch, "in"), extra_rows=extra)
    root = os.path.join(scratch, "wh")
    refresh(spark, sources, zones, root, os.path.join(scratch, "stage"))
    stored = open_star(WarehouseStore(spark, root))
    built = build_star(spark, cleaning.clean_trips(read_trips(spark, sources)), read_zones(spark, zones))
    for name, report in reports.REPORTS + [("flows", reports.borough_flows), ("borough_month", reports.borough_month_change)]:
        assert [tuple(r) for r in report(stored).collect()] == [tuple(r) for r in report(built).collect()], name
