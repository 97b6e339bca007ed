"""Loads without a clean trip, stopped loads, equal ids everywhere, and results
that outlive their staging folders. All trips are made up for the tests."""

import csv
import os

import pytest

from cases import raw_frame, trip, zone_frame
from tripmart import jobs
from tripmart.plans.cleaning import clean_trips
from tripmart.plans.star import build_star, open_star
from tripmart.plans.warehouse import refresh
from tripmart.sources import WarehouseStore
from tripmart.sources.sinks import read_clean_trips, write_clean_trips, write_single_csv

COLUMNS = ["source_file", "trip_distance"]


def write_inputs(spark, folder, trips):
    for name in jobs.MONTHLY_TABLES:
        raw_frame(spark, trips).drop("source_file").write.parquet(f"{folder}/{name}.parquet")
    zone_frame(spark).selectExpr("*", "'' AS service_zone").write.parquet(f"{folder}/zone_lookup.parquet")
    return folder


def test_jobs_run_without_a_clean_trip(spark, scratch):
    data = write_inputs(spark, scratch, [trip(trip_distance=0.0)])
    assert jobs.sink_clean_parquet(spark, data).count() == 0
    assert jobs.stream_clean_trips(spark, data).count() == 0
    held = jobs.not_null_check(spark, data)
    assert jobs.unique_key_check(spark, data).agg({"violations": "sum"}).first()[0] == 0
    assert held.count() == 36  # still there after a second check
    assert jobs.scan_warehouse_table(spark, data).count() == 0
    exported = {r.report: r.row_count for r in jobs.end_to_end_run(spark, data).collect()}
    assert exported["result_q1"] == 1 and exported["result_q3"] == 0


def test_same_trips_get_the_same_ids_in_every_job(spark, scratch):
    trips = [trip(trip_distance=1.0 + i % 7, fare_amount=5.0 + i) for i in range(40)] * 2
    data = write_inputs(spark, f"{scratch}/in", trips)
    built = jobs.trip_fact(spark, data)
    clean = clean_trips(jobs.raw_trips(spark, data))
    refresh(spark, {}, f"{data}/zone_lookup.parquet", f"{scratch}/w", f"{scratch}/s", clean=clean)
    stored = WarehouseStore(spark, f"{scratch}/w").read("fact_trip")
    assert sorted(map(tuple, built.collect())) == sorted(map(tuple, stored.collect()))


def test_a_stopped_refresh_is_mended_by_the_next(spark, scratch, monkeypatch):
    data, root = write_inputs(spark, f"{scratch}/in", [trip(), trip(fare_amount=7.0)]), f"{scratch}/w"
    run = lambda: refresh(spark, jobs.monthly_sources(data), f"{data}/zone_lookup.parquet", root, f"{scratch}/s")
    whole = {r.table_name: r.row_count for r in run().collect()}
    write = WarehouseStore.write

    def stop_at_time(self, name, df):
        if self.root == root and name == "dim_time":
            raise OSError("stopped")
        write(self, name, df)

    monkeypatch.setattr(WarehouseStore, "write", stop_at_time)
    with pytest.raises(OSError):
        run()
    monkeypatch.undo()
    assert {r.table_name: r.row_count for r in run().collect()} == whole
    assert open_star(WarehouseStore(spark, root)).fact.count() == 6
    assert os.listdir(f"{scratch}/s") == []


def test_source_names_stay_text(spark, scratch):
    write_clean_trips(clean_trips(raw_frame(spark, [trip(source_file="0042")])), f"{scratch}/clean")
    assert [tuple(r) for r in read_clean_trips(spark, f"{scratch}/clean", COLUMNS).collect()] == [("0042", 2.0)]


def test_csv_line_breaks_and_order(spark, scratch):
    rows = [(i, text) for i, text in enumerate(["a\nb", "a\rb", "a\r\nb", 'say "x"', "a,b", " plain ", None, "é"])]
    df = spark.createDataFrame(rows, "n int, text string").repartition(5).orderBy("n")
    assert write_single_csv(df, f"{scratch}/out.csv") == len(rows)
    with open(f"{scratch}/expected.csv", "w", newline="", encoding="utf-8") as file:
        csv.writer(file).writerows([["n", "text"], *rows])
    with open(f"{scratch}/out.csv", "rb") as got, open(f"{scratch}/expected.csv", "rb") as expected:
        assert got.read() == expected.read()


def test_defaults_fill_only_omitted_columns(spark):
    trips = raw_frame(spark, [trip(tip_amount=None), trip(tip_amount=3.0)])
    given = jobs.conformed_trips(trips, zone_frame(spark)).collect()
    assert {r.tip_amount for r in given} == {None, 3} and {r.city for r in given} == {"New York City"}
    omitted = jobs.conformed_trips(trips.drop("tip_amount"), zone_frame(spark)).collect()
    assert {r.tip_amount for r in omitted} == {0}


def test_ranges_reach_the_file_scan(spark, scratch):
    data = write_inputs(spark, scratch, [trip()])
    spark.conf.set("spark.sql.maxMetadataStringLength", 5000)
    plan = jobs.clean_trips(spark, data)._jdf.queryExecution().toString()
    pushed = next(line for line in plan.splitlines() if "PushedFilters" in line)
    for part in ("GreaterThan(trip_distance,0", "LessThan(fare_amount,500", "GreaterThan(total_amount,0"):
        assert part in pushed, pushed
