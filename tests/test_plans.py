"""Physical plans: pushdown, pruning, broadcast of bounded dimensions, no
Python functions in the hot path, partial aggregation before shuffles."""

import os
from datetime import datetime

from conftest import data_dir
from tripmart import jobs
from tripmart.plans import reports
from tripmart.plans.star import open_star
from tripmart.plans.warehouse import refresh
from tripmart.sources.warehouse import WarehouseStore

from cases import raw_frame, trip


def plan_of(df, capsys) -> str:
    df.explain(mode="formatted")
    return capsys.readouterr().out


def test_cleaning_pushes_null_tests_into_the_scan(spark, capsys):
    plan = plan_of(jobs.clean_trips(spark, data_dir("sf0.001")), capsys)
    assert "PushedFilters: [IsNotNull(tpep_pickup_datetime)" in plan
    assert "Exchange" not in plan


def test_report_reads_only_needed_columns(spark, capsys):
    plan = plan_of(jobs.tip_ranking_report(spark, data_dir("sf0.001")), capsys)
    schemas = [line for line in plan.splitlines() if line.startswith("ReadSchema:") and "tpep_pickup_datetime" in line]
    assert schemas and all("store_and_fwd_flag" not in s and "RatecodeID" not in s for s in schemas)


def test_no_python_functions_in_any_report(spark, capsys):
    for name, builder in reports.REPORTS:
        plan = plan_of(builder(jobs.star(spark, data_dir("sf0.001"))), capsys)
        assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan, name


def test_reports_aggregate_before_the_shuffle(spark, capsys):
    plan = plan_of(reports.zone_drilldown(jobs.star(spark, data_dir("sf0.001"))), capsys)
    first_exchange = plan.index("Exchange")
    assert "HashAggregate" in plan[first_exchange:]
    assert "partial_count" in plan or "partial_sum" in plan


def test_fact_joins_hours_by_broadcast(spark, capsys):
    plan = plan_of(jobs.time_lookup(spark, data_dir("sf0.001")), capsys)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_month_slice_prunes_stored_partitions(spark, scratch, capsys):
    sources = {}
    for m, name in enumerate(("trips_2024_01", "trips_2024_02", "trips_2024_03"), start=1):
        path = os.path.join(scratch, f"{name}.parquet")
        raw_frame(spark, [trip(pickup=datetime(2024, m, d, 9)) for d in (3, 4)]).drop("source_file").write.parquet(path)
        sources[name] = path
    zones = os.path.join(scratch, "zones.parquet")
    spark.createDataFrame([(i, "Eastmere", f"Zone {i}") for i in (1, 2)], "LocationID int, Borough string, Zone string").write.parquet(zones)
    root = os.path.join(scratch, "wh")
    refresh(spark, sources, zones, root, os.path.join(scratch, "stage"))
    star = open_star(WarehouseStore(spark, root))
    df = reports.january_slice(star)
    plan = plan_of(df, capsys)
    assert "PartitionFilters: [isnotnull(pickup_month" in plan and "pmod(pickup_month" in plan
    assert [r.trip_count for r in df.collect()] == [1, 1]
