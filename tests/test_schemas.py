"""Published columns and types of the jobs that have no reference SQL."""

import pytest

from conftest import data_dir
from tripmart import jobs

CHECK_COLUMNS = {
    jobs.not_null_check: ("column_name", 36),
    jobs.range_check: ("check_name", 13),
    jobs.unique_key_check: ("key_columns", 8),
    jobs.foreign_key_check: ("column_name", 5),
    jobs.type_limit_check: ("column_name", 18),
}


@pytest.mark.parametrize("job", list(CHECK_COLUMNS), ids=[j.__name__ for j in CHECK_COLUMNS])
def test_check_reports(spark, job):
    name_col, rows = CHECK_COLUMNS[job]
    df = job(spark, data_dir("sf0.001"))
    assert df.columns == ["table_name", name_col, "violations"]
    got = df.collect()
    assert len(got) == rows and all(r.violations == 0 for r in got)


def test_warehouse_check_report(spark):
    df = jobs.warehouse_check(spark, data_dir("sf0.001"))
    assert df.columns == ["table_name", "constraint_type", "constraint_name", "violations"]
    rows = df.collect()
    assert len(rows) == 80
    assert len({(r.table_name, r.constraint_type, r.constraint_name) for r in rows}) == 80


def test_fact_schema(spark):
    df = jobs.trip_fact(spark, data_dir("sf0.001"))
    assert df.schema.simpleString() == (
        "struct<trip_id:bigint,time_id:bigint,pickup_location_id:int,dropoff_location_id:int,"
        "payment_id:smallint,service_id:smallint,fare_amount:decimal(10,2),tip_amount:decimal(10,2),"
        "total_amount:decimal(10,2),trip_distance:decimal(10,2),passenger_count:smallint,"
        "trip_duration:decimal(8,2)>"
    )
    ids = sorted(r.trip_id for r in df.select("trip_id").collect())
    assert ids == list(range(1, len(ids) + 1))


def test_trip_keys_match_fact_times(spark):
    keys = jobs.trip_keys(spark, data_dir("sf0.001"))
    fact = jobs.trip_fact(spark, data_dir("sf0.001"))
    assert sorted(r.time_id for r in keys.collect()) == sorted(r.time_id for r in fact.collect())


def test_star_view_keeps_every_fact_row(spark):
    view = jobs.trip_star_view(spark, data_dir("sf0.001"))
    assert view.columns[:9] == ["trip_id", "pickup_date", "year", "quarter", "month", "day", "hour", "day_of_week", "is_weekend"]
    assert view.count() == jobs.trip_fact(spark, data_dir("sf0.001")).count()


def test_warehouse_table_reads_back_the_fact(spark):
    df = jobs.scan_warehouse_table(spark, data_dir("sf0.001"))
    assert df.columns == jobs.trip_fact(spark, data_dir("sf0.001")).columns
    assert spark.sql("SELECT COUNT(*) AS n FROM fact_trip").collect()[0].n == df.count()


def test_result_csv_lines(spark):
    lines = jobs.sink_result_csv(spark, data_dir("sf0.001")).orderBy("line_no").collect()
    assert lines[0].line == "city,borough,zone,trip_count,avg_fare_amount,avg_total_amount"
    report = jobs.zone_drilldown_report(spark, data_dir("sf0.001")).count()
    assert [r.line_no for r in lines] == list(range(1, report + 2))
