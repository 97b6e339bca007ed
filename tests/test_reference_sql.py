"""Every job with reference SQL gives exactly the rows DuckDB gives, on the
smallest tables and on the copy with nulls, repeats and repeated keys."""

import pytest

from conftest import data_dir
from oracle import assert_same, duckdb_over
from tripmart import jobs
from tripmart.plans import reference_sql as R

CASES = [
    (jobs.scan_monthly_parquet, R.RAW_TRIPS_SQL),
    (jobs.scan_zone_csv, R.ZONES_SQL),
    (jobs.scan_projected_parquet, R.PROJECTED_CLEAN_SQL),
    (jobs.derive_duration, R.DURATION_SQL),
    (jobs.keep_null_keys, R.RULE_SQL["null_keys"]),
    (jobs.keep_pickup_window, R.RULE_SQL["pickup_window"]),
    (jobs.keep_distance_range, R.RULE_SQL["distance_range"]),
    (jobs.keep_fare_range, R.RULE_SQL["fare_range"]),
    (jobs.keep_positive_total, R.RULE_SQL["positive_total"]),
    (jobs.keep_passenger_range, R.RULE_SQL["passenger_range"]),
    (jobs.keep_duration_range, R.RULE_SQL["duration_range"]),
    (jobs.fill_missing_tips, R.FILL_TIP_SQL),
    (jobs.clean_trips, R.CLEAN_TRIPS_SQL),
    (jobs.cleaning_audit, R.AUDIT_SQL),
    (jobs.drop_reasons, R.DROP_REASONS_SQL),
    (jobs.rejected_trips, R.REJECTS_SQL),
    (jobs.pickup_locations, R.LOCATION_SQL),
    (jobs.dropoff_locations, R.LOCATION_SQL),
    (jobs.time_grain, R.TIME_GRAIN_SQL),
    (jobs.time_keys, R.TIME_KEYS_SQL),
    (jobs.time_dimension, R.TIME_DIMENSION_SQL),
    (jobs.time_lookup, R.TIME_LOOKUP_SQL),
    (jobs.warehouse_table_counts, R.TABLE_COUNTS_SQL),
    (jobs.load_reconciliation, R.RECONCILIATION_SQL),
    (jobs.borough_flows_report, R.BOROUGH_FLOWS_SQL),
]

WRITING_CASES = [
    (jobs.clean_monthly_trips, R.AUDIT_SQL),
    (jobs.sink_clean_parquet, R.CLEAN_TRIPS_SQL),
    (jobs.warehouse_refresh, R.TABLE_COUNTS_SQL),
    (jobs.sink_table_append, R.APPEND_COUNTS_SQL),
    (jobs.stream_clean_trips, R.CLEAN_TRIPS_SQL),
]

DATASETS = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=DATASETS)
def dataset(request):
    d = data_dir(request.param)
    return d, duckdb_over(d)


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_matches_reference_sql(spark, dataset, job, sql):
    d, con = dataset
    assert_same(job(spark, d), con, sql)


@pytest.mark.parametrize("job,sql", WRITING_CASES, ids=[j.__name__ for j, _ in WRITING_CASES])
def test_writing_job_matches_reference_sql(spark, dataset, job, sql):
    d, con = dataset
    assert_same(job(spark, d), con, sql)
