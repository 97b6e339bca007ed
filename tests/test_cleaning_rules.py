"""Rule edges of the cleaning, one field varied at a time."""

from datetime import datetime

import pytest

from cases import raw_frame, trip
from tripmart.plans import cleaning

NAN = float("nan")

EDGES = [
    ("null_keys", [trip()], [trip(tpep_pickup_datetime=None), trip(tpep_dropoff_datetime=None),
                             trip(PULocationID=None), trip(DOLocationID=None)]),
    ("pickup_window",
     [trip(pickup=datetime(2024, 1, 1, 0, 0, 0)), trip(pickup=datetime(2024, 3, 31, 23, 59, 59))],
     [trip(pickup=datetime(2023, 12, 31, 23, 59, 59)), trip(pickup=datetime(2024, 4, 1, 0, 0, 0))]),
    ("distance_range", [trip(trip_distance=0.01), trip(trip_distance=199.99)],
     [trip(trip_distance=0.0), trip(trip_distance=200.0), trip(trip_distance=None), trip(trip_distance=NAN)]),
    ("fare_range", [trip(fare_amount=0.01), trip(fare_amount=499.99)],
     [trip(fare_amount=-1.0), trip(fare_amount=0.0), trip(fare_amount=500.0), trip(fare_amount=None),
      trip(fare_amount=NAN)]),
    ("positive_total", [trip(total_amount=0.01), trip(total_amount=10000.0)],
     [trip(total_amount=0.0), trip(total_amount=None), trip(total_amount=NAN)]),
    ("passenger_range", [trip(passenger_count=1.0), trip(passenger_count=6.0), trip(passenger_count=2.9)],
     [trip(passenger_count=0.0), trip(passenger_count=7.0), trip(passenger_count=None)]),
    ("duration_range", [trip(seconds=60), trip(seconds=90), trip(seconds=18000)],
     [trip(seconds=-60), trip(seconds=59), trip(seconds=18001)]),
]


@pytest.mark.parametrize("rule,kept,dropped", EDGES, ids=[e[0] for e in EDGES])
def test_rule_edges(spark, rule, kept, dropped):
    raw = raw_frame(spark, kept + dropped)
    assert cleaning.clean_trips(raw).count() == len(kept)
    reasons = [r.reason for r in cleaning.rejected_trips(raw).collect()]
    assert reasons == [rule] * len(dropped)
    assert cleaning.keep_by_rule(raw, rule).count() == len(kept)


def test_first_failed_rule_wins(spark):
    raw = raw_frame(spark, [trip(PULocationID=None, trip_distance=0.0, fare_amount=0.0)])
    assert [r.reason for r in cleaning.rejected_trips(raw).collect()] == ["null_keys"]


def test_tips_filled_only_when_missing(spark):
    raw = raw_frame(spark, [trip(tip_amount=None), trip(tip_amount=NAN), trip(tip_amount=-1.0), trip(tip_amount=3.5)])
    tips = sorted(r.tip_amount for r in cleaning.clean_trips(raw).collect())
    assert tips == [-1.0, 0.0, 0.0, 3.5]
    reasons = {r.reason: r.rows for r in cleaning.drop_reasons(raw, ["trips_2024_01"]).collect()}
    assert reasons["tip_filled"] == 2 and reasons["kept"] == 4


def test_duration_ignores_session_time_zone(spark):
    rows = [
        trip(tpep_pickup_datetime=datetime(2024, 3, 10, 1, 50), tpep_dropoff_datetime=datetime(2024, 3, 10, 3, 10)),
        trip(tpep_pickup_datetime=datetime(2024, 3, 10, 2, 30), tpep_dropoff_datetime=datetime(2024, 3, 10, 3, 10)),
    ]
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            got = sorted(r.trip_duration for r in cleaning.with_duration(raw_frame(spark, rows)).collect())
            assert got == [40.0, 80.0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_repeats_are_kept_and_audited_by_file(spark):
    rows = [trip(), trip(), trip(source_file="trips_2024_02", pickup=datetime(2024, 1, 31, 23, 0))]
    raw = raw_frame(spark, rows)
    assert cleaning.clean_trips(raw).count() == 3
    audit = {r.source_file: r for r in cleaning.audit(raw, ["trips_2024_01", "trips_2024_02", "trips_2024_03"]).collect()}
    assert audit["trips_2024_02"].rows_after == 1
    assert audit["trips_2024_03"].rows_before == 0 and audit["trips_2024_03"].pct_dropped is None
    assert audit[None].rows_before == 3 and audit[None].pct_dropped == 0.0


def test_audit_percentage_rounds_half_away_from_zero(spark):
    # 1 of 8 dropped is 12.5 %, 1 of 16 is 6.25 % -> 6.3
    rows = [trip()] * 7 + [trip(fare_amount=0.0)] + [trip(source_file="trips_2024_02")] * 15 + [
        trip(source_file="trips_2024_02", fare_amount=0.0)
    ]
    got = {r.source_file: r.pct_dropped for r in cleaning.audit(raw_frame(spark, rows)).collect()}
    assert got["trips_2024_01"] == 12.5 and got["trips_2024_02"] == 6.3


def test_drop_reasons_add_up(spark):
    rows = [trip(), trip(fare_amount=0.0), trip(passenger_count=None), trip(seconds=10)]
    out = cleaning.drop_reasons(raw_frame(spark, rows), ["trips_2024_01"])
    got = {r.reason: r.rows for r in out.collect()}
    assert len(got) == 9
    assert sum(v for k, v in got.items() if k != "tip_filled") == 4
    assert got["fare_range"] == 1 and got["passenger_range"] == 1 and got["duration_range"] == 1


def test_cleaning_is_one_scan_without_shuffle(spark, capsys):
    cleaning.clean_trips(raw_frame(spark, [trip()])).explain()
    plan = capsys.readouterr().out
    assert "Exchange" not in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
