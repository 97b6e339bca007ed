"""Dimensions, fact, checks and reports on small hand-built stars."""

from datetime import datetime, timedelta
from decimal import Decimal

from cases import raw_frame, trip, zone_frame
from tripmart.plans import cleaning, reports
from tripmart.plans.star import build_star
from tripmart.plans.validation import warehouse_checks


def star_of(spark, rows, zones=None):
    clean = cleaning.clean_trips(raw_frame(spark, rows))
    return build_star(spark, clean, zones if zones is not None else zone_frame(spark))


def violations(star):
    return {
        (r.table_name, r.constraint_type, r.constraint_name): r.violations
        for r in warehouse_checks(star).collect()
        if r.violations
    }


def test_iso_weekdays_and_weekend(spark):
    rows = [trip(pickup=datetime(2024, 1, d, 9)) for d in (6, 7, 8)]
    got = [(r.day_of_week, r.is_weekend) for r in star_of(spark, rows).dim_time.orderBy("pickup_date").collect()]
    assert got == [(6, True), (7, True), (1, False)]


def test_time_ids_follow_date_and_hour(spark):
    rows = [trip(pickup=datetime(2024, 2, 1, h)) for h in (23, 5, 5, 12)] + [trip(pickup=datetime(2024, 1, 31, 23))]
    dim = star_of(spark, rows).dim_time.orderBy("time_id").collect()
    assert [(r.time_id, r.pickup_date.day, r.hour) for r in dim] == [(1, 31, 23), (2, 1, 5), (3, 1, 12), (4, 1, 23)]


def test_repeated_trips_get_distinct_ids(spark):
    star = star_of(spark, [trip(), trip(), trip(fare_amount=11.0)])
    ids = sorted(r.trip_id for r in star.fact_trip.collect())
    assert ids == [1, 2, 3]


def test_measures_round_half_away_from_zero(spark):
    star = star_of(spark, [trip(fare_amount=1.005, passenger_count=2.9, seconds=90)])
    row = star.fact_trip.collect()[0]
    assert row.fare_amount == Decimal("1.01") and row.passenger_count == 2 and row.trip_duration == Decimal("1.50")


def test_sub_cent_distance_survives_cleaning_but_fails_check(spark):
    star = star_of(spark, [trip(trip_distance=0.004)])
    assert star.fact.count() == 1
    assert violations(star) == {("fact_trip", "check", "trip_distance_positive"): 1}


def test_unknown_codes_fail_references(spark):
    rows = [trip(payment_type=0), trip(VendorID=6), trip(PULocationID=999)]
    got = violations(star_of(spark, rows))
    assert got == {
        ("fact_trip", "foreign_key", "payment_id"): 1,
        ("fact_trip", "foreign_key", "service_id"): 1,
        ("fact_trip", "foreign_key", "pickup_location_id"): 1,
    }


def test_planted_faults_are_each_reported(spark):
    long_zone = "x" * 121
    zones = zone_frame(spark, [(1, "Eastmere", long_zone), (2, "Westvale", "Zone 2"), (2, "Westvale", "Zone 2b")])
    rows = [trip(VendorID=None), trip(total_amount=1e8)]
    got = violations(star_of(spark, rows, zones))
    assert got[("fact_trip", "not_null", "service_id")] == 1
    assert got[("fact_trip", "type_limit", "total_amount")] == 1
    assert got[("dim_pickup_location", "unique", "location_id")] == 1
    assert got[("dim_dropoff_location", "type_limit", "zone")] == 1


def test_clean_build_has_no_violations(spark):
    rows = [trip(pickup=datetime(2024, m, 3, 8)) for m in (1, 2, 3)]
    checks = warehouse_checks(star_of(spark, rows)).collect()
    assert len(checks) == 80 and all(r.violations == 0 for r in checks)


def test_exact_mean_does_not_round_twice(spark):
    rows = [trip(total_amount=1.01)] * 10000 + [trip(total_amount=1.0)] * 10001
    out = reports.revenue_rollup(star_of(spark, rows)).collect()
    assert [r.avg_total_amount for r in out if r.rollup_level == "month"] == [Decimal("1.00")]


def test_tip_percentage_is_mean_of_ratios(spark):
    rows = [trip(tip_amount=1.0, fare_amount=10.0), trip(tip_amount=9.0, fare_amount=30.0)]
    out = reports.tip_ranking(star_of(spark, rows)).collect()
    assert out[0].avg_tip_percentage == Decimal("20.00")


def test_top_zones_cut_inside_a_tie(spark):
    zones = zone_frame(spark, [(i, "Eastmere", f"Zone {i:02d}") for i in range(1, 12)])
    rows = [trip(PULocationID=i) for i in range(1, 12)]
    out = reports.top_zones(star_of(spark, rows, zones)).collect()
    assert [r.zone for r in out] == [f"Zone {i:02d}" for i in range(1, 11)]
    assert {r.trip_count_rank for r in out} == {1}


def test_vendor_change_skips_missing_months(spark):
    rows = [trip(pickup=datetime(2024, 1, 10, 9), total_amount=10.0), trip(pickup=datetime(2024, 3, 10, 9), total_amount=25.0)]
    out = reports.vendor_month_change(star_of(spark, rows)).collect()
    assert [(r.month, r.revenue_change_from_previous_month) for r in out] == [(1, None), (3, Decimal("15.00"))]


def test_empty_fact_gives_one_grand_total(spark):
    star = star_of(spark, [trip(fare_amount=0.0)])
    q1 = reports.time_rollup(star).collect()
    q2 = reports.revenue_rollup(star).collect()
    assert [(r.rollup_level, r.trip_count) for r in q1] == [("grand_total", 0)]
    assert [(r.rollup_level, r.trip_count, r.total_revenue) for r in q2] == [("grand_total", 0, None)]


def test_rollup_subtotals_add_up(spark):
    base = datetime(2024, 1, 30, 22)
    rows = [trip(pickup=base + timedelta(hours=h)) for h in range(0, 60, 7)]
    out = reports.time_rollup(star_of(spark, rows)).collect()
    by_level = {}
    for r in out:
        by_level.setdefault(r.rollup_level, 0)
        by_level[r.rollup_level] += r.trip_count
    assert by_level["hour"] == by_level["day_total"] == by_level["month_total"] == by_level["grand_total"] == len(rows)


def test_distance_bands_use_stored_value(spark):
    rows = [trip(trip_distance=d) for d in (0.995, 3.0, 5.0, 10.0, 0.5)]
    out = reports.distance_payment_dice(star_of(spark, rows)).collect()
    assert [r.trip_length_category for r in out] == ["0-1 mi", "1-3 mi", "3-5 mi", "5-10 mi", "10+ mi"]


def test_heatmap_cells_add_up_to_fact_rows(spark):
    rows = [trip(pickup=datetime(2024, 1, d, h)) for d in range(1, 15) for h in (3, 17)]
    star = star_of(spark, rows)
    heat = reports.demand_heatmap_feed(star).collect()
    assert sum(sum(r[f"dow_{d}"] for d in range(1, 8)) for r in heat) == len(rows)


def test_reports_do_not_depend_on_session_time_zone(spark):
    rows = [trip(pickup=datetime(2024, 3, 10, h, 50)) for h in (0, 1, 3, 4)] + [trip(pickup=datetime(2024, 1, 1, 0, 5))]
    before = spark.conf.get("spark.sql.session.timeZone")
    results = []
    try:
        for zone in ("UTC", "America/New_York", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            results.append([tuple(r) for r in reports.time_rollup(star_of(spark, rows)).collect()])
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert results[0] == results[1] == results[2]
