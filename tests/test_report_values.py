"""The reports over four made-up trips, worked out by hand."""

import csv
import io
import os
from datetime import date, datetime
from threading import Barrier

import pytest

from cases import raw_frame, trip, zone_frame
from tripmart import jobs
from tripmart.plans import cleaning, reports
from tripmart.plans.star import build_star
from tripmart.session import job_folder

TRIPS = [
    trip(pickup=datetime(2024, 1, 15, 10)),
    trip(pickup=datetime(2024, 1, 15, 10, 30), payment_type=2, VendorID=2, trip_distance=0.5, fare_amount=5.0, tip_amount=0.0, total_amount=6.0),
    trip(pickup=datetime(2024, 1, 20, 23), PULocationID=2, trip_distance=4.0, fare_amount=20.0, tip_amount=5.0, total_amount=26.0, seconds=1200),
    trip(pickup=datetime(2024, 2, 3, 10), PULocationID=3, payment_type=2, trip_distance=12.0, fare_amount=40.0, tip_amount=0.0, total_amount=44.0, seconds=2400),
]
ZONES = [(1, "Eastmere", "Zone 1"), (2, "Westvale", "Zone 2"), (3, "Eastmere", "Zone 3 Airport")]
CITY = "New York City"
FIRST, SECOND, THIRD = date(2024, 1, 15), date(2024, 1, 20), date(2024, 2, 3)

EXPECTED = {
    reports.time_rollup: [
        (1, FIRST, 10, "hour", 2),
        (1, FIRST, None, "day_total", 2),
        (1, SECOND, 23, "hour", 1),
        (1, SECOND, None, "day_total", 1),
        (1, None, None, "month_total", 3),
        (2, THIRD, 10, "hour", 1),
        (2, THIRD, None, "day_total", 1),
        (2, None, None, "month_total", 1),
        (None, None, None, "grand_total", 4),
    ],
    reports.revenue_rollup: [
        (1, 1, "month", 3, 45.0, 15.0),
        (1, 2, "month", 1, 44.0, 44.0),
        (1, None, "quarter_total", 4, 89.0, 22.25),
        (None, None, "grand_total", 4, 89.0, 22.25),
    ],
    reports.zone_drilldown: [
        (CITY, "Eastmere", "Zone 1", 2, 7.5, 9.5),
        (CITY, "Eastmere", "Zone 3 Airport", 1, 40.0, 44.0),
        (CITY, "Westvale", "Zone 2", 1, 20.0, 26.0),
    ],
    reports.borough_duration: [(CITY, "Eastmere", 3, 20.0, 4.83), (CITY, "Westvale", 1, 20.0, 4.0)],
    reports.january_slice: [(FIRST, 2, 19.0, 1.0, 1.25), (SECOND, 1, 26.0, 1.0, 4.0)],
    reports.cash_slice: [(1, "Cash", 1, 6.0, 6.0), (2, "Cash", 1, 44.0, 44.0)],
    reports.hour_weekday_dice: [(10, 1, "Weekday", 2, 19.0), (10, 6, "Weekend", 1, 44.0), (23, 6, "Weekend", 1, 26.0)],
    reports.distance_payment_dice: [
        ("0-1 mi", "Cash", 1, 6.0, 0.0),
        ("1-3 mi", "Credit card", 1, 13.0, 2.0),
        ("3-5 mi", "Credit card", 1, 26.0, 5.0),
        ("10+ mi", "Cash", 1, 44.0, 0.0),
    ],
    reports.top_zones: [("Eastmere", "Zone 1", 2, 19.0, 1), ("Eastmere", "Zone 3 Airport", 1, 44.0, 2), ("Westvale", "Zone 2", 1, 26.0, 2)],
    reports.tip_ranking: [("Credit card", "Electronic", 2, 7.0, 30.0, 22.5, 1), ("Cash", "Cash", 2, 0.0, 45.0, 0.0, 2)],
    reports.peak_hours: [("Eastmere", 10, 3, 1), ("Westvale", 23, 1, 1)],
    reports.vendor_month_change: [
        ("Creative Mobile Technologies", 1, 2, 39.0, None, 1),
        ("Creative Mobile Technologies", 2, 1, 44.0, 5.0, 1),
        ("VeriFone Inc.", 1, 1, 6.0, None, 2),
    ],
    reports.airport_share: [(FIRST, 2, 0, 0.0, 19.0, 0.0, 0.0), (SECOND, 1, 0, 0.0, 26.0, 0.0, 0.0), (THIRD, 1, 1, 100.0, 44.0, 44.0, 100.0)],
    reports.borough_month_change: [("Eastmere", 1, 2, 19.0, None, 2), ("Eastmere", 2, 1, 44.0, 25.0, 1), ("Westvale", 1, 1, 26.0, None, 1)],
    reports.monthly_revenue_feed: [(1, 45.0), (2, 44.0)],
    reports.hourly_demand_feed: [(10, "Weekday", 2), (10, "Weekend", 1), (23, "Weekend", 1)],
    reports.demand_heatmap_feed: [(10, 2, 0, 0, 0, 0, 1, 0), (23, 0, 0, 0, 0, 0, 1, 0)],
}


def star_of(spark, trips):
    return build_star(spark, cleaning.clean_trips(raw_frame(spark, trips)), zone_frame(spark, ZONES))


@pytest.mark.parametrize("report", EXPECTED, ids=lambda r: r.__name__)
def test_report(spark, report):
    rows = reports.published_types(report(star_of(spark, TRIPS))).collect()
    assert [tuple(r) for r in rows] == EXPECTED[report]


def test_equal_mean_tips_share_a_rank(spark):
    """A third on one trip, and two thirds and nothing on two: both means are 1/3."""
    trips = [
        trip(fare_amount=3.0, tip_amount=1.0),
        trip(fare_amount=3.0, tip_amount=2.0, payment_type=2),
        trip(fare_amount=3.0, tip_amount=0.0, payment_type=2),
        trip(fare_amount=100.0, tip_amount=33.0, payment_type=3),
    ]
    ranks = {r.payment_type: r.tip_percentage_rank for r in reports.tip_ranking(star_of(spark, trips)).collect()}
    assert sorted(ranks.values()) == [1, 1, 3]
    assert ranks["Cash"] == ranks["Credit card"] == 1


@pytest.fixture()
def folder(spark, scratch):
    """The four trips as monthly files, with the zone list."""
    for month, (name, path) in enumerate(jobs.monthly_sources(scratch).items(), 1):
        raw_frame(spark, [t for t in TRIPS if t[2].month == month]).drop("source_file").write.parquet(path)
    zone_frame(spark, ZONES).write.parquet(f"{scratch}/zone_lookup.parquet")
    return scratch


def as_read(value):
    """A value as the text of a CSV field, numbers without trailing zeros."""
    return "" if value is None else f"{value:g}" if isinstance(value, (int, float)) else str(value)


def as_written(field):
    try:
        return f"{float(field):g}"
    except ValueError:
        return field


def test_reports_are_exported_side_by_side(spark, scratch, monkeypatch):
    both = Barrier(2, timeout=60)
    report = lambda star: (both.wait(), star.dim_payment)[1]
    monkeypatch.setattr(jobs.reports, "REPORTS", [("first", report), ("second", report)])
    written = jobs.export_reports(build_star(spark, cleaning.clean_trips(raw_frame(spark, [trip()])), zone_frame(spark)), scratch)
    assert sorted(map(tuple, written.collect())) == [("first", 6), ("second", 6)]


@pytest.mark.parametrize("job, name", [(jobs.export_all_reports, "export"), (jobs.end_to_end_run, "end-to-end")], ids=["export", "end_to_end"])
def test_exported_files_hold_the_reports(spark, folder, job, name):
    counts = {r.report: r.row_count for r in job(spark, folder).collect()}
    out = f"{job_folder(spark, name, folder)}/reports"

    def files():
        return {f: open(os.path.join(out, f), "rb").read() for f in sorted(os.listdir(out)) if f.endswith(".csv") and f[0] != "."}

    first = files()
    assert set(first) == {f"result_q{n}.csv" for n in range(1, 13)} and set(counts) == {f[:-4] for f in first}
    for report, builder in reports.REPORTS:
        _, *rows = csv.reader(io.StringIO(first[f"{report}.csv"].decode(), newline=""))
        assert [[as_written(v) for v in r] for r in rows] == [[as_read(v) for v in r] for r in EXPECTED[builder]], report
        assert counts[report] == len(rows)
    if job is jobs.export_all_reports:
        job(spark, folder)
        assert files() == first


def test_star_view_names_everything(spark, folder):
    row = jobs.trip_star_view(spark, folder).where("pickup_zone = 'Zone 3 Airport'").collect()
    assert len(row) == 1 and tuple(row[0])[1:18] == (
        THIRD, 2024, 1, 2, 3, 10, 6, True, "Zone 3 Airport", "Eastmere", "Zone 2", "Westvale", CITY, "Cash", "Cash", "Creative Mobile Technologies", row[0].service_type
    )
    assert [float(v) for v in tuple(row[0])[18:]] == [40.0, 0.0, 44.0, 12.0, 1.0, 40.0]
