"""Ready-to-run jobs over a folder of input tables.

Every job takes ``(spark, data_dir)``. ``data_dir`` holds the raw monthly trip
files ``trips_2024_01.parquet``, ``trips_2024_02.parquet`` and
``trips_2024_03.parquet`` and the zone list ``zone_lookup.parquet`` (or
``zone_lookup.csv``). Jobs return a DataFrame; the ones that write (cleaning
run, refresh, exports, appends, streaming) do so under a stable folder per job
and input inside the session's ``spark.checkpoint.dir``, and return what they
wrote or counted.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import astuple

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from tripmart.plans import cleaning, deliveries, demand, dimensions, drift, facts, fleet, reports, routes, validation
from tripmart.plans.conform import conform
from tripmart.plans.report_updates import update_reports
from tripmart.plans.star import Star, build_star, open_star
from tripmart.plans.warehouse import reconciliation, refresh, stage_star, table_counts
from tripmart.schema import (
    CLEAN_TRIP_COLUMNS,
    DIM_PICKUP_LOCATION,
    FACT_TRIP,
    LOAD_COLUMNS,
    SOURCE_COLUMN,
)
from tripmart.session import checkpoint_root, job_folder
from tripmart.sources.files import path_exists, remove_own
from tripmart.sources.sinks import append_rows, read_clean_trips, write_clean_trips, write_single_csv
from tripmart.sources.trips import read_trips, require_paths
from tripmart.sources.warehouse import WarehouseStore
from tripmart.sources.zones import read_zones

MONTHLY_TABLES = ("trips_2024_01", "trips_2024_02", "trips_2024_03")
ZONE_TABLE = "zone_lookup"
REPORTS_AT_ONCE = 4


# ---------------------------------------------------------------- inputs


def table_path(data_dir: str, name: str) -> str:
    """Path of input table ``name`` in ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def monthly_sources(data_dir: str) -> dict[str, str]:
    """Source name to path of the three monthly trip files."""
    return {name: table_path(data_dir, name) for name in MONTHLY_TABLES}


def zone_path(spark: SparkSession, data_dir: str) -> str:
    """The zone list: the Parquet copy if present, else the published CSV."""
    parquet = table_path(data_dir, ZONE_TABLE)
    csv = f"{data_dir.rstrip('/')}/{ZONE_TABLE}.csv"
    if not path_exists(spark, parquet) and path_exists(spark, csv):
        return csv
    return parquet


def raw_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three monthly files as one raw trip table."""
    return read_trips(spark, monthly_sources(data_dir))


def clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean trips of the three monthly files."""
    return cleaning.clean_trips(raw_trips(spark, data_dir))


def zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """The zone list with missing spellings nulled."""
    return read_zones(spark, zone_path(spark, data_dir))


def star(spark: SparkSession, data_dir: str) -> Star:
    """The star built lazily from the input tables."""
    return build_star(spark, clean(spark, data_dir), zones(spark, data_dir))


# ---------------------------------------------------------------- scans


def scan_monthly_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """All raw trips of the three monthly files in one schema, with source_file."""
    return raw_trips(spark, data_dir)


def scan_zone_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The zone list with missing-value spellings turned into nulls."""
    return zones(spark, data_dir)


def scan_projected_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Only the columns the load reads, from clean trips; fails before reading
    anything when one of the four inputs is missing."""
    require_paths(spark, [*monthly_sources(data_dir).values(), zone_path(spark, data_dir)])
    return clean(spark, data_dir).select(*LOAD_COLUMNS)


# ---------------------------------------------------------------- cleaning


def derive_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw trip with ``trip_duration`` in fractional wall-clock minutes; nothing dropped."""
    return cleaning.with_duration(raw_trips(spark, data_dir))


def _rule_job(name: str):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return cleaning.keep_by_rule(raw_trips(spark, data_dir), name)

    job.__name__ = f"keep_{name}"
    job.__doc__ = f"Raw trips passing the cleaning rule {name!r}, columns unchanged."
    return job


keep_null_keys = _rule_job("null_keys")
keep_pickup_window = _rule_job("pickup_window")
keep_distance_range = _rule_job("distance_range")
keep_fare_range = _rule_job("fare_range")
keep_positive_total = _rule_job("positive_total")
keep_passenger_range = _rule_job("passenger_range")
keep_duration_range = _rule_job("duration_range")


def fill_missing_tips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw trip with a null or NaN tip set to 0; other values unchanged."""
    return cleaning.fill_tip(raw_trips(spark, data_dir))


def clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw trips passing every cleaning rule, duration added, tips filled."""
    return clean(spark, data_dir)


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw, kept and dropped rows and the percentage dropped per source file, plus a total row."""
    return cleaning.audit(raw_trips(spark, data_dir), MONTHLY_TABLES)


def drop_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per source file by the first cleaning rule they fail, kept rows and filled tips."""
    return cleaning.drop_reasons(raw_trips(spark, data_dir), MONTHLY_TABLES)


def rejected_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every dropped raw trip with its duration and the first rule it fails."""
    return cleaning.rejected_trips(raw_trips(spark, data_dir))


def clean_and_write(spark: SparkSession, trip_sources: dict[str, str], out_path: str) -> DataFrame:
    """Clean the monthly sources, write the clean trips partitioned by source
    file (replacing earlier output) and return the audit. The counts are
    collected while the write runs, so the input is scanned once."""
    raw = read_trips(spark, trip_sources)
    keep = cleaning.passes_all_rules()
    tagged = cleaning.with_duration(raw).withColumn("__keep", keep)
    metrics = []
    names = list(trip_sources)
    for i, s in enumerate(names):
        is_s = F.col(SOURCE_COLUMN) == F.lit(s)
        metrics += [F.count_if(is_s).alias(f"b{i}"), F.count_if(is_s & F.col("__keep")).alias(f"a{i}")]
    obs = Observation("clean_audit")
    observed = tagged.observe(obs, *metrics)
    kept = cleaning.fill_tip(observed.filter(F.col("__keep"))).select(*CLEAN_TRIP_COLUMNS)
    write_clean_trips(kept, out_path)
    got = obs.get
    rows = [(s, int(got[f"b{i}"]), int(got[f"a{i}"])) for i, s in enumerate(names)]
    counts = spark.createDataFrame(rows, f"{SOURCE_COLUMN} string, rows_before bigint, kept bigint")
    return cleaning.audit_from_counts(counts)


def clean_monthly_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole cleaning run: read, clean, write per source file, report the audit."""
    return clean_and_write(spark, monthly_sources(data_dir), f"{job_folder(spark, 'clean', data_dir)}/clean_trips")


def sink_clean_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write clean trips partitioned by source file and read them back."""
    out = f"{job_folder(spark, 'clean-sink', data_dir)}/clean_trips"
    write_clean_trips(clean(spark, data_dir), out)
    return read_clean_trips(spark, out, CLEAN_TRIP_COLUMNS)


# ---------------------------------------------------------------- dimensions and fact


def pickup_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pickup-location dimension: zone list rows, unknown names filled, fixed city."""
    return dimensions.dim_location(zones(spark, data_dir))


def dropoff_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same location rows in the drop-off role."""
    return dimensions.dim_location(zones(spark, data_dir))


def time_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct wall-clock (pickup_date, hour) pairs of clean trips."""
    return dimensions.time_grain(clean(spark, data_dir))


def time_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hour grain numbered 1..N in (pickup_date, hour) order."""
    return dimensions.time_keys(clean(spark, data_dir))


def time_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hourly time dimension with calendar attributes and ordered ids."""
    return dimensions.dim_time(clean(spark, data_dir))


def time_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each clean trip's pickup date, hour and time id; a missing hour fails the job."""
    c = clean(spark, data_dir)
    return facts.time_lookup(c, dimensions.dim_time(c))


def trip_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trip fact with dense, repeatable trip ids."""
    return star(spark, data_dir).fact_trip.select(*FACT_TRIP.column_names)


def trip_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """``trip_id`` and ``time_id`` of every fact row."""
    return star(spark, data_dir).fact_trip.select("trip_id", "time_id")


def conformed_trips(raw: DataFrame, zone_rows: DataFrame) -> DataFrame:
    """Every raw trip with its pickup location, as the warehouse declares them. A
    column that a source omits takes its declared default: the zone list has no
    city, and trips without a tip column get tip 0. A null in a column that the
    source has stays null, for the checks to report."""
    trips = facts.narrow(facts.fact_source(cleaning.with_duration(raw))).drop(facts.PARTITION_COLUMN)
    places = conform(dimensions.location_rows(zone_rows), DIM_PICKUP_LOCATION)
    named = places.select(F.col("location_id").alias("pickup_location_id"), F.col("borough").alias("pickup_borough"), F.col("zone").alias("pickup_zone"), "city")
    return trips.join(named, "pickup_location_id", "left")


def conform_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw trips and their pickup locations with declared defaults in place of
    columns that the sources omit."""
    return conformed_trips(raw_trips(spark, data_dir), zones(spark, data_dir))


def trip_star_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every fact row with the attributes of its five dimensions."""
    s = star(spark, data_dir)
    t = F.broadcast(s.dim_time.select("time_id", "pickup_date", "year", "quarter", "month", "day", "hour", "day_of_week", "is_weekend"))
    pu = (
        s.dim_pickup_location.select(
            F.col("location_id").alias("pickup_location_id"),
            F.col("zone").alias("pickup_zone"),
            F.col("borough").alias("pickup_borough"),
            "city",
        )
    )
    do = (
        s.dim_dropoff_location.select(
            F.col("location_id").alias("dropoff_location_id"),
            F.col("zone").alias("dropoff_zone"),
            F.col("borough").alias("dropoff_borough"),
        )
    )
    pay = F.broadcast(s.dim_payment)
    svc = F.broadcast(s.dim_service.select("service_id", "vendor_name", "service_type"))
    joined = (
        s.fact_trip.join(t, "time_id")
        .join(pu, "pickup_location_id")
        .join(do, "dropoff_location_id")
        .join(pay, "payment_id")
        .join(svc, "service_id")
    )
    return joined.select(
        "trip_id", "pickup_date", "year", "quarter", "month", "day", "hour", "day_of_week", "is_weekend",
        "pickup_zone", "pickup_borough", "dropoff_zone", "dropoff_borough", "city",
        "payment_type", "payment_category", "vendor_name", "service_type",
        "fare_amount", "tip_amount", "total_amount", "trip_distance", "passenger_count", "trip_duration",
    )


# ---------------------------------------------------------------- checks and loads


def counted_on_stage(spark: SparkSession, data_dir: str, checks: Callable[[Star], DataFrame]) -> DataFrame:
    """The violation counts (a row per constraint) of the star built from the inputs.

    The star is written once to a folder of its own under the checkpoint directory,
    so that the checks, which read the numbered fact and the time dimension in
    several places, do not recompute them. The folder is gone when this returns."""
    path = f"{job_folder(spark, 'checks', data_dir)}/stage-{uuid.uuid4().hex}"
    try:
        counts = checks(stage_star(star(spark, data_dir), WarehouseStore(spark, path)))
        return spark.createDataFrame(counts.collect(), counts.schema)
    finally:
        remove_own(spark, path)


def _check_job(kind: str, name_column: str, needs_ids: bool):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        checks = lambda s: validation.checks_of_type(s, kind, name_column)
        return counted_on_stage(spark, data_dir, checks) if needs_ids else checks(star(spark, data_dir))

    job.__name__ = f"{kind}_check"
    job.__doc__ = f"Violation counts of the warehouse's {kind} constraints, as the load would check them."
    return job


not_null_check = _check_job("not_null", "column_name", needs_ids=True)
range_check = _check_job("check", "check_name", needs_ids=False)
unique_key_check = _check_job("unique", "key_columns", needs_ids=True)
foreign_key_check = _check_job("foreign_key", "column_name", needs_ids=False)
type_limit_check = _check_job("type_limit", "column_name", needs_ids=False)


def warehouse_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """All 80 constraint counts, as the refresh runs them before writing."""
    return counted_on_stage(spark, data_dir, validation.warehouse_checks)


def warehouse_table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the six tables as the refresh builds them (numbering does not
    change counts, so the fact is counted without it)."""
    return table_counts(star(spark, data_dir).tables(with_ids=False))


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row comparing raw, clean and fact counts with the load's date and hour coverage."""
    raw = raw_trips(spark, data_dir)
    c = cleaning.clean_trips(raw)
    return reconciliation(raw, c, build_star(spark, c, zones(spark, data_dir)))


def warehouse_root(spark: SparkSession, data_dir: str) -> str:
    """Where the warehouse refreshed from ``data_dir`` is stored."""
    return f"{job_folder(spark, 'warehouse', data_dir)}/warehouse"


def warehouse_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild, validate and replace the stored warehouse; row counts per table."""
    return refresh(
        spark,
        monthly_sources(data_dir),
        zone_path(spark, data_dir),
        warehouse_root(spark, data_dir),
        f"{checkpoint_root(spark)}/tripmart/staging",
    )


def stored_warehouse(spark: SparkSession, data_dir: str) -> WarehouseStore:
    """The warehouse refreshed from ``data_dir``; the first call refreshes it. The fact
    is stored last, so a complete fact means a complete warehouse."""
    store = WarehouseStore(spark, warehouse_root(spark, data_dir))
    if not path_exists(spark, f"{store.path('fact_trip')}/_SUCCESS"):
        warehouse_refresh(spark, data_dir)
    return store


def scan_warehouse_table(spark: SparkSession, data_dir: str, name: str = "fact_trip") -> DataFrame:
    """A table of the stored warehouse by name. All six become SQL views under their
    own names. Run :func:`warehouse_refresh` to load changed inputs."""
    stored_warehouse(spark, data_dir).register_views()
    return spark.table(name)


# ---------------------------------------------------------------- reports


def _report(builder):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return reports.published_types(builder(star(spark, data_dir)))

    job.__name__ = f"{builder.__name__}_report"
    job.__doc__ = builder.__doc__
    return job


time_rollup_report = _report(reports.time_rollup)
revenue_rollup_report = _report(reports.revenue_rollup)
zone_drilldown_report = _report(reports.zone_drilldown)
borough_duration_report = _report(reports.borough_duration)
january_slice_report = _report(reports.january_slice)
cash_slice_report = _report(reports.cash_slice)
hour_weekday_dice_report = _report(reports.hour_weekday_dice)
distance_payment_dice_report = _report(reports.distance_payment_dice)
top_zones_report = _report(reports.top_zones)
tip_ranking_report = _report(reports.tip_ranking)
peak_hours_report = _report(reports.peak_hours)
vendor_month_change_report = _report(reports.vendor_month_change)
trip_cube_report = _report(reports.trip_cube)
airport_share_report = _report(reports.airport_share)
borough_flows_report = _report(reports.borough_flows)
borough_month_change_report = _report(reports.borough_month_change)
monthly_revenue_feed = _report(reports.monthly_revenue_feed)
hourly_demand_feed = _report(reports.hourly_demand_feed)
demand_heatmap_feed = _report(reports.demand_heatmap_feed)


def zone_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips ending and starting per zone and hour of day, and the difference."""
    return demand.zone_balance(clean(spark, data_dir), pickup_locations(spark, data_dir))


def trips_underway(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most trips underway at one moment and the minutes driven, per hour."""
    return demand.trips_underway(clean(spark, data_dir))


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast and actual hourly trips per pickup borough, last week of March."""
    return demand.demand_forecast(star(spark, data_dir))


def cab_idle_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long cabs wait between a drop-off and the zone's next pickup, by hour of day."""
    return fleet.cab_idle_time(clean(spark, data_dir))


def zone_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickup zones grouped by their demand over the day."""
    return fleet.zone_groups(spark, clean(spark, data_dir))


def fare_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The usual and the high-end fare and duration of every route."""
    return routes.fare_quantiles(star(spark, data_dir))


def fare_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips priced far from what their route usually costs."""
    return routes.fare_outliers(clean(spark, data_dir))


def ride_pooling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips that could have shared a cab, per pickup zone and hour of day."""
    return routes.ride_pooling(clean(spark, data_dir))


def duration_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated and actual duration of the trips of late March, learned from earlier ones."""
    return routes.duration_estimates(clean(spark, data_dir))


def delivery_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every column of each monthly file compared with the file before."""
    return drift.delivery_drift(spark, monthly_sources(data_dir))


def reports_after_deliveries(spark: SparkSession, delivered: list[tuple[str, str]], zone_rows: DataFrame, root: str) -> DataFrame:
    """Deliver files (source name and path) in turn to reports stored under the new
    folder ``root``, and report what each delivery changed in every report."""
    changes: list[tuple] = []
    for load_no, (name, path) in enumerate(delivered, 1):
        changes += [(load_no, *r) for r in update_reports(spark, name, path, zone_rows, root, load_no).collect()]
    return spark.createDataFrame(changes, "load_no int, report string, row_count bigint, rows_added bigint, rows_removed bigint")


def export_reports(s: Star, out_dir: str) -> DataFrame:
    """Write the twelve reports as ``result_q1.csv`` .. ``result_q12.csv`` and
    return ``report, row_count`` (data rows written, header excluded). A few reports
    run at a time, as the last steps of each leave most cores idle."""
    spark = s.dim_time.sparkSession

    def export(report: tuple[str, Callable[[Star], DataFrame]]) -> tuple[str, int]:
        name, builder = report
        return name, write_single_csv(builder(s), f"{out_dir.rstrip('/')}/{name}.csv")

    with ThreadPoolExecutor(REPORTS_AT_ONCE) as pool:
        rows = list(pool.map(inheritable_thread_target(spark)(export), reports.REPORTS))
    return spark.createDataFrame(rows, "report string, row_count bigint")


def export_all_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the warehouse, then export all twelve reports from the stored tables."""
    warehouse_refresh(spark, data_dir)
    stored = open_star(WarehouseStore(spark, warehouse_root(spark, data_dir)))
    return export_reports(stored, f"{job_folder(spark, 'export', data_dir)}/reports")


def sink_result_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the zone drill-down as one CSV file and return its lines."""
    path = f"{job_folder(spark, 'csv', data_dir)}/result_q3.csv"
    write_single_csv(reports.zone_drilldown(star(spark, data_dir)), path)
    return csv_lines(spark, path)


def csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of a small text file (CRLF line ends) with 1-based numbers."""
    lines = spark.read.option("lineSep", "\r\n").text(path).withColumn("__pos", F.monotonically_increasing_id())
    return lines.select(F.row_number().over(Window.orderBy("__pos")).cast("bigint").alias("line_no"), F.col("value").alias("line"))


def sink_table_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each month's fact rows (no trip id) to one new table in turn and
    report the rows each append added. The table goes once its rows are counted."""
    root = f"{job_folder(spark, 'append', data_dir)}/{uuid.uuid4().hex}"
    c = clean(spark, data_dir)
    time_store = WarehouseStore(spark, root)
    time_store.write("dim_time", dimensions.dim_time(c))
    dim_time = time_store.read("dim_time")
    table = f"{root}/fact_rows"
    rows = []
    try:
        for source in MONTHLY_TABLES:
            batch = facts.fact_rows(c.filter(F.col(SOURCE_COLUMN) == F.lit(source)), dim_time)
            rows.append((source, append_rows(batch.select(*facts.FACT_CONTENT), table)))
    finally:
        remove_own(spark, root)
    return spark.createDataFrame(rows, f"{SOURCE_COLUMN} string, rows_appended bigint")


def monthly_delivery_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliver the three monthly files to a new warehouse in turn, then February
    again, and report what every delivery changed. The warehouse goes at the end."""
    root = f"{job_folder(spark, 'deliveries', data_dir)}/{uuid.uuid4().hex}"
    staging = f"{checkpoint_root(spark)}/tripmart/staging"
    sources = monthly_sources(data_dir)
    rows = []
    try:
        deliveries.start_warehouse(WarehouseStore(spark, root), zones(spark, data_dir))
        for load_no, name in enumerate([*MONTHLY_TABLES, MONTHLY_TABLES[1]], 1):
            done = deliveries.deliver(spark, name, sources[name], root, staging)
            rows.append((load_no, *astuple(done)))
    finally:
        remove_own(spark, root)
    return spark.createDataFrame(
        rows,
        f"load_no int, {SOURCE_COLUMN} string, rows_removed bigint, rows_added bigint, hours_added bigint, fact_rows bigint, total_revenue double",
    )


def end_to_end_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the monthly files, refresh and validate the warehouse from the
    written clean trips, and export the twelve reports; a stage runs only when
    the one before succeeded."""
    base = job_folder(spark, "end-to-end", data_dir)
    clean_path = f"{base}/clean_trips"
    clean_and_write(spark, monthly_sources(data_dir), clean_path)
    written = read_clean_trips(spark, clean_path, CLEAN_TRIP_COLUMNS)
    root = f"{base}/warehouse"
    refresh(
        spark,
        {},
        zone_path(spark, data_dir),
        root,
        f"{checkpoint_root(spark)}/tripmart/staging",
        clean=written,
    )
    return export_reports(open_star(WarehouseStore(spark, root)), f"{base}/reports")


def stream_clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the monthly files of ``data_dir`` as a stream of arriving files and
    return everything the stream has written."""
    from tripmart.streaming.clean_stream import clean_stream_output, run_clean_stream

    base = job_folder(spark, "stream", data_dir)
    run_clean_stream(spark, data_dir, f"{base}/clean_trips", f"{base}/checkpoint", pattern="trips_*.parquet")
    return clean_stream_output(spark, f"{base}/clean_trips")


def live_zone_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the monthly files of ``data_dir`` as a stream of arriving files and return
    the pickups and revenue per zone and hour after the last one."""
    from tripmart.streaming.live_demand import current_demand, run_demand_stream

    base = job_folder(spark, "live-demand", data_dir)
    run_demand_stream(spark, data_dir, f"{base}/counts", f"{base}/checkpoint", pattern="trips_*.parquet")
    return current_demand(spark, f"{base}/counts", pickup_locations(spark, data_dir))
