"""Readers and writers: schema reconciliation, zone text, CSV bytes, appends."""

import csv
import io
import os

import pytest
from pyspark.sql import functions as F

from cases import raw_frame, trip
from tripmart.schema import RAW_TRIP_SCHEMA
from tripmart.sources import append_rows, read_trips, read_zones, require_paths, write_single_csv


def _write_month(spark, rows, path, integer_counts=False, fee_name="airport_fee"):
    df = raw_frame(spark, rows).drop("source_file")
    if integer_counts:
        df = df.withColumn("passenger_count", F.col("passenger_count").cast("bigint")).withColumn(
            "RatecodeID", F.col("RatecodeID").cast("bigint")
        )
    df.withColumnRenamed("airport_fee", fee_name).write.mode("overwrite").parquet(path)


def test_monthly_schemas_are_reconciled(spark, scratch):
    jan, mar = os.path.join(scratch, "jan.parquet"), os.path.join(scratch, "mar.parquet")
    _write_month(spark, [trip(passenger_count=2.0, airport_fee=1.75)], jan, fee_name="Airport_fee")
    _write_month(spark, [trip(passenger_count=3.0, airport_fee=0.5)], mar, integer_counts=True)
    out = read_trips(spark, {"trips_2024_01": jan, "trips_2024_03": mar})
    assert out.schema == RAW_TRIP_SCHEMA or [f.dataType for f in out.schema] == [f.dataType for f in RAW_TRIP_SCHEMA]
    got = sorted((r.source_file, r.passenger_count, r.airport_fee) for r in out.collect())
    assert got == [("trips_2024_01", 2.0, 1.75), ("trips_2024_03", 3.0, 0.5)]


def test_missing_input_fails_before_reading(spark, scratch):
    with pytest.raises(Exception):
        require_paths(spark, [os.path.join(scratch, "absent.parquet")])


def test_zone_csv_missing_spellings(spark, scratch):
    path = os.path.join(scratch, "zones.csv")
    with open(path, "w", newline="", encoding="utf-8") as f:
        w = csv.writer(f)
        w.writerow(["LocationID", "Borough", "Zone", "service_zone"])
        w.writerows([
            [1, "N/A", "  Pier Nine  ", "x"],
            [2, "Eastmere", "NA", "y"],
            [3, "", "Mill, Quarry & Dock", "z"],
            [4, "Unknown", 'The "Narrows"', "w"],
            [5, "Süd", "null", "v"],
        ])
    got = {r.LocationID: (r.Borough, r.Zone) for r in read_zones(spark, path).collect()}
    assert got == {
        1: (None, "  Pier Nine  "),
        2: ("Eastmere", None),
        3: (None, "Mill, Quarry & Dock"),
        4: ("Unknown", 'The "Narrows"'),
        5: ("Süd", None),
    }


def test_single_csv_matches_python_dialect(spark, scratch):
    from decimal import Decimal

    rows = [("a, b", 'say "hi"', "  pad  ", None, Decimal("1.50"), 3), ("plain", "Ünïcode", "x", "z", Decimal("-0.10"), 10000)]
    df = spark.createDataFrame(rows, "c1 string, c2 string, c3 string, c4 string, d decimal(10,2), n bigint")
    path = os.path.join(scratch, "out.csv")
    assert write_single_csv(df, path) == 2
    buf = io.StringIO(newline="")
    w = csv.writer(buf)
    w.writerow(df.columns)
    for r in rows:
        w.writerow(["" if v is None else v for v in r])
    with open(path, "rb") as f:
        assert f.read() == buf.getvalue().encode("utf-8")
    # A rerun replaces the file with the same bytes.
    write_single_csv(df, path)
    with open(path, "rb") as f:
        assert f.read() == buf.getvalue().encode("utf-8")
    # Only the file remains (the local file system may add a hidden checksum).
    assert sorted(n for n in os.listdir(scratch) if not n.startswith(".")) == ["out.csv"]


def test_append_by_name_and_empty_batch(spark, scratch):
    table = os.path.join(scratch, "t")
    a = spark.createDataFrame([(1, "x"), (2, None)], "k int, v string")
    b = spark.createDataFrame([("y", 3)], "v string, k int")
    assert append_rows(a.limit(0), table) == 0
    assert not os.path.exists(table)
    assert append_rows(a, table) == 2
    assert append_rows(b, table) == 1
    got = sorted((r.k, r.v) for r in spark.read.parquet(table).collect())
    assert got == [(1, "x"), (2, None), (3, "y")]


def test_schema_catalog_lists_every_column(spark):
    from tripmart.schema import WAREHOUSE_TABLES, schema_catalog

    rows = schema_catalog(spark).collect()
    assert len(rows) == sum(len(t.columns) for t in WAREHOUSE_TABLES) == 36
    refs = {r.column_name: r.references for r in rows if r.table_name == "fact_trip" and r.references}
    assert refs["time_id"] == "dim_time.time_id"
