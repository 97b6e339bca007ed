"""Writers: clean trips, single-file CSV reports and counted appends."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tripmart.schema import CLEAN_TRIP_SCHEMA, SOURCE_COLUMN
from tripmart.sources.files import list_files, move_replacing, path_exists, remove_own, scratch_sibling


def csv_field(value: Column) -> Column:
    """A value as a CSV field: null is empty, and a field that holds a comma, a
    double quote, CR or LF is quoted, with inner quotes doubled."""
    text = F.coalesce(value.cast("string"), F.lit(""))
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(text.rlike('[,"\r\n]'), quoted).otherwise(text)


def write_clean_trips(df: DataFrame, path: str) -> None:
    """Write clean trips as Parquet, one partition folder per ``source_file``,
    replacing whatever the folder held before."""
    df.write.mode("overwrite").partitionBy(SOURCE_COLUMN).parquet(path)


def read_clean_trips(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Clean trips written by :func:`write_clean_trips`, in ``columns`` order."""
    return spark.read.schema(CLEAN_TRIP_SCHEMA).parquet(path).select(*columns)


def write_single_csv(df: DataFrame, path: str) -> int:
    """Write ``df`` as one CSV file at ``path`` in the DataFrame's row order
    and return the number of data rows written.

    The file is UTF-8 with a header, commas and CRLF line ends. Meant for reports,
    whose size is bounded by their group counts: one task gathers the rows and sorts
    them by their place in the report. Spark writes into a fresh staging folder beside ``path``; its single part file
    then replaces ``path`` and the staging folder is removed.
    """
    spark = df.sparkSession
    staging = scratch_sibling(path, "csv-staging")
    obs = Observation()
    counted = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    fields = [csv_field(F.col(f"`{c}`")) for c in df.columns]
    lines = counted.select(F.monotonically_increasing_id().alias("place"), F.concat_ws(",", *fields).alias("value"))
    header = spark.range(1).select(F.lit(-1).cast("long").alias("place"), F.concat_ws(",", *(csv_field(F.lit(c)) for c in df.columns)).alias("value"))
    ordered = header.unionByName(lines).repartition(1).sortWithinPartitions("place")
    ordered.select("value").write.mode("error").option("lineSep", "\r\n").text(staging)
    parts = list_files(spark, staging, prefix="part-")
    if len(parts) != 1:
        raise RuntimeError(f"expected one CSV part file in {staging}, found {len(parts)}")
    move_replacing(spark, parts[0], path)
    remove_own(spark, staging)
    return int(obs.get["rows"])


def append_rows(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> int:
    """Append ``df`` to the Parquet table at ``path`` by column name and
    return the number of rows appended. Nulls are written as nulls. An empty
    input writes no file at all and returns 0.
    """
    if df.isEmpty():
        return 0
    spark = df.sparkSession
    if path_exists(spark, path):
        existing = spark.read.parquet(path).columns
        keep = [c for c in existing if c in df.columns] + [c for c in df.columns if c not in existing]
        df = df.select(*keep)
    obs = Observation()
    counted = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    writer = counted.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return int(obs.get["rows"])
