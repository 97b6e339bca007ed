"""Comparing each monthly file with the one before, to notice a broken delivery."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.functions.numeric import is_missing
from tripmart.functions.timeparts import wall_clock_micros
from tripmart.schema import RAW_TRIP_FIELDS
from tripmart.sources.trips import read_trip_file

DAY = 86_400_000_000


def value_counts(trips: DataFrame) -> DataFrame:
    """``column_name, number, text, n``: how often each value occurs in each trip column.
    Missing values, null or NaN, have neither number nor text; timestamps count as the
    time of day."""
    cells = []
    for name, kind in RAW_TRIP_FIELDS:
        number, text = F.lit(None).cast("double"), F.lit(None).cast("string")
        if isinstance(kind, T.StringType):
            text = F.col(name)
        elif isinstance(kind, T.TimestampNTZType):
            number = F.pmod(wall_clock_micros(name), F.lit(DAY)).cast("double")
        else:
            value = F.col(name).cast("double")
            number = F.when(~is_missing(value), value)
        cells.append(F.struct(F.lit(name).alias("column_name"), number.alias("number"), text.alias("text")))
    return trips.select(F.inline(F.array(*cells))).groupBy("column_name", "number", "text").agg(F.count(F.lit(1)).alias("n"))


def changed_columns(spark: SparkSession, path: str, earlier: str) -> dict[str, bool]:
    """Whether a column's type or the spelling of its name differs between two files."""
    fields = [{f.name.lower(): (f.name, f.dataType) for f in spark.read.parquet(p).schema} for p in (path, earlier)]
    return {name: fields[0].get(name.lower()) != fields[1].get(name.lower()) for name, _ in RAW_TRIP_FIELDS}


def delivery_drift(spark: SparkSession, sources: Mapping[str, str]) -> DataFrame:
    """Each file of ``sources`` (name to path, in order of delivery) against the one
    before, a row per column: changed schema, missing values, values never seen before,
    and the largest difference between the two cumulative distributions.

    Only counts of distinct values are shuffled and sorted; a column has as many as there
    are prices in cents, seconds in a day or zones."""
    names = list(sources)
    pairs = list(zip(names[1:], names))
    schema = [(later, column, changed) for later, earlier in pairs for column, changed in changed_columns(spark, sources[later], sources[earlier]).items()]
    columns = spark.createDataFrame(schema, "source_file string, column_name string, schema_changed boolean")

    counted = [(name, value_counts(read_trip_file(spark, path, name))) for name, path in sources.items()]
    sides: DataFrame | None = None
    for at, (name, counts) in enumerate(counted):
        roles = [F.struct(F.lit(name).alias("source_file"), F.col("n").alias("new"), F.lit(0).cast("long").alias("old"))] if at else []
        if at + 1 < len(names):
            roles.append(F.struct(F.lit(names[at + 1]).alias("source_file"), F.lit(0).cast("long").alias("new"), F.col("n").alias("old")))
        part = counts.select("column_name", "number", "text", F.inline(F.array(*roles)))
        sides = part if sides is None else sides.unionByName(part)

    keys = ["source_file", "column_name"]
    values = sides.groupBy(*keys, "number", "text").agg(F.sum("new").alias("new"), F.sum("old").alias("old"))
    filled = F.col("number").isNotNull() | F.col("text").isNotNull()
    values = values.select("*", *(F.when(filled, F.col(c)).otherwise(0).alias(f"filled_{c}") for c in ("new", "old")))
    column = Window.partitionBy(*keys)
    so_far = column.orderBy("number", "text").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    share = lambda c: F.sum(f"filled_{c}").over(so_far) / F.nullif(F.sum(f"filled_{c}").over(column), F.lit(0))
    gaps = values.withColumn("gap", F.abs(share("new") - share("old")))
    missing = lambda c: 100 * (F.sum(c) - F.sum(f"filled_{c}")) / F.nullif(F.sum(c), F.lit(0))
    found = gaps.groupBy(*keys).agg(
        missing("new").alias("missing_pct"),
        missing("old").alias("previous_missing_pct"),
        F.sum(F.when(F.col("filled_old") == 0, F.col("filled_new")).otherwise(0)).alias("unseen_rows"),
        F.max("gap").alias("drift"),
    )
    return columns.join(found, keys, "left").select(*keys, "schema_changed", "missing_pct", "previous_missing_pct", F.coalesce("unseen_rows", F.lit(0)).alias("unseen_rows"), "drift")
