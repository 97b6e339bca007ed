"""Loading the warehouse: full refresh, table counts and reconciliation.

A refresh is a full rebuild:

1. every input is checked to exist before anything is read;
2. the five dimensions and the numbered fact are built and written once to a
   fresh staging folder under the session's checkpoint directory (a shared
   folder on a cluster), which cuts the lineage so validation and publishing
   read files instead of recomputing the cleaning and numbering;
3. every constraint is checked on the staged tables (and on the fact's source
   values for type limits); any violation raises before the warehouse is
   touched;
4. each table is replaced in full, dimensions first, fact last.

A stop during step 4 leaves a partly replaced warehouse; rerunning the
refresh rebuilds every table from the inputs, and because every id is a pure
function of the input rows the result is the same as an uninterrupted run.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.plans.cleaning import DEFAULT_CONFIG, CleaningConfig, clean_trips
from tripmart.plans.facts import PARTITION_COLUMN, fact_source, narrow, number_trips
from tripmart.plans.star import Star, build_star
from tripmart.plans.validation import ConstraintViolation, failed, warehouse_checks
from tripmart.schema import WAREHOUSE_TABLES
from tripmart.sources.files import remove_own
from tripmart.sources.trips import read_trips, require_paths
from tripmart.sources.warehouse import WarehouseStore
from tripmart.sources.zones import read_zones


def table_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """``table_name, row_count`` for each table, all rows counted."""
    parts = [df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
        F.lit(name).alias("table_name"), "row_count") for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def stored_counts(store: WarehouseStore) -> DataFrame:
    return table_counts({t.name: store.read(t.name) for t in WAREHOUSE_TABLES})


def stage_star(star: Star, stage: WarehouseStore) -> Star:
    """Write ``star``'s tables once to ``stage`` and return the star read back
    from there. The fact is numbered against the staged ``dim_time``, so its
    time keys and the dimension agree by construction."""
    for name in ("dim_payment", "dim_service", "dim_pickup_location", "dim_dropoff_location", "dim_time"):
        stage.write(name, getattr(star, name))
    staged_time = stage.read("dim_time")
    numbered = number_trips(narrow(fact_source(star.clean, staged_time)))
    stage.write("fact_trip", numbered.sortWithinPartitions(PARTITION_COLUMN, "time_id"))
    fact = stage.read("fact_trip", with_partition_columns=True)
    return Star(
        dim_payment=stage.read("dim_payment"),
        dim_service=stage.read("dim_service"),
        dim_pickup_location=stage.read("dim_pickup_location"),
        dim_dropoff_location=stage.read("dim_dropoff_location"),
        dim_time=staged_time,
        fact=fact.drop("trip_id"),
        _fact_trip=fact,
        clean=star.clean,
    )


def require_valid(staged: Star) -> None:
    """Raise :class:`ConstraintViolation` if the staged tables break a constraint.

    A value beyond its column's type is null in the staged fact, where every column needs
    a value. So the trips are read again for such values only when a check has failed."""
    if failed(warehouse_checks(staged, fact_limits=False)):
        bad = failed(warehouse_checks(staged, source_values=fact_source(staged.clean)))
        detail = "; ".join(f"{t}.{n} {k}: {v}" for t, k, n, v in bad)
        raise ConstraintViolation(f"warehouse not replaced, constraint violations: {detail}")


def refresh(
    spark: SparkSession,
    trip_sources: Mapping[str, str],
    zone_path: str,
    warehouse_root: str,
    staging_root: str,
    cfg: CleaningConfig = DEFAULT_CONFIG,
    clean: DataFrame | None = None,
) -> DataFrame:
    """Rebuild, validate and replace the six warehouse tables.

    ``trip_sources`` maps source names to raw monthly Parquet paths; pass
    ``clean`` instead to load already-cleaned trips. Raises
    :class:`ConstraintViolation`, with nothing replaced, when a check fails.
    Returns ``table_name, row_count`` of the stored tables.
    """
    require_paths(spark, [*trip_sources.values(), zone_path])
    if clean is None:
        clean = clean_trips(read_trips(spark, trip_sources), cfg)
    zones = read_zones(spark, zone_path)
    star = build_star(spark, clean, zones)
    stage_path = f"{staging_root.rstrip('/')}/refresh-{uuid.uuid4().hex}"
    stage = WarehouseStore(spark, stage_path)
    try:
        staged = stage_star(star, stage)
        require_valid(staged)
        store = WarehouseStore(spark, warehouse_root)
        for spec in WAREHOUSE_TABLES:
            src = staged.fact_trip if spec.name == "fact_trip" else getattr(staged, spec.name)
            store.write(spec.name, src)
    finally:
        remove_own(spark, stage_path)
    return stored_counts(WarehouseStore(spark, warehouse_root))


def reconciliation(raw: DataFrame, clean: DataFrame, star: Star) -> DataFrame:
    """One row comparing the layers of a load: raw, clean and fact rows, whether
    fact rows equal clean rows, ``dim_time`` rows, and the date and hour range
    of the time rows the fact uses (null when the fact is empty)."""
    raw_n = raw.agg(F.count(F.lit(1)).cast("bigint").alias("raw_rows"))
    clean_n = clean.agg(F.count(F.lit(1)).cast("bigint").alias("clean_rows"))
    time_n = star.dim_time.agg(F.count(F.lit(1)).cast("bigint").alias("time_rows"))
    used = star.attach_time(star.fact.select(*star.time_key), ["pickup_date", "hour"])
    fact_n = used.agg(
        F.count(F.lit(1)).cast("bigint").alias("fact_rows"),
        F.min("pickup_date").alias("first_pickup_date"),
        F.max("pickup_date").alias("last_pickup_date"),
        F.min("hour").cast("smallint").alias("min_hour"),
        F.max("hour").cast("smallint").alias("max_hour"),
    )
    names = {
        "raw_rows": "bigint",
        "clean_rows": "bigint",
        "fact_rows": "bigint",
        "time_rows": "bigint",
        "first_pickup_date": "date",
        "last_pickup_date": "date",
        "min_hour": "smallint",
        "max_hour": "smallint",
    }

    def widen(df: DataFrame) -> DataFrame:
        return df.select(*[(F.col(n) if n in df.columns else F.lit(None)).cast(t).alias(n) for n, t in names.items()])

    one = widen(raw_n).unionByName(widen(clean_n)).unionByName(widen(time_n)).unionByName(widen(fact_n))
    merged = one.agg(*[F.max(n).alias(n) for n in names])
    return merged.select(
        "raw_rows",
        "clean_rows",
        "fact_rows",
        (F.col("fact_rows") == F.col("clean_rows")).alias("counts_match"),
        "time_rows",
        "first_pickup_date",
        "last_pickup_date",
        "min_hour",
        "max_hour",
    )
