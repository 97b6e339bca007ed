"""Table specifications for the trip warehouse.

Schemas, defaults and constraints are data here, so the readers, builders and
checks all work from one description. Every warehouse column is NOT NULL.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# Raw trip columns in file order, with the single type every monthly file is
# reconciled to. Files may store passenger_count and RatecodeID as integers and
# may spell the airport fee column in either case.
RAW_TRIP_FIELDS: list[tuple[str, T.DataType]] = [
    ("VendorID", T.IntegerType()),
    ("tpep_pickup_datetime", T.TimestampNTZType()),
    ("tpep_dropoff_datetime", T.TimestampNTZType()),
    ("passenger_count", T.DoubleType()),
    ("trip_distance", T.DoubleType()),
    ("RatecodeID", T.DoubleType()),
    ("store_and_fwd_flag", T.StringType()),
    ("PULocationID", T.IntegerType()),
    ("DOLocationID", T.IntegerType()),
    ("payment_type", T.LongType()),
    ("fare_amount", T.DoubleType()),
    ("extra", T.DoubleType()),
    ("mta_tax", T.DoubleType()),
    ("tip_amount", T.DoubleType()),
    ("tolls_amount", T.DoubleType()),
    ("improvement_surcharge", T.DoubleType()),
    ("total_amount", T.DoubleType()),
    ("congestion_surcharge", T.DoubleType()),
    ("airport_fee", T.DoubleType()),
]

SOURCE_COLUMN = "source_file"
DURATION_COLUMN = "trip_duration"

RAW_TRIP_SCHEMA = T.StructType(
    [T.StructField(SOURCE_COLUMN, T.StringType(), True)]
    + [T.StructField(n, t, True) for n, t in RAW_TRIP_FIELDS]
)

CLEAN_TRIP_SCHEMA = T.StructType(
    RAW_TRIP_SCHEMA.fields + [T.StructField(DURATION_COLUMN, T.DoubleType(), True)]
)

RAW_TRIP_COLUMNS = [f.name for f in RAW_TRIP_SCHEMA.fields]
CLEAN_TRIP_COLUMNS = [f.name for f in CLEAN_TRIP_SCHEMA.fields]

# Columns the load reads from clean trips.
LOAD_COLUMNS = [
    "VendorID",
    "tpep_pickup_datetime",
    "PULocationID",
    "DOLocationID",
    "payment_type",
    "fare_amount",
    "tip_amount",
    "total_amount",
    "trip_distance",
    "passenger_count",
    "trip_duration",
]


@dataclass(frozen=True)
class Column:
    """One warehouse column: type, optional text limit, default and comment."""

    name: str
    dtype: T.DataType
    max_length: int | None = None
    default: object | None = None
    comment: str = ""


@dataclass(frozen=True)
class RangeCheck:
    """A named CHECK constraint: ``low <= column <= high`` or ``column > low``."""

    name: str
    column: str
    low: float | int | None = None
    high: float | int | None = None
    low_exclusive: bool = False


@dataclass(frozen=True)
class ForeignKey:
    column: str
    parent: str
    parent_column: str


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[Column, ...]
    primary_key: tuple[str, ...]
    unique_keys: tuple[tuple[str, ...], ...] = ()
    checks: tuple[RangeCheck, ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()
    partition_by: tuple[str, ...] = ()
    comment: str = ""
    extra: dict = field(default_factory=dict)

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    def struct(self) -> T.StructType:
        """The table's Spark schema; comments travel as column metadata."""
        return T.StructType(
            [
                T.StructField(c.name, c.dtype, False, {"comment": c.comment} if c.comment else {})
                for c in self.columns
            ]
        )

    def column(self, name: str) -> Column:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(name)


SMALLINT = T.ShortType()
MONEY = T.DecimalType(10, 2)
MINUTES = T.DecimalType(8, 2)

DIM_TIME = TableSpec(
    name="dim_time",
    comment="One row per observed pickup hour.",
    columns=(
        Column("time_id", T.LongType(), comment="Surrogate key, 1..N in (pickup_date, hour) order"),
        Column("pickup_date", T.DateType()),
        Column("year", SMALLINT),
        Column("quarter", SMALLINT),
        Column("month", SMALLINT),
        Column("day", SMALLINT),
        Column("hour", SMALLINT),
        Column("day_of_week", SMALLINT, comment="ISO day of week: Monday 1 to Sunday 7"),
        Column("is_weekend", T.BooleanType()),
    ),
    primary_key=("time_id",),
    unique_keys=(("pickup_date", "hour"),),
    checks=(
        RangeCheck("year_range", "year", 2000, 2100),
        RangeCheck("quarter_range", "quarter", 1, 4),
        RangeCheck("month_range", "month", 1, 12),
        RangeCheck("day_range", "day", 1, 31),
        RangeCheck("hour_range", "hour", 0, 23),
        RangeCheck("day_of_week_range", "day_of_week", 1, 7),
    ),
)


def _location_spec(name: str, role: str) -> TableSpec:
    return TableSpec(
        name=name,
        comment=f"Taxi zones in the {role} role.",
        columns=(
            Column("location_id", T.IntegerType()),
            Column("zone", T.StringType(), max_length=120),
            Column("borough", T.StringType(), max_length=80),
            Column("city", T.StringType(), max_length=80, default="New York City"),
        ),
        primary_key=("location_id",),
        checks=(RangeCheck("location_id_positive", "location_id", 0, None, low_exclusive=True),),
    )


DIM_PICKUP_LOCATION = _location_spec("dim_pickup_location", "pickup")
DIM_DROPOFF_LOCATION = _location_spec("dim_dropoff_location", "drop-off")

DIM_PAYMENT = TableSpec(
    name="dim_payment",
    comment="Payment codes of the meter feed.",
    columns=(
        Column("payment_id", SMALLINT),
        Column("payment_type", T.StringType(), max_length=40),
        Column("payment_category", T.StringType(), max_length=40),
    ),
    primary_key=("payment_id",),
)

DIM_SERVICE = TableSpec(
    name="dim_service",
    comment="Meter vendors; service_id equals vendor_id.",
    columns=(
        Column("service_id", SMALLINT),
        Column("vendor_id", SMALLINT),
        Column("vendor_name", T.StringType(), max_length=80),
        Column("service_type", T.StringType(), max_length=40),
    ),
    primary_key=("service_id",),
    unique_keys=(("vendor_id",),),
)

FACT_TRIP = TableSpec(
    name="fact_trip",
    comment="One row per clean trip.",
    columns=(
        Column("trip_id", T.LongType(), comment="Dense surrogate key 1..N"),
        Column("time_id", T.LongType()),
        Column("pickup_location_id", T.IntegerType()),
        Column("dropoff_location_id", T.IntegerType()),
        Column("payment_id", SMALLINT),
        Column("service_id", SMALLINT),
        Column("fare_amount", MONEY),
        Column("tip_amount", MONEY, default=0),
        Column("total_amount", MONEY),
        Column("trip_distance", MONEY, comment="Miles"),
        Column("passenger_count", SMALLINT),
        Column("trip_duration", MINUTES, comment="Minutes"),
    ),
    primary_key=("trip_id",),
    checks=(
        RangeCheck("fare_amount_positive", "fare_amount", 0, None, low_exclusive=True),
        RangeCheck("total_amount_positive", "total_amount", 0, None, low_exclusive=True),
        RangeCheck("trip_distance_positive", "trip_distance", 0, None, low_exclusive=True),
        RangeCheck("passenger_count_range", "passenger_count", 1, 6),
        RangeCheck("trip_duration_range", "trip_duration", 1, 300),
    ),
    foreign_keys=(
        ForeignKey("time_id", "dim_time", "time_id"),
        ForeignKey("pickup_location_id", "dim_pickup_location", "location_id"),
        ForeignKey("dropoff_location_id", "dim_dropoff_location", "location_id"),
        ForeignKey("payment_id", "dim_payment", "payment_id"),
        ForeignKey("service_id", "dim_service", "service_id"),
    ),
    partition_by=("pickup_month",),
)

# Load order: dimensions first, then the fact.
WAREHOUSE_TABLES: tuple[TableSpec, ...] = (
    DIM_PAYMENT,
    DIM_SERVICE,
    DIM_PICKUP_LOCATION,
    DIM_DROPOFF_LOCATION,
    DIM_TIME,
    FACT_TRIP,
)

TABLES_BY_NAME = {t.name: t for t in WAREHOUSE_TABLES}


def schema_catalog(spark):
    """The declared warehouse schema as a table: one row per column with its
    type, comment, declared length, default, key and check membership."""
    rows = []
    for spec in WAREHOUSE_TABLES:
        keys = {c for k in (spec.primary_key, *spec.unique_keys) for c in k}
        checks = {rc.column: rc.name for rc in spec.checks}
        refs = {fk.column: f"{fk.parent}.{fk.parent_column}" for fk in spec.foreign_keys}
        for pos, c in enumerate(spec.columns, start=1):
            rows.append((
                spec.name, pos, c.name, c.dtype.simpleString(), c.comment or None, c.max_length,
                None if c.default is None else str(c.default), c.name in spec.primary_key, c.name in keys,
                checks.get(c.name), refs.get(c.name),
            ))
    return spark.createDataFrame(
        rows,
        "table_name string, position int, column_name string, data_type string, comment string, "
        "max_length int, default_value string, primary_key boolean, in_key boolean, check_name string, "
        "references string",
    )
