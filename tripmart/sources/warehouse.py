"""Stored warehouse tables: one Parquet folder per table under a root path.

The fact is stored partitioned by ``pickup_month`` (``yyyymm``) so month
slices prune files; the partition column is a storage detail and is not part
of the fact's logical schema. Columns are written with their declared types
and comments (kept in the Parquet footer's schema).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.schema import TABLES_BY_NAME, WAREHOUSE_TABLES, TableSpec


class WarehouseStore:
    """Reads and writes the six warehouse tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        if name not in TABLES_BY_NAME:
            raise KeyError(f"unknown warehouse table {name!r}")
        return f"{self.root}/{name}"

    def write(self, name: str, df: DataFrame) -> None:
        """Replace table ``name`` in full with ``df`` (spec columns, in order).

        The fact must carry its partition column as well.
        """
        spec = TABLES_BY_NAME[name]
        typed = [
            F.col(c.name).cast(c.dtype).alias(c.name, metadata={"comment": c.comment} if c.comment else {})
            for c in spec.columns
        ]
        writer = df.select(*typed, *spec.partition_by).write.mode("overwrite")
        if spec.partition_by:
            writer = writer.partitionBy(*spec.partition_by)
        writer.parquet(self.path(name))

    def read(self, name: str, with_partition_columns: bool = False) -> DataFrame:
        """Every stored row of table ``name`` with the table's declared columns
        and types (plus the storage partition column when asked)."""
        spec: TableSpec = TABLES_BY_NAME[name]
        fields = [T.StructField(c.name, c.dtype, True, {"comment": c.comment} if c.comment else {}) for c in spec.columns]
        fields += [T.StructField(p, T.IntegerType()) for p in spec.partition_by]
        df = self.spark.read.schema(T.StructType(fields)).parquet(self.path(name))
        cols = [F.col(c.name).cast(c.dtype).alias(c.name) for c in spec.columns]
        if with_partition_columns:
            cols += [F.col(p) for p in spec.partition_by]
        return df.select(*cols)

    def register_views(self) -> None:
        """Make every table queryable from SQL under its own name."""
        for spec in WAREHOUSE_TABLES:
            self.read(spec.name).createOrReplaceTempView(spec.name)
