"""Raw monthly trip files.

Each monthly file is read with its own schema and conformed to
:data:`tripmart.schema.RAW_TRIP_SCHEMA`: integer passenger and rate codes
become doubles, the airport fee column is matched whatever its case, and a
``source_file`` column names the file each row came from. One Parquet scan per
source keeps pushdown and column pruning; the scans are unioned by name.
A single scan over all files would fail, because Parquet cannot read an INT64
column as a declared double and schema merging rejects int against long.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.schema import RAW_TRIP_FIELDS, SOURCE_COLUMN


def _stem(name: str) -> str:
    return name[: -len(".parquet")] if name.endswith(".parquet") else name


def source_name(path: str) -> str:
    """The source name of a file or folder: its base name without extension.
    A part file inside a ``<name>.parquet`` folder (as Spark writes tables)
    belongs to source ``<name>``."""
    trimmed = path.rstrip("/")
    parent = os.path.basename(os.path.dirname(trimmed))
    if parent.endswith(".parquet"):
        return _stem(parent)
    return _stem(os.path.basename(trimmed))


def require_paths(spark: SparkSession, paths: Iterable[str]) -> None:
    """Fail, before any data is read, when one of ``paths`` does not exist.

    Resolving a file listing raises on a missing path without opening any file.
    """
    paths = list(paths)
    if paths:
        spark.read.format("binaryFile").load(paths)


def conform_trips(df: DataFrame, source: str | Column) -> DataFrame:
    """Conform one file's rows to the raw trip schema and tag them with ``source``.

    Columns are matched case-insensitively; a column the file lacks becomes
    null. Values are cast to the declared type (integers widen exactly to
    double). NaN stays NaN and timestamps stay wall-clock values.
    """
    by_lower = {c.lower(): c for c in df.columns}
    cols = [(F.lit(source) if isinstance(source, str) else source).alias(SOURCE_COLUMN)]
    for name, dtype in RAW_TRIP_FIELDS:
        src = by_lower.get(name.lower())
        value = F.lit(None) if src is None else F.col(f"`{src}`")
        if src is None or df.schema[src].dataType != dtype:
            value = value.cast(dtype)
        cols.append(value.alias(name))
    return df.select(*cols)


def read_trip_file(spark: SparkSession, path: str, source: str | None = None) -> DataFrame:
    """One monthly trip file (or folder of part files) with its own schema."""
    return conform_trips(spark.read.parquet(path), source or source_name(path))


def read_trips(spark: SparkSession, sources: Mapping[str, str]) -> DataFrame:
    """All rows of several monthly sources as one table, repeats kept.

    ``sources`` maps a source name (the ``source_file`` value) to a Parquet
    path. Every path is checked before any is read.
    """
    require_paths(spark, sources.values())
    frames = [read_trip_file(spark, path, name) for name, path in sources.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
