"""The taxi zone list: ``LocationID``, ``Borough``, ``Zone``.

The list is published as a CSV with a header; a Parquet copy of it is read the
same way. Missing values arrive as text (``N/A``, ``NA``, the empty string,
...) and become nulls here; every other value is kept exactly, spaces, case and
accents included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.functions.text import MISSING_TOKENS, null_if_missing_token


def read_zone_table(spark: SparkSession, path: str) -> DataFrame:
    """Raw zone rows from a CSV file (by ``.csv`` suffix) or a Parquet file.

    CSV is read as text with no trimming and no null spelling of its own, so
    the missing-value rule below is the only one applied.
    """
    if path.lower().endswith(".csv"):
        return (
            spark.read.option("header", True)
            .option("inferSchema", False)
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("nullValue", "\u0000")
            .option("emptyValue", "")
            .option("multiLine", True)
            .option("escape", '"')
            .csv(path)
        )
    return spark.read.parquet(path)


def read_zones(spark: SparkSession, path: str, tokens: tuple[str, ...] = MISSING_TOKENS) -> DataFrame:
    """``LocationID int, Borough string, Zone string`` with missing spellings nulled.

    ``service_zone`` and any other column are not read.
    """
    raw = read_zone_table(spark, path)
    return raw.select(
        F.col("LocationID").cast("int").alias("LocationID"),
        null_if_missing_token(F.col("Borough").cast("string"), tokens).alias("Borough"),
        null_if_missing_token(F.col("Zone").cast("string"), tokens).alias("Zone"),
    )
