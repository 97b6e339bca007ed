"""Incremental cleaning of monthly trip files as they arrive.

Monthly files do not share one schema (integer against double columns, the
airport fee spelled in two cases), and a Parquet stream needs one declared
schema. So the stream tracks *files*: a ``binaryFile`` file stream, reading
only paths (the file contents are never loaded by it), hands each micro-batch
the names of files not yet processed. Structured Streaming's checkpoint
records which files belong to which batch, so after a stop a batch is replayed
with exactly the same files.

Each micro-batch reads its files with their own schemas, cleans them with the
batch rules and writes the clean trips partitioned by ``source_file`` and
``batch_id``, overwriting only the partitions of that batch. A replayed batch
therefore replaces its own earlier, possibly partial, output: no row is lost
or written twice.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tripmart.plans.cleaning import DEFAULT_CONFIG, CleaningConfig, clean_trips
from tripmart.schema import CLEAN_TRIP_COLUMNS, CLEAN_TRIP_SCHEMA, SOURCE_COLUMN
from tripmart.sources.trips import conform_trips, source_name

BATCH_COLUMN = "batch_id"

# The fixed schema of Spark's binaryFile source; only ``path`` is read.
FILE_LISTING_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def read_arrived(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Raw trips of the listed files, one scan for all files of one schema. The
    files of one source share their schema, so it is read once per source."""
    by_source: dict[str, list[str]] = {}
    for path in paths:
        by_source.setdefault(source_name(path), []).append(path)
    by_schema: dict[str, list[str]] = {}
    for files in by_source.values():
        by_schema.setdefault(spark.read.parquet(files[0]).schema.json(), []).extend(files)
    names = F.create_map(*(F.lit(x) for source, files in by_source.items() for f in files for x in (f.rsplit("/", 2)[-2] + "/" + f.rsplit("/", 1)[-1], source)))
    raw: DataFrame | None = None
    for schema, files in by_schema.items():
        found = spark.read.schema(T.StructType.fromJson(json.loads(schema))).parquet(*files)
        place = F.array_join(F.slice(F.split("_metadata.file_path", "/"), -2, 2), "/")
        decoded = F.url_decode(F.replace(place, F.lit("+"), F.lit("%2B")))  # a plus in a path stands for itself
        part = conform_trips(found.withColumn("arrived_as", names[decoded]), F.col("arrived_as"))
        raw = part if raw is None else raw.unionByName(part)
    return raw


def clean_batch_writer(output_dir: str, cfg: CleaningConfig = DEFAULT_CONFIG):
    """The ``foreachBatch`` function: clean the batch's new files and write them."""

    def process(files: DataFrame, batch_id: int) -> None:
        spark = files.sparkSession
        # The batch holds only the names of newly arrived files, bounded by
        # maxFilesPerTrigger; the trip rows themselves are read by Spark below.
        paths = sorted(r.path for r in files.select("path").collect())
        if not paths:
            return
        raw = read_arrived(spark, paths)
        out = clean_trips(raw, cfg).withColumn(BATCH_COLUMN, F.lit(batch_id).cast("bigint"))
        (
            out.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(SOURCE_COLUMN, BATCH_COLUMN)
            .parquet(output_dir)
        )

    return process


def start_file_stream(
    spark: SparkSession,
    landing_dir: str,
    checkpoint_dir: str,
    process: Callable[[DataFrame, int], None],
    pattern: str = "*.parquet",
    max_files_per_trigger: int = 64,
    available_now: bool = True,
) -> StreamingQuery:
    """Start a stream over files matching ``pattern`` in ``landing_dir`` that hands the
    paths of new ones to ``process``, with the number of the micro-batch.

    A micro-batch takes at most ``max_files_per_trigger`` new files (only
    their names reach the driver). With ``available_now`` the query processes
    every file present and stops; otherwise it keeps watching the folder
    (every 30 seconds).
    """
    files = (
        spark.readStream.format("binaryFile")
        .schema(FILE_LISTING_SCHEMA)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .load(f"{landing_dir.rstrip('/')}/{pattern}")
        .select("path")
    )
    writer = files.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def start_clean_stream(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    pattern: str = "*.parquet",
    max_files_per_trigger: int = 64,
    available_now: bool = True,
    cfg: CleaningConfig = DEFAULT_CONFIG,
) -> StreamingQuery:
    """Start the cleaning stream; see :func:`start_file_stream` for its options."""
    return start_file_stream(spark, landing_dir, checkpoint_dir, clean_batch_writer(output_dir, cfg), pattern, max_files_per_trigger, available_now)


def wait_for(query: StreamingQuery) -> None:
    """Wait until a stream over the files at hand has ended; raise if it failed."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream failed: {query.exception()}")


def run_clean_stream(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    pattern: str = "*.parquet",
    cfg: CleaningConfig = DEFAULT_CONFIG,
) -> None:
    """Process every file currently in ``landing_dir`` and wait for it."""
    wait_for(start_clean_stream(spark, landing_dir, output_dir, checkpoint_dir, pattern, cfg=cfg))


def clean_stream_output(spark: SparkSession, output_dir: str) -> DataFrame:
    """Everything the stream has written, as clean trips."""
    written = T.StructType([*CLEAN_TRIP_SCHEMA.fields, T.StructField(BATCH_COLUMN, T.LongType())])
    return spark.read.schema(written).parquet(output_dir).select(*CLEAN_TRIP_COLUMNS)
