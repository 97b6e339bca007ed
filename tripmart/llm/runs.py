"""Helpers shared by the operators: durable intermediate tables, and groups of
rows that are handed to Python whole."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and stored in the shared checkpoint folder, so a lost
    executor costs neither the rows nor the work before them."""
    spark = df.sparkSession
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if not folder:
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder that all executors share")
        context.setCheckpointDir(folder)
    return df.checkpoint()


def sorted_runs(batches: Iterable[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Regroup Arrow batches whose rows are sorted by integer ``keys``.

    Yields ``(table, starts)``: rows of whole runs of equal keys, and the offset
    of each run in the table followed by the table's length. No run is cut.
    """
    held: pa.Table | None = None
    for batch in batches:
        if batch.num_rows == 0:
            continue
        table = pa.Table.from_batches([batch])
        if held is not None:
            table = pa.concat_tables([held, table]).combine_chunks()
        starts = _run_starts(table, keys)
        last = int(starts[-1])
        if last:
            yield table.slice(0, last), starts
        held = table.slice(last)
    if held is not None and held.num_rows:
        yield held, np.array([0, held.num_rows])


def _run_starts(table: pa.Table, keys: list[str]) -> np.ndarray:
    changed = np.zeros(table.num_rows, dtype=bool)
    changed[0] = True
    for key in keys:
        values = table.column(key).to_numpy()
        changed[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(changed)


def bucket_blocks(members: DataFrame, keys: list[str], member: str | Column, max_rows: int) -> DataFrame:
    """Prepare the rows of each bucket for pairwise comparison in bounded tasks.

    Buckets of one row are left out. A bucket of more than ``max_rows`` rows is
    dealt by the hash of ``member`` into chunks of about that size, and a block
    is made for every pair of chunks, so that each pair of rows meets in one
    block and no task holds a whole large bucket. Adds ``chunk`` (the row's own),
    ``chunk_a`` <= ``chunk_b`` (the block's); the result is partitioned and
    sorted by bucket and block.
    """
    sizes = (
        members.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("bucket_rows"))
        .where("bucket_rows > 1")
        .select(*keys, F.ceil(F.col("bucket_rows") / F.lit(max_rows)).cast("int").alias("n_chunks"))
    )
    dealt = members.join(sizes, keys).withColumn("chunk", F.pmod(F.xxhash64(member), "n_chunks").cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("n_chunks") - 1))
    blocks = (
        dealt.withColumn("other", other)
        .withColumn("chunk_a", F.least("chunk", "other"))
        .withColumn("chunk_b", F.greatest("chunk", "other"))
        .drop("other", "n_chunks")
    )
    order = [*keys, "chunk_a", "chunk_b"]
    return blocks.repartition(*order).sortWithinPartitions(*order)


COMMON_KEYS = 100


def joined(rows: DataFrame, values: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """``rows`` with the columns of ``values``, which has one row per ``key``, also where
    a few keys have most rows. The values of the ``COMMON_KEYS`` most common keys are
    broadcast to their rows; the others meet in a shuffle, where no key is left with more
    than one row in so many."""
    common = F.broadcast(rows.groupBy(key).count().orderBy(F.desc("count"), key).limit(COMMON_KEYS).select(key))
    known = F.broadcast(values.join(common, key, "left_semi"))
    often = rows.join(common, key, "left_semi").join(known, key, how)
    return often.unionByName(rows.join(common, key, "left_anti").join(values, key, how))


def stored(df: DataFrame) -> DataFrame:
    """Like :func:`checkpointed`, as compressed Parquet files in the session's
    checkpoint folder: smaller than a checkpoint where the table is large."""
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        checkpointed(df.limit(0))
    path = f"{context.getCheckpointDir()}/table-{uuid.uuid4()}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
