"""Surrogate keys.

``sequential_ids`` numbers a small, bounded table (a dimension) with one
ordered window. ``dense_ids`` numbers a table of any size 1 to N without ever
putting all rows, or all copies of one row, into a single task, and gives the
same ids on every run over the same rows, whatever the partitioning:

1. Identical rows are counted with a grouped aggregate. Spark combines copies
   on the map side, so a row repeated a billion times costs one shuffled row
   per map task.
2. A distinct row with more than ``chunk_rows`` copies is split into chunks of
   at most ``chunk_rows`` copies.
3. Every (row, chunk) goes to one of ``buckets`` hash buckets of its content.
   Within a bucket, chunks are ordered by content and a running sum of chunk
   sizes gives each chunk's first position in the bucket.
4. Bucket sizes (at most ``buckets`` rows, a constant) are turned into bucket
   offsets by a running sum (:func:`bucket_offsets`).
5. Each chunk is expanded back into its copies; id = bucket offset + position
   in bucket + copy number + 1.

The order of ids is therefore (hash bucket, hash, content, chunk, copy),
where the hash is of content and chunk: a pure function of the rows: a rerun pairs ids and rows the same
way, and repeated rows get different ids (consecutive within a chunk; the
chunks of a heavily repeated row spread over buckets, hence over tasks).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


# A trillion rows leave about 15 million to a bucket, which one task can sort.
ID_BUCKETS = 1 << 16


def sequential_ids(df: DataFrame, order_by: Sequence[str], id_col: str) -> DataFrame:
    """Number the rows of a small table 1 to N in ``order_by`` order.

    Uses one unpartitioned window, so it is for tables with a known small
    bound (a dimension), never for facts.
    """
    w = Window.orderBy(*[F.col(c).asc_nulls_last() for c in order_by])
    return df.select(F.row_number().over(w).cast("bigint").alias(id_col), *df.columns)


def bucket_offsets(sizes: DataFrame, bucket: str, size: str, offset: str) -> DataFrame:
    """Exclusive running sums of ``size`` in ``bucket`` order. One task orders the
    buckets, whose number is a constant. ``sizes`` is read once: it takes a pass over
    all rows to compute."""
    running = Window.orderBy(bucket).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return sizes.select(bucket, (F.sum(size).over(running) - F.col(size)).alias(offset))


def dense_ids(
    df: DataFrame,
    id_col: str,
    order_cols: Sequence[str] | None = None,
    buckets: int = ID_BUCKETS,
    chunk_rows: int = 1 << 20,
) -> DataFrame:
    """``df`` with ``id_col`` holding each value 1..N exactly once.

    ``order_cols`` (default: all columns) identify a row; rows equal on them
    are copies and get distinct ids. The output has ``id_col`` followed by
    ``order_cols``; other columns are dropped, so pass the full row content.
    The bucket count is part of the numbering: rows keep their ids only as long
    as every caller uses the same ``buckets``, so it never follows the input's size.
    """
    cols = list(order_cols or df.columns)
    counted = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("__copies"))
    chunked = (
        counted.withColumn(
            "__chunk",
            F.explode(
                F.sequence(
                    F.lit(0).cast("bigint"),
                    F.floor((F.col("__copies") - 1) / F.lit(chunk_rows)).cast("bigint"),
                )
            ),
        )
        .withColumn(
            "__len",
            F.least(F.lit(chunk_rows).cast("bigint"), F.col("__copies") - F.col("__chunk") * F.lit(chunk_rows)),
        )
        .withColumn("__hash", F.xxhash64(*cols, "__chunk"))
        .withColumn("__bucket", F.pmod(F.col("__hash"), F.lit(buckets)))
        .drop("__copies")
    )
    # The hash leads the order so the sort decides almost every comparison on
    # one long; the content and chunk behind it keep the order total.
    in_bucket = Window.partitionBy("__bucket").orderBy("__hash", *cols, "__chunk").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    positioned = chunked.withColumn("__end", F.sum("__len").over(in_bucket))
    sizes = chunked.groupBy("__bucket").agg(F.sum("__len").alias("__size"))
    located = positioned.join(F.broadcast(bucket_offsets(sizes, "__bucket", "__size", "__offset")), "__bucket")
    first = F.col("__offset") + F.col("__end") - F.col("__len")
    expanded = located.withColumn(
        "__copy", F.explode(F.sequence(F.lit(0).cast("bigint"), (F.col("__len") - 1).cast("bigint")))
    )
    return expanded.select((first + F.col("__copy") + 1).cast("bigint").alias(id_col), *cols)
