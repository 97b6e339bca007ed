"""Near-duplicate vectors by random hyperplanes and exact cosine."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm.components import connected_components
from tripmart.llm.runs import bucket_blocks, checkpointed, joined, sorted_runs

MISS_RATE = 1e-3
ROWS_PER_BUCKET = 16
MAX_BLOCK_ROWS = 2_000
PLANES_SEED = 20_240_101


def is_usable(vector: str | Column) -> Column:
    """True for vectors without null or non-finite components."""
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    column = F.col(vector) if isinstance(vector, str) else vector
    return F.coalesce(~F.exists(column, bad), F.lit(False))


def tables_for(rows: int, min_cosine: float) -> tuple[int, int]:
    """Bits per table and number of tables for ``rows`` vectors.

    Bits keep unrelated vectors at about ``ROWS_PER_BUCKET`` to a bucket; tables
    are as many as it takes for a pair at exactly ``min_cosine`` to be missed with
    a chance of ``MISS_RATE`` at most (closer pairs: less)."""
    bits = min(48, max(8, math.ceil(math.log2(max(rows, 1) / ROWS_PER_BUCKET + 1))))
    same = (1 - math.acos(min_cosine) / math.pi) ** bits
    return bits, math.ceil(math.log(MISS_RATE) / math.log(1 - same))


def _codes(vectors: np.ndarray, bits: int, tables: int) -> np.ndarray:
    """Sign patterns (rows x tables) of ``vectors`` against seeded hyperplanes."""
    planes = np.random.default_rng(PLANES_SEED).standard_normal((vectors.shape[1], tables * bits))
    above = (vectors @ planes > 0).reshape(len(vectors), tables, bits)
    return above @ (1 << np.arange(bits, dtype=np.int64))


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Unit vectors in double precision from a list column of equal lengths."""
    rows = len(column)
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    values = flat.flatten().to_numpy().astype(np.float64).reshape(rows, -1)
    values = values / np.abs(values).max(axis=1, keepdims=True)
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def _bucket_links(ids, copies, unit, chunk, codes, table, across, min_cosine):
    """Linked rows of one block: ``(id, link, weight)``, where weight counts the
    vectors linked to the row here for the first time and link joins it to the
    rest of its linked set."""
    rows, cols = (np.flatnonzero(chunk == chunk.min()), np.flatnonzero(chunk == chunk.max())) if across else (np.arange(len(ids)),) * 2
    near = unit[rows] @ unit[cols].T >= min_cosine
    a, b = np.nonzero(near)
    a, b = rows[a], cols[b]
    keep = a < b if not across else np.ones(len(a), dtype=bool)
    a, b = a[keep], b[keep]
    if not len(a):
        return None
    new = np.ones(len(a), dtype=bool)
    for earlier in range(table):
        new &= codes[a, earlier] != codes[b, earlier]
    weight = np.bincount(a[new], copies[b[new]], len(ids)) + np.bincount(b[new], copies[a[new]], len(ids))
    root = np.arange(len(ids))
    while True:  # lowest row number of each linked set
        low = root.copy()
        np.minimum.at(low, a, root[b])
        np.minimum.at(low, b, root[a])
        low = low[low]
        if (low == root).all():
            break
        root = low
    linked = np.unique(np.concatenate([a, b]))
    return ids[linked], ids[root[linked]], weight[linked].astype(np.int64)


def near_vector_links(distinct: DataFrame, min_cosine: float, bits: int, tables: int, max_block_rows: int = MAX_BLOCK_ROWS) -> DataFrame:
    """Links between rows of ``distinct`` (``id, copies, vector``; usable, not
    zero, equal lengths) at cosine ``min_cosine`` or more.

    Returns ``id, link, weight``: the pairs (id, link) connect every linked set,
    and the weights of an id add up to the copies of all rows linked to it. A pair
    that meets in several tables is counted in the first of them."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                codes = _codes(_matrix(batch.column(2)), bits, tables)
                sizes = np.arange(len(codes) + 1, dtype=np.int32) * tables
                listed = pa.ListArray.from_arrays(pa.array(sizes), pa.array(codes.ravel()))
                yield pa.RecordBatch.from_arrays([*batch.columns, listed], ["id", "copies", "vector", "codes"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, starts in sorted_runs(batches, ["t", "code", "chunk_a", "chunk_b"]):
            ids, copies, t = (part.column(c).to_numpy() for c in ("id", "copies", "t"))
            chunk, low, high = (part.column(c).to_numpy() for c in ("chunk", "chunk_a", "chunk_b"))
            unit = _matrix(part.column("vector"))
            codes = _codes(unit, bits, tables)
            found = [
                _bucket_links(ids[lo:hi], copies[lo:hi], unit[lo:hi], chunk[lo:hi], codes[lo:hi], t[lo], low[lo] != high[lo], min_cosine)
                for lo, hi in zip(starts[:-1], starts[1:])
                if hi - lo > 1
            ]
            if found := [f for f in found if f]:
                columns = [pa.array(np.concatenate(c)) for c in zip(*found)]
                yield pa.RecordBatch.from_arrays(columns, ["id", "link", "weight"])

    kind = distinct.schema["vector"].dataType.simpleString()
    rows = distinct.select("id", "copies", "vector").mapInArrow(hashed, f"id long, copies long, vector {kind}, codes array<long>")
    rows = rows.select("id", "copies", "vector", F.posexplode("codes").alias("t", "code"))
    blocks = bucket_blocks(rows, ["t", "code"], "id", max_block_rows)
    return blocks.select("t", "code", "chunk_a", "chunk_b", "chunk", "id", "copies", "vector").mapInArrow(compare, "id long, link long, weight long")


def embedding_components(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", min_cosine: float = 0.95) -> DataFrame:
    """Link vectors whose cosine is ``min_cosine`` or more and label their groups.

    Returns one row per row of ``vectors``: ``id``, ``n_links`` (other vectors
    linked to it directly) and ``component`` (smallest id reachable by links).
    Candidates come from sign patterns against random hyperplanes in several
    tables (see :func:`tables_for`); every candidate pair is checked in double
    precision, so nothing below the limit is linked. Equal vectors are compared
    once and count as linked copies. Vectors that are null, zero or hold null or
    non-finite components link with nothing; vectors of different lengths are
    never compared.
    """
    column = F.col(vector_col)
    given = vectors.select(F.col(id_col).cast("long").alias("id"), column.alias("vector"))
    usable = is_usable("vector") & F.exists("vector", lambda x: x != 0)
    groups = checkpointed(given.where(usable).groupBy("vector").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies")).where("id is not null"))
    lengths = [r[0] for r in groups.select(F.size("vector")).distinct().collect()]
    total = groups.count()
    found: DataFrame | None = None
    for length in lengths:
        same = groups.where(F.size("vector") == length)
        links = near_vector_links(same, min_cosine, *tables_for(total, min_cosine))
        found = links if found is None else found.unionByName(links)
    if found is None:
        return given.select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component"))
    found = checkpointed(found)
    weights = found.groupBy("id").agg(F.sum("weight").alias("weight"))
    components = connected_components(found, "id", "link", large_groups=True)
    labelled = (
        groups.join(weights, "id", "left")
        .join(components, "id", "left")
        .select("vector", F.col("copies") - 1 + F.coalesce("weight", F.lit(0)), F.coalesce("component", "id"))
        .toDF("vector", "n_links", "component")
    )
    return joined(given, labelled, "vector", "left").select(
        "id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component", "id").alias("component")
    )
