"""Exact top-k search by inner product over a pivot-distance index."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.llm.runs import checkpointed, sorted_runs

PIVOTS = 32  # at least; large tables get one per ANNULUS_ROWS rows
MAX_PIVOTS = 1_024
ANNULUS_ROWS = 2_000
QUERY_GROUP_ROWS = 2_000
SLACK = 1e-6
RESULT = "query_id long, rank int, id long, score long"


def quantised(vectors: DataFrame, id_col: str, vector_col: str, scale: float) -> DataFrame:
    """``id, vector`` with every component x as floor(scale * x) (long). Vectors
    that are null, empty or hold null or non-finite components are left out, and
    so are rows without an id."""
    cells = F.transform(F.col(vector_col), lambda x: x.cast("double") * F.lit(float(scale)))
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), cells.alias("cells"))
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    usable = F.coalesce(~F.exists("cells", bad) & (F.size("cells") > 0), F.lit(False))
    return rows.where(usable & F.col("id").isNotNull()).select("id", F.transform("cells", lambda x: F.floor(x)).alias("vector"))


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy().reshape(len(column), -1)


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whole-number inner products of all rows; doubles are exact below 2^53."""
    if float(np.abs(a).max()) * float(np.abs(b).max()) * a.shape[1] < 2**53:
        return (a.astype(np.float64) @ b.T.astype(np.float64)).astype(np.int64)
    return a @ b.T


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest scores, ties to the smaller id."""
    if len(scores) > k:
        worst = np.partition(scores, len(scores) - k)[len(scores) - k]
        at = np.flatnonzero(scores >= worst)
    else:
        at = np.arange(len(scores))
    return at[np.lexsort((ids[at], -scores[at]))[:k]]


def _meets() -> Column:
    """True if a row of the annulus may lie within a query's reach, by the triangle
    inequality on their distances from the annulus's pivot."""
    at = F.get("away", F.col("ring"))
    return (F.col("outer") >= at - F.col("reach")) & (F.col("inner") <= at + F.col("reach"))


def annuli_in_reach(queries: DataFrame, annuli: DataFrame) -> DataFrame:
    """``query_group`` and the columns of ``annuli`` (``annulus, ring, inner, outer``):
    the annuli that at least one query of the group (``query_group, away, reach``) has
    to search. Bounds of whole groups come first, so that few pairs are left to judge
    query by query."""
    bounds = (
        queries.select("query_group", "reach", F.posexplode("away").alias("ring", "at"))
        .groupBy("query_group", "ring")
        .agg(F.min(F.col("at") - F.col("reach")).alias("low"), F.max(F.col("at") + F.col("reach")).alias("high"))
    )
    near = bounds.join(annuli, "ring").where("outer >= low and inner <= high").select("query_group", *annuli.columns)
    return near.join(queries.select("query_group", "away", "reach"), "query_group").where(_meets()).select(near.columns).distinct()


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 20, pivots: int = PIVOTS, annulus_rows: int = ANNULUS_ROWS) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest inner product, per query.

    Both tables have ``id, vector`` with whole-number components. Returns
    ``query_id, rank, id, score``; a query never finds its own id, ties go to the
    smaller id, and a query with fewer candidates gets all of them. Vectors are
    compared with those of their own length.

    One further coordinate, sqrt(M^2 - |x|^2) with M the largest norm, puts all
    vectors at distance M from the origin; nearness to a query is then the order
    by inner product. Every vector is keyed by its nearest pivot and its distance
    from it, and annuli of about ``annulus_rows`` neighbours in that order form
    the index. Queries travel in groups. Each is searched first in a close annulus of
    its own pivot and in one of the group's main pivot, which bounds the distance of
    its k-th result; the triangle inequality rules out all annuli beyond that bound,
    and the others are searched for rows that reach it.

    The pivots are rows drawn by hash, ``pivots`` or one per ``annulus_rows`` rows if
    that is more, up to ``MAX_PIVOTS``; any choice gives the same result. Only pivots
    and per-pivot totals come to the driver.
    """
    lengths = [r[0] for r in queries.select(F.size("vector")).distinct().collect()]
    found = vectors.sparkSession.createDataFrame([], RESULT)
    for length in lengths:
        same = F.size("vector") == length
        found = found.unionByName(_search_equal_lengths(vectors.where(same), queries.where(same), k, pivots, annulus_rows))
    return found


def _search_equal_lengths(vectors: DataFrame, queries: DataFrame, k: int, pivots: int, annulus_rows: int) -> DataFrame:
    square = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x)
    longest, rows = vectors.agg(F.max(square), F.count(F.lit(1))).first()
    if longest is None:
        return vectors.sparkSession.createDataFrame([], RESULT)
    pivots = max(pivots, min(MAX_PIVOTS, rows // annulus_rows))
    drawn = vectors.orderBy(F.xxhash64("id"), "id").limit(pivots).collect()
    centre = np.array([r["vector"] for r in drawn], dtype=np.float64)
    centre = np.hstack([centre, np.sqrt(np.maximum(longest - (centre**2).sum(1), 0))[:, None]])

    def keyed(lifted: bool):
        """Distances from all pivots; vectors are lifted to norm M, queries not."""

        def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if not batch.num_rows:
                    continue
                points = _matrix(batch.column(1)).astype(np.float64)
                norms = (points**2).sum(1)
                extra = np.sqrt(np.maximum(longest - norms, 0)) if lifted else np.zeros(len(points))
                full = np.hstack([points, extra[:, None]])
                away = np.sqrt(np.maximum((full**2).sum(1)[:, None] + (centre**2).sum(1) - 2 * full @ centre.T, 0))
                nearest = away.argmin(1)
                columns = [*batch.columns, pa.array(nearest.astype(np.int32)), pa.array(away[np.arange(len(away)), nearest])]
                names = ["id", "vector", "pivot", "distance"]
                if not lifted:
                    offsets = np.arange(len(away) + 1, dtype=np.int32) * away.shape[1]
                    columns += [pa.ListArray.from_arrays(pa.array(offsets), pa.array(away.ravel())), pa.array(norms)]
                    names += ["away", "square"]
                yield pa.RecordBatch.from_arrays(columns, names)

        return compute

    kind = "id long, vector array<long>, pivot int, distance double"
    points = checkpointed(vectors.select("id", "vector").mapInArrow(keyed(True), kind))
    asked = queries.select("id", "vector").mapInArrow(keyed(False), f"{kind}, away array<double>, square double")

    # Annuli: equal steps of distance around each pivot; a step that still holds
    # too many rows (copies lie at one distance) is dealt into parts by hash.
    spans = points.groupBy("pivot").agg(F.min("distance").alias("inner"), F.max("distance").alias("outer"), F.count(F.lit(1)).alias("n"))
    steps = F.ceil(F.col("n") / F.lit(annulus_rows))
    step = F.least(F.floor((F.col("distance") - F.col("inner")) / (F.col("outer") - F.col("inner") + F.lit(SLACK)) * steps), steps - 1)
    stepped = points.join(spans, "pivot").select("id", "vector", "pivot", "distance", step.alias("step"))
    parts = stepped.groupBy("pivot", "step").agg(
        F.min("distance").alias("inner"), F.max("distance").alias("outer"), F.count(F.lit(1)).alias("n"), F.ceil(F.count(F.lit(1)) / F.lit(annulus_rows)).alias("parts")
    )
    part = F.pmod(F.xxhash64("id"), "parts")
    name = lambda p: F.xxhash64("pivot", "step", p)
    index = stepped.join(parts.select("pivot", "step", "parts"), ["pivot", "step"]).select("id", "vector", name(part).alias("annulus"))
    annuli = checkpointed(
        parts.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
        .select(name(F.col("part")).alias("annulus"), F.col("pivot").alias("ring"), "inner", "outer", (F.col("n") / F.col("parts")).alias("size"))
    )

    # Query groups: neighbours by pivot, about QUERY_GROUP_ROWS together.
    per_pivot = {r["pivot"]: r["count"] for r in asked.groupBy("pivot").count().collect()}
    before, seen = {}, 0
    for pivot in sorted(per_pivot):
        before[pivot], seen = seen, seen + per_pivot[pivot]
    lookup = lambda d: F.element_at(F.create_map(*(F.lit(x).cast("long") for kv in d.items() for x in kv)), F.col("pivot").cast("long"))
    if not per_pivot:
        return vectors.sparkSession.createDataFrame([], RESULT)
    group = F.floor((lookup(before) + F.pmod(F.xxhash64("id"), lookup(per_pivot))) / F.lit(QUERY_GROUP_ROWS))
    asked = checkpointed(asked.withColumn("query_group", group))

    def search(pairs: DataFrame, asked: DataFrame, wanted: Column) -> DataFrame:
        """Best ``k`` rows per query for ``query_group, annulus`` pairs, if they score
        at least the query's ``bound``. A query skips annuli that are not ``wanted``."""
        rows = pairs.join(index, "annulus").select("query_group", "annulus", F.lit(0).alias("role"), "id", "vector", F.lit(0).cast("long").alias("bound"))
        wants = pairs.join(asked, "query_group").where(wanted).select("query_group", "annulus", F.lit(1).alias("role"), "id", "vector", "bound")
        keys = ["query_group", "annulus"]
        met = rows.unionByName(wants).repartition(*keys).sortWithinPartitions(*keys, "role")

        def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for table, starts in sorted_runs(batches, keys):
                for lo, hi in zip(starts[:-1], starts[1:]):
                    run = table.slice(lo, hi - lo)
                    ids, bound = run.column("id").to_numpy(), run.column("bound").to_numpy()
                    split = int((run.column("role").to_numpy() == 0).sum())
                    if split in (0, len(ids)):
                        continue
                    cells = _matrix(run.column("vector"))
                    out = []
                    for start in range(split, len(ids), 256):
                        scores = _products(cells[start : start + 256], cells[:split])
                        for i, row in enumerate(scores, start):
                            fit = np.flatnonzero((row >= bound[i]) & (ids[:split] != ids[i]))
                            best = fit[_best(row[fit], ids[fit], k)]
                            out.append((np.full(len(best), ids[i]), ids[best], row[best]))
                    columns = [pa.array(np.concatenate(c), pa.int64()) for c in zip(*out)]
                    yield pa.RecordBatch.from_arrays(columns, ["query_id", "id", "score"])

        order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
        found = met.mapInArrow(compare, "query_id long, id long, score long")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    lowest = F.lit(-(2**63)).cast("long")
    own = asked.groupBy("query_group", F.col("pivot").alias("ring")).agg(F.avg("distance").alias("at"), F.count(F.lit(1)).alias("n"))
    main = own.groupBy("query_group").agg(F.max_by("ring", "n").alias("main"))
    gap = F.abs((F.col("inner") + F.col("outer")) / 2 - F.col("at"))
    closest = F.min_by("annulus", F.struct(F.col("size") <= k, gap)).alias("annulus")
    home = own.join(annuli, "ring").groupBy("query_group", "ring").agg(closest).join(main, "query_group")
    first = search(home, asked.withColumn("bound", lowest), (F.col("ring") == F.col("pivot")) | (F.col("ring") == F.col("main")))
    reached = first.groupBy(F.col("query_id").alias("id")).agg(F.min("score").alias("kth"), F.count(F.lit(1)).alias("n")).where(F.col("n") >= k)

    # A vector that scores at least the bound lies within `reach` of the query.
    reach = F.when(F.col("kth").isNull(), F.lit(float("inf"))).otherwise(
        F.sqrt(F.greatest(F.col("square") + F.lit(float(longest)) - 2.0 * F.col("kth"), F.lit(0.0))) * (1 + SLACK) + SLACK
    )
    bounded = asked.join(reached.select("id", "kth"), "id", "left").withColumn("bound", F.coalesce("kth", lowest)).withColumn("reach", reach)
    bounded = checkpointed(bounded)
    return search(annuli_in_reach(bounded, annuli), bounded, _meets()).select("query_id", "rank", "id", "score")
