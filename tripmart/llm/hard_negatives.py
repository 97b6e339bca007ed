"""Hard negatives by exact inner products in a residue number system."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.llm.runs import sorted_runs, stored

ROWS_PER_BLOCK = 4_096
ANCHORS_PER_GROUP = 4_096
ANCHORS_AT_ONCE = 256
SLICE = 1_024  # components that are multiplied before the remainder is taken
EXACT_FLOAT = 2**24  # whole numbers up to here are exact in float32
LARGEST_SQUARE = 2.0**51
CELL = ["size", "label", "block", "group"]


def residue_primes(dims: int, largest: float) -> list[int]:
    """Primes small enough that remainders multiply exactly in float32, and enough of
    them to tell all scores from ``-largest`` to ``largest`` apart."""
    half = int((EXACT_FLOAT / min(dims, SLICE)) ** 0.5)
    primes, product = [], 1
    for p in range(2 * half + 1, 2, -1):
        if all(p % q for q in range(2, int(p**0.5) + 1)):
            primes.append(p)
            product *= p
            if product > 2 * largest + 1:
                break
    return primes


def residues(vectors: np.ndarray, primes: list[int]) -> list[np.ndarray]:
    """Remainders from -(p - 1) / 2 to (p - 1) / 2 for every prime, as float32."""
    return [((vectors + p // 2) % p - p // 2).astype(np.float32) for p in primes]


def residue_products(a: list[np.ndarray], b: list[np.ndarray], primes: list[int]) -> np.ndarray:
    """Inner products of all rows of two matrices given by their remainders: one
    float32 product per prime, joined by the Chinese remainder theorem."""
    value, range_ = np.zeros((len(a[0]), len(b[0])), dtype=np.int64), 1
    for left, right, p in zip(a, b, primes):
        rest = np.zeros(value.shape, dtype=np.int64)
        for start in range(0, left.shape[1], SLICE):
            rest += (left[:, start : start + SLICE] @ right[:, start : start + SLICE].T).astype(np.int64)
        value += (rest - value) % p * pow(range_, -1, p) % p * range_
        range_ *= p
    return np.where(value > range_ // 2, value - range_, value)


def _first(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, ties to the smaller id."""
    at = np.arange(len(scores))
    if len(scores) > k:
        at = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[len(scores) - k])
    return at[np.lexsort((ids[at], -scores[at]))[:k]]


def _scored(rows: DataFrame, anchors: DataFrame, by_label: bool, largest: float, select: Callable, columns: dict[str, str]) -> DataFrame:
    """What ``select`` picks from the scores of every anchor with every row, of the
    same label only if ``by_label``.

    Rows are dealt into blocks and anchors into groups, both of bounded size, and
    every block meets every group in a task of its own; so a label that holds most
    rows is only more blocks. ``select(scores, ids, labels, anchor)`` returns the
    places it keeps and further columns for them."""
    cell = {"size": F.size("vector"), "label": F.col("label") if by_label else F.lit(0).cast("long")}
    keyed = lambda df: df.select(*(v.alias(f"cell_{k}") for k, v in cell.items()), "*")
    rows, anchors = keyed(rows), keyed(anchors)
    keys = ["cell_size", "cell_label"]
    part = lambda n, most: F.ceil(n / F.lit(most)).cast("int")
    sizes = stored(
        rows.groupBy(*keys).agg(part(F.count(F.lit(1)), ROWS_PER_BLOCK).alias("blocks"))
        .join(anchors.groupBy(*keys).agg(part(F.count(F.lit(1)), ANCHORS_PER_GROUP).alias("groups")), keys)
    )
    own = lambda n: F.pmod(F.xxhash64("id"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    dealt = rows.join(sizes, keys).withColumn("cell_block", own("blocks")).withColumn("cell_group", every("groups"))
    asked = anchors.join(sizes, keys).withColumn("cell_group", own("groups")).withColumn("cell_block", every("blocks"))
    order = [f"cell_{c}" for c in CELL]
    plain = [*order, "anchor", "id", "label", "vector"]
    met = dealt.withColumn("anchor", F.lit(0)).select(*plain).unionByName(
        asked.withColumn("anchor", F.lit(1)).select(*plain, *(c for c in anchors.columns if c not in plain and c not in keys)), allowMissingColumns=True
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in sorted_runs(batches, order):
            for lo, hi in zip(starts[:-1], starts[1:]):
                run = table.slice(lo, hi - lo)
                split = int((run.column("anchor").to_numpy() == 0).sum())
                if split in (0, hi - lo):
                    continue
                vectors = run.column("vector").combine_chunks().flatten().to_numpy().reshape(hi - lo, -1)
                ids, labels = run.column("id").to_numpy()[:split], run.column("label").to_numpy()[:split]
                primes = residue_primes(vectors.shape[1], largest)
                given, out = residues(vectors[:split], primes), []
                for start in range(split, hi - lo, ANCHORS_AT_ONCE):
                    some = run.slice(start, ANCHORS_AT_ONCE)
                    scores = residue_products(residues(vectors[start : start + ANCHORS_AT_ONCE], primes), given, primes)
                    for row, anchor in zip(scores, some.drop_columns(["vector"]).to_pylist()):
                        at, *more = select(row, ids, labels, anchor)
                        out.append((np.full(len(at), anchor["id"]), ids[at], row[at], *more))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c), pa.int64()) for c in zip(*out)], list(columns))

    return met.repartition(*order).sortWithinPartitions(*order, "anchor").mapInArrow(compare, ", ".join(f"{c} {t}" for c, t in columns.items()))


def hard_negatives(
    vectors: DataFrame, anchors: str, positives: int = 5, negatives: int = 5, lowest_percent: int = 80
) -> DataFrame:
    """For each anchor and each of its positives, rows of another label that score
    nearly as high as the positive.

    ``vectors`` has ``id, label, vector`` with whole-number components; ``anchors`` is
    a condition on ``id`` that picks the anchors. A score is the inner product with the
    anchor. An anchor's positives are its ``positives`` highest other rows of the same
    label, and a positive's negatives the ``negatives`` highest of other labels among
    those from ``lowest_percent`` per cent of its score up to its score; ties go to the
    smaller id. Returns ``anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score``.

    Rows without id, label or usable vector take no part, nor do vectors whose squared
    norm reaches 2^51. Of rows that share an id one counts, that of the smallest label
    and vector. Vectors of different lengths are never compared. Anchors without
    positives and positives without negatives give no rows.

    Scores are exact: small primes' remainders are multiplied in float32, where they
    cannot round."""
    square = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x)
    code = F.when(F.col("label").isNotNull(), F.xxhash64(F.col("label").cast("string"))).alias("label")
    usable = vectors.select(F.col("id").cast("long").alias("id"), code, F.col("vector").cast("array<long>").alias("vector")).where(
        F.col("id").isNotNull() & F.col("label").isNotNull() & ~F.exists("vector", lambda x: x.isNull()) & (F.size("vector") > 0)
    )
    single = usable.withColumn("square", square).where(F.col("square") < LARGEST_SQUARE).groupBy("id").agg(F.min(F.struct("label", "vector", "square")).alias("row"))
    rows = stored(single.select("id", "row.*"))
    largest = rows.agg(F.max("square")).first()[0] or 0.0
    rows = rows.drop("square")
    asked = rows.where(anchors)

    def nearest(scores: np.ndarray, ids: np.ndarray, labels: np.ndarray, anchor: dict) -> tuple:
        others = np.flatnonzero(ids != anchor["id"])
        return (others[_first(scores[others], ids[others], positives)],)

    def window(scores: np.ndarray, ids: np.ndarray, labels: np.ndarray, anchor: dict) -> tuple:
        wanted = anchor["positives"]
        high, low = max(p["score"] for p in wanted), min(lowest_percent * p["score"] for p in wanted)
        at = np.flatnonzero((labels != anchor["label"]) & (scores <= high) & (100 * scores >= low))
        at = at[np.lexsort((ids[at], -scores[at]))]
        places, numbers, limits = [], [], []
        for p in wanted:
            fit = at[(scores[at] <= p["score"]) & (100 * scores[at] >= lowest_percent * p["score"])][:negatives]
            places.append(fit)
            numbers.append(np.full(len(fit), p["id"]))
            limits.append(np.full(len(fit), p["score"]))
        return tuple(np.concatenate(c).astype(np.int64) for c in (places, numbers, limits))

    best = lambda key, score, row: F.row_number().over(Window.partitionBy(*key).orderBy(F.desc(score), row))
    pairs = _scored(rows, asked, True, largest, nearest, {"anchor_id": "long", "id": "long", "score": "long"})
    chosen = pairs.withColumn("rank", best(["anchor_id"], "score", "id")).where(F.col("rank") <= positives)
    listed = chosen.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct("id", "score")).alias("positives"))
    columns = {"anchor_id": "long", "negative_id": "long", "negative_score": "long", "positive_id": "long", "positive_score": "long"}
    found = _scored(rows, stored(asked.join(listed, "id")), False, largest, window, columns)
    ranked = found.withColumn("rank", best(["anchor_id", "positive_id"], "negative_score", "negative_id")).where(F.col("rank") <= negatives)
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
