"""Near-duplicate documents by SimHash and covering locality-sensitive hashing."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tripmart.llm.components import connected_components
from tripmart.llm.runs import bucket_blocks, checkpointed, sorted_runs

BITS = 64
HASH_SEED = 42
MAX_BLOCK_ROWS = 50_000


def text_fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The 64-bit SimHash of ``text``: a bit is set if more than half of the
    XXH64 values of its word shingles have it. Words are split at ASCII white
    space, A-Z lower-cased; repeats count. Text of fewer words is one shingle,
    text without words gives 0."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles: Iterable[bytes] = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), dtype="<u8")
    ones = np.zeros(BITS, dtype=np.int64)
    for start in range(0, len(hashes), 32_768):
        part = hashes[start : start + 32_768]
        bits = np.unpackbits(part.view(np.uint8).reshape(len(part), 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.uint16)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3) -> DataFrame:
    """``id, fingerprint`` (the 64 bits as a signed long) of every row of ``docs``.
    Ids may be of any type that can be ordered."""
    columns = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = columns.schema["id"].dataType.simpleString()

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.fromiter(
                (text_fingerprint(t.as_py(), shingle_words) for t in batch.column(1)), np.uint64, batch.num_rows
            )
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values.view(np.int64))], ["id", "fingerprint"])

    return columns.mapInArrow(compute, f"id {kind}, fingerprint long")


def covering_masks(radius: int) -> list[int]:
    """Bit masks such that any two fingerprints at most ``radius`` bits apart are
    equal under at least one mask.

    Each bit position gets a non-zero vector of ``radius + 1`` bits, in turn; the
    mask of a non-zero vector v keeps the positions whose vector has an odd
    product with v. Up to ``radius`` differing positions always leave some v whose
    products with all of them are even, and that mask hides every difference.
    """
    vectors = 2 ** (radius + 1)
    of_bit = [1 + i % (vectors - 1) for i in range(BITS)]
    return [sum(((v & m).bit_count() & 1) << i for i, m in enumerate(of_bit)) for v in range(1, vectors)]


def _links_within(codes: np.ndarray, radius: int) -> Iterator[tuple[int, int]]:
    """Links between row numbers that connect all rows reachable through steps of at
    most ``radius`` bits: one for each row but the first of every connected set."""
    waiting = np.arange(len(codes))
    while len(waiting) > 1:
        reached, waiting = [waiting[0]], waiting[1:]
        while reached and len(waiting):
            at = reached.pop()
            near = np.bitwise_count(codes[waiting] ^ codes[at]) <= radius
            for hit in waiting[near]:
                yield at, hit
                reached.append(hit)
            waiting = waiting[~near]


def near_links(distinct: DataFrame, max_bits: int, max_block_rows: int = MAX_BLOCK_ROWS) -> DataFrame:
    """Links ``src, dst`` between the values of the column ``fingerprint``, each given
    once, that connect exactly those joined by steps of at most ``max_bits``
    differing bits."""
    signed = [m - 2**BITS if m >= 2 ** (BITS - 1) else m for m in covering_masks(max_bits)]
    tables = F.array(*(F.struct(F.lit(t).alias("t"), F.col("fingerprint").bitwiseAND(F.lit(m).cast("long")).alias("key")) for t, m in enumerate(signed)))
    rows = distinct.select("fingerprint", F.explode(tables).alias("b")).select("fingerprint", "b.t", "b.key")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in sorted_runs(batches, ["t", "key", "chunk_a", "chunk_b"]):
            values = table.column("fingerprint").to_numpy()
            codes = values.view(np.uint64)
            found = [(lo + a, lo + b) for lo, hi in zip(starts[:-1], starts[1:]) for a, b in _links_within(codes[lo:hi], max_bits)]
            if found:
                src, dst = np.array(found).T
                yield pa.RecordBatch.from_arrays([pa.array(values[src]), pa.array(values[dst])], ["src", "dst"])

    blocks = bucket_blocks(rows, ["t", "key"], "fingerprint", max_block_rows)
    return blocks.select("t", "key", "chunk_a", "chunk_b", "fingerprint").mapInArrow(compare, "src long, dst long")


def simhash_components(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_bits: int = 3
) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most
    ``max_bits`` bits.

    Returns one row per row of ``docs``: ``id, fingerprint`` (long) and
    ``component``, the smallest id in the group. Null text counts as empty; all
    texts without words share fingerprint 0. A row without an id gets its group's
    component but never names one. Rows of one id and different texts are grouped
    apart. Documents of one fingerprint are compared as one row, so large groups of
    copies cost no more than single documents.
    """
    prints = checkpointed(fingerprints(docs, id_col, text_col, shingle_words))
    distinct = checkpointed(prints.groupBy("fingerprint").agg(F.min("id").alias("id")))
    groups = connected_components(near_links(distinct, max_bits)).select(F.col("id").alias("fingerprint"), F.col("component").alias("group"))
    grouped = distinct.join(groups, "fingerprint", "left").select("fingerprint", "id", F.coalesce("group", "fingerprint").alias("group"))
    smallest = grouped.groupBy("group").agg(F.min("id").alias("component"))
    labelled = grouped.join(smallest, "group").select("fingerprint", "component")
    return prints.join(labelled, "fingerprint").select("id", "fingerprint", "component")
