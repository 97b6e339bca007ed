"""Exact duplicates by an exchange of Golomb-coded fingerprints."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm.runs import sorted_runs, stored

BLANKS = " \t\n\x0b\x0c\r"
BLOCK_ROWS = 200_000
OWNER_ROWS = 1 << 20
SPARE_BITS = 8  # one text in 2^8 is suspected without a copy
FILTER_WORDS = 1 << 20  # of 64 bits: the most that is broadcast
HOT_SHARE = 1_000  # a group above this part of all suspects is hot; there are fewer such groups than this number
BLOCK = "block long, ids array<long>, chars array<int>, hashes array<long>, digests binary"


def golomb_parameter(count: int, width: int) -> int:
    """Bits of a gap that are stored as they are, for ``count`` numbers below ``width``."""
    return max(0, int(math.log2(max(1.0, 0.69 * width / max(count, 1)))))


def golomb_encode(values: np.ndarray, width: int) -> bytes:
    """Rising, distinct numbers below ``width`` as the gaps between them: the low
    bits of every gap, then the rest as runs of zeros that a one ends."""
    low = golomb_parameter(len(values), width)
    gaps = np.diff(values.astype(np.int64), prepend=-1) - 1
    rest = np.packbits((gaps[:, None] >> np.arange(low) & 1).astype(np.uint8))
    ends = np.cumsum((gaps >> low) + 1)
    runs = np.zeros(int(ends[-1]) if len(ends) else 0, dtype=np.uint8)
    runs[ends - 1] = 1
    return rest.tobytes() + np.packbits(runs).tobytes()


def golomb_decode(code: bytes, count: int, width: int) -> np.ndarray:
    """The ``count`` numbers behind a code of :func:`golomb_encode`."""
    low = golomb_parameter(count, width)
    cut = -(-count * low // 8)
    data = np.frombuffer(code, np.uint8)
    rest = np.unpackbits(data[:cut], count=count * low).reshape(count, low).astype(np.int64) @ (1 << np.arange(low, dtype=np.int64))
    ends = np.flatnonzero(np.unpackbits(data[cut:]))[:count]
    gaps = (np.diff(ends, prepend=-1) - 1 << low) + rest
    return np.cumsum(gaps + 1) - 1


def text_key(text: Column) -> Column:
    """A text without ASCII white space; null counts as empty."""
    return F.translate(F.coalesce(text.cast("string"), F.lit("")), BLANKS, "")


def text_blocks(texts: DataFrame) -> DataFrame:
    """Many rows of ``id, chars, hash, digest`` to one, in order of the hash. A
    block holds rows of one task only."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, waiting, rows = TaskContext.get().partitionId() << 12, [], 0

        def block() -> pa.RecordBatch:
            table = pa.Table.from_batches(waiting).combine_chunks()
            table = table.take(pa.array(np.argsort(table.column("hash").to_numpy(), kind="stable")))
            lists = [pa.ListArray.from_arrays(pa.array([0, rows], pa.int32()), table.column(c).combine_chunks()) for c in ("id", "chars", "hash")]
            digests = b"".join(table.column("digest").to_pylist())
            return pa.RecordBatch.from_arrays([pa.array([number]), *lists, pa.array([digests])], ["block", "ids", "chars", "hashes", "digests"])

        for batch in batches:
            waiting, rows = [*waiting, batch], rows + batch.num_rows
            if rows >= BLOCK_ROWS:
                yield block()
                number, waiting, rows = number + 1, [], 0
        if rows:
            yield block()

    return texts.select("id", "chars", "hash", "digest").mapInArrow(pack, BLOCK)


def _fingerprints(hashes: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct fingerprints of a block in rising order, which of them each row
    has, and how many rows have it."""
    return np.unique((hashes.view(np.uint64) >> np.uint64(64 - bits)).astype(np.int64), return_inverse=True, return_counts=True)


def repeated_fingerprints(blocks: DataFrame, bits: int, owner_bits: int) -> DataFrame:
    """``block, owner, repeats``: a bit for every fingerprint of a block, set if
    another block has it too.

    Every block sends each owner, who has a range of the fingerprints, those of its
    own as a Golomb code, and gets the bits back."""
    width = 1 << (bits - owner_bits)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, hashes in zip(*batch.columns):
                own, _, _ = _fingerprints(hashes.values.to_numpy(), bits)
                owner = own // width
                owners, starts = np.unique(owner, return_index=True)
                parts = np.split(own - owner * width, starts[1:])
                columns = [
                    pa.array(owners, pa.int64()),
                    pa.array([number.as_py()] * len(owners), pa.int64()),
                    pa.array([len(p) for p in parts], pa.int32()),
                    pa.array([golomb_encode(p, width) for p in parts], pa.binary()),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["owner", "block", "count", "code"])

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in sorted_runs(batches, ["owner"]):
            for lo, hi in zip(starts[:-1], starts[1:]):
                run = table.slice(lo, hi - lo)
                counts = run.column("count").to_numpy()
                sent = np.concatenate([golomb_decode(code, int(n), width) for code, n in zip(run.column("code").to_pylist(), counts)])
                _, which, times = np.unique(sent, return_inverse=True, return_counts=True)
                bits_back = np.split((times > 1)[which], np.cumsum(counts)[:-1])
                repeats = pa.array([np.packbits(b).tobytes() for b in bits_back], pa.binary())
                yield from run.select(["block", "owner", "count"]).append_column("repeats", repeats).combine_chunks().to_batches()

    codes = blocks.select("block", "hashes").mapInArrow(send, "owner long, block long, count int, code binary")
    return codes.repartition("owner").sortWithinPartitions("owner").mapInArrow(answer, "block long, owner long, count int, repeats binary")


def suspected(blocks: DataFrame, repeats: DataFrame, bits: int) -> DataFrame:
    """``row, id, chars, hash, digest, suspect`` for every text: its block has or was
    told of another text with its fingerprint."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        told = []
        for batch in batches:
            for row in batch.to_pylist():
                if row["owner"] is not None:
                    told.append(np.unpackbits(np.frombuffer(row["repeats"], np.uint8), count=row["count"]))
                    continue
                hashes = np.array(row["hashes"], dtype=np.int64)
                _, which, times = _fingerprints(hashes, bits)
                suspect = (np.concatenate(told).astype(bool) | (times > 1))[which]
                digests = pa.FixedSizeBinaryArray.from_buffers(pa.binary(32), len(hashes), [None, pa.py_buffer(row["digests"])]).cast(pa.binary())
                numbers = (row["block"] << 24) + np.arange(len(hashes))
                columns = [pa.array(numbers), pa.array(row["ids"], pa.int64()), pa.array(row["chars"], pa.int32()), pa.array(hashes), digests, pa.array(suspect)]
                yield pa.RecordBatch.from_arrays(columns, ["row", "id", "chars", "hash", "digest", "suspect"])
                told = []

    met = repeats.unionByName(blocks, allowMissingColumns=True).repartition("block").sortWithinPartitions("block", F.col("owner").asc_nulls_last())
    return met.mapInArrow(mark, "row long, id long, chars int, hash long, digest binary, suspect boolean")


def _word(hash_col: str) -> Column:
    return F.shiftrightunsigned(hash_col, 64 - int(math.log2(FILTER_WORDS))).alias("word")


def _bit(hash_col: str) -> Column:
    return F.shiftrightunsigned(hash_col, 58 - int(math.log2(FILTER_WORDS))).bitwiseAND(F.lit(63)).cast("int")


def equal_texts(docs: DataFrame, text_col: str, suspects: DataFrame) -> DataFrame:
    """``hash, digest, copies``: the texts of ``suspects`` compared byte by byte.

    A filter of their hashes, of at most ``FILTER_WORDS`` words, goes to the texts,
    so that only those move that may be suspects; copies are merged before they do."""
    bits = suspects.select(_word("hash"), _bit("hash").alias("bit")).selectExpr("word", "shiftleft(1L, bit) bits")
    listed = stored(bits.groupBy("word").agg(F.bit_or("bits").alias("bits")))
    texts = docs.select(text_key(F.col(text_col)).alias("text")).select("text", F.xxhash64("text").alias("hash"))
    near = texts.select("text", "hash", _word("hash")).join(F.broadcast(listed), "word").where(F.getbit("bits", _bit("hash")) == 1)
    return near.groupBy("hash", "text").agg(F.count(F.lit(1)).alias("copies")).select("hash", F.unhex(F.sha2("text", 256)).alias("digest"), "copies")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Groups of texts that are equal but for ASCII white space.

    Returns one row per row of ``docs``: ``id, keep_id, group_size, kept, digest``.
    The row with the longest original text stays, of equally long ones that of the
    smallest id (null comes last), and of repeated rows any single one. ``digest`` is
    the SHA-256 of the text without white space. Null text is empty, and empty texts
    equal each other. An empty table gives an empty result.

    One pass over the texts makes short fingerprints. Blocks of them find out from
    the owners of their ranges which occur elsewhere; only texts that may have a copy
    are shuffled, to be compared byte by byte.
    """
    text = F.col(text_col)
    keyed = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.length(text.cast("string")), F.lit(0)).alias("chars"), text_key(text).alias("text"))
    blocks = stored(text_blocks(keyed.select("id", "chars", F.xxhash64("text").alias("hash"), F.unhex(F.sha2("text", 256)).alias("digest"))))
    total = blocks.agg(F.sum(F.size("ids"))).first()[0] or 0
    bits = min(62, total.bit_length() + SPARE_BITS)
    owner_bits = min(bits, max(4, (total // OWNER_ROWS).bit_length()))
    rows = stored(suspected(blocks, repeated_fingerprints(blocks, bits, owner_bits), bits))

    suspects = rows.where("suspect").drop("suspect")
    best = F.max(F.struct("chars", (-F.col("id")).alias("order"), "row", "id"))
    alike = suspects.groupBy("hash", "digest").agg(best.alias("best"), F.count(F.lit(1)).alias("rows"))
    proven = F.when(F.col("copies") == F.col("rows"), F.col("rows")).otherwise(F.raise_error(F.lit("different texts share a SHA-256 digest")))
    groups = stored(
        alike.join(equal_texts(docs, text_col, suspects), ["hash", "digest"]).select("hash", "digest", F.col("best.id").alias("keep_id"), F.col("best.row").alias("keep_row"), proven.alias("group_size"))
    )
    # A few large groups may hold most suspects: they go to the rows, not the rows to them.
    hot = F.col("group_size") > F.lit(total / HOT_SHARE)
    met = suspects.join(F.broadcast(groups.where(hot)), ["hash", "digest"], "left")
    large = met.where("group_size is not null")
    small = met.where("group_size is null").select(*suspects.columns).join(groups.where(~hot), ["hash", "digest"])
    alone = rows.where("not suspect").select("id", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), "digest")
    result = lambda df: df.select("id", "keep_id", "group_size", (F.col("row") == F.col("keep_row")).alias("kept"), "digest")
    return alone.unionByName(result(large)).unionByName(result(small))
