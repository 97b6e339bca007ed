"""Remove passages that occur more than once in a corpus, with a sparse suffix
array that is spread over the cluster."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.anchors import GRAM, RollingHash, window_anchors
from tripmart.llm.runs import sorted_runs, stored

BUFFER_BYTES = 1 << 20
PIECE_BYTES = 1 << 23
MAX_RUN = 20_000  # surroundings of up to 361 bytes, so about 7 MB in a task
FULL, COMPARE, OPEN = 1, 2, 4


def _buffers(batch: pa.RecordBatch, window: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Texts of a batch joined into buffers: ``data, ends, rows, offsets``. A very
    long text comes in pieces that overlap, so every window is whole in one."""
    parts: list[tuple[int, int, bytes]] = []
    size = 0

    def buffer():
        data = np.frombuffer(b"".join(p[2] for p in parts), dtype=np.uint8)
        return data, np.cumsum([len(p[2]) for p in parts]), np.array([p[0] for p in parts]), np.array([p[1] for p in parts])

    for row, text in zip(batch.column(0).to_pylist(), batch.column(1)):
        data = (text.as_py() or "").encode("utf-8", "surrogatepass")
        for start in range(0, max(len(data) - window + 1, 0), PIECE_BYTES):
            parts.append((row, start, data[start : start + PIECE_BYTES + window - 1]))
            size += len(parts[-1][2])
            if size >= BUFFER_BYTES:
                yield buffer()
                parts, size = [], 0
    if parts:
        yield buffer()


def suffixes(texts: DataFrame, window: int) -> DataFrame:
    """The suffixes of ``texts`` (``row, text``) that start at an anchor.

    Returns ``key, context, row, place``. The key orders suffixes by their first
    three bytes, then by the hash of their first ``GRAM``. The context is the hash
    of all bytes in windows with this anchor, and the place packs the first of
    these windows, the anchor's distance from it and the number of windows."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data, ends, rows, offsets in _buffers(batch, window):
                hashes = RollingHash(data)
                anchors = window_anchors(hashes, window)
                starts = np.arange(len(anchors))
                text = np.searchsorted(ends, starts, "right")
                inside = starts + window <= ends[text]
                anchors, starts, text = anchors[inside], starts[inside], text[inside]
                first = np.flatnonzero((np.diff(anchors, prepend=-1) != 0) | (np.diff(text, prepend=-1) != 0))
                last = np.append(first[1:], len(anchors)) - 1
                at, low, high, text = anchors[first], starts[first], starts[last], text[first]
                lead = data[at].astype(np.int64) << 16 | data[at + 1].astype(np.int64) << 8 | data[at + 2]
                key = lead << 40 | (hashes.of(at, at + GRAM) >> np.uint64(24)).astype(np.int64)
                context = hashes.of(low, high + window).view(np.int64)
                begins = np.concatenate([[0], ends[:-1]])
                place = (low - begins[text] + offsets[text]) << 16 | (at - low) << 8 | (high - low)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in (key, context, rows[text], place)], ["key", "context", "row", "place"])

    return texts.select("row", "text").mapInArrow(scan, "key long, context long, row long, place long")


def _classify(table: pa.Table, edge_runs: tuple[bool, bool]) -> pa.RecordBatch:
    """Mark the suffixes of a sorted stretch that share their key with another one.

    A run that touches an end of the partition may go on in the next one. Copies
    found here are final there too; the first suffix of each context stays open, and
    its last column holds the number of its copies here."""
    key, context = table.column("key").to_numpy(), table.column("context").to_numpy()
    new_key = np.concatenate([[True], key[1:] != key[:-1]])
    new_context = new_key | np.concatenate([[True], context[1:] != context[:-1]])
    run, group = np.cumsum(new_key) - 1, np.cumsum(new_context) - 1
    contexts = np.bincount(run[new_context])[run]
    copies = np.bincount(group)[group]
    state = np.where(copies > 1, FULL, 0) | np.where((contexts > 1) & new_context, COMPARE, 0)
    edge = new_context & ((run == 0) & edge_runs[0] | (run == run[-1]) & edge_runs[1])
    state = np.where(edge, OPEN, state)
    contexts = np.where(edge, copies, contexts)
    keep = np.flatnonzero(state)
    kept = table.take(pa.array(keep)).combine_chunks()
    columns = [kept.column(c).combine_chunks() for c in ("key", "context", "row", "place")]
    columns += [pa.array(state[keep].astype(np.int32)), pa.array(contexts[keep])]
    return pa.RecordBatch.from_arrays(columns, ["key", "context", "row", "place", "state", "contexts"])


def repeated_suffixes(found: DataFrame) -> DataFrame:
    """Suffixes that share their key with others: ``key, row, place, state,
    contexts``.

    Sampled splitters deal the suffixes into ranges by their leading bytes, so a
    passage of many copies may fill several ranges; each is sorted and read once.
    Runs at the borders of ranges are counted together afterwards."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, first = None, True
        for table, _ in sorted_runs(batches, ["key"]):
            if held is not None:
                yield _classify(held, (first, False))
                first = False
            held = table
        if held is not None:
            yield _classify(held, (first, True))

    order = ["key", "context", "row", "place"]
    schema = "key long, context long, row long, place long, state int, contexts long"
    marked = stored(found.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(read, schema))
    border = marked.where(F.col("state") == OPEN).drop("state").withColumnRenamed("contexts", "here")
    groups = border.groupBy("key", "context").agg(F.sum("here").alias("copies"), F.min(F.struct("row", "place")).alias("first"))
    runs = groups.groupBy("key").agg(F.count(F.lit(1)).alias("contexts"))
    state = F.when(F.col("copies") > 1, FULL).otherwise(0) + F.when((F.col("contexts") > 1) & (F.col("first") == F.struct("row", "place")), COMPARE).otherwise(0)
    joined = border.join(groups.join(runs, "key"), ["key", "context"]).withColumn("state", state).where("state > 0")
    columns = ["key", "row", "place", "state", "contexts"]
    return marked.where(F.col("state") != OPEN).select(columns).unionByName(joined.select(columns))


def _surroundings(texts: DataFrame, marked: DataFrame, window: int, max_run: int) -> DataFrame:
    """The bytes around marked suffixes: ``key, row, start, answer, bytes``. Where a
    key has more than ``max_run`` of them, one row per window instead, with the hash
    of the window as the key and no bytes."""
    single = (F.col("contexts") > max_run).alias("single")
    marks = marked.groupBy("row").agg(F.collect_list(F.struct("place", "key", "state", single)).alias("marks"))
    names = ["key", "row", "start", "answer", "bytes"]
    kinds = (pa.int64(), pa.int64(), pa.int64(), pa.bool_(), pa.binary())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part, out = batch.slice(start, 500), []
                for row, text, marks in zip(part.column(0).to_pylist(), part.column(1), part.column(2)):
                    data = text.as_py().encode("utf-8", "surrogatepass")
                    for mark in marks.as_py():
                        low, more = mark["place"] >> 16, mark["place"] & 255
                        near, answer = data[low : low + more + window], not mark["state"] & FULL
                        if not mark["single"]:
                            out.append((mark["key"], row, low, answer, near))
                            continue
                        at = np.arange(more + 1)
                        hashes = RollingHash(np.frombuffer(near, dtype=np.uint8)).of(at, at + window)
                        out += [(h, row, low + i, answer, None) for i, h in enumerate(hashes.view(np.int64).tolist())]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)], names)

    return texts.join(marks, "row").select("row", "text", "marks").mapInArrow(cut, "key long, row long, start long, answer boolean, bytes binary")


def partly_repeated(texts: DataFrame, marked: DataFrame, window: int, max_run: int = MAX_RUN) -> DataFrame:
    """``row, start, end``: repeated bytes around suffixes whose surroundings differ
    from each other, found by comparing all windows of the suffixes of one key.

    A task holds the surroundings of one key, ``max_run`` at most. The windows of
    keys that have more are counted by their hashes instead."""
    near = stored(_surroundings(texts, marked.where(F.col("state").bitwiseAND(COMPARE) > 0), window, max_run))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in sorted_runs(batches, ["key"]):
            rows, begins, answers = (table.column(c).to_numpy(zero_copy_only=False) for c in ("row", "start", "answer"))
            near = table.column("bytes").to_pylist()
            found = []
            for lo, hi in zip(starts[:-1], starts[1:]):
                if hi - lo < 2 or not answers[lo:hi].any():
                    continue
                sizes = np.array([len(b) for b in near[lo:hi]])
                counts = sizes - window + 1
                owner = np.repeat(np.arange(hi - lo), counts)
                inner = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
                at = inner + (np.cumsum(sizes) - sizes)[owner]
                hashes = RollingHash(np.frombuffer(b"".join(near[lo:hi]), dtype=np.uint8)).of(at, at + window)
                _, group, copies = np.unique(hashes, return_inverse=True, return_counts=True)
                again = (copies[group] > 1) & answers[lo:hi][owner]
                place = np.flatnonzero(again)
                if len(place):
                    breaks = np.flatnonzero((np.diff(place) > 1) | (np.diff(owner[place]) > 0)) + 1
                    first, last = place[np.concatenate([[0], breaks])], place[np.append(breaks, len(place)) - 1]
                    base = begins[lo:hi][owner[first]]
                    found.append((rows[lo:hi][owner[first]], base + inner[first], base + inner[last] + window))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], ["row", "start", "end"])

    whole = near.where("bytes is not null").repartition("key").sortWithinPartitions("key")
    spans = whole.mapInArrow(compare, "row long, start long, end long")
    windows = near.where("bytes is null").drop("bytes")
    again = windows.groupBy("key").count().where("count > 1").select("key")
    return spans.unionByName(windows.where("answer").join(again, "key").select("row", "start", (F.col("start") + window).alias("end")))


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 200) -> DataFrame:
    """Remove every byte covered by a string of ``window`` bytes that also starts
    somewhere else in the corpus, in the same text or another one.

    Returns one row per row of ``docs``: ``id, n_bytes, removed`` (spans as
    ``array<struct<start, end>>`` of byte offsets, apart from each other) and
    ``kept`` (binary, the remaining bytes). Texts are judged as given, as UTF-8;
    matches never cross texts. Null text is empty. ``window`` is 64 to 250.

    Instead of all suffixes the array holds those at anchors, which every window
    has at a place given by its content alone; equal windows therefore meet at equal
    anchors. Equality of long strings is decided by 64-bit hashes.
    """
    given = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    texts = given.withColumn("row", F.xxhash64("id", "text"))
    marked = stored(repeated_suffixes(suffixes(texts, window)))
    first = F.shiftright("place", 16)
    whole = marked.where(F.col("state").bitwiseAND(FULL) > 0).select("row", first.alias("start"), (first + F.col("place").bitwiseAND(255) + window).alias("end"))
    spans = whole.unionByName(partly_repeated(texts.select("row", "text"), marked, window))
    of_text = spans.groupBy("row").agg(F.collect_list(F.struct("start", "end")).alias("spans"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch.column(1), batch.column(2)):
                data = text.as_py().encode("utf-8", "surrogatepass")
                merged: list[dict[str, int]] = []
                for span in sorted(spans.as_py() or (), key=lambda s: s["start"]):
                    if merged and span["start"] <= merged[-1]["end"]:
                        merged[-1]["end"] = max(merged[-1]["end"], span["end"])
                    else:
                        merged.append(span)
                edges = [0, *(e for s in merged for e in (s["start"], s["end"])), len(data)]
                kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))
                rows.append((len(data), merged, kept))
            sizes, removed, kept = zip(*rows) if rows else ((), (), ())
            kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(removed, kind), pa.array(kept, pa.binary())], ["id", "n_bytes", "removed", "kept"])

    joined = texts.join(of_text, "row", "left").select("id", "text", "spans")
    return joined.mapInArrow(remove, "id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary")
