"""Language-model scores of texts from a log-frequency Bloom filter."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tripmart.llm.runs import sorted_runs, stored

WORD, PAIR, TEXT = 0, 1, 2
END = xxh64_intdigest(b" end of text")  # no word holds a blank
SLAB_TOKENS = 1_000_000  # tokens that are counted and scored together, which bounds a task's memory
TOKENS_PER_BUCKET = 2_500_000
BITS_PER_ENTRY = 12
PROBES = 6
PAIR_WEIGHT = 0.1
ADDED = 0.1
KEYS = ["kind", "bucket"]
SLAB = "slab long, learn boolean, tokens long, ids array<long>, lengths array<long>, words binary, codes binary"


def text_words(text: str | None) -> np.ndarray:
    """Hashes of the words of a text (split at ASCII white space, A-Z lower-cased),
    then the end mark."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    out = np.empty(len(words) + 1, dtype=np.uint64)
    out[:-1] = np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words))
    out[-1] = END
    return out


def pair_hashes(words: np.ndarray) -> np.ndarray:
    """A hash for every word with the one before it; texts start after an end mark,
    which is the last word of the text before."""
    before = np.concatenate([[np.uint64(END)], words[:-1]])
    mixed = (before * np.uint64(0x9E3779B97F4A7C15)) ^ words
    return (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)


def _levels(counts: np.ndarray) -> np.ndarray:
    """Quantised counts: level j stands for 2^(j-1) to 2^j - 1."""
    return np.frexp(counts.astype(np.float64))[1]


def _positions(hashes: np.ndarray, level: int, size: int) -> Iterator[np.ndarray]:
    """Bit positions of 32-bit fingerprints at a level, one array per probe."""
    low = (hashes & np.uint64(0xFFFFFFFF)) + (np.uint64(level) << np.uint64(32))
    first = low * np.uint64(0xD6E8FEB86659FD93)
    first ^= first >> np.uint64(32)
    step = (first * np.uint64(0xC2B2AE3D27D4EB4F)) >> np.uint64(17)
    for i in range(PROBES):
        yield (((first + np.uint64(i) * step) >> np.uint64(8)) % np.uint64(size)).astype(np.int64)


def bloom_filter(hashes: np.ndarray, level: int) -> np.ndarray:
    """The Bloom filter of the n-grams that reach a level, as packed bits."""
    bits = np.zeros(-(-max(64, len(hashes) * BITS_PER_ENTRY) // 8) * 8, dtype=bool)
    for position in _positions(hashes, level, len(bits)):
        bits[position] = True
    return np.packbits(bits, bitorder="little")


def levels_reached(hashes: np.ndarray, filters: list[np.ndarray]) -> np.ndarray:
    """Levels of n-grams, 0 for unseen ones: probe the filters of level 1, 2, ...
    until one is missed."""
    found, at = np.zeros(len(hashes), dtype=np.uint8), np.arange(len(hashes))
    for level, bits in enumerate(filters, 1):
        hit = np.ones(len(at), dtype=bool)
        for position in _positions(hashes[at], level, len(bits) * 8):
            hit &= (bits[position >> 3] >> (position & 7).astype(np.uint8) & 1).astype(bool)
        at = at[hit]
        if not len(at):
            break
        found[at] = level
    return found


def _slab(number: int, learn: bool, ids: list[int | None], texts: list[np.ndarray]) -> pa.RecordBatch:
    words, codes = np.unique(np.concatenate(texts), return_inverse=True)
    packed = codes.astype(np.min_scalar_type(len(words))).tobytes()
    row = {"slab": number, "learn": learn, "tokens": len(codes), "ids": ids, "lengths": [len(t) for t in texts], "words": words.tobytes(), "codes": packed}
    kinds = (pa.int64(), pa.bool_(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary(), pa.binary())
    return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row.values(), kinds)], list(row))


def cut_slabs(rows: DataFrame) -> DataFrame:
    """Texts as word hashes, many to a row: ``rows`` has ``id, text, learn``, and a
    slab holds only texts to learn from or none."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        waiting: dict[bool, tuple[list, list]] = {True: ([], []), False: ([], [])}
        tokens = {True: 0, False: 0}
        for batch in batches:
            for row in zip(*batch.columns):
                key, text, learn = (value.as_py() for value in row)
                ids, texts = waiting[learn]
                ids.append(key)
                texts.append(text_words(text))
                tokens[learn] += len(texts[-1])
                if tokens[learn] >= SLAB_TOKENS:
                    yield _slab(number, learn, ids, texts)
                    number, waiting[learn], tokens[learn] = number + 1, ([], []), 0
        for learn, (ids, texts) in waiting.items():
            if ids:
                yield _slab(number, learn, ids, texts)
                number += 1

    return rows.select("id", "text", "learn").mapInArrow(cut, SLAB)


def _unpacked(words: bytes, codes: bytes, tokens: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct words of a slab, and the place of every token among them."""
    return np.frombuffer(words, np.uint64), np.frombuffer(codes, f"u{len(codes) // tokens}").astype(np.int64)


def _dealt(hashes: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The order that sorts hashes by bucket, and where each bucket starts in it."""
    bucket = ((hashes >> np.uint64(32)) % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    return order, np.searchsorted(bucket[order], np.arange(buckets + 1))


def slab_ngrams(slabs: DataFrame, buckets: int) -> DataFrame:
    """``kind, bucket, slab, hashes, counts``: the distinct words and word pairs of
    every slab by hash bucket. Pairs keep 32 bits, as the bucket tells the rest.
    Slabs that are not to be learned from have no counts."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for slab, learn, *packed in zip(*batch.columns):
                words, codes = _unpacked(*(value.as_py() for value in packed))
                found = ((WORD, words, np.bincount(codes), np.uint64), (PAIR, *np.unique(pair_hashes(words[codes]), return_counts=True), np.uint32))
                for kind, hashes, counts, width in found:
                    order, starts = _dealt(hashes, buckets)
                    hashes, counts = (hashes & np.uint64(np.iinfo(width).max)).astype(width)[order], counts.astype(np.uint32)[order]
                    used = np.flatnonzero(np.diff(starts))
                    spans = [slice(starts[n], starts[n + 1]) for n in used]
                    columns = [pa.array([v] * len(used), k) for v, k in ((kind, pa.int32()), (slab.as_py(), pa.int64()))]
                    parts = [pa.array([values[s].tobytes() for s in spans], pa.binary()) for values in (hashes, counts if learn.as_py() else counts[:0])]
                    yield pa.RecordBatch.from_arrays([columns[0], pa.array(used, pa.int32()), columns[1], *parts], [*KEYS, "slab", "hashes", "counts"])

    return slabs.select("slab", "learn", "words", "codes", "tokens").mapInArrow(deal, "kind int, bucket int, slab long, hashes binary, counts binary")


def count_and_look_up(ngrams: DataFrame) -> DataFrame:
    """Count the n-grams of the slabs to learn from and look up those of all slabs, in
    one task per hash bucket.

    Returns two kinds of rows. With a ``slab``: ``levels``, the level of each of its
    n-grams in the bucket as found by probing the filters, and ``counts``, the exact
    counts of words. Without one: ``entries, total``, the number of n-grams counted at
    just this ``level`` and the sum of their counts (level 0: all words)."""

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in sorted_runs(batches, KEYS):
            for lo, hi in zip(starts[:-1], starts[1:]):
                run = table.slice(lo, hi - lo)
                kind, bucket = run.column("kind")[0].as_py(), run.column("bucket")[0].as_py()
                width = np.dtype(np.uint64 if kind == WORD else np.uint32)
                parts, seen = run.column("hashes").to_pylist(), run.column("counts").to_pylist()
                learned = np.frombuffer(b"".join(h for h, c in zip(parts, seen) if c), width)
                known, place = np.unique(learned, return_inverse=True)
                known, counts = known.astype(np.uint64), np.bincount(place, np.frombuffer(b"".join(seen), np.uint32), len(known)).astype(np.int64)
                levels = _levels(counts)
                sums = [(0, len(known), int(counts.sum()))] if kind == WORD else []
                filters = []
                for level in range(1, int(levels.max(initial=0)) + 1):
                    own = levels == level
                    sums.append((level, int(own.sum()), int(counts[own].sum())))
                    filters.append(bloom_filter(known[levels >= level], level))
                rows = [(None, kind, bucket, None, None, *sum_) for sum_ in sums]
                for slab, part in zip(run.column("slab").to_pylist(), parts):
                    asked, exact = np.frombuffer(part, width).astype(np.uint64), None
                    if kind == WORD:
                        at = np.minimum(np.searchsorted(known, asked), max(len(known) - 1, 0))
                        exact = (np.where(known[at] == asked, counts[at], 0) if len(known) else np.zeros(len(asked), np.int64)).tobytes()
                    rows.append((slab, kind, bucket, levels_reached(asked, filters).tobytes(), exact, None, None, None))
                kinds = (pa.int64(), pa.int32(), pa.int32(), pa.binary(), pa.binary(), pa.int32(), pa.int64(), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], ["slab", *KEYS, "levels", "counts", "level", "entries", "total"])

    dealt = ngrams.repartition(*KEYS).sortWithinPartitions(*KEYS)
    return dealt.mapInArrow(answer, "slab long, kind int, bucket int, levels binary, counts binary, level int, entries long, total long")


def score_texts(docs: DataFrame, training: Column, id_col: str = "doc_id", text_col: str = "text", pair_weight: float = PAIR_WEIGHT) -> DataFrame:
    """Score every text by a word model learned from the rows where ``training`` is
    true.

    Returns one row per row of ``docs``, also where ids repeat or are null: ``id,
    n_tokens, n_known, train_tokens, base_score, score``. Tokens are the words of a text and its end. ``base_score`` is the exact
    additive unigram score; ``score`` is the log10 probability under a bigram model,
    a mixture of the pair's relative frequency (weight ``pair_weight``) and the
    smoothed word frequency. Its counts come from the Bloom filters alone: the level
    up to which an n-gram is found gives its count. Null text is empty and has its
    end only. Without training rows nothing is known and every word is equally
    likely.

    The filters hold every n-gram of the training rows, whatever their number. They
    stay in hash buckets of bounded size, to which the n-grams of the texts are sent.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"), F.coalesce(training, F.lit(False)).alias("learn"))
    slabs = stored(cut_slabs(rows))
    buckets = max(8, -(-(slabs.agg(F.sum("tokens")).first()[0] or 0) // TOKENS_PER_BUCKET))
    answers = stored(count_and_look_up(slab_ngrams(slabs, buckets)))
    sizes = {(r["kind"], r["level"]): (r["entries"], r["total"]) for r in answers.where("slab is null").groupBy("kind", "level").agg(F.sum("entries").alias("entries"), F.sum("total").alias("total")).collect()}
    distinct, total = sizes.get((WORD, 0), (0, 0))
    means = np.zeros((2, 65))  # the average count of each level
    for (kind, level), (entries, counts) in sizes.items():
        if level:
            means[kind, level] = counts / entries if entries else 2.0 ** (level - 1)
    mass = total + ADDED * (distinct + 1)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        levels: dict[int, list[bytes]] = {WORD: [], PAIR: []}
        counts: list[bytes] = []
        for batch in batches:
            for row in zip(*batch.columns):
                kind = row[1].as_py()
                if kind != TEXT:
                    levels[kind].append(row[3].as_py())
                    counts += [row[4].as_py()] if kind == WORD else []
                    continue
                lengths = np.array(row[6].as_py())
                words, codes = _unpacked(row[7].as_py(), row[8].as_py(), int(lengths.sum()))
                pairs, pair_at = np.unique(pair_hashes(words[codes]), return_inverse=True)
                exact, seen, together = np.zeros(len(words), dtype=np.int64), np.zeros(len(words)), np.zeros(len(pairs))
                order, _ = _dealt(words, buckets)
                exact[order] = np.frombuffer(b"".join(counts), np.int64)
                seen[order] = means[WORD][np.frombuffer(b"".join(levels[WORD]), np.uint8)]
                together[_dealt(pairs, buckets)[0]] = means[PAIR][np.frombuffer(b"".join(levels[PAIR]), np.uint8)]
                levels, counts = {WORD: [], PAIR: []}, []
                before = seen[np.concatenate([[np.searchsorted(words, np.uint64(END))], codes[:-1]])]
                alone = ((seen + ADDED) / mass)[codes]
                share = np.minimum(together[pair_at] / np.maximum(before, 1.0), 1.0)
                chance = np.where(before > 0, pair_weight * share + (1 - pair_weight) * alone, alone)
                starts = np.cumsum(lengths) - lengths
                yield pa.RecordBatch.from_arrays(
                    [
                        row[5].values,
                        pa.array(lengths, pa.int64()),
                        pa.array(np.add.reduceat((exact > 0)[codes].astype(np.int64), starts)),
                        pa.array(np.add.reduceat(np.log10((exact + ADDED) / mass)[codes], starts)),
                        pa.array(np.add.reduceat(np.log10(chance), starts)),
                    ],
                    ["id", "n_tokens", "n_known", "base_score", "score"],
                )

    found = answers.where("slab is not null").select("slab", *KEYS, "levels", "counts")
    texts = slabs.select("slab", F.lit(TEXT).alias("kind"), "ids", "lengths", "words", "codes")
    met = found.unionByName(texts, allowMissingColumns=True).repartition("slab").sortWithinPartitions("slab", *KEYS)
    scored = met.mapInArrow(score, "id long, n_tokens long, n_known long, base_score double, score double")
    return scored.select("id", "n_tokens", "n_known", F.lit(int(total)).cast("long").alias("train_tokens"), "base_score", "score")
