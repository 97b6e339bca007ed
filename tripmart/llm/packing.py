"""Pack tokenised documents into sequences of fixed length by best-two-fit."""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tripmart.llm.runs import checkpointed

KNOWN_WORDS = 500_000
SHARD_PIECES = 50_000
WORD = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]*)([.,;:!?]*)")  # Latin letters stay single letters in any case
ID_BYTES = 4


class TokenBytes:
    """Token ids of texts as little-endian 32-bit numbers.

    The tokenizer splits at white space and lower-cases, so the ids of a text are
    those of its space-separated parts in a row; parts seen before are looked up. A
    word with a stop or comma after it is put together from the two, and new words
    are encoded in one go: the last token of each is marked as the end of a word."""

    def __init__(self, tokenizer_json: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core; more threads would fight over it
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.ends = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.ends[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.known: dict[str, bytes] = {"": b""}
        self.earlier: dict[str, bytes] = {}  # known before the last clearing; words still in use move over

    def encode(self, text: str) -> bytes:
        parts = text.replace("\n", " ").split(" ")
        try:
            return b"".join(map(self.known.__getitem__, parts))
        except KeyError:
            new = set(parts).difference(self.known)
        if len(self.known) > KNOWN_WORDS:
            self.known, self.earlier = {"": b""}, self.known
            new = set(parts)
        self._learn(new)
        return b"".join(map(self.known.__getitem__, parts))

    def _learn(self, new: set[str]) -> None:
        split, others = {}, []
        for part in new:
            if part in self.earlier:
                self.known[part] = self.earlier[part]
            elif found := WORD.fullmatch(part):
                split[part] = (found[1].lower(), found[2])
            else:
                others.append(part)
        words = []
        for word in {w for pair in split.values() for w in pair}.difference(self.known):
            if word in self.earlier:
                self.known[word] = self.earlier[word]
            else:
                words.append(word)
        if words:
            ids = np.array(self.tokenizer.encode(" ".join(words), add_special_tokens=False).ids, dtype="<u4")
            data, ends = ids.tobytes(), (np.flatnonzero(self.ends[ids]) + 1) * ID_BYTES
            for word, start, end in zip(words, [0, *ends.tolist()], ends.tolist(), strict=False):
                self.known[word] = data[start:end]
        for part, (word, tail) in split.items():
            self.known[part] = self.known[word] + self.known[tail]
        for part, found in zip(others, self.tokenizer.encode_batch_fast(others, add_special_tokens=False)):
            self.known[part] = np.array(found.ids, dtype="<u4").tobytes()


@lru_cache(maxsize=1)
def token_bytes(tokenizer_json: str) -> TokenBytes:
    """The tokenizer of this Python worker, kept from task to task."""
    return TokenBytes(tokenizer_json)


def document_pieces(docs: DataFrame, tokenizer_json: str, max_tokens: int, end_id: int, id_col: str, text_col: str) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32``: each text's ids and the end id,
    cut every ``max_tokens``."""
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    end = np.array([end_id], dtype="<u4").tobytes()
    width = max_tokens * ID_BYTES

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = token_bytes(shared.value)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = tokens.encode(text.as_py() or "") + end
                for piece, at in enumerate(range(0, len(ids), width)):
                    part = ids[at : at + width]
                    rows.append((doc_id, piece, at // ID_BYTES, len(part) // ID_BYTES, zlib.crc32(part)))
            if rows:
                kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
                columns = [pa.array(c, k) for c, k in zip(zip(*rows), kinds)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids_crc32"])

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return texts.mapInArrow(cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def best_two_fit(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin number and offset for items of 1 to ``size``.

    A bin takes the largest item that fits until none does. Then its smallest item
    gives way to the two waiting items that together fill more of the bin, if
    there are any. Only the counts per length matter, so the search works on a bit
    set of the lengths that still wait.
    """
    order = np.argsort(lengths, kind="stable")
    ends = np.searchsorted(lengths[order], np.arange(size + 2))
    left = np.diff(ends).tolist()
    first = ends.tolist()
    waiting = sum(1 << n for n in range(1, size + 1) if left[n])
    mirrored = sum(1 << (size - n) for n in range(1, size + 1) if left[n])
    bins, offsets = np.empty(len(lengths), dtype=np.int64), np.empty(len(lengths), dtype=np.int64)

    def take(n: int) -> None:
        nonlocal waiting, mirrored
        left[n] -= 1
        if not left[n]:
            waiting ^= 1 << n
            mirrored ^= 1 << (size - n)

    def put_back(n: int) -> None:
        nonlocal waiting, mirrored
        if not left[n]:
            waiting |= 1 << n
            mirrored |= 1 << (size - n)
        left[n] += 1

    def pair(total: int) -> tuple[int, int] | None:
        """Two waiting lengths that add up to ``total``."""
        fits = waiting & (mirrored >> (size - total))
        while fits:
            a = fits.bit_length() - 1
            if 2 * a != total or left[a] > 1:
                return a, total - a
            fits ^= 1 << a
        return None

    number = 0
    while waiting:
        chosen, gap = [], size
        while fits := waiting & ((2 << gap) - 1):
            n = fits.bit_length() - 1
            take(n)
            chosen.append(n)
            gap -= n
        if gap and len(chosen) > 1:
            smallest = chosen[-1]
            for total in range(smallest + gap, smallest, -1):
                if found := pair(total):
                    put_back(smallest)
                    chosen[-1:] = found
                    for n in found:
                        take(n)
                    break
        at = 0
        for n in chosen:
            item = order[first[n]]
            first[n] += 1
            bins[item], offsets[item] = number, at
            at += n
        number += 1
    return bins, offsets


def pack_documents(
    docs: DataFrame, tokenizer_json: str, max_tokens: int = 2048, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text", shard_pieces: int = SHARD_PIECES
) -> DataFrame:
    """Pack all documents into few sequences of at most ``max_tokens`` tokens.

    ``tokenizer_json`` is the content of a tokenizer file whose tokens never span
    white space. Returns one row per piece: ``doc_id, piece, start, length,
    ids_crc32, sequence_id, offset``. Null text is empty; a document always has at
    least its end id. Repeated rows are packed as often as they occur.

    Pieces are dealt evenly into shards of about ``shard_pieces`` rows, each packed
    by one task from its lengths alone; a shard wastes at most about one sequence
    more than packing everything together would.
    """
    pieces = checkpointed(document_pieces(docs, tokenizer_json, max_tokens, end_id, id_col, text_col))
    shards = max(1, -(-pieces.count() // shard_pieces))
    dealt = pieces.withColumn("shard", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(shards)))

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        bins, offsets = best_two_fit(rows["length"].to_numpy(), max_tokens)
        return rows.assign(sequence_id=bins * shards + rows["shard"], offset=offsets).drop(columns="shard")

    return dealt.groupBy("shard").applyInPandas(
        pack, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    )
