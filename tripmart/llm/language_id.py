"""Language identification with hyperdimensional letter profiles."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

DIMENSIONS = 512
LETTERS_SEED = 7
TRAINING_ROWS = 10_000
KNOWN_GRAMS = 100_000
UNDETERMINED = "und"


class GramVectors:
    """Vectors of letter trigrams, kept for reuse while texts pass by.

    Every letter has a random vector of +1 and -1, the same on every machine. A
    trigram abc binds them as twice-rotated a times once-rotated b times c, so
    the order of letters counts.
    """

    def __init__(self) -> None:
        self.letters: dict[int, np.ndarray] = {}
        self.codes = np.empty(0, dtype=np.int64)
        self.vectors = np.empty((0, DIMENSIONS), dtype=np.int8)
        self.is_letter = np.fromiter((chr(c).isalpha() for c in range(0x10000)), bool, 0x10000)

    def letter(self, code: int) -> np.ndarray:
        if code not in self.letters:
            draw = np.random.default_rng([LETTERS_SEED, code])
            self.letters[code] = (draw.integers(0, 2, DIMENSIONS) * 2 - 1).astype(np.int8)
        return self.letters[code]

    def rows(self, codes: np.ndarray) -> np.ndarray:
        """Vectors of sorted trigram ``codes``, computed where they are new."""
        at = np.searchsorted(self.codes, codes)
        known = at < len(self.codes)
        known[known] = self.codes[at[known]] == codes[known]
        if not known.all():
            new = codes[~known]
            low = (1 << 21) - 1
            parts = [np.stack([np.roll(self.letter(int(c)), shift) for c in column]) for column, shift in ((new >> 42, 2), (new >> 21 & low, 1), (new & low, 0))]
            if len(self.codes) > KNOWN_GRAMS:
                self.codes, self.vectors = self.codes[:0], self.vectors[:0]
                return self.rows(codes)
            merged = np.concatenate([self.codes, new])
            order = np.argsort(merged)
            self.codes, self.vectors = merged[order], np.concatenate([self.vectors, parts[0] * parts[1] * parts[2]])[order]
            at = np.searchsorted(self.codes, codes)
        return self.vectors[at]

    def text_vector(self, text: str | None) -> np.ndarray | None:
        """The unit vector of a whole text: the sum of its trigram vectors, words
        framed by blanks, case and all other characters ignored. None if the text
        has no letter."""
        points = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), dtype="<u4").astype(np.int64)
        letters = self.is_letter[np.minimum(points, 0xFFFF)]
        for i in np.flatnonzero(points > 0xFFFF):
            letters[i] = chr(points[i]).isalpha()
        if not letters.any():
            return None
        points = np.concatenate([[0], np.where(letters, points, 0), [0]])
        points = points[np.concatenate([[True], (points[1:] != 0) | (points[:-1] != 0)])]
        codes, counts = np.unique(points[:-2] << 42 | points[1:-1] << 21 | points[2:], return_counts=True)
        total = counts.astype(np.float32) @ self.rows(codes).astype(np.float32)
        return total / max(float(np.linalg.norm(total)), 1e-9)


@cache
def gram_vectors() -> GramVectors:
    """The trigram vectors of this Python worker, kept from task to task."""
    return GramVectors()


@dataclass(frozen=True)
class LanguageProfiles:
    """Prototype vectors, one row of ``matrix`` for each of ``names``."""

    names: tuple[str, ...]
    matrix: np.ndarray

    def detect(self, text: Column) -> Column:
        """``struct<lang string, score double>`` for a text column: the language
        whose prototype has the highest cosine with the text, and that cosine
        (0 to 1). Text that is null or has no letter is ``und`` with score 0."""
        names, matrix = self.names, self.matrix

        @arrow_udf("struct<lang string, score double>")
        def nearest(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            grams = gram_vectors()
            for texts in batches:
                langs, scores = [], []
                for value in texts:
                    vector = grams.text_vector(value.as_py()) if names else None
                    if vector is None:
                        langs.append(UNDETERMINED)
                        scores.append(0.0)
                        continue
                    cosines = matrix @ vector
                    best = int(cosines.argmax())
                    langs.append(names[best])
                    scores.append(min(1.0, max(0.0, float(cosines[best]))))
                yield pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

        return nearest.asNondeterministic()(text.cast("string"))  # computed once, also where a filter reads it


def fit_profiles(
    labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id", training_rows: int = TRAINING_ROWS
) -> LanguageProfiles:
    """Learn one prototype per language from labelled texts.

    A prototype bundles the unit vectors of about ``training_rows`` texts of its
    language (all, if it has fewer), drawn by a hash of id and text over the whole
    table, so that a text of many copies is drawn in proportion; that bound is what
    keeps training cheap at any size. Rows with a null label or text
    are not used. No labelled row gives profiles that call everything ``und``.
    """
    rows = labelled.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.col(lang_col).cast("string").alias("lang"), F.col(text_col).cast("string").alias("text"), F.xxhash64(id_col, text_col).alias("drawn")
    )
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not counts:
        return LanguageProfiles((), np.zeros((0, DIMENSIONS), dtype=np.float32))
    share = F.element_at(F.create_map(*(F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, training_rows / n)))), F.col("lang"))
    drawn = rows.where(F.pmod("drawn", F.lit(1_000_000_000)) < share * 1_000_000_000).select("lang", "text")

    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams, sums = gram_vectors(), {}
        for batch in batches:
            for lang, text in zip(batch.column(0), batch.column(1)):
                if (vector := grams.text_vector(text.as_py())) is not None:
                    sums[lang.as_py()] = sums.get(lang.as_py(), 0) + vector.astype(np.float64)
        if sums:
            yield pa.RecordBatch.from_arrays([pa.array(list(sums)), pa.array([list(v) for v in sums.values()])], ["lang", "vector"])

    partial = drawn.mapInArrow(bundle, "lang string, vector array<double>")
    summed = partial.select("lang", F.posexplode("vector").alias("at", "x")).groupBy("lang", "at").agg(F.sum("x").alias("x"))
    vectors = {r["lang"]: [c["x"] for c in sorted(r["cells"])] for r in summed.groupBy("lang").agg(F.collect_list(F.struct("at", "x")).alias("cells")).collect()}
    names = tuple(sorted(vectors))
    matrix = np.array([vectors[n] for n in names], dtype=np.float64).reshape(len(names), DIMENSIONS)
    return LanguageProfiles(names, (matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-9)).astype(np.float32))
