"""Hard negatives against all scores, on vectors made up for the tests."""

import numpy as np
import pytest

from tripmart.llm import hard_negatives as module
from tripmart.llm.hard_negatives import hard_negatives, residue_primes, residue_products, residues

SCHEMA = "id long, label string, vector array<long>, size int"


@pytest.mark.parametrize("dims, reach", [(3, 5), (64, 300), (2500, 40_000)])
def test_residue_products_are_exact(dims, reach):
    a, b = np.random.default_rng(8).integers(-reach, reach + 1, (2, 20, dims))
    a[0], b[0], b[1] = reach, reach, -reach
    primes = residue_primes(dims, float(dims * reach**2))
    assert (residue_products(residues(a, primes), residues(b, primes), primes) == a @ b.T).all()


def brute_force(rows, is_anchor):
    out = []
    for i, label, v in rows:
        if not is_anchor(i):
            continue
        scores = sorted((-int(np.dot(v, w)), j, other) for j, other, w in rows if j != i and len(w) == len(v))
        for p, j, _ in [s for s in scores if s[2] == label][:5]:
            near = [s for s in scores if s[2] != label and 80 * -p <= 100 * -s[0] <= 100 * -p][:5]
            out += [(i, j, rank, k, -p, -s) for rank, (s, k, _) in enumerate(near, 1)]
    return sorted(out)


def test_matches_all_scores(spark, monkeypatch):
    for name, value in (("ROWS_PER_BLOCK", 30), ("ANCHORS_PER_GROUP", 7), ("ANCHORS_AT_ONCE", 4)):
        monkeypatch.setattr(module, name, value)
    draw = np.random.default_rng(9)
    centres = draw.integers(-40, 90, (4, 6))
    rows = [(i, "abcaaa"[draw.integers(6)], [int(x) for x in centres[i % 4] + draw.integers(-9, 10, 6)]) for i in range(240)]
    rows += [(i + 240, label, v) for i, label, v in rows[:30]] + [(300, "a", [3, 4]), (301, "a", [3, 4]), (302, "b", [3, 3])]
    odd = [(None, "a", [1] * 6), (400, None, [1] * 6), (405, "a", None), (410, "a", []), (415, "a", [None] * 6), (420, "lonely", [5] * 6), (425, "a", [2**40] * 6)]
    frame = spark.createDataFrame([(*r, 1) for r in [*rows, *rows[:5], *odd]], SCHEMA)
    found = sorted(map(tuple, hard_negatives(frame, "id % 5 = 0").collect()))
    assert found == brute_force([*rows, odd[5]], lambda i: i % 5 == 0) and len(found) > 300


def test_nothing_to_mine(spark):
    assert hard_negatives(spark.createDataFrame([], SCHEMA), "id % 5 = 0").isEmpty()
    assert hard_negatives(spark.createDataFrame([(5, "a", [1, 2], 1)], SCHEMA), "id % 5 = 0").isEmpty()
