"""Exact duplicates against a plain grouping, on texts made up for the tests."""

import hashlib
import re
from collections import defaultdict

import numpy as np
import pytest

from tripmart.llm import exact_dedup
from tripmart.llm.exact_dedup import exact_duplicates, golomb_decode, golomb_encode

TEXTS = [None, "", " \t", "one two", "onetwo", "one\x0btwo\r\n", "One two", "ein\xa0Wort", "ein Wort", "x" * 200_000, "x " * 200_000, "\U0001f600 a", "\U0001f600a"]


@pytest.mark.parametrize("width", [1, 5, 2**20, 2**45])
def test_golomb_code_gives_the_numbers_back(width):
    numbers = np.unique(np.random.default_rng(3).integers(0, width, 300))
    for some in (numbers, numbers[:1], numbers[-1:]):
        assert (golomb_decode(golomb_encode(some, width), len(some), width) == some).all()


def test_groups_match_a_plain_grouping(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "BLOCK_ROWS", 40)
    rows = list(enumerate(TEXTS * 2 + ["often  copied"] * 150 + [f"text {n}" for n in range(90)], 5))
    frame = spark.createDataFrame(rows, "doc_id long, text string").repartition(6).selectExpr("*", "'x' hash", "1 id", "2 word")
    groups = defaultdict(list)
    for i, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), i))
    want = {(i, min(g)[1], len(g), i == min(g)[1], hashlib.sha256(key.encode()).digest()) for key, g in groups.items() for _, i in g}
    found = [(*r[:4], bytes(r[4])) for r in exact_duplicates(frame).collect()]
    assert len(found) == len(rows) and set(found) == want


def test_one_of_repeated_rows_stays(spark):
    frame = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "a b"), (None, "alone")], "doc_id long, text string")
    found = [tuple(r)[:4] for r in exact_duplicates(frame).collect()]
    assert sorted(found, key=str) == sorted([(1, 1, 3, True), (1, 1, 3, False), (None, 1, 3, False), (None, None, 1, True)], key=str)


def test_empty_table(spark):
    assert exact_duplicates(spark.createDataFrame([], "doc_id long, text string")).isEmpty()
