"""Dense ids against a brute-force numbering."""

import collections
import random

from tripmart.operators.keys import dense_ids, sequential_ids


def _frame(spark, rows):
    return spark.createDataFrame(rows, "a int, b string, c double")


def _check(out, rows, consecutive_copies=True):
    got = out.collect()
    ids = sorted(r.id for r in got)
    assert ids == list(range(1, len(rows) + 1))
    assert collections.Counter((r.a, r.b, r.c) for r in got) == collections.Counter(rows)
    by_row = collections.defaultdict(list)
    for r in got:
        by_row[(r.a, r.b, r.c)].append(r.id)
    for copies in by_row.values():
        copies.sort()
        if consecutive_copies:
            assert copies == list(range(copies[0], copies[0] + len(copies)))


def test_dense_ids_with_repeats_and_nulls(spark):
    rnd = random.Random(7)
    rows = [(rnd.randint(0, 5), rnd.choice(["x", "y", None]), rnd.choice([1.5, None, 2.0])) for _ in range(300)]
    rows += [(1, "hot", 0.5)] * 200
    _check(dense_ids(_frame(spark, rows), "id"), rows)


def test_heavy_copies_are_split_into_chunks(spark):
    rows = [(9, "hot", 1.0)] * 50 + [(i, "cold", float(i)) for i in range(20)]
    # 50 copies in chunks of 7 spread over buckets: distinct ids, not a run.
    _check(dense_ids(_frame(spark, rows), "id", buckets=4, chunk_rows=7), rows, consecutive_copies=False)


def test_ids_do_not_depend_on_partitioning(spark):
    rows = [(i % 17, str(i % 5), float(i % 3)) for i in range(400)]
    df = _frame(spark, rows)
    first = sorted((r.id, r.a, r.b, r.c) for r in dense_ids(df.repartition(1), "id").collect())
    second = sorted((r.id, r.a, r.b, r.c) for r in dense_ids(df.repartition(13, "b"), "id").collect())
    assert first == second


def test_empty_input(spark):
    assert dense_ids(_frame(spark, []), "id").count() == 0


def test_sequential_ids_follow_order(spark):
    df = spark.createDataFrame([(3,), (1,), (2,)], "k int")
    assert [(r.id, r.k) for r in sequential_ids(df, ["k"], "id").orderBy("id").collect()] == [(1, 1), (2, 2), (3, 3)]
