"""Vector operators and link components against all pairs, on vectors made up for the tests."""

import numpy as np

from tripmart.llm import embedding_dedup, topk_search
from tripmart.llm.components import connected_components
from tripmart.llm.embedding_dedup import embedding_components
from tripmart.llm.topk_search import quantised, top_inner_products

ODD = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [float("inf")] + [1.0] * 15, [1.0, 2.0]]


def table(spark):
    draw = np.random.default_rng(2)
    centres = draw.standard_normal((12, 16))
    rows = [list(map(float, c + 0.05 * draw.standard_normal(16))) for c in centres for _ in range(20)]
    rows += rows[:9] + rows[:5] + [list(map(float, draw.standard_normal(16))) for _ in range(60)] + ODD
    return rows, spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<double>")


def usable(v, zero=False):
    return bool(v) and None not in v and np.isfinite(v).all() and (zero or any(v))


def test_components(spark):
    links = [(i, i + 1) for i in range(100, 180)] + [(5, 7), (7, 5), (7, 6), (9, 9), (None, 3)]
    found = {r.id: r.component for r in connected_components(spark.createDataFrame(links, "src long, dst long")).collect()}
    assert found == {**{i: 100 for i in range(100, 181)}, 5: 5, 6: 5, 7: 5}


def test_links_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "MISS_RATE", 1e-9)
    rows, frame = table(spark)
    found = {r.id: (r.n_links, r.component) for r in embedding_components(frame).collect()}
    unit = [np.array(v) / np.linalg.norm(v) if usable(v) else None for v in rows]
    near = lambda a, b: a is not None and b is not None and len(a) == len(b) and float(a @ b) >= 0.95
    links = {i: [j for j, b in enumerate(unit) if i != j and near(a, b)] for i, a in enumerate(unit)}
    assert {i: n for i, (n, _) in found.items()} == {i: len(x) for i, x in links.items()}
    for i, others in links.items():
        assert found[i][1] <= i and all(found[j][1] == found[i][1] for j in others)


def test_close_pairs_are_found_with_the_usual_settings(spark):
    """Pairs at a cosine just above the limit, among many other vectors."""
    draw = np.random.default_rng(12)
    pairs = []
    for _ in range(1000):
        a, b = np.linalg.qr(draw.standard_normal((64, 2)))[0].T
        pairs += [a, 0.9501 * a + (1 - 0.9501**2) ** 0.5 * b]
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(pairs)], "vec_id long, embedding array<double>")
    found = {r.id: r.component for r in embedding_components(frame).collect()}
    assert sum(found[i] == found[i + 1] for i in range(0, 2000, 2)) >= 990
    assert all(c in (i, i - 1) for i, c in found.items())


def test_best_products_match_all_rows(spark):
    rows, frame = table(spark)
    vectors = quantised(frame, "vec_id", "embedding", 64)
    found = top_inner_products(vectors, vectors.where("id % 5 = 0"), k=6, pivots=5, annulus_rows=25)
    whole = {i: np.floor(64 * np.array(v)).astype(int) for i, v in enumerate(rows) if usable(v, zero=True)}
    want = []
    for q in (i for i in whole if i % 5 == 0):
        scores = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q and len(v) == len(whole[q]))[:6]
        want += [(q, rank, i, -score) for rank, (score, i) in enumerate(scores, 1)]
    assert sorted(map(tuple, found.collect())) == want


def test_distant_annuli_are_not_searched(spark, monkeypatch):
    """Tight groups of vectors, far from each other: a query needs those near its own."""
    draw = np.random.default_rng(5)
    centres = np.linalg.qr(draw.standard_normal((16, 16)))[0][:10] * 3
    rows = [(i, (centres[i % 10] + 0.02 * draw.standard_normal(16)).tolist()) for i in range(600)]
    vectors = quantised(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), "vec_id", "embedding", 64)
    shares, plain = [], topk_search.annuli_in_reach

    def counted(queries, annuli):
        found = plain(queries, annuli)
        shares.append(found.count() / (annuli.count() * queries.select("query_group").distinct().count()))
        return found

    monkeypatch.setattr(topk_search, "annuli_in_reach", counted)
    monkeypatch.setattr(topk_search, "QUERY_GROUP_ROWS", 6)
    found = top_inner_products(vectors, vectors.where("id % 20 = 3"), k=5, pivots=30, annulus_rows=30).collect()
    assert shares[0] < 0.5
    cells = {i: np.floor(64 * np.array(v)).astype(int) for i, v in rows}
    want = []
    for q in range(3, 600, 20):
        scores = sorted((-int(cells[q] @ v), i) for i, v in cells.items() if i != q)[:5]
        want += [(q, rank, i, -score) for rank, (score, i) in enumerate(scores, 1)]
    assert sorted(map(tuple, found)) == want
