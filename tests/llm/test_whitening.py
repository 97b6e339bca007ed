"""Whitened vectors against an eigendecomposition, on vectors made up for the tests."""

import numpy as np
import pytest

from tripmart.llm.whitening import leading_components, whitened

SCHEMA = "vec_id long, vector array<long>, id string, component string"


def table(spark, vectors):
    return spark.createDataFrame([(i, v if v is None else [None if x is None else int(x) for x in v], "x", "y") for i, v in enumerate(vectors)], SCHEMA).repartition(3)


def test_components_match_the_covariance(spark):
    draw = np.random.default_rng(5)
    vectors = np.floor(draw.standard_normal((300, 12)) * np.arange(1, 13) * 50).astype(int) + 100_000
    odd = [None, [], [None] * 12, [1, 2, 3]]
    found = whitened(table(spark, [*vectors, *vectors[:1], *odd]), "vec_id", "vector", components=5).toPandas()
    x = np.vstack([vectors, vectors[:1]])
    n, away = len(x), len(x) * x - x.sum(0)
    variances, axes = np.linalg.eigh(away.T / n @ (away / n) / n)
    variances, axes = variances[::-1][:5], axes[:, ::-1][:, :5]
    got = found.pivot(index="id", columns="component", values="whitened").sort_index().to_numpy()
    want = away / n @ axes / np.sqrt(variances)
    assert np.abs(got * np.sign((got * want).sum(0)) - want).max() < 1e-9
    assert set(found["n"]) == {n} and found["identity_error"].max() < 1e-9
    first = found[found["component"] == 1].sort_values("id")
    assert first["deviation"].tolist() == (away**2).sum(1).tolist()
    spread = (away.astype(float) ** 2).sum() / n**3
    assert found.groupby("component")["explained"].first().tolist() == pytest.approx((variances / spread).tolist())


@pytest.mark.parametrize("block", [3, 8])
def test_repeated_and_missing_directions(block):
    turn = np.linalg.qr(np.random.default_rng(6).standard_normal((10, 10)))[0]
    x = np.diag([9.0, 9, 9, 5, 5, 1, 0.5, 0, 0, 0]) @ turn
    values, axes = leading_components(lambda q: x.T @ (x @ q), 10, 8, block)
    if block == 8:
        assert values == pytest.approx([9, 9, 9, 5, 5, 1, 0.5])
    assert np.abs(axes.T @ axes - np.eye(len(values))).max() < 1e-12
    assert np.abs(x.T @ (x @ axes) - axes * values**2).max() < 1e-11


def test_fewer_directions_than_components(spark):
    assert whitened(table(spark, []), "vec_id", "vector").isEmpty()
    assert whitened(table(spark, [[4, 4]] * 3), "vec_id", "vector").isEmpty()
    found = whitened(table(spark, [[0, 7], [2, 7]]), "vec_id", "vector").collect()
    assert sorted((r.id, r.component, r.deviation, abs(round(r.whitened, 9)), round(r.explained, 9)) for r in found) == [(0, 1, 4, 1.0, 1.0), (1, 1, 4, 1.0, 1.0)]
