"""Whitening against numpy's eigenvalues and exact integer sums, on vectors made up for these tests."""

import numpy as np
import pytest

from hierloom.llm import jobs
from hierloom.llm.embedding_whitening import eigen_components, whiten


@pytest.mark.parametrize("kind", ["random", "repeated", "singular", "one", "spread", "diagonal"])
def test_components_are_eigenvectors(kind):
    rng = np.random.default_rng(3)
    base, _ = np.linalg.qr(rng.normal(size=(24, 24)))
    values = {
        "random": rng.uniform(1, 9, 24), "repeated": np.repeat([5.0, 2.0, 1.0], 8), "singular": np.repeat([3.0, 0.0], 12),
        "one": np.ones(24), "spread": 10.0 ** -np.arange(24), "diagonal": np.arange(24.0)}[kind]
    a = np.diag(values) if kind == "diagonal" else base @ np.diag(values) @ base.T
    a = (a + a.T) / 2
    found, axes = eigen_components(a)
    assert np.allclose(found, np.sort(values)[::-1], atol=1e-14 * values.max() * 24)
    assert np.abs(axes.T @ axes - np.eye(24)).max() < 1e-13
    assert np.abs(a @ axes - axes * found).max() < 1e-13 * values.max()


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
def test_whitened_rows(spark, folder, request):
    folder = request.getfixturevalue(folder)
    rows = jobs.table(spark, folder, "embeddings").select("vec_id", "embedding").collect()
    good = [(i, [int(np.floor(1024 * float(c))) + 100000 for c in v]) for i, v in rows if v and None not in v and np.isfinite(v).all()]
    n, sums = len(good), [sum(c) for c in zip(*(v for _, v in good))]
    x = np.array([v for _, v in good], float) - np.array(sums) / n
    covariance = x.T @ x / n
    values = np.sort(np.linalg.eigvalsh(covariance))[::-1]
    found = jobs.whitened_vectors(spark, folder).toPandas()
    assert len(found) == 8 * n and set(found.component) == set(range(1, 9)) and (found.n == n).all()
    deviations = sorted((i, sum((n * c - s) ** 2 for c, s in zip(v, sums))) for i, v in good)
    assert sorted(zip(found.vec_id[found.component == 1], found.deviation[found.component == 1])) == deviations
    assert np.allclose(found.groupby("component").explained.first(), values[:8] / values.sum(), rtol=1e-9)
    assert found.identity_error.max() < 1e-9
    white = found.sort_values(["component", "vec_id"]).whitened.to_numpy().reshape(8, n)
    assert np.abs(white @ white.T / n - np.eye(8)).max() < 1e-9
    # Every row's length along the components is that of its centred vector projected on numpy's.
    _, axes = np.linalg.eigh(covariance)
    expected = np.abs(x @ axes[:, ::-1][:, :8] / np.sqrt(values[:8]))
    order = np.argsort([i for i, _ in good], kind="stable")
    if len({i for i, _ in good}) == n:
        assert np.allclose(np.abs(white.T), expected[order], atol=1e-8)


def test_odd_vectors(spark):
    rows = [
        (1, [1.0, 2.0], "a"), (2, [1.0, 2.0], "b"), (3, None, "c"), (4, [1.0, None], "d"), (5, [float("nan"), 1.0], "e"),
        (6, [], "f"), (7, [1.0], "g"), (None, [3.0, 2.0], None), (8, [float("inf"), 0.0], "h")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, row string")
    found = {r["vec_id"]: r for r in whiten(table).collect()}
    assert set(found) == {1, 2, None} and found[1]["row"] == "a"
    # Only the first entry varies: one component with variance, one without.
    assert np.allclose(np.abs(found[None]["whitened"]), [2**0.5, 0]) and found[1]["n"] == 3
    assert whiten(table.limit(0)).collect() == [] and whiten(table.where("vec_id = 3")).collect() == []
    assert [r["whitened"] for r in whiten(table.where("vec_id = 1")).collect()] == [[0.0, 0.0]]
