"""Whitened vectors against a direct eigendecomposition.  All vectors are made up for the tests."""

import numpy as np
import pytest

from fleetlens.llm.queries import whitened_vectors
from fleetlens.llm.whitening import fit_whitening, usable

SCHEMA = "vec_id long, embedding array<float>, component string, n int"


def _rows(vectors):
    return [(i, v, "x", 1) for i, v in enumerate(vectors)]


@pytest.mark.parametrize("scale", [1.0, 1e-3])
def test_the_query_against_an_eigendecomposition(spark, scratch, scale):
    draw = np.random.default_rng(3)
    rows = (draw.standard_normal((300, 12)) @ draw.standard_normal((12, 12)) * ([4.0, scale] * 6)).tolist()
    odd = [None, [None] * 12, [float("nan")] * 12, [1.0] * 11 + [float("inf")], [], [1.0] * 5, rows[0]]
    spark.createDataFrame(_rows(rows + odd), SCHEMA).repartition(5).write.parquet(f"{scratch}/embeddings.parquet")
    got = whitened_vectors(spark, scratch).collect()

    ids = [*range(300), 306]
    x = np.floor(np.float32([*rows, rows[0]]).astype(float) * 1024).astype(int) + 100_000
    assert sorted((r.vec_id, r.component) for r in got) == [(i, c) for i in ids for c in range(1, 9)]
    away = len(x) * x - x.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    white = np.zeros((len(x), 8))
    for r in got:
        at = ids.index(r.vec_id)
        white[at, r.component - 1] = r.whitened
        assert (r.n, r.deviation) == (301, int((away[at] ** 2).sum()))
        assert r.explained == pytest.approx(values[-r.component] / values.sum(), rel=1e-9) and r.identity_error < 1e-9
    want = (x - x.mean(axis=0)) @ axes[:, :-9:-1] / np.sqrt(values[:-9:-1])
    assert np.allclose(np.abs(white), np.abs(want), atol=1e-6) and np.allclose(np.cov(white.T, bias=True), np.eye(8), atol=1e-9)


def test_dependent_and_constant_entries_add_no_components(spark):
    draw = np.random.default_rng(5).integers(-50, 50, (200, 3))
    rows = np.column_stack([draw, draw[:, 0] + draw[:, 1], np.ones(200)]).astype(float).tolist()
    model = fit_whitening(spark.createDataFrame(_rows(rows), SCHEMA))
    assert len(model.variances) == 3 and model.identity_error < 1e-6


@pytest.mark.parametrize("vectors", [[], [None, []], [[1.0, 2.0]], [[1.0, 2.0]] * 3])
def test_tables_without_variance_have_no_components(spark, scratch, vectors):
    table = spark.createDataFrame(_rows(vectors), SCHEMA)
    assert fit_whitening(usable(table, "embedding")) is None
    table.write.parquet(f"{scratch}/embeddings.parquet")
    assert whitened_vectors(spark, scratch).collect() == []
