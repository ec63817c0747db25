"""Vector searches against a comparison with every vector."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from pitrating.llm import multi_index, vectors, voronoi_knn, whitening

SCHEMA = "vec_id bigint, embedding array<float>, label int, block string, rank string"


def table(spark, points, extra=()):
    rows = [(n, [float(x) for x in point], 0, "b", "r") for n, point in enumerate(points)]
    return spark.createDataFrame([*rows, *((i, v, 0, "b", "r") for i, v in extra)], SCHEMA)


def odd_vectors(dims):
    """Rows that take no part, and repeats."""
    bad = [None, [None] * dims, [float("nan")] * dims, [float("inf")] * dims, []]
    return [*((10_000 + 100 * n, v) for n, v in enumerate(bad)), (None, [1.0] * dims)]


def best(points, query, k):
    scores = (points * points[query]).sum(axis=1)
    order = [n for n in np.lexsort((np.arange(len(points)), -scores)) if n != query]
    return [(query, rank, n, scores[n]) for rank, n in enumerate(order[:k], 1)]


def clustered(count, dims=8, seed=0):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(12, dims)) * 4
    points = centres[rng.integers(0, 12, count)] + rng.normal(size=(count, dims)) * 0.2
    points[5:60] = points[5]  # many copies of one vector: their scores tie
    return points.astype(np.float32).astype(float)


@pytest.mark.parametrize("block", [8192, 100])
def test_voronoi_join_is_exact(spark, monkeypatch, block):
    monkeypatch.setattr(voronoi_knn, "BLOCK", block)
    monkeypatch.setattr(voronoi_knn, "QUERY_BLOCK", 20)
    monkeypatch.setattr(voronoi_knn, "GROUP_QUERIES", 10)
    points = clustered(600)
    scaled = voronoi_knn.scaled_vectors(table(spark, points, [*odd_vectors(8), (3, points[3].tolist())]))
    got = voronoi_knn.exact_neighbours(scaled, F.col("vec_id") % 5 == 0, 5).collect()
    whole = np.floor(points * 256)
    assert sorted(map(tuple, got)) == sorted(x for q in range(0, 600, 5) for x in best(whole, q, 5))


def test_multi_index_finds_most_neighbours(spark):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(3000, 16)).astype(np.float32).astype(float)
    got = multi_index.approximate_neighbours(table(spark, points, odd_vectors(16)), F.col("vec_id") % 20 == 0, 10).collect()
    true = {(q, n): s for query in range(0, 3000, 20) for q, _, n, s in best(points, query, 10)}
    found = {(r.query_id, r.vec_id): r.score for r in got}
    assert len(found) == len(got) == 1500
    assert len(found.keys() & true.keys()) >= 0.9 * len(true)
    assert all(found[key] == pytest.approx(true[key], rel=1e-12) for key in found.keys() & true.keys())


def test_cells_are_visited_by_summed_distance():
    rng = np.random.default_rng(2)
    first, second = rng.random(9), rng.random(7)
    index = multi_index.MultiIndex((np.zeros((9, 2)), np.zeros((7, 2))))
    seen = index.visit(first, second, np.ones(63, int), 63)
    assert list(seen) == sorted(range(63), key=lambda c: first[c // 7] + second[c % 7])


@pytest.mark.parametrize("count", [0, 1, 3])
def test_few_vectors_give_all_candidates(spark, count):
    points = np.eye(4)[:count]
    rows = table(spark, points, [*odd_vectors(4), (7, [0.0] * 4)])
    near = multi_index.approximate_neighbours(rows, F.col("vec_id") >= 0, 20).collect()
    assert len(near) == count * (count - 1)
    assert vectors.clean_vectors(rows).count() == count + 1
    exact = voronoi_knn.exact_neighbours(voronoi_knn.scaled_vectors(rows), F.col("vec_id") >= 0, 20).collect()
    assert len(exact) == (count + 1) * count


def test_vectors_of_another_length_than_most_take_no_part(spark):
    rows = table(spark, np.eye(4)[:3], [(10, [1.0, 2.0]), (20, [1.0] * 9)])
    assert sorted(r.vec_id for r in vectors.clean_vectors(rows).collect()) == [0, 1, 2]


@pytest.mark.parametrize("count_copies", [False, True])
@pytest.mark.parametrize("factor", [1, 1e7])
def test_whitening_matches_a_plain_eigendecomposition(spark, count_copies, factor):
    points = clustered(500) * factor
    got = whitening.whiten(table(spark, points, [*odd_vectors(8)[:5], (3, points[3].tolist())]), 3, count_copies).collect()
    x = np.floor(np.vstack([points, points[3]]).astype(np.float32).astype(float) * 256)
    fit = x if count_copies else np.unique(x, axis=0)
    spread = np.cov(fit.T, bias=True)
    values, axes = np.linalg.eigh(spread)
    white = (x - fit.mean(axis=0)) @ (axes[:, :-4:-1] / np.sqrt(values[:-4:-1]))
    by_id = {n: row for n, row in enumerate(white[:500])}
    assert sorted(r.vec_id for r in got) == sorted([*range(500), 3])
    signs = np.sign(got[0].whitened) * np.sign(by_id[got[0].vec_id])
    sums, n = [sum(int(v) for v in column) for column in fit.T], len(fit)
    for row in got:
        assert np.allclose(row.whitened * signs, by_id[row.vec_id], atol=1e-8)
        assert row.n == n and row.identity_error < 1e-9
        assert np.allclose(row.explained, values[:-4:-1] / np.trace(spread))
        assert int(row.deviation) == sum((n * int(v) - s) ** 2 for v, s in zip(x[row.vec_id], sums))


def test_vectors_that_do_not_vary_have_no_whitened_components(spark):
    assert whitening.whiten(table(spark, [])).count() == 0
    same = whitening.whiten(table(spark, np.ones((3, 4))), 2).collect()
    assert [(r.n, int(r.deviation), r.whitened, r.explained, r.identity_error) for r in same] == [(1, 0, [None, None], [None, None], 0.0)] * 3
    line = whitening.whiten(table(spark, np.outer(np.arange(4), [1.0, 0, 0])), 2).collect()
    assert all(r.whitened[0] is not None and r.whitened[1] is None and r.explained == [1.0, 0.0] for r in line)
