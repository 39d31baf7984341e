"""Clustering and whitening of vectors against plain Python and numpy, on small made-up vectors."""

import hashlib
import math

import numpy as np
import pytest

from logvane.llm import centroids, whitening

SCHEMA = "vec_id long, embedding array<float>, cluster int, x string"
ODD = [(900, None), (901, [float("nan")] * 6), (902, [None] * 6), (903, [float("inf")] * 6), (904, [1.0, 2.0]), (905, []),
       (906, [3e30] * 6)]


@pytest.fixture(scope="module")
def data():
    rng = np.random.default_rng(5)
    base = rng.normal(size=(150, 6)) * [3, 2, 1, 1, 0.5, 0.1] + rng.integers(0, 3, size=(150, 1))
    return [(i, v.tolist()) for i, v in enumerate(np.concatenate([base, np.repeat(base[:2], 40, 0)]).astype(np.float32))]


def _table(spark, rows):
    return spark.createDataFrame([(*r, 1, "own") for r in rows], SCHEMA).repartition(3)


def _plain_clusters(rows, k, rounds, seed, scale):
    x = {i: [math.floor(scale * c) for c in v] for i, v in rows}
    first = sorted(x, key=lambda i: hashlib.sha256(f"{seed}:{i}".encode()).hexdigest())[:k]
    centres = [x[i] for i in first]
    apart = lambda a, b: sum((p - q) ** 2 for p, q in zip(a, b))
    for turn in range(rounds + 1):
        near = {i: min((apart(v, c), n) for n, c in enumerate(centres)) for i, v in x.items()}
        if turn < rounds:
            for n in range(len(centres)):
                mine = [x[i] for i in x if near[i][1] == n]
                if mine:
                    centres[n] = [sum(column) // len(mine) for column in zip(*mine)]
    return near, centres


@pytest.mark.parametrize("leading", [1, 3, 6])
def test_clusters_equal_plain_python(spark, data, leading):
    got = centroids.cluster_vectors(_table(spark, data + ODD), clusters=5, rounds=4, dims=6, leading=leading).collect()
    near, centres = _plain_clusters(data, 5, 4, 3, 1024)
    assert {r.id: (r.distance, r.cluster) for r in got} == near
    for r in got:
        assert r.inertia == sum(d for d, _ in near.values())
        assert r.cluster_inertia == sum(d for d, c in near.values() if c == r.cluster)
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, centres[r.cluster])).encode()).hexdigest()


def test_ties_and_few_vectors(spark):
    rows = [(1, [0.0] * 6), (2, [0.0] * 6), (None, [1.0] * 6)]
    got = centroids.cluster_vectors(_table(spark, rows), clusters=8, rounds=2, dims=6).collect()
    assert {(r.id, r.cluster, r.distance) for r in got} == {(1, 0, 0), (2, 0, 0), (None, 2, 0)}
    assert centroids.cluster_vectors(_table(spark, ODD), dims=6).count() == 0


def _plain_whitening(x, weights):
    n, mean = weights.sum(), (weights[:, None] * x).sum(0) / weights.sum()
    spread, axes = np.linalg.eigh(np.cov(x.T, aweights=weights, ddof=0))
    return n, (x - mean) @ axes[:, ::-1] / np.sqrt(spread[::-1]), spread[::-1] / spread.sum()


@pytest.mark.parametrize("by_count", [False, True])
def test_whitening_equals_numpy(spark, data, by_count):
    odd = [o for o in ODD if o[0] != 904] + [(907, [1.0, 2.0])]
    got = {r.id: r for r in whitening.whiten_vectors(_table(spark, data + odd), 4, by_count).collect()}
    whole = {i: tuple(math.floor(64 * c) + 1_000_000 for c in v) for i, v in data}
    x, copies = np.unique(np.array(list(whole.values())), axis=0, return_counts=True)
    n, white, explained = _plain_whitening(x.astype(float), copies if by_count else np.ones(len(x)))
    at = {tuple(v): k for k, v in enumerate(x.tolist())}
    total = (x * (copies if by_count else np.ones(len(x), int))[:, None]).sum(0).tolist()
    assert set(got) == set(whole)
    signs = np.sign(np.array(got[0].whitened) * white[at[whole[0]], :4])
    for i, r in got.items():
        assert r.n == n and r.deviation == sum((int(n) * v - s) ** 2 for v, s in zip(whole[i], total))
        assert np.allclose(r.whitened * signs, white[at[whole[i]], :4], atol=1e-6)
        assert np.allclose(r.explained, explained[:4]) and r.identity_error < 1e-8


def test_vectors_without_variance(spark):
    same = whitening.whiten_vectors(_table(spark, [(1, [2.0] * 6), (2, [2.0] * 6)])).collect()
    assert [(r.n, r.deviation, r.whitened) for r in same] == [(1, 0, [])] * 2
    line = whitening.whiten_vectors(_table(spark, [(1, [2.0] * 6), (2, [4.0] * 6)])).collect()
    assert all(len(r.whitened) == 1 and abs(abs(r.whitened[0]) - 1) < 1e-9 for r in line)
    assert whitening.whiten_vectors(_table(spark, ODD[:4])).count() == 0
