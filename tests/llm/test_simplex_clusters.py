"""Clusters against a plain run of the same rounds over all distances."""

import hashlib

import numpy as np
import pytest

from stockchain.llm import simplex_clusters as sc


def plain(rows):
    kept = {i: [int(np.floor(1024 * float(x))) for x in v] for i, v in rows
            if v is not None and len(v) == 64 and all(x is not None and np.isfinite(x) for x in v)}
    order = sorted(kept, key=lambda i: hashlib.sha256(f"3:{i}".encode()).hexdigest())
    centroids = [kept[i] for i in order[:8]]

    def place(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids))

    for _ in range(10):
        members = [[] for _ in centroids]
        for v in kept.values():
            members[place(v)[1]].append(v)
        centroids = [[sum(x) // len(m) for x in zip(*m)] if m else c for m, c in zip(members, centroids)]
    found = {i: place(v) for i, v in kept.items()}
    inertia = [sum(d for d, n in found.values() if n == c) for c in range(len(centroids))]
    names = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return {i: (n, d, inertia[n], sum(inertia), names[n]) for i, (d, n) in found.items()}


# Vectors made up for this test: 70 around seven centres, equal ones, and rows that are left out.
def vectors(n):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(7, 64))
    rows = [(i, (centres[i % 7] + rng.normal(scale=0.4, size=64)).astype("f4").tolist()) for i in range(n)]
    rows += [(1000 + i, rows[0][1]) for i in range(min(n, 9))]
    return rows + [(2000, None), (2001, [1.0] * 63), (2002, [None] + [0.0] * 63), (2003, [float("nan")] * 64),
                   (2004, [float("-inf")] * 64), (2005, [])]


@pytest.mark.parametrize("n", [70, 3, 0])
def test_equals_plain_rounds(spark, n):
    rows = vectors(n)
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<float>, cluster string")
    assert {r.vec_id: tuple(r)[1:] for r in sc.clusters(table).collect()} == plain(rows)


def test_bounds_hold_and_rule_out_centroids():
    rng = np.random.default_rng(2)
    points = rng.integers(-2000, 2000, (400, 64))
    simplex = sc.Simplex.of(np.vstack([points[:6], points[:2], (points[:1] + points[1:2])]))
    assert len(simplex.pivots) in (6, 7)
    apexes = simplex.apexes(points)
    true = np.sqrt(((points[:, None] - points[None]) ** 2).sum(axis=2))
    along = ((apexes[:, None, :-1] - apexes[None, :, :-1]) ** 2).sum(axis=2)
    heights = apexes[:, None, -1], apexes[None, :, -1]
    assert (np.sqrt(along + (heights[0] - heights[1]) ** 2) <= true + 1e-2).all()
    assert (np.sqrt(along + (heights[0] + heights[1]) ** 2) >= true - 1e-2).all()


def test_too_large_components_fail(spark):
    table = spark.createDataFrame([(1, [1e30] * 64)], "vec_id long, embedding array<double>")
    with pytest.raises(Exception, match="too large"):
        sc.clusters(table).collect()
