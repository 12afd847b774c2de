"""Nearest vectors against all inner products."""

from __future__ import annotations

import numpy as np
import pytest

from billrun.llm.neighbours import build_index, nearest

SCHEMA = "vec_id long, embedding array<float>, dims string, shard string, score string"


def rows_of(vectors, first=0):
    return [(first + i, None if v is None else [None if x is None else float(x) for x in v], "d", "s", "c") for i, v in enumerate(vectors)]


def search(spark, rows, k, shard, every=20, **how):
    table = spark.createDataFrame(rows, SCHEMA)
    got = {}
    for r in sorted(nearest(build_index(table, shard), table.where(f"vec_id % {every} = 0"), k, **how).collect(), key=lambda r: (r.query_id, r["rank"])):
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    return got


@pytest.mark.parametrize("lengths", ["same", "own", "spread"])
def test_recall(spark, lengths):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(40, 24)) * 3
    clustered = centres[rng.integers(0, 40, 3000)] + rng.normal(size=(3000, 24)) * 0.3
    x = np.concatenate([rng.normal(size=(2500, 24)), clustered, np.tile(rng.normal(size=24), (1500, 1))]).astype(np.float32)
    if lengths == "same":
        x /= np.linalg.norm(x, axis=1, keepdims=True)
    if lengths == "spread":
        x *= rng.lognormal(0, 1, (len(x), 1)).astype(np.float32)
    got, right = search(spark, rows_of(x), 20, 2500), 0
    like = x.astype(np.float64) @ x.T.astype(np.float64)
    assert set(got) == set(range(0, 7000, 20))
    for q, found in got.items():
        like[q, q] = -np.inf
        assert len({i for i, _ in found}) == 20 and q not in dict(found)
        assert found == sorted(found, key=lambda f: (-f[1], f[0]))
        np.testing.assert_allclose([s for _, s in found], like[q, [i for i, _ in found]], rtol=1e-9)
        right += (np.array([s for _, s in found]) >= np.sort(like[q])[-20] - 1e-9).sum()
    assert right / (20 * len(got)) > 0.95


def test_rows_stored_twice_leave_all_neighbours(spark):
    rows = rows_of(np.random.default_rng(3).normal(size=(300, 8)))
    assert search(spark, rows + rows, 20, 1000) == search(spark, rows, 20, 1000)


def test_ties_odd_and_few_vectors(spark):
    nan, inf = float("nan"), float("inf")
    odd = [None, [0, 0], [nan, 1], [inf, 1], [None, 1], []]
    rows = rows_of([[1, 0]] * 5 + [[2, 0]] + odd + [[0, -0.0], [1, 2, 3]]) + rows_of([[1, 0]])
    assert search(spark, rows, 3, 100, every=1)[0] == [(5, 2.0), (1, 1.0), (2, 1.0)]
    assert set(search(spark, rows, 3, 100, every=1)) == set(range(6))
    assert search(spark, rows[:2], 20, 100) == {0: [(1, 1.0)]}
    assert search(spark, [], 3, 100) == {}
