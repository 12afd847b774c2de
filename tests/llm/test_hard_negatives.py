"""Hard negatives against a brute-force search."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from billrun.llm import hard_negatives
from billrun.llm.hard_negatives import LEAST, Shard, build_tree, mine_hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, shard string"


def brute_force(rows, every: int, positives=5, negatives=3) -> list[tuple]:
    usable = {}
    for vec_id, vector, label, _ in rows:
        if None not in (vec_id, vector, label) and vector and all(v is not None and math.isfinite(v) for v in vector):
            row = (label, tuple(math.floor(float(np.float32(v)) * 256) for v in vector))
            usable[vec_id] = min(row, usable.get(vec_id, row))
    out = []
    for anchor, (label, q) in usable.items():
        if anchor % every:
            continue
        scored = sorted((-sum(map(int.__mul__, q, x)), i) for i, (_, x) in usable.items() if i != anchor and len(x) == len(q))
        same = [(i, -s) for s, i in scored if usable[i][0] == label][:positives]
        for positive, p in same:
            found = [(i, -s) for s, i in scored if usable[i][0] != label and 50 * p <= -100 * s <= 95 * p][:negatives]
            out += [(anchor, positive, rank, i, p, s) for rank, (i, s) in enumerate(found, 1)]
    return sorted(out)


def clustered(n: int, dims: int, seed: int) -> list:
    """Vectors around a few centres, of very unequal lengths, a third of them copies of one."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(12, dims))
    x = (centres[rng.integers(0, 12, n)] + rng.normal(size=(n, dims)) * 0.3) * rng.lognormal(0, 0.7, (n, 1))
    x[rng.random(n) < 0.33] = x[0]
    return [(int(i), v.tolist(), int(rng.integers(0, 4)), "clash") for i, v in zip(rng.permutation(n * 3)[:n], x)]


@pytest.mark.parametrize("dims", [2, 24])
def test_equals_brute_force(spark, monkeypatch, dims):
    monkeypatch.setattr(hard_negatives, "SHARD", 400)
    rows = clustered(1500, dims, dims)
    got = mine_hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(4), F.col("vec_id") % 20 == 0)
    want = brute_force(rows, 20)
    assert len(want) > 300 and sorted(map(tuple, got.collect())) == want


def test_odd_rows(spark):
    rows = [(i, [float(i % 5), 1.0], i % 3, None) for i in range(40)] + [
        (None, [1.0, 1.0], 1, None), (101, None, 1, None), (102, [1.0, None], 1, None), (103, [float("nan"), 1.0], 1, None),
        (104, [float("inf"), 1.0], 1, None), (105, [1.0, 1.0], None, None), (106, [], 1, None), (107, [0.0, 0.0], 1, None),
        (110, [1.0, 2.0, 3.0], 1, None), (111, [1.0, 2.0, 3.0], 1, None), (112, [1.0, 2.0, 2.0], 2, None),
        (20, [9.0, 9.0], 2, None), (20, [4.0, 1.0], 2, None), (120, [-3.0, 0.0], 0, None),
    ]
    got = mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, got.collect())) == brute_force(rows, 10)


def test_no_rows(spark):
    assert mine_hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 10 == 0).count() == 0


def test_nodes_cover_their_rows_and_halve():
    x = np.array([[math.floor(v * 256) for v in row[1]] for row in clustered(3000, 8, 1)])
    order, nodes = build_tree(x)
    assert sorted(order) == list(range(3000))
    rows = x[order]
    for node in nodes[nodes["child"] < nodes["last"]]:
        below = nodes[node["child"] : node["last"]]
        assert below["row"][0] == node["row"] and below["end"][-1] == node["end"] and (below["row"][1:] == below["end"][:-1]).all()
        assert (below["angle"] <= node["angle"] / 2).all()
        assert (rows[below["centre"]] == rows[below["row"]]).all()


def test_large_numbers_stay_exact():
    x = np.array([[2**30, 1], [2**30, 2], [2**30, 3], [5, 5]])
    order, nodes = build_tree(x)
    shard = Shard(order, np.zeros(4, int), x[order], nodes)
    ids, scores = shard.search(np.array([[2**30, 1]]), np.array([-1]), np.array([0]), np.array([LEAST]), np.array([2**60 + 2]), 2, True)
    assert ids.tolist() == [[1, 0]] and scores.tolist() == [[2**60 + 2, 2**60 + 1]]
