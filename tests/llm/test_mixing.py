"""Mixes against their rules, and budget fitting against every subset."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest

from billrun.llm.mixing import fit_counts, mix

SCHEMA = "doc_id long, text string, source string, target string, size string, slot string"


@pytest.mark.parametrize("seed", range(8))
def test_fit_is_closest_sum(seed):
    rng = np.random.default_rng(seed)
    sizes = rng.choice(np.arange(1, 40), 4, replace=False)
    counts = rng.integers(1, 4, 4)
    budget = int(rng.integers(0, sizes @ counts + 5))
    take = fit_counts(sizes, counts, budget)
    assert ((0 <= take) & (take <= counts)).all()
    start = counts * budget // int(sizes @ counts) if budget < sizes @ counts else counts
    sums = {int(np.array(t) @ sizes) for t in itertools.product(*(range(a, c + 1) for a, c in zip(start, counts)))}
    assert abs(int(take @ sizes) - budget) == min(abs(s - budget) for s in sums)


def test_small_window_still_fits():
    sizes, counts = np.arange(1, 3000), np.full(2999, 7)
    budget = 9_876_543
    assert fit_counts(sizes, counts, budget, window=500) @ sizes == budget


def rows_of(rng):
    rows = []
    for source, n in (("a", 900), ("b", 300), ("é", 40), ("Z", 30), (None, 200)):
        rows += [(len(rows) + i, " ".join(["w"] * rng.choice([0, 5, 5, 5, 9, 70])), source) for i in range(n)]
    rows += [(5000, None, "empty"), (5001, "", "empty"), (5002, "x " * 2000, "a"), (3, rows[3][1], "a")]
    return [(i, t, s, "t", "s", "s") for i, t, s in rows]


def test_mix_follows_targets(spark):
    rows = rows_of(random.Random(2))
    got = mix(spark.createDataFrame(rows, SCHEMA), window=64).collect()
    assert sorted((r.doc_id, r["size"]) for r in got) == sorted((i, len((t or "").split())) for i, t, *_ in rows)
    own = {s: sum(r["size"] for r in got if r.source == s) for s in {r.source for r in got}}
    names = sorted((s for s in own if s is not None), key=lambda s: s.encode()) + [None]
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    full = set()
    while True:
        rate = (sum(own.values()) - sum(3 * own[s] for s in full)) / sum(w for s, w in weight.items() if s not in full)
        more = {s for s in own if s not in full and weight[s] * rate >= 3 * own[s]}
        if not more:
            break
        full |= more
    for s in own:
        target = 3 * own[s] if s in full else weight[s] * rate
        mine = [r for r in got if r.source == s]
        assert {(r.source_size, round(r.target, 6)) for r in mine} == {(own[s], round(target, 6))}
        assert all(0 <= r.times <= 3 for r in mine)
        assert abs(sum(r["size"] * r.times for r in mine) - target) <= 3
    again = mix(spark.createDataFrame(rows[::-1], SCHEMA).repartition(5), window=64).collect()
    assert sorted(map(str, got)) == sorted(map(str, again))


def test_no_documents(spark):
    assert mix(spark.createDataFrame([], SCHEMA)).count() == 0


def test_large_counts_keep_an_even_share():
    sizes, counts = np.arange(1, 2001), np.full(2000, 10**7)
    budget = int(sizes @ counts) // 3
    take = fit_counts(sizes, counts, budget)
    assert int(sizes @ take) == budget and np.abs(take - 10**7 / 3).max() < 10**5
