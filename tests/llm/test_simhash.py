"""Near duplicates against plain Python over every pair."""

from __future__ import annotations

import random

import pytest
import xxhash

from billrun.llm.components import components
from billrun.llm.simhash import fingerprint_groups, near_duplicates

SCHEMA = "doc_id long, text string, root string, fp string"


def plain_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    if not words:
        return 0
    parts = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(p, 42) for p in parts]
    return sum(1 << i for i in range(64) if 2 * sum(h >> i & 1 for h in hashes) > len(hashes))


def plain_groups(values):
    root = {v: v for v in values}

    def find(v):
        while root[v] != v:
            v = root[v]
        return v

    todo = sorted(values)
    for i, a in enumerate(todo):
        for b in todo[:i]:
            if (a ^ b).bit_count() <= 2:
                root[find(a)] = find(b)
    groups = {}
    for v in todo:
        groups.setdefault(find(v), set()).add(v)
    return {frozenset(g) for g in groups.values()}


def signed(v):
    return v - (1 << 64) if v >> 63 else v


def near_values(rng, groups, size, flips):
    """Groups of values that each differ from an earlier member in up to ``flips`` bits."""
    out = set()
    for _ in range(groups):
        own = [rng.getrandbits(64)]
        for _ in range(size):
            v = rng.choice(own)
            for _ in range(rng.randint(1, flips)):
                v ^= 1 << rng.randrange(64)
            own.append(v)
        out.update(own)
    return out


@pytest.mark.parametrize("most", [1024, 3])
def test_groups_equal_all_pairs(spark, most):
    values = near_values(random.Random(most), 12, 40, 3) | {0, (1 << 64) - 1, (1 << 64) - 2, 1 << 63}
    fps = spark.createDataFrame([(signed(v),) for v in values], "fp long")
    found = {}
    for fp, root in fingerprint_groups(fps, most).collect():
        found.setdefault(root, set()).add(fp % (1 << 64))
    expected = {g for g in plain_groups(values) if len(g) > 1}
    assert {frozenset(g) for g in found.values()} == expected


def test_documents(spark):
    rng = random.Random(5)
    words = ["w%d" % i for i in range(400)]
    base = [" ".join(rng.choices(words, k=300)) for _ in range(12)]
    texts = base + [t + " end" for t in base] + [base[0].upper(), base[1].replace(" ", " \t\n")] + [None, "", " \n ", "one", "ONE two", "ünï one two"]
    texts += ["x " * 200_000, "one two three four"] * 2
    rows = [(i, t, "r", "f") for i, t in enumerate(texts)] + [(3, base[3], "r", "f"), (None, base[3], None, None)]
    got = near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == len(rows)
    prints = {r[0]: plain_fingerprint(r[1]) for r in rows if r[0] is not None}
    least = {}
    for group in plain_groups(set(prints.values())):
        ids = [i for i, v in prints.items() if v in group]
        least.update(dict.fromkeys(ids, min(ids)))
    for r in got:
        if r.doc_id is None:
            assert r.component_id == least[3]
        else:
            assert (r.fp % (1 << 64), r.component_id) == (prints[r.doc_id], least[r.doc_id])


def test_no_documents(spark):
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_long_chain_is_one_component(spark):
    order = list(range(300))
    random.Random(1).shuffle(order)
    links = spark.createDataFrame(list(zip(order, order[1:])) + [(1000, 1001), (7, 7)], "x long, y long")
    assert dict(components(links).collect()) == dict.fromkeys(order, 0) | {1000: 1000, 1001: 1000}
