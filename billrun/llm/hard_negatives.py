"""Hard negatives: rows that are almost as near to an anchor as its positives, yet labelled otherwise.

Nearness is the inner product of integer vectors.  Candidates are dealt into shards, each
with a cover tree.  One more coordinate gives all candidates of a shard the same length,
so that they lie on a sphere, where inner product and angle go together.  A node covers
its rows within some angle, and its children cover them within half of that.  From the
product with a node's centre and its angle follow the least and the largest product that
its rows can have.  A search opens the most promising node first, skips those outside its
window of products or behind the best rows found, and computes all others exactly.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from billrun.llm.common import settle

#: Rows in a shard, on average.
SHARD = 4096
#: Rows that a node need not split.
BUCKET = 32
#: Searches of a shard done together.
TOGETHER = 512
#: Allowance for rounding, in radians.
SLACK = 1e-6
TREE = "dims int, shard int, ids binary, labels binary, vectors binary, nodes binary"
FOUND = "anchor long, beside long, id long, score long"
LEAST, LAST = np.iinfo(np.int64).min, np.iinfo(np.int64).max
#: A node: the row at its centre, the angle it covers, its rows and its children.
NODE = np.dtype([("centre", "i8"), ("angle", "f8"), ("row", "i8"), ("end", "i8"), ("child", "i8"), ("last", "i8")])


def _angles(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(a @ b.T, -1, 1))


def _cover(y: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray]:
    """Each row's centre, at most ``reach`` away, and the angle between them; row 0 is a centre."""
    owner, angle, free = np.full(len(y), -1), np.zeros(len(y)), np.arange(len(y))
    while len(free):
        some = free[:64]
        apart = _angles(y[some], y[free])
        for own, away in zip(some, apart):
            if owner[own] < 0:
                near = (owner[free] < 0) & (away <= reach)
                owner[free[near]], angle[free[near]] = own, away[near]
                owner[own], angle[own] = own, -1  # first among its rows
        free = free[owner[free] < 0]
    return owner, angle


def build_tree(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of the rows and the nodes of the cover tree over integer vectors."""
    lengths = np.einsum("nd,nd->n", x, x, dtype=np.float64)
    longest = np.sqrt(lengths.max()) or 1.0
    y = np.column_stack([x / longest, np.sqrt(np.maximum(0, 1 - lengths / longest**2))])
    order, n = np.arange(len(x)), len(x)
    nodes = [[0, float(_angles(y[:1], y).max()), 0, n, 0, 0]]
    for node in nodes:  # grows as nodes are split
        _, angle, row, end, _, _ = node
        if end - row <= BUCKET or angle <= SLACK:
            continue
        own = order[row:end]
        owner, apart = _cover(y[own], angle / 2)
        by_owner = np.lexsort((apart, owner))
        order[row:end], apart = own[by_owner], apart[by_owner]
        starts = np.flatnonzero(np.diff(owner[by_owner], prepend=-1))
        ends = np.append(starts[1:], end - row)
        node[4:] = len(nodes), len(nodes) + len(starts)
        nodes.extend([row + s, max(0.0, float(apart[s:e].max())), row + s, row + e, 0, 0] for s, e in zip(starts, ends))
    return order, np.array([tuple(node) for node in nodes], NODE)


class Shard:
    """A shard's rows in the order of its tree."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, nodes: np.ndarray):
        self.ids, self.labels, self.vectors, self.nodes = ids, labels, vectors, nodes
        self.longest = float(np.sqrt(np.einsum("nd,nd->n", vectors, vectors, dtype=np.float64).max()))
        self.largest = float(np.abs(vectors).max(initial=0))
        self.exact = vectors.astype(np.float64)

    def search(self, q: np.ndarray, own: np.ndarray, labels: np.ndarray, low: np.ndarray, high: np.ndarray, k: int, same: bool) -> tuple[np.ndarray, np.ndarray]:
        """Ids and products of each query's ``k`` best rows with ``low <= product <= high``.

        Rows have the query's label if ``same``, else another, and never its own id.
        Missing ones have the product LEAST.
        """
        found, score = np.full((len(q), k), LAST), np.full((len(q), k), LEAST)
        # Whole numbers below 2**53 are exact as floats, whose products are much faster.
        small = float(np.abs(q).max(initial=0)) * self.largest * q.shape[1] < 2**53
        q, x = (q.astype(np.float64), self.exact) if small else (q, self.vectors)
        size = np.sqrt(np.einsum("qd,qd->q", q, q, dtype=np.float64)) * self.longest

        def offer(rows: np.ndarray, who: np.ndarray, products: np.ndarray) -> None:
            fits = (products >= low[who]) & (products <= high[who]) & (products >= score[who, -1])
            fits &= (self.labels[rows, None] == labels[who]) == same
            fits &= self.ids[rows, None] != own[who]
            some = np.flatnonzero(fits.any(0))
            if not len(some):
                return
            at = who[some]
            ids = np.hstack([found[at], np.where(fits[:, some], self.ids[rows, None], LAST).T])
            new = np.hstack([score[at], np.where(fits[:, some], products[:, some].astype(np.int64), LEAST).T])
            best = np.lexsort((ids, -new.astype(np.float64) if small else ~new), axis=1)[:, :k]
            found[at], score[at] = np.take_along_axis(ids, best, 1), np.take_along_axis(new, best, 1)

        everyone = np.arange(len(q))
        heap = [(0.0, 0, everyone, np.full(len(q), np.inf))]
        while heap:
            _, i, who, most = heapq.heappop(heap)
            who = who[most >= score[who, -1]]
            if not len(who):
                continue
            node = self.nodes[i]
            if node["child"] == node["last"]:
                for s in range(node["row"], node["end"], 256):
                    rows = np.arange(s, min(s + 256, node["end"]))
                    offer(rows, who, x[rows] @ q[who].T)
                continue
            for s in range(node["child"], node["last"], 256):
                below = self.nodes[s : min(s + 256, node["last"])]
                products = x[below["centre"]] @ q[who].T
                single = below["end"] - below["row"] == 1
                if single.any():
                    offer(below["centre"][single], who, products[single])
                rest = np.flatnonzero(~single)
                away = np.arccos(np.clip(products[rest] / np.maximum(size[who], 1e-300), -1, 1))
                cover = below["angle"][rest, None] + SLACK
                most = size[who] * (np.cos(np.maximum(away - cover, 0)) + SLACK)
                least = size[who] * (np.cos(np.minimum(away + cover, np.pi)) - SLACK)
                inside = (most >= low[who]) & (least <= high[who])
                most = np.minimum(most, high[who])
                for j, into in enumerate(inside):
                    if into.any():
                        heapq.heappush(heap, (-float(most[j, into].max()), int(s + rest[j]), who[into], most[j, into]))
        return found, score


def _tree_row(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    dims, shard = key
    # Of rows that repeat an id, the first by label and vector counts.
    rows = rows.assign(vector=rows["vector"].map(tuple)).sort_values(["id", "label", "vector"]).drop_duplicates("id")
    x = np.array(rows["vector"].tolist(), np.int64).reshape(len(rows), dims)
    order, nodes = build_tree(x)
    ids, labels = rows["id"].to_numpy(np.int64)[order], rows["label"].to_numpy(np.int64)[order]
    return pd.DataFrame([[dims, shard, ids.tobytes(), labels.tobytes(), x[order].tobytes(), nodes.tobytes()]], columns=[f.split()[0] for f in TREE.split(", ")])


def _ask(trees: DataFrame, queries: DataFrame, shards: int, k: int, same: bool, share: tuple[int, int]) -> DataFrame:
    """The ``k`` best rows over all shards for every row of ``queries`` (``dims, anchor, label, vector, beside, near``).

    ``near`` is a product; found ones lie between the ``share`` percentages of it, or
    anywhere if it is null.  Every tree is sent once; the queries follow it in batches.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = None
        for batch in batches:
            start = 0
            is_tree = [v is not None for v in batch.column("nodes").to_pylist()]
            for i in range(batch.num_rows + 1):
                if i < batch.num_rows and not is_tree[i] and i - start < TOGETHER:
                    continue
                if i > start and tree is not None:
                    yield _answers(tree, batch.slice(start, i - start), k, same, share)
                start = i
                if i < batch.num_rows and is_tree[i]:
                    dims, _, ids, labels, vectors, nodes = (batch.column(f.split()[0])[i].as_py() for f in TREE.split(", "))
                    tree = Shard(np.frombuffer(ids, np.int64), np.frombuffer(labels, np.int64), np.frombuffer(vectors, np.int64).reshape(-1, dims), np.frombuffer(nodes, NODE))
                    start = i + 1

    asked = queries.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))).join(trees.select("dims", "shard"), ["dims", "shard"], "left_semi")
    parts = int(trees.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = trees.unionByName(asked, allowMissingColumns=True).repartition(parts, "dims", "shard")
    found = dealt.sortWithinPartitions("dims", "shard", F.col("nodes").isNull(), "anchor", "beside").mapInArrow(run, FOUND)
    best = Window.partitionBy("anchor", "beside").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def _answers(tree: Shard, rows: pa.RecordBatch, k: int, same: bool, share: tuple[int, int]) -> pa.RecordBatch:
    anchor = rows.column("anchor").to_numpy(zero_copy_only=False)
    q = np.array(rows.column("vector").to_pylist(), np.int64).reshape(len(anchor), -1)
    near = rows.column("near").to_pylist()
    low = np.array([LEAST if p is None else -(-p * share[0] // 100) for p in near])
    high = np.array([LAST if p is None else p * share[1] // 100 for p in near])
    found, score = tree.search(q, anchor, rows.column("label").to_numpy(zero_copy_only=False), low, high, k, same)
    at, place = np.nonzero(score > LEAST)
    beside = rows.column("beside").take(pa.array(at))
    return pa.RecordBatch.from_arrays([pa.array(anchor[at]), beside, pa.array(found[at, place]), pa.array(score[at, place])], ["anchor", "beside", "id", "score"])


def mine_hard_negatives(
    rows: DataFrame, anchors: Column, positives: int = 5, negatives: int = 3, share: tuple[int, int] = (50, 95), scale: int = 256
) -> DataFrame:
    """For each anchor and each of its nearest positives, the nearest rows of other labels that are not too near.

    ``rows`` has ``vec_id``, ``embedding`` and ``label``; those that fulfil ``anchors`` are
    anchors.  Components are multiplied by ``scale`` and rounded down.  An anchor's
    positives are the other rows of its label with the largest inner products.  Negatives
    have between ``share`` percent of the positive's.  Ties go to the smaller vec_id.

    Returns ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.
    Rows with a null in any of the three columns, or with a null or non-finite component,
    take no part.  Vectors of different lengths are never compared.  Of rows that repeat a
    vec_id, the first by label and vector counts.  Products must fit 64 bits.
    """
    finite = F.forall("embedding", lambda v: F.coalesce(F.abs(v.cast("double")) < float("inf"), F.lit(False)))
    usable = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite & (F.size("embedding") > 0)).select(
        F.col("vec_id").cast("long").alias("id"), F.col("label").cast("long"), F.size("embedding").alias("dims"), anchors.alias("asks"),
        F.transform("embedding", lambda v: F.floor(v.cast("double") * scale)).alias("vector"),
    )
    shards = max(1, -(-usable.count() // SHARD))
    dealt = usable.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int"))
    trees = settle(dealt.groupBy("dims", "shard").applyInPandas(_tree_row, TREE), "cover-trees")
    first = F.min(F.struct("label", "vector", "dims"))
    asking = settle(usable.where("asks").groupBy(F.col("id").alias("anchor")).agg(first.alias("row")).select("anchor", "row.*"), "anchors")
    nothing = F.lit(None).cast("long")
    near = _ask(trees, asking.withColumns({"beside": nothing, "near": nothing}), shards, positives, True, share)
    near = near.select("anchor", F.col("id").alias("beside"), F.col("score").alias("near"))
    near = settle(near, "positives")
    found = _ask(trees, asking.join(near, "anchor"), shards, negatives, False, share)
    return found.join(near, ["anchor", "beside"]).select(
        F.col("anchor").alias("anchor_id"), F.col("beside").alias("positive_id"), F.col("rank").cast("int"), F.col("id").alias("negative_id"),
        F.col("near").alias("positive_score"), F.col("score").alias("negative_score"),
    )
