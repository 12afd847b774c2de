"""Nearest vectors by inner product, from a navigable small-world graph per shard.

Vectors are dealt into shards of bounded size.  Each shard's graph has levels: every
vector is on the lowest, and each level above keeps a random few of the one below.
Links lead to near but mutually distant vectors.  A search walks down the levels and
keeps the best vectors met.  Graphs are flat arrays in one table row per shard.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from billrun.llm.common import read, settle

SHARD = 16_384
#: Links that a vector makes when it enters; it keeps twice as many in all.
LINKS = 24
#: Nearest vectors among which links are chosen.
CHOICE = 64
#: Vectors that a search keeps in view.
BEAM = 80
#: Vectors of one graph differ in length by about this factor at most.
BAND = 1.25
INDEX = "dims int, shard long, ids array<long>, copies array<int>, vectors binary, levels array<int>, links binary"


def _spread(x: np.ndarray, own: np.ndarray, near: np.ndarray, most: int) -> np.ndarray:
    """Of each row's candidates, nearest first and -1 for none, those nearer to it than to any chosen before."""
    out = np.full((len(own), most), -1, np.int32)
    for s in range(0, len(own), 256):
        cand = near[s : s + 256]
        v = x[cand]
        to_own = np.einsum("bcd,bd->bc", v, x[own[s : s + 256]])
        between = v @ v.transpose(0, 2, 1)
        open_, count, rows = cand >= 0, np.zeros(len(cand), np.int64), np.arange(len(cand))
        for c in range(cand.shape[1]):
            take = rows[open_[:, c] & (count < most)]
            out[s + take, count[take]] = cand[take, c]
            count[take] += 1
            # Whatever is nearer to the chosen one than to its own vector can be reached through it.
            open_[take] &= between[take, c] <= to_own[take]
    return out


def _level_links(x: np.ndarray) -> np.ndarray:
    """Links of one level: each vector enters in turn and links to near ones that are there already."""
    n = len(x)
    near = np.full((n, CHOICE), -1, np.int32)
    for s in range(0, n, 512):
        e = min(s + 512, n)
        like = x[s:e] @ x[:e].T
        like[np.arange(e)[None, :] >= np.arange(s, e)[:, None]] = -np.inf
        top = np.argpartition(-like, min(CHOICE, e) - 1, axis=1)[:, :CHOICE]
        worth = np.take_along_axis(like, top, 1)
        order = np.argsort(-worth, axis=1)
        top, worth = np.take_along_axis(top, order, 1), np.take_along_axis(worth, order, 1)
        near[s:e, : top.shape[1]] = np.where(worth > -np.inf, top, -1)
    made = _spread(x, np.arange(n), near, LINKS)
    a, c = np.nonzero(made >= 0)
    b = made[a, c]
    a, b = np.concatenate([a, b]), np.concatenate([b, a])
    order = np.lexsort((-np.einsum("nd,nd->n", x[a], x[b]), a))
    a, b = a[order], b[order]
    place = np.arange(len(a)) - np.searchsorted(a, a)
    both = np.full((n, CHOICE * 2), -1, np.int32)
    both[a[place < CHOICE * 2], place[place < CHOICE * 2]] = b[place < CHOICE * 2]
    return _spread(x, np.arange(n), both, 2 * LINKS)


def build_graph(ids: np.ndarray, vectors: np.ndarray) -> dict:
    """The flat arrays of one shard.  Equal vectors are one node with several ids, smallest first."""
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], np.ascontiguousarray(vectors[order], np.float32) + np.float32(0)
    _, first, which = np.unique(vectors.view(f"V{vectors.shape[1] * 4}").ravel(), return_index=True, return_inverse=True)
    mixed = np.random.default_rng(len(ids)).permutation(len(first))
    place = np.argsort(mixed)[which]
    order = np.argsort(place, kind="stable")
    x = vectors[first[mixed]]
    # With a coordinate that evens out their lengths, the largest inner product is the nearest vector.
    length = np.einsum("nd,nd->n", x, x, dtype=np.float64)
    flat = np.column_stack([x, np.sqrt(length.max() - length)]).astype(np.float32)
    nodes, links, n = [], [], len(x)
    while True:
        # Nodes are in random order, so the first few of a level are a random choice.
        nodes.append(n)
        links.append(_level_links(flat[:n]))
        if n <= LINKS:
            break
        n = -(-n // LINKS)
    return {"ids": ids[order], "copies": np.bincount(place), "vectors": x.tobytes(), "levels": np.array(nodes),
            "links": np.concatenate(links).tobytes()}


def _walk(q: np.ndarray, x: np.ndarray, links: np.ndarray, start: np.ndarray, beam: int) -> np.ndarray:
    """Each query's ``beam`` best nodes met from its start, best first; -1 for none."""
    rows = np.arange(len(q))
    seen = np.zeros((len(q), len(x) + 1), bool)
    found, like = np.full((len(q), beam), -1), np.full((len(q), beam), -np.inf, np.float32)
    found[:, 0], like[:, 0] = start, np.einsum("qd,qd->q", q, x[start])
    seen[rows, start] = seen[:, -1] = True
    fresh = found >= 0
    while True:
        rows = np.flatnonzero(fresh.any(1))
        if not len(rows):
            return found
        at = np.argmax(fresh[rows], axis=1)  # sorted, so the best one not yet followed
        fresh[rows, at] = False
        near = links[found[rows, at]]
        new = ~seen[rows[:, None], near]
        seen[rows[:, None], near] = True
        worth = np.where(new, np.einsum("qnd,qd->qn", x[near], q[rows]), -np.inf)
        every = np.concatenate([like[rows], worth], axis=1)
        top = np.argsort(-every, axis=1, kind="stable")[:, :beam]
        like[rows] = np.take_along_axis(every, top, 1)
        nodes = np.take_along_axis(np.concatenate([found[rows], near], axis=1), top, 1)
        found[rows] = np.where(like[rows] > -np.inf, nodes, -1)
        fresh[rows] = np.take_along_axis(np.concatenate([fresh[rows], new], axis=1), top, 1) & (like[rows] > -np.inf)


def search_graph(graph: dict, query_ids: np.ndarray, queries: np.ndarray, k: int, beam: int) -> pd.DataFrame:
    """Each query's ``k`` nearest ids of one shard, without its own."""
    x = np.frombuffer(graph["vectors"], np.float32).reshape(-1, queries.shape[1])
    links = np.frombuffer(graph["links"], np.int32).reshape(-1, 2 * LINKS)
    ids, levels = np.asarray(graph["ids"]), np.asarray(graph["levels"])
    ends = np.cumsum(graph["copies"])
    starts, tops, out = ends - graph["copies"], np.cumsum(levels), []
    for s in range(0, len(queries), 256):
        q = queries[s : s + 256].astype(np.float32)
        at = np.zeros(len(q), np.int64)
        for level in range(len(levels) - 1, -1, -1):
            own = links[tops[level] - levels[level] : tops[level]]
            best = _walk(q, x[: levels[level]], own, at, 8 if level else beam)
            at = best[:, 0]
        row, col = np.nonzero(best >= 0)
        node = best[row, col]
        exact = np.einsum("nd,nd->n", x[node].astype(np.float64), queries[s + row].astype(np.float64))
        # Of equal vectors, the k + 1 smallest ids hold any answer.
        many = np.minimum(ends[node] - starts[node], k + 1)
        step = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
        out.append(pd.DataFrame({"query_id": np.repeat(query_ids[s + row], many), "vec_id": ids[np.repeat(starts[node], many) + step], "score": np.repeat(exact, many)}))
    found = pd.concat(out)
    found = found[found["query_id"] != found["vec_id"]].sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
    return found.groupby("query_id").head(k)


def _usable(vectors: DataFrame) -> DataFrame:
    """Vectors with a direction: none null, no component null or not finite, not all zero."""
    value = F.col("embedding")
    sound = F.forall(value, lambda v: F.coalesce(F.abs(v) < float("inf"), F.lit(False)) & ~F.isnan(v)) & F.exists(value, lambda v: v != 0)
    return vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<float>").alias("embedding")).where("vec_id is not null").where(sound).withColumn("dims", F.size("embedding"))


def build_index(vectors: DataFrame, shard: int = SHARD) -> DataFrame:
    """A table of graphs over all usable vectors, up to about ``shard`` of them in each.

    A graph holds vectors of about the same length.  Among very unequal ones, the long
    vectors are near to everything, and a search would never find its way past them.
    """
    length = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda total, v: total + v.cast("double") * v.cast("double")))
    usable = _usable(vectors).withColumn("band", F.round(F.log(length) / math.log(BAND)).cast("long"))
    # A few rows for each length of vector.
    bands = usable.groupBy("dims", "band").agg(F.ceil(F.count("*") / shard).alias("parts"))

    def build(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.assign(value=rows["embedding"].map(lambda v: v.tobytes())).drop_duplicates(["vec_id", "value"])
        graph = build_graph(rows["vec_id"].to_numpy(), np.stack(rows["embedding"]))
        return pd.DataFrame([{"dims": key[0], "shard": key[1]} | graph])

    dealt = usable.join(bands, ["dims", "band"]).withColumn("shard", F.shiftleft("band", 32) + F.pmod(F.xxhash64("vec_id"), "parts"))
    return settle(dealt.select("dims", "shard", "vec_id", "embedding").groupBy("dims", "shard").applyInPandas(build, INDEX), "vector-index")


def nearest(index: DataFrame, queries: DataFrame, k: int, beam: int = BEAM) -> DataFrame:
    """Each query's ``k`` nearest vectors by inner product, nearest first, ties to the smaller id.

    ``queries`` needs ``vec_id`` and ``embedding``; a query is no candidate of its own.
    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``.  Null vectors, zero
    vectors and vectors with null or non-finite components take no part, nor do
    candidates of another length.  A vector stored twice under one id counts once.

    Every graph is sent to one task, and the queries follow it in batches.
    """
    # One row for each number of components, with eight bytes for each graph.
    shards = F.broadcast(index.groupBy("dims").agg(F.collect_list("shard").alias("shards")))
    sent = _usable(queries).dropDuplicates(["vec_id"]).join(shards, "dims").select("dims", "vec_id", "embedding", F.explode("shards").alias("shard"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        graph = None
        for batch in batches:
            graphs = np.flatnonzero(batch.column("vec_id").is_null().to_numpy(zero_copy_only=False))
            for start, end in zip([-1, *graphs], [*graphs, batch.num_rows]):
                if start >= 0:
                    graph = batch.slice(start, 1).to_pylist()[0]
                rows = batch.slice(start + 1, end - start - 1)
                if rows.num_rows:
                    asked = np.array(rows.column("embedding").to_pylist(), np.float32)
                    found = search_graph(graph, rows.column("vec_id").to_numpy(), asked, k, beam)
                    yield pa.RecordBatch.from_pandas(found, preserve_index=False)

    parts = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = index.unionByName(sent, allowMissingColumns=True).repartition(parts, "dims", "shard")
    found = dealt.sortWithinPartitions("dims", "shard", "vec_id").mapInArrow(run, "query_id long, vec_id long, score double").distinct()
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    vectors = read(spark, folder, "embeddings")
    return nearest(build_index(vectors), vectors.where("vec_id % 20 = 0"), 20)
