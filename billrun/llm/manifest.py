"""A manifest that proves which rows a dataset holds: hash trees per group under one root.

Every row has a digest, its leaf.  Runs of 16 neighbours are hashed together, level by
level, until each group has one digest and, over all groups, the dataset has one: the
root.  Whoever knows the root can check any row with the digests beside its way up, its
proof.

Ways up are found by pointer jumping.  At first a node knows the digests beside it and
its parent.  Each self-join appends what the node reached so far knows and goes on from
where that one ended, so the distance doubles: a tree of n levels takes log2(n) joins.
Rows are numbered by a range sort, so a group of any size is spread over all tasks.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from billrun.llm.common import settle
from billrun.operators.ordering import with_position
from billrun.session import new_work_folder

#: Neighbours hashed together.
RUN = 16
#: Characters of a digest.
DIGEST = 64
WAY = "array<struct<before: string, after: string>>"


def row_digest(columns: list[str]) -> Column:
    """SHA-256 over the columns: each value as its length in bytes, a colon and its text, or a dash if null."""

    def part(name: str) -> Column:
        text = F.col(name).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(part, columns)), 256)


def _keyed_digests(rows: DataFrame, key: str, columns: list[str], *more: Column) -> DataFrame:
    """``key``, ``nth`` and ``leaf`` of every row; rows that share a key are numbered by their digests."""
    digests = rows.select(F.col(key).alias("key"), row_digest(columns).alias("leaf"), *more)
    return digests.withColumn("nth", F.row_number().over(Window.partitionBy("key").orderBy("leaf")))


def _runs(nodes: DataFrame, level: int) -> DataFrame:
    """The next level of every tree that still has several nodes."""
    members = F.sort_array(F.collect_list(F.struct("at", "node", "digest")))
    runs = nodes.where("size > 1").groupBy("tree", F.expr(f"at div {RUN}").alias("at")).agg(
        members.alias("members"), F.ceil(F.first("size") / RUN).alias("size")
    )
    return runs.select(
        F.concat_ws(".", F.lit(level), "tree", "at").alias("node"), "tree", "at", "size",
        F.sha2(F.array_join("members.digest", ""), 256).alias("digest"), "members", F.lit(level).alias("level"),
    )


@dataclass(frozen=True)
class Manifest:
    """The written manifest of a dataset.

    ``leaves`` holds each row's ``key, nth, leaf``, its ``run`` and its ``slot`` there.
    ``runs`` holds the digests of each run, ``members``, its ``way`` up and its group's ``subroot``.
    """

    root: str | None
    leaves: DataFrame
    runs: DataFrame

    def proofs(self) -> DataFrame:
        """``key, nth, leaf, subroot`` and ``way``: what stands before and after, from the leaf up to the root."""
        beside = F.struct(
            F.expr(f"left(members, slot * {DIGEST})").alias("before"), F.expr(f"substring(members, (slot + 1) * {DIGEST} + 1)").alias("after")
        )
        own = F.when(F.col("slot").isNull(), F.array().cast(WAY)).otherwise(F.array(beside))
        return self.leaves.join(self.runs, "run").select("key", "nth", "leaf", "subroot", F.concat(own, "way").alias("way"))


def fold(leaf: Column, way: Column) -> Column:
    """The root that follows from a leaf and its way up."""
    return F.aggregate(way, leaf, lambda below, step: F.sha2(F.concat(step["before"], below, step["after"]), 256))


def build_manifest(rows: DataFrame, columns: list[str], key: str, group: str) -> Manifest:
    """Write the manifest of ``rows`` to the shared folder.

    A row's digest covers ``columns``.  Rows stand in order of ``group`` (null first, by
    bytes), ``key`` (null first) and digest, so repeated rows each have a leaf.  Other
    columns are ignored.  Without rows, the root is null.
    """
    leaves = settle(_keyed_digests(rows, key, columns, F.col(group).alias("family")), "leaves")
    placed = with_position(leaves, [F.col("family"), F.col("key"), F.col("leaf")])
    trees = placed.groupBy(F.col("family").alias("_family")).agg(F.min("pos").alias("tree"), F.count("*").alias("size"))
    placed = placed.join(trees, F.col("family").eqNullSafe(F.col("_family"))).withColumn("at", F.col("pos") - F.col("tree"))
    alone = F.col("size") == 1
    leaves = settle(
        placed.select(
            "key", "nth", "leaf", "tree", "at", "size",
            F.concat_ws(".", F.when(alone, 0).otherwise(1), "tree", F.expr(f"at div {RUN}")).alias("run"),
            F.when(~alone, F.col("at") % RUN).cast("int").alias("slot"),
        ),
        "placed-leaves",
    )
    nodes = leaves.select(F.concat_ws(".", F.lit(0), "tree", "at").alias("node"), "tree", "at", "size", F.col("leaf").alias("digest"))
    levels, tops = [], [nodes.where("size = 1")]
    largest = nodes.agg(F.max("size")).first()[0] or 0
    while largest > 1:
        levels.append(settle(_runs(nodes, len(levels) + 1), "runs"))
        nodes, largest = levels[-1], -(-largest // RUN)
        tops.append(nodes.where("size = 1").select(*tops[0].columns))
    # The groups' trees stand in order of their first row; the tree above them is number 0.
    ends = tops[0]
    for more in tops[1:]:
        ends = ends.unionByName(more)
    ends = with_position(ends.select("node", "tree", "digest"), [F.col("tree")])
    largest = ends.count()
    nodes = ends.select("node", F.lit(0).cast("long").alias("tree"), (F.col("pos") - 1).alias("at"), F.lit(largest).cast("long").alias("size"), "digest")
    under = len(levels)
    while largest > 1:
        levels.append(settle(_runs(nodes, len(levels) + 1), "runs"))
        nodes, largest = levels[-1], -(-largest // RUN)
    top = nodes.first()
    if top is None:
        return Manifest(None, leaves, rows.sparkSession.createDataFrame([], f"run string, members string, way {WAY}, subroot string"))
    ways = _ways_up(levels, under, top.node, rows.sparkSession)
    held = ends.select("node", F.lit(None).cast("string").alias("members")).where("node like '0.%'")
    if levels:
        held = held.unionByName(levels[0].where("tree > 0").select("node", F.array_join("members.digest", "").alias("members")))
    runs = held.join(ways, "node", "left").select(
        F.col("node").alias("run"), "members", F.coalesce("way", F.array().cast(WAY)).alias("way"), F.coalesce("subroot", F.lit(top.digest)).alias("subroot")
    )
    return Manifest(top.digest, leaves, settle(runs, "manifest"))


def _ways_up(levels: list[DataFrame], under: int, root: str, spark: SparkSession) -> DataFrame:
    """``node, way, subroot`` of every node above the leaves but the root."""
    steps = None
    for n, runs in enumerate(levels):
        member = F.col("members")[F.col("slot")]
        beside = F.struct(
            F.array_join(F.expr("slice(members.digest, 1, slot)"), "").alias("before"),
            F.array_join(F.expr(f"slice(members.digest, slot + 2, {RUN})"), "").alias("after"),
        )
        step = runs.withColumn("slot", F.explode(F.sequence(F.lit(0), F.size("members") - 1))).select(
            member["node"].alias("node"), F.when(F.col("node") != root, F.col("node")).alias("up"), F.array(beside).alias("way"),
            F.when(F.lit(n == under), member["digest"]).alias("subroot"), F.lit(n).alias("level"),
        )
        if n == 0 and under:
            continue  # the leaves' own runs are joined last, by whoever asks for proofs
        steps = step if steps is None else steps.unionByName(step)
    if steps is None:
        return spark.createDataFrame([], f"node string, way {WAY}, subroot string")
    reach = 1
    while reach < len(levels):
        steps = settle(steps, "ways")
        # What lies ``reach`` levels up is a small part of all nodes.
        far = steps.where(F.col("level") >= reach).select(
            F.col("node").alias("_node"), F.col("up").alias("_up"), F.col("way").alias("_way"), F.col("subroot").alias("_subroot")
        )
        steps = steps.join(far, steps.up == far._node, "left").select(
            "node", F.col("_up").alias("up"), F.concat("way", F.coalesce("_way", F.array().cast(WAY))).alias("way"),
            F.coalesce("subroot", "_subroot").alias("subroot"), "level",
        )
        reach *= 2
    return steps.select("node", "way", "subroot")


def check_copy(manifest: Manifest, copy: DataFrame, columns: list[str], key: str) -> DataFrame:
    """Check every row of the manifest against its row in ``copy``, a copy of the dataset.

    Returns ``key, leaf, subroot, root, proof_sha256`` as the manifest has them,
    ``folded_root``, which follows from the copy's row, and ``verified``, whether that is
    the root.  A row that the copy lacks has no folded root and is not verified.  Rows
    that share a key are compared in order of their digests.
    """
    copied = _keyed_digests(copy, key, columns).select(F.col("key").alias("_key"), F.col("nth").alias("_nth"), F.col("leaf").alias("_leaf"))
    leaves = manifest.leaves.join(copied, F.col("key").eqNullSafe(F.col("_key")) & (F.col("nth") == F.col("_nth")), "left")
    found = leaves.withColumn("leaf", F.struct("leaf", F.col("_leaf").alias("copied")))
    proofs = Manifest(manifest.root, found, manifest.runs).proofs()
    root = F.lit(manifest.root).cast("string")
    siblings = F.array_join(F.transform("way", lambda step: F.concat(step["before"], step["after"])), "")
    return proofs.select(
        "key", "leaf.leaf", "subroot", root.alias("root"), F.sha2(siblings, 256).alias("proof_sha256"), fold(F.col("leaf.copied"), F.col("way")).alias("folded_root")
    ).withColumn("verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)))
