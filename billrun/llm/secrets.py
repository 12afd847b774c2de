"""Find credentials in text, including parts that only mean something together.

Strong patterns are reported wherever they stand.  A login name, an opaque token or an
address alone is ordinary text; each is reported only if the parts that make it a
credential stand within reach.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from billrun.llm.common import read, settle

#: Kind -> pattern, the group whose length counts, its least length, and the part it plays.
#: A match that is too short still takes up its characters.
STRONG = {
    "assign": (
        r"""(?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        1, 6, "secret",
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20, "name"),
    "hex": (r"[0-9a-f]{24,}", 0, 24, "secret"),
}
WEAK = {
    "login": (r"""(?<![A-Za-z0-9])(?i:user|username|login|account|client_id|key_id)["']?\x20*[:=]\x20*["']?([A-Za-z0-9_.@-]+)""", 1, 3, "name"),
    "opaque": (r"\b(?=[A-Za-z0-9+/]*[0-9])(?=[A-Za-z0-9+/]*[A-Z])(?=[A-Za-z0-9+/]*[a-z])[A-Za-z0-9+/]{32,}={0,2}", 0, 32, "secret"),
    "endpoint": (r"""\b(?:https?|ftp|ssh|jdbc:\w+|mongodb|postgres|mysql|redis|amqp)://[^\x00-\x20"'<>]+""", 0, 8, "endpoint"),
}
#: The parts that must stand within reach of a weak one.
NEEDS = {"login": ["secret"], "opaque": ["name or endpoint"], "endpoint": ["name", "secret"]}
KINDS = STRONG | WEAK
#: Characters between the end of one part and the start of the next within which they belong together.
REACH = 200


def _matches(text: Column, kind: str) -> Column:
    """All matches of a kind, in order: characters since the match before, own length, and whether it is long enough."""
    pattern, group, least, _ = KINDS[kind]
    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    counted = hits if group == 0 else F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    gaps = F.slice(F.transform(F.split(text, pattern, -1), F.length), F.lit(1), F.size(hits))
    row = F.arrays_zip(gaps.alias("gap"), F.transform(hits, F.length).alias("size"), F.transform(counted, lambda x: F.length(x) >= least).alias("ok"))
    return F.when(text.rlike(pattern), row)


def find_secrets(docs: DataFrame, reach: int = REACH) -> DataFrame:
    """The credentials in every document.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns one row
    per row of ``docs``: ``doc_id`` and ``spans``, an array of (start, rank, kind, end) in
    ascending order, counted in characters from 0, ``end`` exclusive; ``rank`` is the
    kind's place in KINDS.  Null and empty texts have no spans; a null doc_id is kept.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    # Without this table, each of its uses below would search the texts again.
    found = settle(
        docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", *[_matches(text, kind).alias(kind) for kind in KINDS]),
        "matches",
    )
    before = Window.partitionBy("row", "rank").orderBy("i").rowsBetween(Window.unboundedPreceding, 0)
    listed = found.select(
        "row",
        F.explode(F.array(*[F.struct(F.lit(i).alias("rank"), F.lit(kind).alias("kind"), F.lit(KINDS[kind][3]).alias("part"), F.col(kind).alias("hits")) for i, kind in enumerate(KINDS)])).alias("k"),
    ).select("row", "k.rank", "k.kind", "k.part", F.posexplode("k.hits").alias("i", "hit"))
    end = F.sum(F.col("hit.gap") + F.col("hit.size")).over(before)
    parts = settle(
        listed.withColumn("end", end).where("hit.ok")
        .select("row", F.expr("end - hit.size").alias("start"), "end", "rank", "kind", "part"),
        "parts",
    )
    # A weak part inside a strong match is that match's own text.
    strong_end = F.max(F.when(F.col("rank") < len(STRONG), F.col("end"))).over(
        Window.partitionBy("row").orderBy("start", "rank").rowsBetween(Window.unboundedPreceding, 0)
    )
    weak = parts.withColumn("taken", strong_end).where((F.col("rank") >= len(STRONG)) & (F.coalesce("taken", F.lit(0)) <= F.col("start")))
    # Cells as wide as the reach, and parts in every cell they cover: of a neighbouring cell, only its nearest member can matter.
    first_cell, last_cell = F.floor(F.col("start") / reach), F.floor(F.col("end") / reach)
    spots = parts.select("row", "part", "start", "end", F.explode(F.sequence(first_cell, last_cell)).alias("cell"))
    spots = spots.groupBy("row", "cell", F.col("part").alias("other")).agg(F.min("start").alias("first"), F.max("end").alias("last"))
    near = (
        weak.withColumn("cell", F.explode(F.sequence(first_cell - 1, last_cell + 1))).join(spots, ["row", "cell"])
        .where((F.col("last") >= F.col("start") - reach) & (F.col("first") <= F.col("end") + reach) & (F.col("other") != F.col("part")))
    )
    has = {part: F.max(F.when(F.col("other") == part, True)).isNotNull() for part in ("name", "secret", "endpoint")}
    has["name or endpoint"] = has["name"] | has["endpoint"]
    linked = near.groupBy("row", "start", "end", "rank", "kind").agg(*[e.alias(n.replace(" ", "_")) for n, e in has.items()]).where(
        F.expr(" or ".join(f"(kind = '{k}' and " + " and ".join(n.replace(" ", "_") for n in needed) + ")" for k, needed in NEEDS.items()))
    )
    columns = ["row", "start", "rank", "kind", "end"]
    spans = parts.where(F.col("rank") < len(STRONG)).select(columns).union(linked.select(columns))
    spans = spans.groupBy("row").agg(F.sort_array(F.collect_list(F.struct(*columns[1:]))).alias("spans"))
    none = F.expr("cast(array() as array<struct<start: bigint, rank: int, kind: string, end: bigint>>)")
    return found.select("row", "doc_id").join(spans, "row", "left").select("doc_id", F.coalesce("spans", none).alias("spans"))


def secrets_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, digest and places of the credentials in every document."""

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    found = find_secrets(read(spark, folder, "documents"))
    # Spark hands a second argument the element's index, so the rank cannot be bound as a default.
    ranks = F.transform("spans", lambda s: s["rank"])
    counts = [(F.size(ranks) - F.size(F.array_remove(ranks, i))).cast("long").alias(f"n_{kind}") for i, kind in enumerate(STRONG)]
    strong = F.filter("spans", lambda s: s["rank"] < len(STRONG))
    return found.select("doc_id", *counts, F.sha2(listed(strong), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
