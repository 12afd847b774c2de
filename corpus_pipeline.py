"""From raw documents to token files: each stage works on all that the one before kept.

``run`` reads the documents of a folder, writes every stage's result to the shared
folder and gives the next stage what was written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billrun.llm.common import read, settle
from billrun.llm.decontamination import find_leaks
from billrun.llm.mixing import mix
from billrun.llm.resampling import resample
from billrun.llm.simhash import near_duplicates
from billrun.llm.token_files import tokenize


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents drawn as resembling the ones labelled good."""
    kept = resample(docs, read(spark, folder, "labels")).select(F.col("doc_id").alias("kept_id")).distinct()
    return docs.join(kept, docs.doc_id.eqNullSafe(kept.kept_id), "left_semi")


def keep_one_of_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest doc_id of each group of near copies."""
    copies = near_duplicates(docs).where("doc_id != component_id").select(F.col("doc_id").alias("copy_id"))
    return docs.join(copies, docs.doc_id == copies.copy_id, "left_anti")


def drop_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark question."""
    leaks = find_leaks(docs, read(spark, folder, "benchmark")).select(F.col("doc_id").alias("leak_id")).distinct()
    return docs.join(leaks, docs.doc_id == leaks.leak_id, "left_anti")


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document as often as the mix of sources takes it."""
    times = mix(docs).where("times > 0").groupBy(F.col("doc_id").alias("mixed_id")).agg(F.max("times").alias("mixed_times"))
    taken = docs.join(times, docs.doc_id.eqNullSafe(times.mixed_id)).withColumn("mixed_copy", F.explode(F.sequence(F.lit(1), "mixed_times")))
    return taken.select(*[taken[c] for c in docs.columns])


def write_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token files of the mix, read back: start, length and checksum of each document."""
    return tokenize(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicate documents", keep_one_of_copies),
    ("benchmark decontamination", drop_leaks),
    ("source mix", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = settle(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
