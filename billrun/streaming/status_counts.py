"""Running delivery counts per log day and status, kept current as log rows stream in.

Counts are a streaming aggregation whose state lives in the query's
checkpoint, so a restart neither loses nor double-counts rows.  Rows count in
their ``log_day`` however late they arrive: there is no watermark, and the
state holds one row per (day, status), which grows with calendar days only.
After every micro-batch the complete result is appended as a new version
(``batch_id=n``); the newest version is the current table.

Every batch runs one task for each partition of the state, so that small state has few.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billrun.session import conf_set, glob_paths
from billrun.streaming.sources import committed

#: Partitions of the state of a new query; a restarted one keeps those of its checkpoint.
STATE_PARTITIONS = 4


def status_counts(log_stream: DataFrame) -> DataFrame:
    """Events and failures with a status code per log day and status."""
    return log_stream.groupBy("log_day", "status").agg(
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(F.col("status") == "failed", F.col("status_code"))).alias("failed_codes"),
    )


def start_status_counts(log_stream: DataFrame, result_path: str, checkpoint: str, trigger: dict):
    """Start the query; each batch appends the full counts as version ``batch_id``."""

    spark = log_stream.sparkSession

    def publish(batch: DataFrame, batch_id: int) -> None:
        path = f"{result_path}/batch_id={batch_id}"
        if not committed(spark, path):  # a batch re-run after its write committed adds nothing
            batch.write.mode("overwrite").parquet(path)

    writer = (
        status_counts(log_stream).writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(publish)
        .trigger(**trigger)
    )
    with conf_set(spark, "spark.sql.shuffle.partitions", str(STATE_PARTITIONS)):  # a query keeps the settings it starts with
        return writer.start()


def current_counts(spark: SparkSession, result_path: str) -> DataFrame:
    """The newest version of the counts table; older ones are not read."""
    newest = max(glob_paths(spark, f"{result_path}/batch_id=*/_SUCCESS"), key=lambda path: int(path.split("batch_id=")[-1].split("/")[0]))
    return spark.read.parquet(newest.removesuffix("/_SUCCESS")).select("log_day", "status", "events", "failed_codes")
