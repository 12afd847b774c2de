"""Parsing legacy text logs as their files arrive.

Each arrival holds whole text-log files, so a micro-batch that takes every
file of an arrival can be parsed on its own with the batch parser (do not
cap files per batch below an arrival).  Batch ``n`` writes to its own folder; if a
batch is re-run after a failure and its folder was already committed, it is
skipped, so no entry is written twice.  The checkpoint records which input
files were taken, so a file is parsed once across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from billrun.operators.text_log import ingest_text_log
from billrun.streaming.sources import committed


def start_ingest(line_stream: DataFrame, output_path: str, checkpoint: str, trigger: dict):
    """Start parsing ``line_stream`` into ``output_path``, one folder per batch."""
    spark = line_stream.sparkSession

    def parse(batch: DataFrame, batch_id: int) -> None:
        path = f"{output_path}/batch_id={batch_id}"
        if not committed(spark, path):
            ingest_text_log(batch).write.mode("overwrite").parquet(path)

    return (
        line_stream.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(parse)
        .trigger(**trigger)
        .start()
    )
