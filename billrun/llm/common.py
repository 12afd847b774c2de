"""Helpers shared by the training-data operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from billrun.session import new_work_folder


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``{folder}/{name}.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def settle(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` under the cluster's shared folder and read it back.

    Later steps then start from files that survive a lost executor instead of
    computing ``df`` again.
    """
    path = new_work_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def once(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it.

    The optimizer copies a column's expression to every place that reads it, filters
    included; a lambda's argument stays one value.
    """
    return F.element_at(F.transform(F.array(value), use), 1)


def utf8(column: str = "text"):
    """A text column as UTF-8 bytes, null as empty; Python tasks split bytes faster than strings."""
    return F.coalesce(F.col(column), F.lit("")).cast("binary")


ARRAYS = "at long, array binary"
#: Tasks that share the first step of adding up one array.
ADDED_APART = 32


def array_batch(at: int, array: np.ndarray) -> pa.RecordBatch:
    """One row of ARRAYS."""
    return pa.RecordBatch.from_arrays([pa.array([at], pa.int64()), pa.array([array.tobytes()], pa.binary())], ["at", "array"])


def add_arrays(parts: DataFrame, kind: type) -> dict[int, np.ndarray]:
    """Add up the flat arrays of ``kind`` with the same ``at``; only the sums reach the driver.

    In two steps, since every task sends an array for each ``at``.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for at, array in zip(*(c.to_pylist() for c in batch.columns)):
                sums[at] = sums.get(at, 0) + np.frombuffer(array, kind)
        for at, array in sums.items():
            yield array_batch(at, array)

    lot = F.pmod(F.spark_partition_id(), F.lit(ADDED_APART))
    some = parts.repartition("at", lot).mapInArrow(add, ARRAYS)
    return {at: np.frombuffer(bytes(array), kind) for at, array in some.repartition("at").mapInArrow(add, ARRAYS).collect()}
