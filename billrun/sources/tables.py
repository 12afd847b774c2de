"""Read the billing tables with their declared schemas.

A table named ``name`` lives at ``{folder}/{name}.parquet`` (a file or a folder
of part files).  Reading with a declared schema fixes column types at the scan,
so every later step sees the same types whatever the writer produced.
"""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession

from billrun import schemas


def table_path(folder: str, name: str) -> str:
    """Where table ``name`` lives in a store folder."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One source table, read with its declared schema."""
    return spark.read.schema(schemas.SOURCES[name]).parquet(table_path(folder, name))


@dataclass
class BillingTables:
    """The six source tables of one billing store, each read once."""

    bill_customer: DataFrame
    inv_head: DataFrame
    statement_file: DataFrame
    billing_run: DataFrame
    delivery_log: DataFrame
    mail_log_text: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "BillingTables":
        return cls(**{f.name: read_table(spark, folder, f.name) for f in fields(cls)})
