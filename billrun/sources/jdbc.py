"""Reading the billing database over JDBC.

The invoice table is read in parallel ranges of a numeric column, so each
executor pulls one slice and every row arrives exactly once.  The balance
query can also be sent whole to the database, which then does the join and
aggregation itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from billrun import schemas


def _custom_schema(struct) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in struct.fields)


def range_predicates(column: str, lower: int, upper: int, parts: int) -> list[str]:
    """WHERE clauses that split ``column`` into ``parts`` ranges covering every row once.

    The first range also takes values below ``lower`` and nulls; the last takes
    values from its start upward, so rows outside the bounds are never lost.
    """
    parts = max(1, min(parts, max(1, upper - lower + 1)))
    step = (upper - lower + 1) / parts
    cuts = [lower + int(round(step * i)) for i in range(1, parts)]
    preds = []
    prev = None
    for cut in cuts:
        if prev is None:
            preds.append(f"{column} < {cut} OR {column} IS NULL")
        else:
            preds.append(f"{column} >= {prev} AND {column} < {cut}")
        prev = cut
    preds.append(f"{column} >= {prev}" if prev is not None else "1 = 1")
    return preds


def read_invoice_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str],
    lower: int,
    upper: int,
    parts: int,
    column: str = "inv_id",
) -> DataFrame:
    """The invoice header table, split into ``parts`` ranges of ``column``.

    Types are declared through ``customSchema`` so they do not depend on the
    JDBC driver's type mapping; the id keeps its padding.
    """
    props = dict(properties)
    props["customSchema"] = _custom_schema(schemas.INV_HEAD)
    return spark.read.jdbc(
        url, table, predicates=range_predicates(column, lower, upper, parts), properties=props
    ).select(*[f.name for f in schemas.INV_HEAD.fields])


def read_query(spark: SparkSession, url: str, sql: str, properties: dict[str, str]) -> DataFrame:
    """Run ``sql`` at the database and take its rows; a database error fails the job."""
    reader = spark.read.format("jdbc").option("url", url).option("query", sql)
    for key, value in properties.items():
        reader = reader.option(key, value)
    return reader.load()
