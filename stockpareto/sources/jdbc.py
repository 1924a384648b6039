"""Partitioned reads from, and batched writes to, relational databases over JDBC.

A company's ERP tables can be read straight from its database instead of from
Parquet extracts.  ``jdbc_scan`` splits the read on a numeric key into
``num_partitions`` ranges read in parallel, and pushes an optional ``where``
clause (for example the incremental date condition) into each range query.
``jdbc_sink`` writes in batches of ``batch_size`` rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpareto.sources.erp import SCHEMAS


def jdbc_scan(spark: SparkSession, url: str, table: str, key: str, lower: int, upper: int,
              num_partitions: int, properties: dict[str, str] | None = None,
              where: str | None = None, fetch_size: int = 10_000, enterprise: str | None = None) -> DataFrame:
    """Read ``table`` in ``num_partitions`` key ranges; optionally tag rows with ``enterprise``."""
    source = f"(SELECT * FROM {table} WHERE {where}) src" if where else table
    props = {"fetchsize": str(fetch_size), **(properties or {})}
    df = spark.read.jdbc(url, source, column=key, lowerBound=lower, upperBound=upper,
                         numPartitions=num_partitions, properties=props)
    if enterprise is not None:
        df = df.withColumn("enterprise", F.lit(enterprise))
    if table in SCHEMAS:
        wanted = SCHEMAS[table]
        df = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in wanted.fields if f.name in df.columns])
    return df


def jdbc_sink(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
              batch_size: int = 60_000, mode: str = "append") -> int:
    """Write ``df`` to ``table`` in batches and return the number of rows written."""
    props = {"batchsize": str(batch_size), **(properties or {})}
    counted = df.cache()
    try:
        n = counted.count()
        counted.write.mode(mode).jdbc(url, table, properties=props)
    finally:
        counted.unpersist()
    return n
