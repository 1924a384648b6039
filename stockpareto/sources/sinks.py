"""Warehouse table writes that report how many rows they wrote."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = (), mode: str = "errorifexists") -> int:
    """Write ``df`` as Parquet (partitioned when asked) and return its row count.

    The count is gathered by an ``Observation`` during the write itself, so the
    data is not scanned twice.
    """
    obs = Observation("rows_written")
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    writer = observed.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return int(obs.get["rows"])


def write_json(df: DataFrame, path: str, column: str = "json") -> None:
    """Write one JSON document per row (the ``column`` text)."""
    df.select(column).write.mode("errorifexists").text(path)
