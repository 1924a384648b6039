"""Current state of versioned extracts.

The landing tables are append-only logs of extraction batches.  A key's current
state is its row with the greatest ``extracted_at``; rows equal in key and
``extracted_at`` are exact copies, so any of them may win.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockpareto.functions.expressions import ntz


def latest_versions(df: DataFrame, keys: Sequence[str], version_col: str = "extracted_at") -> DataFrame:
    """One row per key: the row with the greatest ``version_col``.

    A row stays if its key has no newer one before it in the order.  The key is
    high-cardinality with a handful of versions each, so the shuffle is balanced, and
    rows are sorted only after it.  (Ranking them would make Spark also sort what each
    task has read, to drop old versions early; most keys have one, and large tasks
    would spill all of their rows for that.)  The output stays hash-partitioned on
    ``keys``, which later joins on the same key reuse without another shuffle.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(version_col).desc())
    return (df.withColumn("_has_newer", F.lag(F.lit(True)).over(w))
              .where(F.col("_has_newer").isNull())
              .drop("_has_newer"))


def versions_up_to(df: DataFrame, cutoff, version_col: str = "extracted_at") -> DataFrame:
    """The log as it stood at ``cutoff``: batches extracted after it are unseen."""
    return df.where(F.col(version_col) <= ntz(cutoff))


def distinct_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key rows of a table that promises one row per key but may repeat rows."""
    return df.dropDuplicates(list(keys))
