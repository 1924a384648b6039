"""Joins for large tables with nullable foreign keys.

Rows whose key is NULL can never match, but a shuffle join still sends all of
them to the one partition that NULL hashes to; when many lines have no header
or no product, that partition becomes a hot spot.  ``left_lookup`` routes those
rows around the join and adds the looked-up columns as NULLs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockpareto.operators.pareto import default_blocks
from stockpareto.session import materialize

#: Rows that one task should sort, join or group at most: about half a gigabyte of document lines.
TASK_ROWS = 1 << 19


def spread(df: DataFrame, keys: Sequence[str], rows: int) -> DataFrame:
    """``df``, which has about ``rows`` rows, dealt out by ``keys`` to as many tasks as their number asks for.

    The session's number of shuffle partitions is fixed, so its tasks grow with the
    table.  Where they stay small, ``df`` is returned as it is.
    """
    tasks = -(-rows // TASK_ROWS)
    return df.repartition(tasks, *keys) if tasks > default_blocks(df) else df


def left_lookup(df: DataFrame, lookup: DataFrame, keys: Sequence[str], rows: int = 0) -> DataFrame:
    """``df`` left-joined to ``lookup`` on ``keys``; rows with a NULL key skip the shuffle.

    With the number of its ``rows``, a large ``df`` is joined in more tasks (``spread``).
    """
    keys = list(keys)
    has_key = F.lit(True)
    for k in keys:
        has_key = has_key & F.col(k).isNotNull()
    matched = spread(df.where(has_key), keys, rows).join(lookup, keys, "left")
    added = [f for f in lookup.schema.fields if f.name not in keys]
    unmatched = df.where(~has_key).select(
        *df.columns, *[F.lit(None).cast(f.dataType).alias(f.name) for f in added])
    return matched.unionByName(unmatched)


#: Keys that are sent to every task at most: some tens of megabytes.
BROADCAST_ROWS = 1 << 20


def _unknown_keys(df: DataFrame, lookup: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, bool]:
    """The distinct keys of ``df`` that the lookup lacks, stored, and whether they are few enough to broadcast."""
    used = df.select(*keys).dropna().distinct()
    unknown = materialize(used.join(lookup.select(*keys), list(keys), "left_anti"), "unknown-keys")
    return unknown, unknown.count() <= BROADCAST_ROWS


def only_known(df: DataFrame, lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose key the lookup has; ``df`` is not shuffled if few keys are unknown."""
    unknown, few = _unknown_keys(df, lookup, keys)
    if few:
        return df.dropna(subset=list(keys)).join(F.broadcast(unknown), list(keys), "left_anti")
    return df.join(lookup.select(*keys), list(keys), "left_semi")


def without_unknown(df: DataFrame, lookups: dict[str, tuple[str, DataFrame]], scope: str) -> tuple[DataFrame, bool]:
    """``df`` with a column for each of its id columns: the id if the lookup has it, else NULL.

    ``lookups`` maps the new columns to an id column and the lookup, which has the columns ``scope``
    and ``id_admin``.  Few ids are unknown as a rule, so these are found first, from the distinct ids, and
    joined instead of the lookup.  Few are broadcast, and ``df`` is not shuffled; the second value
    tells whether that was so for all columns.
    """
    in_place = True
    for name, (column, lookup) in lookups.items():
        unknown, few = _unknown_keys(df, lookup.withColumnRenamed("id_admin", column), [scope, column])
        unknown = unknown.withColumn("_unknown", F.lit(True))
        in_place &= few
        df = df.join(F.broadcast(unknown), [scope, column], "left") if few else left_lookup(df, unknown, [scope, column])
        df = df.withColumn(name, F.when(F.col("_unknown").isNull(), F.col(column))).drop("_unknown")
    return df, in_place


def skew_split_join(df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left",
                    hot_fraction: float = 0.001) -> DataFrame:
    """Join ``df`` to a lookup with one row per key, with the heaviest keys joined by broadcast.

    A key holding more than ``hot_fraction`` of ``df``'s rows is hot.  There
    are at most ``1 / hot_fraction`` such keys, so the hot keys and their lookup
    rows have a proven size bound and are broadcast; their rows never go
    through the shuffle, where one key would otherwise fill one task.  The
    other rows take an ordinary shuffle join.  ``how`` is 'left', 'inner' or
    'left_anti'; rows with a NULL key are routed around the join as in
    ``left_lookup``.
    """
    keys = list(keys)
    has_key = F.lit(True)
    for k in keys:
        has_key = has_key & F.col(k).isNotNull()
    keyed = df.where(has_key)
    total = keyed.count()
    limit = max(1, int(total * hot_fraction))
    # Fewer than 1 / hot_fraction keys can each hold more than that share of the rows.
    hot = F.broadcast(keyed.groupBy(*keys).count().where(F.col("count") > limit).select(*keys))
    hot_rows = keyed.join(hot, keys, "left_semi")
    cold_rows = keyed.join(hot, keys, "left_anti")
    hot_lookup = F.broadcast(lookup.join(hot, keys, "left_semi"))
    joined = hot_rows.join(hot_lookup, keys, how).unionByName(cold_rows.join(lookup, keys, how))
    if how == "inner":
        return joined
    added = [f for f in lookup.schema.fields if f.name not in keys] if how == "left" else []
    null_rows = df.where(~has_key).select(*df.columns, *[F.lit(None).cast(f.dataType).alias(f.name) for f in added])
    return joined.unionByName(null_rows)
