"""Permanent numeric ids for the keys of stored tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockpareto.functions.expressions import ntz
from stockpareto.operators.merge import SnapshotTable
from stockpareto.session import materialize


def assign_ids(table: SnapshotTable, keys: DataFrame, scope: str, as_of: dt.datetime) -> DataFrame:
    """Give every key row without one an id and return the stored map: the columns of ``keys``, ``id`` and ``since``.

    Ids count up from 1 within each value of the column ``scope``, without gaps; new keys
    follow the greatest one.  Known keys keep theirs, also when they are missing from
    ``keys``.  The new keys are numbered within the tasks that hold them, and only the number of keys
    in each task, a row per task and scope, is brought together.
    """
    known = table.read()
    names = keys.columns
    new = keys.distinct()
    if known is not None:
        same = [known[c].eqNullSafe(new[c]) for c in names]
        new = new.join(known, same, "left_anti")
    # Stored, because both passes below must see the same keys in the same tasks.
    new = materialize(new.withColumn("_task", F.spark_partition_id()), "new-keys")
    sizes = new.groupBy(scope, "_task").count()
    if known is not None:
        greatest = known.groupBy(scope).agg(F.max("id").alias("count")).withColumn("_task", F.lit(-1))
        sizes = sizes.unionByName(greatest)
    before = Window.partitionBy(scope).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(scope, "_task", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start")).where("_task >= 0")
    place = F.row_number().over(Window.partitionBy(scope, "_task").orderBy(*names))
    numbered = (new.withColumn("_place", place).join(F.broadcast(starts), [scope, "_task"])
                .select(*names, (F.col("_start") + F.col("_place")).cast("long").alias("id"), ntz(as_of).alias("since")))
    if known is None or not new.isEmpty():
        table.write(numbered if known is None else known.unionByName(numbered))
    return table.read()
