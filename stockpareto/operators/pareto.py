"""Pareto (ABC) classification with running shares.

``running_sums`` computes, per ranking partition (for example company and year),
the sum of measures over all rows up to and including the current one in a
given order.  A plain window partitioned by company and year would put a
company's whole catalog in one task; instead the rows are range-partitioned on
(partition, order) into blocks, each block computes its local running sum, and
the sums of all earlier blocks of the same partition are added as an offset.
The offsets table holds one row per (block, partition) that has rows, so its
size is bounded by blocks + partitions and it is broadcast.  The block
assignment is stored before the two passes read it, so they agree even though
range bounds are sampled at run time.

``classify`` turns running sums into classes: with T the partition total, a row
is A when 100 x running <= 80 x T, B when <= 95 x T, else C.  The comparison is
done in exact decimals; shares are divided as doubles only for display.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockpareto.session import materialize

# Exact decimal for the class comparison: sums stay below 10^24, and x 100 then
# still fits 38 digits with all 10 places of a product.
_CMP = T.DecimalType(34, 10)
DEFAULT_CUTS = (80, 95)


def default_blocks(df: DataFrame) -> int:
    """One block per shuffle partition, or per core when the setting is not a number."""
    spark = df.sparkSession
    try:
        return max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    except (TypeError, ValueError):
        return max(1, spark.sparkContext.defaultParallelism)


def running_sums(df: DataFrame, partition_cols: Sequence[str], order: Sequence[Column],
                 measures: Sequence[str], n_blocks: int | None = None,
                 suffix: str = "_running") -> DataFrame:
    """Add ``<measure><suffix>``: running sum in ``order`` per ``partition_cols``.

    ``order`` must be a total order within a partition (end it with a unique
    key).  NULL measures count as 0.
    """
    n = n_blocks or default_blocks(df)
    part = [F.col(c) for c in partition_cols]
    # The block of a row comes from a range exchange whose bounds are sampled;
    # a second execution of that exchange could draw other bounds, so the
    # assignment is stored once and both passes below read the same blocks.
    blocked = materialize(df.repartitionByRange(n, *part, *order)
                            .withColumn("_block", F.spark_partition_id()), "ranking_blocks")
    keys = ["_block", *partition_cols]

    w_local = (Window.partitionBy(*keys).orderBy(*order)
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = blocked
    for m in measures:
        local = local.withColumn(f"_local_{m}", F.sum(F.coalesce(F.col(m), F.lit(0))).over(w_local))

    block_totals = blocked.groupBy(*keys).agg(
        *[F.sum(F.coalesce(F.col(m), F.lit(0))).alias(f"_block_{m}") for m in measures])
    w_before = (Window.partitionBy(*partition_cols).orderBy("_block")
                .rowsBetween(Window.unboundedPreceding, -1))
    offsets = block_totals.select(
        *keys, *[F.sum(f"_block_{m}").over(w_before).alias(f"_offset_{m}") for m in measures])

    out = local.join(F.broadcast(offsets), keys, "left")
    for m in measures:
        out = out.withColumn(f"{m}{suffix}",
                             F.col(f"_local_{m}") + F.coalesce(F.col(f"_offset_{m}"), F.lit(0)))
    return out.drop("_block", *[f"_local_{m}" for m in measures], *[f"_offset_{m}" for m in measures])


def share(value: Column, total: Column) -> Column:
    """100 x value / total as double; 0 when the total is not positive or value is NULL."""
    return F.when(total > 0, F.coalesce(value, F.lit(0)).cast("double") * 100.0 / total.cast("double")) \
            .otherwise(F.lit(0.0))


def abc_class(running: Column, total: Column, cuts: tuple[int, int] = DEFAULT_CUTS) -> Column:
    """A/B/C from an exact running sum and its total (shares 0 when total <= 0)."""
    r = F.coalesce(running, F.lit(0)).cast(_CMP) * F.lit(Decimal(100))
    t = F.coalesce(total, F.lit(0)).cast(_CMP)
    pos = t > 0
    r_eff = F.when(pos, r).otherwise(F.lit(Decimal(0)))
    t_eff = F.when(pos, t).otherwise(F.lit(Decimal(0)))
    return (F.when(r_eff <= t_eff * F.lit(Decimal(cuts[0])), F.lit("A"))
             .when(r_eff <= t_eff * F.lit(Decimal(cuts[1])), F.lit("B"))
             .otherwise(F.lit("C")))


def classify(df: DataFrame, partition_cols: Sequence[str], order: Sequence[Column],
             is_ranked: Column, measures: Sequence[tuple[str, str, str, str]],
             n_blocks: int | None = None, cuts: tuple[int, int] = DEFAULT_CUTS) -> DataFrame:
    """Rank rows where ``is_ranked`` and classify each measure in the one ``order``.

    ``measures`` holds (value column, total column, share name, prefix) tuples;
    the output gains ``<share name>``, ``acc_<share name>`` and ``<prefix>_abc``.
    Rows that are not ranked get share 0, running share 100 and class C.  They
    sort after every ranked row of their partition, so the running sums of
    ranked rows include ranked rows only.  Shares are rounded to 5 places.
    """
    value_cols = [m[0] for m in measures]
    flagged = df.withColumn("_ranked", F.coalesce(is_ranked, F.lit(False)))
    out = running_sums(flagged, partition_cols, [F.col("_ranked").desc(), *order], value_cols, n_blocks)
    ranked = F.col("_ranked")
    for value, total, share_name, prefix in measures:
        running = F.col(f"{value}_running")
        out = (out
               .withColumn(share_name, F.when(ranked, F.round(share(F.col(value), F.col(total)), 5))
                                        .otherwise(F.lit(0.0)))
               .withColumn(f"acc_{share_name}", F.when(ranked, F.round(share(running, F.col(total)), 5))
                                                  .otherwise(F.lit(100.0)))
               .withColumn(f"{prefix}_abc", F.when(ranked, abc_class(running, F.col(total), cuts))
                                              .otherwise(F.lit("C")))
               .drop(f"{value}_running"))
    return out.drop("_ranked")


def top_flag(sold_abc: Column, profit_abc: Column) -> Column:
    """'AA' when both classes are A, else NULL."""
    return F.when((sold_abc == "A") & (profit_abc == "A"), F.lit("AA")).otherwise(F.lit(None).cast("string"))
