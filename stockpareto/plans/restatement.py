"""How much each month's sales changed after they were reported, through late documents and corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockpareto.functions.expressions import SUM5, is_sale
from stockpareto.operators.versions import distinct_keys
from stockpareto.sources.erp import VERSION_KEYS, SourceTables

MEASURES = ("reported_amount", "late_amount", "corrected_amount", "current_amount")


def _periods(log: DataFrame, table: str, side: str) -> DataFrame:
    """Every version with the time it was read, the time the next one was (NULL for the current one), and when its key was first seen."""
    keys = VERSION_KEYS[table]
    of_key = Window.partitionBy(*keys)
    read = F.col("extracted_at")
    return distinct_keys(log, [*keys, "extracted_at"]).withColumns({
        f"{side}_from": read, f"{side}_to": F.lead(read).over(of_key.orderBy(read)), f"{side}_first": F.min(read).over(of_key)})


def restated_sales(src: SourceTables, close_days: int = 5) -> DataFrame:
    """Per company and month: sales as reported, what came late, what was corrected, and sales as known now.

    A month is reported ``close_days`` days after its end.  So each version of a line has a single
    moment at which it can have been reported, and it meets only its own document's versions.
    """
    entries = src.poliza.select("enterprise", F.col("id").alias("poliza_ptr_id"))
    documents = (_periods(src.movimiento, "movimiento", "doc").join(entries, ["enterprise", "poliza_ptr_id"], "left_semi")
                 .where(is_sale(F.col("tipo_movimiento"), F.col("cancelado")))
                 .select("enterprise", F.col("poliza_ptr_id").alias("movimiento_id"), "doc_from", "doc_to", "doc_first"))
    month = F.trunc("fecha", "month")
    closed = F.date_add(F.add_months(month, 1), close_days).cast("timestamp_ntz")
    lines = (_periods(src.movimientodetalle.select("enterprise", "id", "movimiento_id", "fecha", "importe", "extracted_at"), "movimientodetalle", "line")
             .withColumns({"month": month, "closed": closed}))

    def stood(side: str):
        return (F.col(f"{side}_from") <= F.col("closed")) & (F.col(f"{side}_to").isNull() | (F.col(f"{side}_to") > F.col("closed")))

    reported, current = stood("line") & stood("doc"), F.col("line_to").isNull() & F.col("doc_to").isNull()
    late = current & (F.greatest("line_first", "doc_first") > F.col("closed"))
    sums = {"reported_amount": reported, "late_amount": late, "current_amount": current}
    totals = (lines.join(documents, ["enterprise", "movimiento_id"]).where(reported | current).groupBy("enterprise", "month")
              .agg(*[F.coalesce(F.sum(F.when(which, F.col("importe"))), F.lit(0)).cast(SUM5).alias(name) for name, which in sums.items()]))
    corrected = F.col("current_amount") - F.col("reported_amount") - F.col("late_amount")
    return totals.withColumn("corrected_amount", corrected.cast(SUM5)).select("enterprise", "month", *MEASURES)
