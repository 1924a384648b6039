"""The monthly product fact table behind every ranking and stock measure.

Lines are joined once to their header's flags and aggregated to
(enterprise, source product id, year, month) with conditional sums for each
measure family.  The map-side partial aggregate collapses the very popular
products before the shuffle, and everything downstream (product years, group
months, stock ledger, totals) works on this much smaller table.  Product ids
are resolved against the product table only after aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockpareto.functions.expressions import is_sale, line_profit, stock_sign, times
from stockpareto.operators.joins import left_lookup

TODO_SCOPE = "TODO"


def lines_with_headers(lines_current: DataFrame, headers: DataFrame) -> DataFrame:
    """Current lines with their header's type and flags; header columns NULL when unknown."""
    h = headers.select(
        "enterprise",
        F.col("poliza_ptr_id").alias("movimiento_id"),
        F.lit(True).alias("has_header"),
        F.col("tipo_movimiento").alias("h_type"),
        F.col("cancelado").alias("h_canceled"),
        F.col("pendiente").alias("h_pending"),
        F.col("es_entrada").alias("h_input"),
        F.col("es_salida").alias("h_output"))
    return left_lookup(lines_current, h, ["enterprise", "movimiento_id"], lines_current.count())


def month_facts(lines_hdr: DataFrame) -> DataFrame:
    """Measures per (enterprise, producto_id, year, month) of the line date.

    all_*   every line, whatever its header (or none)
    sale_*  lines of uncanceled sale headers
    flow_*  lines of headers applied to stock (pending), unsigned
    stock_* the same lines signed by the header's direction, and valued at the
            line's unit cost
    NULL terms are skipped; a sum with no terms is NULL.
    """
    amount, qty, cost = F.col("importe"), F.col("cantidad"), F.col("costo_venta")
    profit = line_profit(amount, cost, qty)
    sale = is_sale(F.col("h_type"), F.col("h_canceled"))
    stock = F.coalesce(F.col("h_pending"), F.lit(False))
    sign = stock_sign(F.col("h_input"), F.col("h_output"))
    return (lines_hdr
            .groupBy("enterprise", "producto_id",
                     F.year("fecha").alias("year"), F.month("fecha").alias("month"))
            .agg(F.count(F.when(sale, 1)).alias("sale_lines"),
                 F.sum(amount).alias("all_amount"),
                 F.sum(profit).alias("all_profit"),
                 F.sum(qty).alias("all_qty"),
                 F.sum(F.when(sale, amount)).alias("sale_amount"),
                 F.sum(F.when(sale, profit)).alias("sale_profit"),
                 F.sum(F.when(sale, qty)).alias("sale_qty"),
                 F.sum(F.when(stock, qty)).alias("flow_qty"),
                 F.sum(F.when(stock, amount)).alias("flow_amount"),
                 F.sum(F.when(stock, signed(sign, qty))).alias("stock_qty"),
                 F.sum(F.when(stock, signed(sign, times(qty, cost)))).alias("stock_value")))


def signed(sign, value):
    """value, -value or 0 by sign; branches keep the decimal scale exact (a product
    with an integer sign would widen the type and drop digits)."""
    return F.when(sign == 1, value).when(sign == -1, -value).otherwise(F.lit(0).cast("decimal(1,0)"))


def resolve_products(facts: DataFrame, product_keys: DataFrame) -> DataFrame:
    """Replace source product ids by warehouse product ids (NULL when unknown)."""
    pk = product_keys.select("enterprise", F.col("id_admin").alias("producto_id"),
                             F.col("id_admin").alias("product_id"))
    return left_lookup(facts, pk, ["enterprise", "producto_id"]).drop("producto_id")


def header_years(headers: DataFrame) -> DataFrame:
    """Distinct (enterprise, year) of header dates."""
    return headers.select("enterprise", F.year("movement_date").alias("year")).distinct()


def line_years(facts: DataFrame) -> DataFrame:
    """Distinct (enterprise, year) of line dates, orphan lines included."""
    return facts.select("enterprise", "year").distinct()


def with_pooled_scope(years: DataFrame) -> DataFrame:
    """(scope, year) rows: each company's years plus their union under 'TODO'."""
    per = years.select(F.col("enterprise").alias("scope"), "year")
    pooled = years.select(F.lit(TODO_SCOPE).alias("scope"), "year").distinct()
    return per.unionByName(pooled)
