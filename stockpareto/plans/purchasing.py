"""What buying and stock control decide on: orders to place, orders still open, the age of the stock, and why profits changed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockpareto.functions.expressions import SUM5, is_sale, ntz, stock_sign, times
from stockpareto.plans.facts import lines_with_headers
from stockpareto.plans.insights import product_stock_aging
from stockpareto.plans.warehouse import Warehouse

PRODUCT = ["enterprise", "product_id"]
PURCHASE_TYPE = 1
#: Days of sales behind the pace of a product.
PACE_DAYS = 365


def _known(wh: Warehouse, rows: DataFrame) -> DataFrame:
    """Rows of products that the warehouse has."""
    return rows.join(wh.product.select("enterprise", F.col("id_admin").alias("product_id")), PRODUCT, "left_semi")


def _sum(condition, value):
    return F.coalesce(F.sum(F.when(condition, value)), F.lit(0)).cast(SUM5)


def reorder_plan(wh: Warehouse, classes: DataFrame, as_of: dt.datetime, cover_days: int = 30) -> DataFrame:
    """Products whose stock will not last ``cover_days`` at the pace of the last 365 days, with the units to buy and their cost.

    Negative stock shows missing receipts and counts as none.  The cost is that of the last purchase.
    """
    purchases = lines_with_headers(wh.lines_current.where((F.col("fecha") < ntz(as_of)) & F.col("costo_venta").isNotNull()), wh.headers).where(
        (F.col("h_type") == PURCHASE_TYPE) & ~F.col("h_canceled") & F.col("producto_id").isNotNull())
    costs = purchases.groupBy("enterprise", F.col("producto_id").alias("product_id")).agg(
        F.max_by("costo_venta", F.struct("fecha", "id")).alias("unit_cost"))
    stock, sold = F.greatest(F.col("stock_units"), F.lit(0)).cast("decimal(28,5)"), F.col("units_sold_365").cast("decimal(28,5)")
    # What is missing, times the days of the pace, in hundred-thousandths: whole numbers divide exactly.
    missing = ((sold * cover_days - stock * PACE_DAYS) * 100_000).cast("decimal(38,0)")
    part = PACE_DAYS * 100_000
    units = ((missing - missing % part) / part).cast("bigint") + (missing % part > 0).cast("bigint")
    return (product_stock_aging(wh, classes, as_of).where(F.col("units_sold_365") > 0).withColumn("missing", missing)
            .where(F.col("missing") > 0).join(costs, PRODUCT, "left")
            .select(*PRODUCT, "sold_abc", "stock_units", "units_sold_365",
                    (PACE_DAYS * stock.cast("double") / sold.cast("double")).alias("days_left"), units.alias("order_units"), "unit_cost",
                    (units.cast("decimal(12,0)") * F.col("unit_cost")).cast(SUM5).alias("order_cost")))


def stock_layers(wh: Warehouse, as_of: dt.datetime) -> DataFrame:
    """The receipts that each product's stock on hand comes from, when the oldest units leave first.

    Counting back from the latest receipt, each keeps its units until the stock is used up.  Whole days
    are counted first, so a product's receipts are put in order within single days only.
    """
    quantity = F.col("cantidad")
    moved = (lines_with_headers(wh.lines_current.where(F.col("fecha") < ntz(as_of)), wh.headers)
             .where(F.col("h_pending") & F.col("producto_id").isNotNull()).withColumn("sign", stock_sign(F.col("h_input"), F.col("h_output")))
             .withColumnRenamed("producto_id", "product_id").withColumn("day", F.to_date("fecha")))
    receipt = (F.col("sign") == 1) & (quantity > 0)
    days = moved.groupBy(*PRODUCT, "day").agg(
        (_sum(F.col("sign") == 1, quantity) - _sum(F.col("sign") == -1, quantity)).cast(SUM5).alias("change"), _sum(receipt, quantity).alias("received"))
    product = Window.partitionBy(*PRODUCT)
    later = product.orderBy(F.col("day").desc()).rowsBetween(Window.unboundedPreceding, -1)
    open_days = (_known(wh, days).withColumns({"stock": F.sum("change").over(product), "later": F.coalesce(F.sum("received").over(later), F.lit(0))})
                 .where((F.col("received") > 0) & (F.col("stock") > F.col("later")))
                 .select(*PRODUCT, "day", (F.col("stock") - F.col("later")).cast(SUM5).alias("open")))
    within = Window.partitionBy(*PRODUCT, "day").orderBy(F.col("fecha").desc(), F.col("id").desc()).rowsBetween(Window.unboundedPreceding, -1)
    left = F.least(quantity, F.col("open") - F.coalesce(F.sum(quantity).over(within), F.lit(0))).cast(SUM5)
    return (moved.where(receipt).join(open_days, [*PRODUCT, "day"]).withColumn("units_left", left).where(F.col("units_left") > 0)
            .select(*PRODUCT, F.col("id").alias("line_id"), F.col("fecha").alias("receipt_date"),
                    F.extract(F.lit("DAY"), ntz(as_of) - F.col("fecha")).cast("int").alias("age_days"), "units_left",
                    F.col("costo_venta").alias("unit_cost"),
                    F.round(times(F.col("units_left").cast("decimal(25,5)"), F.col("costo_venta")), 5).cast(SUM5).alias("value")))


def open_orders(wh: Warehouse) -> DataFrame:
    """Per order and product, the units ordered, delivered by the documents that fulfil the order, and still open."""
    valid = wh.headers.where(~F.col("cancelado"))
    orders = valid.where("es_orden").select("enterprise", F.col("poliza_ptr_id").alias("order_id"), F.col("movement_date").alias("order_date"))
    deliveries = valid.where(~F.col("es_orden") & F.col("orden_id").isNotNull()).select(
        "enterprise", F.col("orden_id").alias("order_id"), F.col("poliza_ptr_id").alias("movimiento_id"), F.col("movement_date").alias("delivered"))
    documents = orders.select("enterprise", "order_id", F.col("order_id").alias("movimiento_id"), F.lit(None).cast("timestamp_ntz").alias("delivered")) \
        .unionByName(deliveries)
    ordered = F.col("delivered").isNull()
    sums = (wh.lines_current.where(F.col("producto_id").isNotNull()).join(documents, ["enterprise", "movimiento_id"])
            .groupBy("enterprise", "order_id", F.col("producto_id").alias("product_id"))
            .agg(_sum(ordered, F.col("cantidad")).alias("ordered_units"), _sum(~ordered, F.col("cantidad")).alias("delivered_units"),
                 F.max("delivered").alias("last_delivery"), F.count(F.when(ordered, 1)).alias("order_lines")))
    still = sums.where((F.col("order_lines") > 0) & (F.col("ordered_units") > F.col("delivered_units")))
    return _known(wh, still).join(orders, ["enterprise", "order_id"]).select(
        "enterprise", "order_id", "product_id", "order_date", "ordered_units", "delivered_units",
        (F.col("ordered_units") - F.col("delivered_units")).cast(SUM5).alias("open_units"), "last_delivery")


def profit_bridge(wh: Warehouse) -> DataFrame:
    """How far units sold, selling price and unit cost changed each product's profit from one year to the next.

    Sale lines with a product, quantity, amount and cost count.  Without units in both years
    the whole change is one of volume.
    """
    lines = lines_with_headers(wh.lines_current.dropna(subset=["producto_id", "cantidad", "importe", "costo_venta"]), wh.headers)
    yearly = _known(wh, lines.where(is_sale(F.col("h_type"), F.col("h_canceled")))
                    .groupBy("enterprise", F.col("producto_id").alias("product_id"), F.year("fecha").alias("sold"))
                    .agg(F.sum("cantidad").alias("q"), F.sum("importe").alias("r"), F.sum(times(F.col("costo_venta"), F.col("cantidad"))).alias("c")))
    active = yearly.select("enterprise", F.col("sold").alias("year")).distinct()
    compared = active.join(active.select("enterprise", (F.col("year") + 1).alias("year")), ["enterprise", "year"])
    # Each year's sums stand once for their own year and once as the year before the next.
    both = yearly.withColumn("year", F.explode(F.array("sold", F.col("sold") + 1))).join(F.broadcast(compared), ["enterprise", "year"])
    sums = [F.coalesce(F.sum(F.when(F.col("sold") == F.col("year") - 1 + k, F.col(m))), F.lit(0)).cast("double").alias(f"{m}{k}")
            for m in "qrc" for k in (0, 1)]
    q0, q1, r0, r1, c0, c1 = (F.col(name) for name in ("q0", "q1", "r0", "r1", "c0", "c1"))
    change, split = (r1 - c1) - (r0 - c0), (q0 > 0) & (q1 > 0)
    effects = {"profit_change": change, "volume_effect": F.when(split, (q1 - q0) * F.try_divide(r0 - c0, q0)).otherwise(change),
               "price_effect": F.when(split, r1 - q1 * F.try_divide(r0, q0)).otherwise(0.0),
               "cost_effect": F.when(split, q1 * F.try_divide(c0, q0) - c1).otherwise(0.0)}
    return both.groupBy(*PRODUCT, "year").agg(*sums).select(*PRODUCT, "year", *[F.round(value, 5).alias(name) for name, value in effects.items()])
