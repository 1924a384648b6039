"""What buyers and planners ask of the warehouse: stock aging, products bought together and a flat sales table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockpareto.functions.expressions import SUM5, is_sale, line_profit, ntz, stock_sign, times
from stockpareto.operators.joins import left_lookup
from stockpareto.plans.facts import lines_with_headers, signed
from stockpareto.plans.warehouse import Warehouse

PRODUCT = ["enterprise", "product_id"]


def product_stock_aging(wh: Warehouse, classes: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Stock on hand of every product with its value, last sale and sales class, as of a day.

    Lines dated before ``as_of`` count.  They are summed per source product first, so a
    best seller's lines never meet in one task.
    """
    lines = lines_with_headers(wh.lines_current.where(F.col("fecha") < ntz(as_of)), wh.headers)
    quantity, cost = F.col("cantidad"), F.col("costo_venta")
    sign = stock_sign(F.col("h_input"), F.col("h_output"))
    stocked, sale = F.coalesce(F.col("h_pending"), F.lit(False)), is_sale(F.col("h_type"), F.col("h_canceled"))
    recent = sale & (F.col("fecha") >= ntz(as_of - dt.timedelta(days=365)))
    sums = (lines.where(F.col("producto_id").isNotNull())
            .groupBy("enterprise", F.col("producto_id").alias("product_id"))
            .agg(F.sum(F.when(stocked, signed(sign, quantity))).alias("units"),
                 F.sum(F.when(stocked, signed(sign, times(quantity, cost)))).alias("value"),
                 F.max(F.when(sale, F.col("fecha"))).alias("last_sale"),
                 F.sum(F.when(recent, quantity)).alias("sold")))
    current = classes.where(F.col("year") == as_of.year).select(*PRODUCT, "sold_abc")

    def total(name: str):
        return F.coalesce(F.col(name), F.lit(0)).cast(SUM5)

    return (wh.product.select("enterprise", F.col("id_admin").alias("product_id"))
            .join(sums, PRODUCT, "left").join(current, PRODUCT, "left")
            .select(*PRODUCT, total("units").alias("stock_units"), total("value").alias("stock_value"), "last_sale",
                    F.extract(F.lit("DAY"), ntz(as_of) - F.col("last_sale")).cast("int").alias("days_without_sale"),
                    total("sold").alias("units_sold_365"), "sold_abc"))


def products_sold_together(wh: Warehouse, min_documents: int = 5) -> DataFrame:
    """Pairs of a company's products found in at least ``min_documents`` of the same sales.

    A product in fewer sales than that can be in no such pair and is left out before
    pairs are formed.
    """
    sales = wh.headers.where(is_sale(F.col("tipo_movimiento"), F.col("cancelado"))).select(
        "enterprise", F.col("poliza_ptr_id").alias("movimiento_id"))
    known = wh.product.select("enterprise", F.col("id_admin").alias("producto_id"))
    baskets = (wh.lines_current.where(F.col("producto_id").isNotNull()).select("enterprise", "movimiento_id", "producto_id").distinct()
               .join(sales, ["enterprise", "movimiento_id"]).join(known, ["enterprise", "producto_id"]))
    held = baskets.groupBy("enterprise", "producto_id").agg(F.count("*").alias("held"))
    every = baskets.groupBy("enterprise").agg(F.count_distinct("movimiento_id").alias("every"))
    frequent = baskets.join(held.where(F.col("held") >= min_documents), ["enterprise", "producto_id"], "left_semi")
    a, b = (frequent.select("enterprise", "movimiento_id", F.col("producto_id").alias(f"product_{side}")) for side in "ab")
    pairs = (a.join(b, ["enterprise", "movimiento_id"]).where("product_a < product_b")
             .groupBy("enterprise", "product_a", "product_b").agg(F.count("*").alias("documents"))
             .where(F.col("documents") >= min_documents))
    for side in "ab":
        pairs = pairs.join(held.select("enterprise", F.col("producto_id").alias(f"product_{side}"), F.col("held").alias(f"held_{side}")),
                           ["enterprise", f"product_{side}"])
    return (pairs.join(F.broadcast(every), "enterprise")
            .select("enterprise", "product_a", "product_b", "documents", (F.col("documents") / F.col("held_a")).alias("confidence_a"),
                    (F.col("documents") / F.col("held_b")).alias("confidence_b"),
                    (F.col("documents").cast("double") * F.col("every") / (F.col("held_a").cast("double") * F.col("held_b"))).alias("lift")))


def sales_mart(stored: dict[str, DataFrame], tenants: DataFrame) -> DataFrame:
    """Every uncanceled sale line with its document, product, family, subfamily, brand and catalog.

    ``stored`` maps the names of the warehouse's tables to them.
    """
    named = stored["product"].select("enterprise", F.col("id_admin").alias("product_id"), "code", "description",
                            "family_id", "subfamily_id", "brand_id", F.col("catalog").alias("catalog_name"))
    for kind in ("family", "subfamily", "brand"):
        named = named.join(stored[kind].select("enterprise", F.col("id_admin").alias(f"{kind}_id"), F.col("name").alias(f"{kind}_name")),
                           ["enterprise", f"{kind}_id"], "left")
    sales = stored["movements"].where(is_sale(F.col("movement_type"), F.col("canceled"))).select(
        "enterprise", F.col("id_admin").alias("movement_id"), "payment_method", "currency")
    companies = tenants.select(F.col("schema_name").alias("enterprise"), F.col("display_name").alias("company"))
    lines = stored["movements_detail"].drop("canceled").join(sales, ["enterprise", "movement_id"]).join(F.broadcast(companies), "enterprise")
    profit = F.round(line_profit(F.col("amount"), F.col("cost_of_sale"), F.col("quantity")), 5).cast(SUM5)
    return left_lookup(lines, named.drop("family_id", "subfamily_id", "brand_id"), PRODUCT).select(
        "enterprise", "id_admin", "company", "movement_id", "movement_detail_date", "payment_method", "currency", "product_id",
        "code", "description", "family_name", "subfamily_name", "brand_name", "catalog_name", "um", "quantity", "amount",
        profit.alias("profit"))
