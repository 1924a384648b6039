"""Incremental extraction rules, the load log and source constraint checks.

A nightly load reads, per company, only what changed since its last load:
products created or modified after it, and headers and lines dated after it
minus five days (late edits inside that window are caught; older ones are
missed by design).  The load log (``table_update``) is append-only.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockpareto.functions.expressions import ntz
from stockpareto.operators.joins import skew_split_join
from stockpareto.operators.versions import distinct_keys
from stockpareto.plans.warehouse import Warehouse
from stockpareto.session import materialize

LOADED_TABLES = ("product", "movements", "movements_detail")
LOOKBACK = dt.timedelta(days=5)


def last_load_time(tenants: DataFrame, log: DataFrame) -> DataFrame:
    """Latest load per registered company and loaded table; NULL means a full load."""
    companies = tenants.select(F.col("schema_name").alias("enterprise")).distinct()
    grid = companies.select("enterprise", F.explode(F.array(*[F.lit(t) for t in LOADED_TABLES])).alias("table_name"))
    last = log.groupBy("enterprise", "table_name").agg(F.max("created_at").alias("last_load"))
    return (grid.join(last, ["enterprise", "table_name"], "left")
                .select("enterprise", "table_name", "last_load",
                        F.col("last_load").isNull().alias("full_load")))


def _since(log: DataFrame, table_name: str) -> DataFrame:
    return (log.where(F.col("table_name") == table_name)
               .groupBy("enterprise").agg(F.max("created_at").alias("since")))


def changed_products(producto_current: DataFrame, log: DataFrame) -> DataFrame:
    """Current products with a creation time created or modified strictly after the last load."""
    p = producto_current.where(F.col("creado").isNotNull()).join(
        F.broadcast(_since(log, "product")), ["enterprise"], "left")
    keep = (F.col("since").isNull() | (F.col("creado") > F.col("since"))
            | F.coalesce(F.col("modificado") > F.col("since"), F.lit(False)))
    return p.where(keep).select("enterprise", "id", "codigo", "descripcion", "creado", "modificado",
                                "marca_id", "linea_id", "sublinea_id")


def _lookback_filter(df: DataFrame, date_col: str, log: DataFrame, table_name: str) -> DataFrame:
    s = F.broadcast(_since(log, table_name))
    keep = F.col("since").isNull() | (F.col(date_col) > F.col("since") - F.expr("INTERVAL 5 DAYS"))
    return df.join(s, ["enterprise"], "left").where(keep).drop("since")


def lookback_headers(headers: DataFrame, log: DataFrame) -> DataFrame:
    """Current headers with a ledger entry dated after the last header load minus 5 days."""
    h = headers.select("enterprise", F.col("poliza_ptr_id").alias("id_admin"), "movement_date")
    return _lookback_filter(h, "movement_date", log, "movements")


def lookback_lines(lines_current: DataFrame, log: DataFrame) -> DataFrame:
    """Current lines dated after the last line load minus 5 days, orphans included."""
    ln = lines_current.select("enterprise", "id", "fecha", "movimiento_id")
    return _lookback_filter(ln, "fecha", log, "movements_detail")


def load_counts(wh: Warehouse) -> DataFrame:
    """Rows per company in each loaded warehouse table (only companies with rows)."""
    parts = [wh.product.groupBy("enterprise").count().withColumn("table_name", F.lit("product")),
             wh.headers.groupBy("enterprise").count().withColumn("table_name", F.lit("movements")),
             wh.lines_current.groupBy("enterprise").count().withColumn("table_name", F.lit("movements_detail"))]
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.where(F.col("count") > 0)


def log_entries(counts: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Load log rows for per-table counts, only where rows were written."""
    return (counts.where(F.col("count") > 0)
                  .select("enterprise", "table_name", ntz(as_of).alias("created_at"),
                          F.col("count").cast("int").alias("affected_rows")))


def constraint_violations(wh: Warehouse) -> DataFrame:
    """Source rows that would break the warehouse's keys, required values and foreign keys."""
    src = wh.src

    def known(df: DataFrame, col: str) -> DataFrame:
        """The keys of a dimension, small enough to look up beside each other in one pass over the products."""
        return distinct_keys(df, ["enterprise", "id"]).select("enterprise", F.col("id").alias(col), F.lit(True).alias(f"has_{col}"))

    def rule(df: DataFrame, name: str, id_col: str) -> DataFrame:
        return df.select(F.lit(name).alias("rule"), "enterprise", F.col(id_col).cast("bigint").alias("id"))

    def unknown(col: str):
        return F.col(col).isNotNull() & F.col(f"has_{col}").isNull()

    p = materialize(wh.producto_current.select("enterprise", "id", "codigo", "creado", "linea_id", "sublinea_id", "marca_id"), "products")
    first_id = p.groupBy("enterprise", "codigo").agg(F.min("id").alias("first_id"))
    checked = p.join(first_id, ["enterprise", "codigo"], "left")
    for table, col in ((src.linea, "linea_id"), (src.sublinea, "sublinea_id"), (src.productomarca, "marca_id")):
        checked = checked.join(known(table, col), ["enterprise", col], "left")
    broken = {"null_create_date": F.col("creado").isNull(), "duplicate_code": F.col("id") > F.col("first_id"),
              "unknown_family": unknown("linea_id"), "unknown_subfamily": unknown("sublinea_id"), "unknown_brand": unknown("marca_id")}
    products = checked.select(F.explode(F.array_compact(F.array(*[F.when(c, F.lit(name)) for name, c in broken.items()]))).alias("rule"),
                              "enterprise", F.col("id").cast("bigint").alias("id"))

    m = materialize(wh.movimiento_current.select("enterprise", "poliza_ptr_id"), "header-keys")
    ledger = distinct_keys(src.poliza, ["enterprise", "id"]).select("enterprise", F.col("id").alias("poliza_ptr_id"))
    missing_ledger = rule(m.join(ledger, ["enterprise", "poliza_ptr_id"], "left_anti"), "missing_ledger_entry", "poliza_ptr_id")
    ln = wh.lines_current.select("enterprise", "id", "movimiento_id", "producto_id")
    unknown_header = rule(ln.where(F.col("movimiento_id").isNotNull()).join(
        m.withColumnRenamed("poliza_ptr_id", "movimiento_id"), ["enterprise", "movimiento_id"], "left_anti"), "unknown_header", "id")
    unknown_product = rule(skew_split_join(
        ln.where(F.col("producto_id").isNotNull()), p.select("enterprise", F.col("id").alias("producto_id")),
        ["enterprise", "producto_id"], how="left_anti"), "unknown_product", "id")
    parts = [products, missing_ledger, unknown_header, unknown_product,
             rule(ln.where(F.col("movimiento_id").isNull()), "null_header", "id"),
             rule(ln.where(F.col("producto_id").isNull()), "null_product", "id")]
    return reduce(DataFrame.unionByName, parts)


def load_reconciliation(wh: Warehouse, stored: dict[str, DataFrame]) -> DataFrame:
    """Per registered company and warehouse table: source keys, and where they went.

    ``stored`` maps the names of the warehouse's tables to them.  A source key is stored,
    not loadable (a product without a creation time, a header without a ledger entry),
    rejected with its quarantined code, or merged into another product of its code.
    """
    src, keys = wh.src, ["enterprise", "table_name"]

    def counted(table: DataFrame, name: str, **counts: Column) -> DataFrame:
        return table.groupBy("enterprise").agg(*[c.cast("bigint").alias(n) for n, c in counts.items()]).withColumn("table_name", F.lit(name))

    def stacked(parts: list[DataFrame]) -> DataFrame:
        return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)

    every = F.count("*")
    rejected = wh.product_quarantine.select("enterprise", F.col("code").alias("codigo"), F.lit(True).alias("rejected"))
    products = (wh.producto_current.join(rejected, ["enterprise", "codigo"], "left")
                .join(stored["product"].select("enterprise", F.col("id_admin").alias("id"), F.lit(True).alias("kept")), ["enterprise", "id"], "left"))
    live = F.col("creado").isNotNull()
    source = [counted(distinct_keys(table, ["enterprise", "id"]), name, source_keys=every)
              for name, table in (("family", src.linea), ("subfamily", src.sublinea), ("brand", src.productomarca))]
    source += [counted(products, "product", source_keys=every, not_loaded=F.count_if(~live), rejected=F.count_if(live & F.col("rejected").isNotNull()),
                       merged=F.count_if(live & F.col("rejected").isNull() & F.col("kept").isNull())),
               counted(wh.movimiento_current.join(distinct_keys(src.poliza, ["enterprise", "id"]).select(
                   "enterprise", F.col("id").alias("poliza_ptr_id"), F.lit(True).alias("dated")), ["enterprise", "poliza_ptr_id"], "left"),
                       "movements", source_keys=every, not_loaded=F.count_if(F.col("dated").isNull())),
               counted(wh.lines_current, "movements_detail", source_keys=every)]
    linked = {"product": F.count("catalog"), "movements_detail": F.count_if(F.col("movement_id").isNotNull() & F.col("product_id").isNotNull())}
    found = stacked([counted(table, name, stored_rows=every, **({"linked_rows": linked[name]} if name in linked else {}))
                     for name, table in stored.items() if name != "catalog"])
    companies = src.tenants.select(F.col("schema_name").alias("enterprise"))
    return (stacked(source).join(F.broadcast(companies), "enterprise", "left_semi").join(found, keys, "left")
            .select(*keys, "source_keys", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("stored_rows", "not_loaded", "rejected", "merged")],
                    F.when(F.col("table_name").isin(list(linked)), F.coalesce("linked_rows", F.lit(0))).cast("bigint").alias("linked_rows")))
