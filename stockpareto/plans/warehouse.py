"""Warehouse tables built from the landing extracts.

A full load is a pure function of the extracts: take each key's current
version, apply the warehouse's matching rules, and resolve keys by joins.  The
incremental and streamed loads (``sync`` and ``streaming``) produce the same
tables by merging smaller extracts into a previous state.

Layout notes for large inputs: the line table is the big one (hundreds of
millions of rows).  It is joined to headers on (enterprise, header id), which is
uniformly distributed; product resolution happens after lines are aggregated
(see ``facts``), so the one very popular product never meets a shuffle join at
line grain.  Dimension tables are small and fixed-size; AQE broadcasts them.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockpareto.functions.expressions import base_quantity, payment_method_label, times
from stockpareto.plans import facts as _facts
from stockpareto.session import materialize
from stockpareto.operators.joins import spread, without_unknown
from stockpareto.operators.versions import distinct_keys, latest_versions
from stockpareto.sources.erp import VERSION_KEYS, SourceTables

DEC38_5 = T.DecimalType(38, 5)
_SHARED: dict = {}


def _folder_signature(spark: SparkSession, data_dir: str) -> tuple:
    """Number of extract files and a digest of their paths, sizes and times, as Spark lists them.

    Works on any file system and sees files inside table folders.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet")
             .load(data_dir))
    digest = F.xxhash64("path", "length", F.unix_micros("modificationTime")).cast("decimal(38,0)")
    return tuple(files.agg(F.count("*"), F.sum(digest)).first())


def current(df: DataFrame, table: str) -> DataFrame:
    return latest_versions(spread(df, VERSION_KEYS[table], df.count()), VERSION_KEYS[table])


def dimension_rows(linea: DataFrame, sublinea: DataFrame, productomarca: DataFrame) -> DataFrame:
    """Family, subfamily and brand rows as (kind, enterprise, id_admin, name); names unchanged."""
    parts = []
    for kind, df in (("family", linea), ("subfamily", sublinea), ("brand", productomarca)):
        parts.append(distinct_keys(df, ["enterprise", "id"]).select(
            F.lit(kind).alias("kind"), "enterprise",
            F.col("id").alias("id_admin"), F.col("nombre").alias("name")))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def merged_products(producto_current: DataFrame) -> DataFrame:
    """Current products with a creation time, one per (enterprise, code).

    Rows sharing a code in a company are one product: its id and creation time
    come from the smallest id, its other attributes from the largest id.
    """
    live = producto_current.where(F.col("creado").isNotNull())
    first = F.min_by(F.struct("id", "creado"), "id")
    last = F.max_by(F.struct("codigo", "descripcion", "marca_id", "linea_id", "sublinea_id"), "id")
    return (live.groupBy("enterprise", "codigo")
                .agg(first.alias("f"), last.alias("l"))
                .select("enterprise",
                        F.col("f.id").alias("id_admin"),
                        F.col("l.codigo").alias("code"),
                        F.col("l.descripcion").alias("description"),
                        F.col("f.creado").alias("create_date"),
                        F.col("l.linea_id").alias("family_id"),
                        F.col("l.sublinea_id").alias("subfamily_id"),
                        F.col("l.marca_id").alias("marca_id")))


def product_table(producto_current: DataFrame, linea: DataFrame, sublinea: DataFrame,
                  productomarca: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted products, quarantined products).

    A product whose family or subfamily names no row of its company is
    quarantined.  An unknown brand becomes NULL.
    """
    merged = merged_products(producto_current)
    fam = distinct_keys(linea, ["enterprise", "id"]).select(
        "enterprise", F.col("id").alias("family_id"), F.lit(True).alias("_fam_ok"))
    sub = distinct_keys(sublinea, ["enterprise", "id"]).select(
        "enterprise", F.col("id").alias("subfamily_id"), F.lit(True).alias("_sub_ok"))
    brand = distinct_keys(productomarca, ["enterprise", "id"]).select(
        "enterprise", F.col("id").alias("marca_id"), F.col("id").alias("brand_id"))
    checked = (merged.join(fam, ["enterprise", "family_id"], "left")
                     .join(sub, ["enterprise", "subfamily_id"], "left"))
    ok = F.col("_fam_ok").isNotNull() & F.col("_sub_ok").isNotNull()
    accepted = (checked.where(ok)
                .join(brand, ["enterprise", "marca_id"], "left")
                .select("enterprise", "id_admin", "code", "description", "create_date",
                        "family_id", "subfamily_id", "brand_id"))
    quarantine = (checked.where(~ok)
                  .withColumn("reason", F.when(F.col("_fam_ok").isNull(), F.lit("unknown_family"))
                                         .otherwise(F.lit("unknown_subfamily")))
                  .select("enterprise", "id_admin", "code", "description", "create_date",
                          "family_id", "subfamily_id", "marca_id", "reason"))
    return accepted, quarantine


def header_core(movimiento_current: DataFrame, poliza: DataFrame) -> DataFrame:
    """Current headers that have a ledger entry, with the entry's date.

    Both sides are partitioned on (enterprise, header id), so the version
    window and this join share one shuffle of the header table.
    """
    ledger = distinct_keys(poliza, ["enterprise", "id"]).select(
        "enterprise", F.col("id").alias("poliza_ptr_id"), F.col("fecha").alias("movement_date"))
    return movimiento_current.join(ledger, ["enterprise", "poliza_ptr_id"], "inner")


def header_line_quantities(lines_current: DataFrame) -> DataFrame:
    """Per header: sum of quantities (NULL when none) and of base quantities (0 when none)."""
    return (lines_current.where(F.col("movimiento_id").isNotNull())
            .groupBy("enterprise", F.col("movimiento_id").alias("poliza_ptr_id"))
            .agg(F.sum("cantidad").cast(DEC38_5).alias("quantity"),
                 F.sum(times(F.col("cantidad"), F.col("factor_um"))).cast(DEC38_5).alias("total_quantity")))


def movement_table(core: DataFrame, moneda: DataFrame, quantities: DataFrame) -> DataFrame:
    """The warehouse header table."""
    currency = distinct_keys(moneda, ["enterprise", "id"]).select(
        "enterprise", F.col("id").alias("moneda_id"), F.col("nombre").alias("currency"))
    return (core.join(currency, ["enterprise", "moneda_id"], "left")
                .join(quantities, ["enterprise", "poliza_ptr_id"], "left")
                .select(
                    "enterprise",
                    F.col("poliza_ptr_id").alias("id_admin"),
                    "movement_date",
                    F.col("tipo_movimiento").alias("movement_type"),
                    F.col("es_orden").alias("is_order"),
                    F.col("es_entrada").alias("is_input"),
                    F.col("es_salida").alias("is_output"),
                    F.col("pendiente").alias("pending"),
                    F.col("nota_pagada").alias("paid"),
                    F.col("cancelado").alias("canceled"),
                    "folio", "serie",
                    F.col("folio_adicional").alias("aditional_folio"),
                    payment_method_label(F.col("metodo_pago")).alias("payment_method"),
                    "currency",
                    F.col("orden_id").alias("order_id_admin"),
                    "quantity",
                    F.coalesce(F.col("total_quantity"), F.lit(0).cast(DEC38_5)).alias("total_quantity"),
                    F.col("importe").alias("amount"),
                    "iva",
                    F.col("descuento").alias("discount"),
                    F.col("importe_descuento").alias("amount_discount"),
                    "total",
                    F.col("costo_venta").alias("cost_of_sale"),
                    (F.col("importe") - F.col("costo_venta")).alias("profit")))


def line_table(lines_current: DataFrame, header_keys: DataFrame, product_keys: DataFrame,
               um: DataFrame) -> tuple[DataFrame, bool]:
    """The warehouse line table; unknown header or product ids become NULL.

    The second value tells whether the rows are still in the tasks that read ``lines_current``.
    """
    units = distinct_keys(um, ["enterprise", "id"]).select(
        "enterprise", F.col("id").alias("um_id"), F.col("nombre").alias("um"))
    resolved, in_place = without_unknown(lines_current, {"movement_id": ("movimiento_id", header_keys),
                                                         "product_id": ("producto_id", product_keys)}, "enterprise")
    rows = (resolved
            .join(F.broadcast(units), ["enterprise", "um_id"], "left")
            .select("enterprise",
                    F.col("id").alias("id_admin"),
                    "movement_id", "product_id",
                    F.col("fecha").alias("movement_detail_date"),
                    "um",
                    F.col("cantidad").alias("quantity"),
                    F.col("factor_um").alias("um_factor"),
                    F.col("precio_unitario").alias("unitary_price"),
                    base_quantity(F.col("cantidad"), F.col("factor_um")).cast(DEC38_5).alias("total_quantity"),
                    F.col("importe").alias("amount"),
                    "iva",
                    F.col("descuento").alias("discount"),
                    F.col("existencia").alias("existence"),
                    F.col("costo_venta").alias("cost_of_sale"),
                    F.col("cancelado").alias("canceled")))
    return rows, in_place


class Warehouse:
    """Warehouse tables derived lazily from one set of landing extracts.

    Each property is a DataFrame plan; nothing runs until an action.  The
    properties are cached per object so one query plan reuses the same
    sub-plans (and Spark reuses their shuffles).
    """

    def __init__(self, src: SourceTables):
        self.src = src
        self._memo: dict = {}

    @classmethod
    def shared(cls, spark, data_dir: str) -> "Warehouse":
        """One warehouse per session and extract folder, reused while the files are unchanged.

        The stored tables (product table, monthly facts and what jobs memoize
        on the warehouse) are then built once per load, the way a nightly
        warehouse serves all reports.  A changed, added or removed extract
        file gives a new warehouse.
        """
        key = (spark.sparkContext.applicationId, data_dir, _folder_signature(spark, data_dir))
        wh = _SHARED.get(key)
        if wh is None:
            wh = cls(SourceTables(spark, data_dir))
            _SHARED.clear()
            _SHARED[key] = wh
        return wh

    def memo(self, key, build):
        """A result derived from this warehouse, built once."""
        if key not in self._memo:
            self._memo[key] = build()
        return self._memo[key]

    @cached_property
    def producto_current(self) -> DataFrame:
        return current(self.src.producto, "producto")

    @cached_property
    def movimiento_current(self) -> DataFrame:
        return current(self.src.movimiento, "movimiento")

    @cached_property
    def lines_current(self) -> DataFrame:
        """Current line versions: the warehouse line table before key resolution, stored once."""
        return materialize(current(self.src.movimientodetalle, "movimientodetalle"), "lines_current",
                           sort_within=("enterprise", "fecha"))

    @cached_property
    def _products(self) -> tuple[DataFrame, DataFrame]:
        return product_table(self.producto_current, self.src.linea, self.src.sublinea,
                             self.src.productomarca)

    @cached_property
    def product(self) -> DataFrame:
        """The product table, stored once per run: every job joins to it."""
        return materialize(self._products[0])

    @property
    def product_quarantine(self) -> DataFrame:
        return self._products[1]

    @cached_property
    def headers(self) -> DataFrame:
        """Current headers with a ledger entry (source column names plus movement_date)."""
        return materialize(header_core(self.movimiento_current, self.src.poliza), "headers",
                           sort_within=("enterprise", "movement_date"))

    @cached_property
    def movements(self) -> DataFrame:
        return movement_table(self.headers, self.src.moneda, header_line_quantities(self.lines_current))

    @cached_property
    def lines(self) -> DataFrame:
        return line_table(self.lines_current, self.headers.select(
            "enterprise", F.col("poliza_ptr_id").alias("id_admin")), self.product, self.src.um)[0]

    @cached_property
    def dimensions(self) -> DataFrame:
        return dimension_rows(self.src.linea, self.src.sublinea, self.src.productomarca)

    @cached_property
    def facts(self) -> DataFrame:
        """Monthly product facts with warehouse product ids (NULL for unknown products)."""
        return materialize(_facts.resolve_products(
            _facts.month_facts(_facts.lines_with_headers(self.lines_current, self.headers)),
            self.product))

    @property
    def monthly_sales(self) -> DataFrame | None:
        """Facts of the months in which a known product was sold; None where only lines are kept."""
        return self.facts.where(F.col("product_id").isNotNull() & (F.col("sale_lines") > 0))

    @cached_property
    def header_years(self) -> DataFrame:
        return _facts.header_years(self.headers)

    @cached_property
    def line_years(self) -> DataFrame:
        return _facts.line_years(self.facts)
