"""Landing tables of the companies' ERP systems, read with declared schemas.

Every source table is stacked over all companies and tagged with ``enterprise``,
the company's schema name.  Reading with an explicit schema means no inference
pass over the files and a stable plan; Parquet column pruning and filter pushdown
still apply to every scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MONEY = T.DecimalType(25, 5)

_DIM = T.StructType([
    T.StructField("enterprise", T.StringType()),
    T.StructField("id", T.LongType()),
    T.StructField("nombre", T.StringType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "tenants": T.StructType([
        T.StructField("schema_name", T.StringType()),
        T.StructField("display_name", T.StringType()),
    ]),
    "linea": _DIM,
    "sublinea": _DIM,
    "productomarca": _DIM,
    "moneda": _DIM,
    "um": _DIM,
    "producto": T.StructType([
        T.StructField("enterprise", T.StringType()),
        T.StructField("id", T.LongType()),
        T.StructField("codigo", T.StringType()),
        T.StructField("descripcion", T.StringType()),
        T.StructField("creado", T.TimestampNTZType()),
        T.StructField("modificado", T.TimestampNTZType()),
        T.StructField("marca_id", T.LongType()),
        T.StructField("linea_id", T.LongType()),
        T.StructField("sublinea_id", T.LongType()),
        T.StructField("extracted_at", T.TimestampNTZType()),
    ]),
    "poliza": T.StructType([
        T.StructField("enterprise", T.StringType()),
        T.StructField("id", T.LongType()),
        T.StructField("fecha", T.TimestampNTZType()),
    ]),
    "movimiento": T.StructType([
        T.StructField("enterprise", T.StringType()),
        T.StructField("poliza_ptr_id", T.LongType()),
        T.StructField("tipo_movimiento", T.IntegerType()),
        T.StructField("folio", T.IntegerType()),
        T.StructField("serie", T.StringType()),
        T.StructField("folio_adicional", T.StringType()),
        T.StructField("moneda_id", T.LongType()),
        T.StructField("orden_id", T.LongType()),
        T.StructField("es_orden", T.BooleanType()),
        T.StructField("es_entrada", T.BooleanType()),
        T.StructField("es_salida", T.BooleanType()),
        T.StructField("pendiente", T.BooleanType()),
        T.StructField("nota_pagada", T.BooleanType()),
        T.StructField("cancelado", T.BooleanType()),
        T.StructField("metodo_pago", T.StringType()),
        T.StructField("importe", MONEY),
        T.StructField("iva", MONEY),
        T.StructField("descuento", MONEY),
        T.StructField("importe_descuento", MONEY),
        T.StructField("total", MONEY),
        T.StructField("costo_venta", MONEY),
        T.StructField("extracted_at", T.TimestampNTZType()),
    ]),
    "movimientodetalle": T.StructType([
        T.StructField("enterprise", T.StringType()),
        T.StructField("id", T.LongType()),
        T.StructField("movimiento_id", T.LongType()),
        T.StructField("producto_id", T.LongType()),
        T.StructField("um_id", T.LongType()),
        T.StructField("fecha", T.TimestampNTZType()),
        T.StructField("cantidad", MONEY),
        T.StructField("factor_um", MONEY),
        T.StructField("precio_unitario", MONEY),
        T.StructField("importe", MONEY),
        T.StructField("iva", MONEY),
        T.StructField("descuento", MONEY),
        T.StructField("existencia", MONEY),
        T.StructField("costo_venta", MONEY),
        T.StructField("cancelado", T.BooleanType()),
        T.StructField("extracted_at", T.TimestampNTZType()),
    ]),
    "catalog_codes": T.StructType([
        T.StructField("catalog", T.StringType()),
        T.StructField("code", T.StringType()),
    ]),
    "table_update": T.StructType([
        T.StructField("enterprise", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("affected_rows", T.IntegerType()),
    ]),
}

# Natural key of each versioned source table (besides ``extracted_at``).
VERSION_KEYS = {
    "producto": ["enterprise", "id"],
    "movimiento": ["enterprise", "poliza_ptr_id"],
    "movimientodetalle": ["enterprise", "id"],
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One landing table, read as Parquet with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


class SourceTables:
    """Lazy accessor for the landing tables under one folder.

    ``tables.producto`` returns the DataFrame for ``producto.parquet``.  Frames are
    created on first use and cached on the object (the plan, not the data).
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir
        self._frames: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._frames:
            self._frames[name] = read_table(self.spark, self.base_dir, name)
        return self._frames[name]

    def override(self, **frames: DataFrame) -> "SourceTables":
        """A copy whose named tables are replaced, e.g. by a filtered extract."""
        other = SourceTables(self.spark, self.base_dir)
        other._frames = {**self._frames, **frames}
        return other


def union_tenants(frames: dict[str, DataFrame]) -> DataFrame:
    """Stack per-company frames into one table tagged with ``enterprise`` (the schema name)."""
    from pyspark.sql import functions as F
    tagged = [df.withColumn("enterprise", F.lit(name)) for name, df in frames.items()]
    out = tagged[0]
    for df in tagged[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out
