"""Streamed sync of header and line change files into the warehouse.

Change files (Parquet, the landing schema of ``movimiento`` and
``movimientodetalle``) arrive in two folders.  One streaming query reads both, and
``foreachBatch`` upserts each micro-batch: headers first, then lines.  The newest
version of a key (greatest ``extracted_at``) stays, so the batch split, exact
repeats and late rows do not change the result.  A batch writes its own rows; stored
batches are merged now and then, so the work of a batch does not grow with the table.

Every stored table is versioned by batch.  A batch replayed after a crash starts
from the tables as they were before it and writes them again, so restarts neither
lose nor double rows.  No watermark is used: a late correction must still be applied.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpareto.operators.merge import SnapshotTable, add_batch
from stockpareto.operators.versions import latest_versions
from stockpareto.plans.warehouse import Warehouse
from stockpareto.sources.erp import SCHEMAS, VERSION_KEYS, SourceTables


def change_stream(spark: SparkSession, folder: str, table: str, files: int) -> DataFrame:
    """The rows of a folder's change files, a number of files a batch."""
    return (spark.readStream.schema(SCHEMAS[table]).option("maxFilesPerTrigger", files)
            .parquet(folder))


def _combined(spark: SparkSession, headers_dir: str, lines_dir: str, files: int) -> DataFrame:
    """Both change streams as one, each row packed in the struct of its table."""
    h = change_stream(spark, headers_dir, "movimiento", files)
    ln = change_stream(spark, lines_dir, "movimientodetalle", files)
    h_cols = F.struct(*[F.col(c) for c in h.columns])
    l_cols = F.struct(*[F.col(c) for c in ln.columns])
    h_out = h.select(F.lit("movimiento").alias("table"), h_cols.alias("h"),
                     F.lit(None).cast(_struct_type("movimientodetalle")).alias("l"))
    l_out = ln.select(F.lit("movimientodetalle").alias("table"),
                      F.lit(None).cast(_struct_type("movimiento")).alias("h"), l_cols.alias("l"))
    return h_out.unionByName(l_out)


def _struct_type(table: str) -> str:
    return SCHEMAS[table].simpleString()


class SyncStream:
    """Checkpointed stream of header and line change files into stored tables.

    ``static`` supplies the tables that are not streamed (ledger entries,
    currencies, units, products and dimensions).  A batch takes up to
    ``files_per_batch`` change files of each folder.
    """

    def __init__(self, spark: SparkSession, headers_dir: str, lines_dir: str, root: str,
                 static: SourceTables, files_per_batch: int = 16):
        self.spark = spark
        self.files_per_batch = files_per_batch
        self.headers_dir = headers_dir
        self.lines_dir = lines_dir
        self.root = root.rstrip("/")
        self.static = static
        self.tables = {t: SnapshotTable(spark, self.root, t) for t in ("movimiento", "movimientodetalle")}

    @property
    def checkpoint_location(self) -> str:
        return f"{self.root}/_checkpoint"

    def state(self, table: str, below: int | None = None) -> DataFrame:
        """Current rows of a streamed table, or those before a version."""
        rows = self.tables[table].read(below=below)
        return self.spark.createDataFrame([], SCHEMAS[table]) if rows is None else latest_versions(rows, VERSION_KEYS[table])

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            rows = {table: batch.where(F.col("table") == table).select(f"{col}.*")
                    for table, col in (("movimiento", "h"), ("movimientodetalle", "l"))}
            for table, new in rows.items():
                add_batch(self.tables[table], new, VERSION_KEYS[table], batch_id + 1)
            self._log(rows, batch_id)
        finally:
            batch.unpersist()

    def _log(self, rows: dict[str, DataFrame], batch_id: int) -> None:
        """One entry per table that the batch wrote to, in a folder of the batch."""
        names = {"movimiento": "movements", "movimientodetalle": "movements_detail"}
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        entries = [(names[t], now, n, batch_id) for t, new in rows.items() if (n := new.count())]
        if entries:
            self.spark.createDataFrame(entries, "table_name string, created_at timestamp_ntz, affected_rows int, batch_id bigint") \
                .write.mode("overwrite").parquet(f"{self.root}/load_log/batch_id={batch_id}")

    def run_available(self) -> None:
        """Consume every change file present now, then stop (trigger availableNow)."""
        query = (_combined(self.spark, self.headers_dir, self.lines_dir, self.files_per_batch).writeStream
                 .foreachBatch(self.process_batch)
                 .option("checkpointLocation", self.checkpoint_location)
                 .trigger(availableNow=True)
                 .start())
        query.awaitTermination()

    def warehouse(self) -> Warehouse:
        return Warehouse(self.static.override(**{t: self.state(t) for t in self.tables}))
