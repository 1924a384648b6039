"""Yearly sales and profit per company, kept current from streams of changed headers and lines.

Two streaming queries follow each other, both keeping what they must remember in
Spark's state store, so a batch reads no stored line or header:

1. *Line changes* remembers the newest version of every line.  When a newer one
   arrives, it writes down what the old version counted, taken back, and what the
   new one counts, summed by document and year.
2. *Totals* remembers for every document whether it is an uncanceled sale and the
   sums of its lines per year.  What a batch changes in them is added to the totals.

Versions are told apart by ``extracted_at``: the greatest stays, whatever the batch
split, and repeats change nothing.  There is no watermark, as a correction may come at
any time.  A batch repeated after a crash starts from the state and the totals before it.

Ids count up, so neighbours change together.  Each entry of the state holds a block of
them, which a task brings up to date as a whole instead of line by line.

A header counts once its ledger entry exists.  Entries are not streamed: each batch
of headers looks its own up in the table as it stands then.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Context, localcontext

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from stockpareto.functions.expressions import SUM5, is_sale, line_profit
from stockpareto.operators.merge import SnapshotTable
from stockpareto.plans.facts import TODO_SCOPE
from stockpareto.sources.erp import SourceTables
from stockpareto.streaming.sync_stream import change_stream

# Sums stay unrounded, so that adding and taking away leaves exact values.  A sum without terms is NULL
# in the end, so the terms are counted beside it.
EXACT = "decimal(38,10)"
MEASURES = {"sale_lines": "long", "amounts": "long", "amount": EXACT, "profits": "long", "profit": EXACT}
SUMS = ", ".join(f"{name} {kind}" for name, kind in MEASURES.items())
NAMES = list(MEASURES)
# Python's own decimals would round to 28 digits.
_DIGITS = Context(prec=38)

#: Ids that share an entry of the state store.
BLOCK_IDS = 1 << 12

_SUMS = [(name, pa.int64() if kind == "long" else pa.decimal128(38, 10)) for name, kind in MEASURES.items()]
_LINES = pa.schema([("id", pa.int64()), ("read_at", pa.int64()), ("document", pa.string()), ("year", pa.int32()), *_SUMS])
_HEADERS = pa.schema([("document", pa.string()), ("read_at", pa.int64()), ("sale", pa.bool_())])
_YEARS = pa.schema([("document", pa.string()), ("year", pa.int32()), *_SUMS])


def _block(id_: Column) -> Column:
    return F.shiftright(id_.cast("long"), BLOCK_IDS.bit_length() - 1)


def _packed(rows: pd.DataFrame, schema: pa.Schema) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
        writer.write_table(pa.Table.from_pandas(rows, schema, preserve_index=False))
    return sink.getvalue().to_pybytes()


def _unpacked(data: bytes | None, schema: pa.Schema) -> pd.DataFrame:
    return (schema.empty_table() if data is None else pa.ipc.open_stream(data).read_all()).to_pandas()


def _newest(stored: pd.DataFrame, read: pd.DataFrame, key: str) -> pd.DataFrame:
    """The newest version of each key; ``read`` tells the rows that are not the stored ones."""
    both = pd.concat([read[stored.columns].assign(read=True), stored.assign(read=False)], ignore_index=True)
    return both.sort_values("read_at", kind="stable").drop_duplicates(key, keep="last")


def _summed(added: pd.DataFrame, taken: pd.DataFrame, by: list[str]) -> pd.DataFrame:
    """Sums of the added rows less the taken ones, without those that are all zero."""
    rows = pd.concat([added[[*by, *NAMES]], taken[by].join(-taken[NAMES])], ignore_index=True)
    sums = rows.groupby(by, as_index=False)[NAMES].sum()
    return sums[(sums[NAMES] != 0).any(axis=1)]


def line_changes(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """What newer versions of a block's lines change: the old ones' measures taken back, the new ones' added."""
    with localcontext(_DIGITS):
        old = _unpacked(state.get[0] if state.exists else None, _LINES)
        lines = _newest(old, pd.concat(list(batches)), "id")
        new = lines[lines["read"]]
        if new.empty:
            return
        state.update((_packed(lines, _LINES),))
        replaced = old[old["id"].isin(new["id"])]
        changes = _summed(new[new["document"].notna()], replaced[replaced["document"].notna()], ["document", "year"])
    if len(changes):
        yield changes.assign(enterprise=key[0])[["enterprise", "document", "year", *NAMES]]


def sales_changes(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """What new headers and line changes of a block's documents alter in their company's yearly sales."""
    with localcontext(_DIGITS):
        rows = pd.concat(list(batches))
        packed = state.get if state.exists else (None, None)
        old_headers, old_years = _unpacked(packed[0], _HEADERS), _unpacked(packed[1], _YEARS)
        headers = _newest(old_headers, rows[rows["read_at"] >= 0], "document")
        years = _summed(pd.concat([old_years, rows.loc[rows["read_at"] < 0, old_years.columns]]), old_years[:0], ["document", "year"])
        state.update((_packed(headers, _HEADERS), _packed(years, _YEARS)))
        before, after = (sums[sums["document"].isin(heads.loc[heads["sale"].astype(bool), "document"])]
                         for sums, heads in ((old_years, old_headers), (years, headers)))
        changes = _summed(after, before, ["year"])
    if len(changes):
        yield changes.assign(scope=key[0])[["scope", "year", *NAMES]]


class YearlyTotalsStream:
    """Checkpointed upkeep of the yearly totals from two folders of change files.

    ``static`` supplies the ledger entries.  A batch takes up to ``files_per_batch``
    change files.  Everything kept lies under ``root``.
    """

    def __init__(self, spark: SparkSession, headers_dir: str, lines_dir: str, root: str,
                 static: SourceTables, files_per_batch: int = 16):
        self.spark = spark
        self.headers_dir = headers_dir
        self.lines_dir = lines_dir
        self.root = root.rstrip("/")
        self.static = static
        self.files_per_batch = files_per_batch
        self.result = SnapshotTable(spark, self.root, "yearly_totals")

    def _line_versions(self) -> DataFrame:
        amount, profit = F.col("importe"), line_profit(F.col("importe"), F.col("costo_venta"), F.col("cantidad"))

        def exact(value):
            return F.coalesce(value, F.lit(0)).cast(EXACT)

        return change_stream(self.spark, self.lines_dir, "movimientodetalle", self.files_per_batch).select(
            "enterprise", "id", _micros("extracted_at").alias("read_at"), F.col("movimiento_id").cast("string").alias("document"),
            F.year("fecha").alias("year"), F.lit(1).cast("long").alias("sale_lines"), amount.isNotNull().cast("long").alias("amounts"),
            exact(amount).alias("amount"), profit.isNotNull().cast("long").alias("profits"), exact(profit).alias("profit"))

    def _document_changes(self) -> DataFrame:
        """New headers and line changes as one stream; line changes carry a negative ``read_at``."""
        entries = self.static.poliza.select("enterprise", F.col("id").alias("poliza_ptr_id"))
        nothing = [F.lit(0).cast(kind).alias(name) for name, kind in MEASURES.items()]
        headers = (change_stream(self.spark, self.headers_dir, "movimiento", self.files_per_batch)
                   .join(entries, ["enterprise", "poliza_ptr_id"], "left_semi")
                   .select("enterprise", F.col("poliza_ptr_id").cast("string").alias("document"), _micros("extracted_at").alias("read_at"),
                           is_sale(F.col("tipo_movimiento"), F.col("cancelado")).alias("sale"), F.lit(0).alias("year"), *nothing))
        lines = self.spark.readStream.schema(f"enterprise string, document string, year int, {SUMS}").parquet(f"{self.root}/line_changes")
        return headers.unionByName(lines.withColumns({"read_at": F.lit(-1).cast("long"), "sale": F.lit(False)}))

    def add_changes(self, changes: DataFrame, batch_id: int) -> None:
        """Add a batch's changes to the totals as they were before it."""
        version = batch_id + 1
        old = self.result.read(below=version)
        parts = changes if old is None else changes.unionByName(old)
        self.result.write(parts.groupBy("scope", "year").agg(*[F.sum(m).cast(kind).alias(m) for m, kind in MEASURES.items()])
                          .where(F.col("sale_lines") > 0), version=version)

    def run_available(self) -> None:
        """Take in every change file present now, then stop."""
        lines = self._line_versions().withColumn("block", _block(F.col("id"))).groupBy("enterprise", "block").applyInPandasWithState(
            line_changes, f"enterprise string, document string, year int, {SUMS}", "lines binary", "append", GroupStateTimeout.NoTimeout)
        (lines.writeStream.format("parquet").option("path", f"{self.root}/line_changes")
         .option("checkpointLocation", f"{self.root}/_checkpoint/lines").trigger(availableNow=True).start().awaitTermination())
        changes = self._document_changes().withColumn("block", _block(F.col("document"))).groupBy("enterprise", "block").applyInPandasWithState(
            sales_changes, f"scope string, year int, {SUMS}", "headers binary, years binary", "append", GroupStateTimeout.NoTimeout)
        (changes.writeStream.foreachBatch(self.add_changes)
         .option("checkpointLocation", f"{self.root}/_checkpoint/totals").trigger(availableNow=True).start().awaitTermination())

    def totals(self) -> DataFrame:
        """The totals of companies and of all together, rounded to 5 places (the stored sums are exact)."""
        company = self.result.read()
        if company is None:
            return self.spark.createDataFrame([], T.StructType().add("scope", "string").add("year", "int")
                                              .add("total_amount", SUM5).add("total_profit", SUM5))
        pooled = company.groupBy("year").agg(*[F.sum(m).alias(m) for m in MEASURES]).withColumn("scope", F.lit(TODO_SCOPE))
        return company.unionByName(pooled).select(
            "scope", "year", F.when(F.col("amounts") > 0, F.col("amount")).cast(SUM5).alias("total_amount"),
            F.when(F.col("profits") > 0, F.col("profit")).cast(SUM5).alias("total_profit"))


def _micros(name: str):
    return F.unix_micros(F.col(name).cast("timestamp"))
