"""The uploaded code-to-catalog file: read, validate, clean and store.

Every column is read as text, so numeric-looking codes keep their leading
zeros.  A missing, unreadable or headerless file is rejected before anything
is written, so the stored mapping stays as it was.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from stockpareto.operators.merge import SnapshotTable
from stockpareto.plans.catalog import CatalogFileError, catalog_columns, clean_mapping
from stockpareto.session import scratch_path
from stockpareto.sources.workbook import WorkbookError, read_workbook


def read_upload(spark: SparkSession, path: str) -> DataFrame:
    """Read an uploaded mapping: an Excel workbook, CSV with a header row, JSON lines, or Parquet (a file or a table folder)."""
    name = path.lower().rstrip("/").rpartition("/")[2]
    try:
        if name.endswith(".xlsx"):
            df = read_workbook(spark, path)
        elif name.endswith(".xls"):
            raise CatalogFileError(f"{path} is a workbook of the old binary form; save it as .xlsx")
        elif name.endswith(".csv"):
            df = spark.read.option("header", True).option("inferSchema", False).csv(path)
        elif name.endswith(".json"):
            df = spark.read.json(path)
        elif name.endswith(".parquet") or "." not in name:
            df = spark.read.parquet(path)
        else:
            raise CatalogFileError(f"{path} is of no kind that can be uploaded")
        return catalog_columns(df)
    except (PySparkException, WorkbookError) as error:
        raise CatalogFileError(f"unreadable upload {path}: {error}") from error


def catalog_store(spark: SparkSession, root: str) -> SnapshotTable:
    """Where the uploaded mapping is kept; the nightly run under the same root reads it there."""
    return SnapshotTable(spark, root, "catalog_codes")


def store_mapping(spark: SparkSession, upload: DataFrame, store_root: str | None = None) -> DataFrame:
    """Replace the stored mapping with the cleaned upload and return the stored rows."""
    table = catalog_store(spark, store_root or scratch_path(spark, "catalogs"))
    table.write(clean_mapping(upload))
    return table.read()


def take_uploads(spark: SparkSession, paths: Sequence[str], store_root: str) -> dict[str, str]:
    """Store uploads one after another, each replacing the mapping before it.

    Returns {path: reason} of those rejected, which change nothing.
    """
    rejected = {}
    for path in paths:
        try:
            store_mapping(spark, read_upload(spark, path), store_root)
        except CatalogFileError as error:
            rejected[path] = str(error)
    return rejected
