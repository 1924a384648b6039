"""From raw documents to training sequences, stage by stage.

Each stage takes ``(spark, docs, data_dir)`` and returns a table that is written
before the next stage reads it.  All but the last return the columns they got.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpareto.llm import jobs
from stockpareto.llm.credential_links import redact_credentials
from stockpareto.llm.positional_index import drop_contaminated
from stockpareto.llm.quality_ledger import keep_passing
from stockpareto.llm.simhash import drop_near_duplicates
from stockpareto.session import materialize


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that meet every rule of the current quality policy."""
    return keep_passing(docs, "v1")


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of every group of near duplicates."""
    return drop_near_duplicates(docs, shingle=4, radius=4)


def decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return drop_contaminated(docs, spark.read.parquet(f"{data_dir.rstrip('/')}/benchmark.parquet"), window=10)


def secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with credentials masked; the column of character counts follows the new texts."""
    masked = redact_credentials(docs)
    return masked.withColumns({c: F.length("text").cast(kind) for c, kind in docs.dtypes if c == "n_chars"})


def packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sequences of power-of-two lengths, one document in each."""
    return jobs.sequences(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("secrets", secrets),
    ("packing", packing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a data folder."""
    docs = spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
