"""Spark session defaults and the shared checkpoint folder.

The jobs are plain DataFrame plans; the settings below only make the physical
plan adaptive (AQE coalesces small shuffles, splits skewed join partitions and
turns joins into broadcasts when a side proves small at run time) and pin the
session time zone to UTC, the zone every stored timestamp is in.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "stockpareto",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's defaults."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """Shared folder for checkpoints and written intermediate tables.

    The cluster names it in ``spark.checkpoint.dir``.  Only a local-mode session
    without that setting (a test or a laptop run) gets a fresh folder of its own.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        configured = tempfile.mkdtemp(prefix="stockpareto-ckpt-")
        spark.conf.set("spark.checkpoint.dir", configured)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(configured)
    return configured


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new path for this run's output, under one folder per application in the shared checkpoint folder.

    Nothing is created here: Spark makes the folder on whatever file system the
    path names.  When the application has ended, its folder can be removed as a whole.
    """
    return f"{checkpoint_dir(spark).rstrip('/')}/{spark.sparkContext.applicationId}/{name}-{uuid.uuid4().hex}"


def materialize(df, name: str = "stage", sort_within: tuple[str, ...] = ()):
    """Write an intermediate result as Parquet under the shared checkpoint folder and read it back.

    Used at natural table boundaries (monthly facts, product table, group-year
    values) so later plans read a small stored table instead of re-deriving
    it: the plan is computed once, lineage is cut, a lost executor re-reads the
    files instead of re-running the extracts, and the stored table carries
    exact size statistics for the join planner.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    if sort_within:
        # A local sort (no shuffle) gives each file tight min/max statistics on
        # these columns, so later range filters skip row groups.
        df = df.sortWithinPartitions(*sort_within)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
