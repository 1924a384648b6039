"""Upserts into tables stored as Parquet snapshots.

Plain Parquet has no ``MERGE``, so a merge computes the new table state (keep
the newest source row per key, replace or insert it into the target) and
writes it as a new snapshot folder; readers switch to the new folder only after
the write has finished, so nobody reads a half-written table, and a rerun
writes an identical snapshot.  The merge is a union plus one shuffle on the key.
"""

from __future__ import annotations

import hashlib
import time
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockpareto.operators.versions import latest_versions


def upsert(target: DataFrame | None, source: DataFrame, keys: Sequence[str],
           order_col: str | None = None) -> DataFrame:
    """New table state: source rows replace target rows of the same key; others are kept.

    When several source rows share a key, the one with the greatest
    ``order_col`` wins; without ``order_col`` the source must hold one row per key.
    Columns follow the source.
    """
    src = source
    if order_col is not None:
        w = Window.partitionBy(*keys).orderBy(F.col(order_col).desc())
        src = src.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r")
    if target is None:
        return src
    kept = target.select(*source.columns).join(src.select(*keys), list(keys), "left_anti")
    return kept.unionByName(src)


class DamagedTableError(RuntimeError):
    """A stored table whose manifest exists but lists no snapshot."""


class SnapshotTable:
    """A table stored as immutable snapshot folders plus an append-only manifest.

    ``write`` materializes a DataFrame into a new folder and only then appends
    one manifest row (version, part, path) with Spark, so the switch to the new
    snapshot happens in a single file commit on any file system Spark writes
    to; readers see the previous snapshot or the new one, never a partial one.
    A table may be split into named parts (for example one per company) that
    are replaced independently; ``read`` returns the newest snapshot of every
    part, or of one part.  Old snapshots are left in place for readers still
    using them.
    """

    MANIFEST_SCHEMA = "version long, part string, path string"
    _last_version = 0

    def __init__(self, spark: SparkSession, root: str, name: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.name = name

    @property
    def _manifest(self) -> str:
        return f"{self.root}/{self.name}/_manifest"

    def part_paths(self, below: int | None = None) -> dict[str, str]:
        """{part: path of its newest snapshot}; empty for a table that was never written.

        With ``below``, the table as it was before that version.

        Only a missing manifest means that.  A manifest that cannot be read, or
        lists nothing, is an error: taking it for an empty table would let the
        next load start from nothing.
        """
        try:
            entries = self.spark.read.schema(self.MANIFEST_SCHEMA).option("mode", "FAILFAST").json(self._manifest)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return {}
        listed = entries.groupBy("part").agg(F.max_by("path", F.when(F.col("version") < (below or 1 << 62), F.col("version")))
                                             .alias("path")).collect()
        if not listed:
            raise DamagedTableError(f"{self._manifest} lists no snapshot")
        return {r["part"]: r["path"] for r in listed if r["path"] is not None}

    def current_paths(self, part: str | None = None, below: int | None = None) -> list[str]:
        """Path of the newest snapshot of each part (or of ``part``)."""
        return sorted({path for name, path in self.part_paths(below).items() if part is None or name == part})

    def read(self, part: str | None = None, below: int | None = None) -> DataFrame | None:
        paths = self.current_paths(part, below)
        if not paths:
            return None
        return self.spark.read.option("mergeSchema", "false").parquet(*paths)

    @staticmethod
    def _next_version() -> int:
        SnapshotTable._last_version = max(time.time_ns(), SnapshotTable._last_version + 1)
        return SnapshotTable._last_version

    def write(self, df: DataFrame, partition_by: Sequence[str] = (), part: str = "", version: int | None = None,
              instead_of: Sequence[str] = ()) -> str:
        """Switch a part to new rows, which also take the place of the parts ``instead_of``.

        Versions are times unless the writer numbers its own, always one or the other.
        """
        version = self._next_version() if version is None else version
        path = f"{self.root}/{self.name}/snapshot={version}-{uuid.uuid4().hex}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        entry = self.spark.createDataFrame([(version, part, path), *[(version, old, None) for old in instead_of]], self.MANIFEST_SCHEMA)
        entry.coalesce(1).write.mode("append").json(self._manifest)
        return path

    def write_parts(self, df: DataFrame, part_col: str, parts: Sequence[str], drop: bool = False,
                    version: int | None = None, all_filled: bool = False) -> str:
        """Replace the named parts at once: one partitioned write, one manifest commit.

        ``parts`` lists the values of ``part_col`` being replaced (a part with no
        rows becomes empty).  Each part's files keep ``part_col`` as a column
        unless ``drop`` is set.  ``all_filled`` tells that the parts are just those
        that have rows, which need not be looked up then.
        """
        data = df.withColumn("_part", F.md5(F.col(part_col)))
        if drop:
            data = data.drop(part_col)
        return self.write_placed(data, parts, version, all_filled)

    def write_placed(self, data: DataFrame, parts: Sequence[str], version: int | None = None, all_filled: bool = False) -> str:
        """``write_parts`` for rows whose column ``_part`` already has the MD5 digest of the part's name."""
        version = self._next_version() if version is None else version
        path = f"{self.root}/{self.name}/snapshot={version}-{uuid.uuid4().hex}"
        data.write.mode("errorifexists").partitionBy("_part").parquet(path, compression="zstd")
        # Folders are named by digest, so a part may have any name.
        folders = {value: hashlib.md5(value.encode()).hexdigest() for value in parts}
        written = set(folders.values()) if all_filled else {
            r["_part"] for r in self.spark.read.schema(data.schema).parquet(path).select("_part").distinct().collect()}
        if unlisted := written - set(folders.values()):
            raise ValueError(f"{len(unlisted)} parts have rows but are not among the parts to replace")
        empty = f"{path}-empty"
        if set(folders.values()) - written:
            self.spark.createDataFrame([], data.drop("_part").schema).write.mode("errorifexists").parquet(empty)
        rows = [(version, value, f"{path}/_part={folder}" if folder in written else empty)
                for value, folder in folders.items()]
        self.spark.createDataFrame(rows, self.MANIFEST_SCHEMA).coalesce(1).write.mode("append").json(self._manifest)
        return path


def upsert_into(table: SnapshotTable, rows: DataFrame, keys: Sequence[str],
                partition_by: Sequence[str] = ()) -> DataFrame:
    """Upsert ``rows`` into a snapshot table by ``keys`` and return the new state."""
    new_state = upsert(table.read(), rows, keys)
    table.write(new_state, partition_by)
    return table.read()


#: Ids of one part.  Ids grow with time, so a night's rows lie in the last parts.
PART_IDS = 1 << 18


def id_part(enterprise: Column, id_: Column) -> Column:
    """Part of a row by its company and the range of its id, which never changes."""
    return F.concat(enterprise, F.lit("__"), F.shiftright(id_.cast("bigint"), PART_IDS.bit_length() - 1).cast("string"))


def _touched(rows: DataFrame, part: Column) -> list[str]:
    return sorted(r[0] for r in rows.select(part).distinct().collect())


def _by_part(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows with the digest of their part, each part in one task, so that it becomes one file.

    Rows dealt out by key would give every task a file in every part, and the number
    of files would grow with the square of the table.
    """
    return _with_part(rows, keys).repartition("_part")


def _with_part(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    return rows.withColumn("_part", F.md5(id_part(*[F.col(k) for k in keys])))


def _id_sets(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The ids of each company as bitmaps of neighbouring ids, which are far smaller than the ids."""
    enterprise, id_ = (F.col(k) for k in keys)
    return (rows.groupBy(enterprise.alias("enterprise"), F.bitmap_bucket_number(id_).alias("bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position(id_)).alias("ids")))


def count_ids(rows: DataFrame, keys: Sequence[str]) -> dict[str, int]:
    """Distinct ids of each company that has rows."""
    counted = _id_sets(rows, keys).groupBy("enterprise").agg(F.sum(F.bitmap_count("ids")).alias("n"))
    return {r["enterprise"]: r["n"] for r in counted.collect()}


def _all_among(stored: DataFrame, rows: DataFrame, keys: Sequence[str]) -> bool:
    """Whether ``rows`` have every key of ``stored``."""
    new = _id_sets(rows, keys).select("enterprise", "bucket", "ids", F.bitmap_count("ids").alias("n"))
    both = new.unionByName(_id_sets(stored, keys).withColumn("n", F.lit(0).cast("long")))
    return both.groupBy("enterprise", "bucket").agg(F.bitmap_count(F.bitmap_or_agg("ids")).alias("all"), F.sum("n").alias("n")).where("all > n").isEmpty()


def merge_versions(table: SnapshotTable, rows: DataFrame, keys: Sequence[str], whole: bool = False) -> None:
    """Merge extract rows into a table split by ``id_part``, reading and rewriting only the parts touched.

    The newest version of a key stays, whichever side it is on.  ``whole`` tells that ``rows`` are
    all that the log holds up to some time.  Stored rows up to that time are then not merged, if each
    of their keys is still in the log.
    """
    if not (touched := _touched(rows, id_part(*[F.col(k) for k in keys]))):
        return
    existing = table.part_paths()
    if old := [existing[name] for name in touched if name in existing]:
        stored = rows.sparkSession.read.schema(rows.schema).parquet(*old)
        newest = "extracted_at"
        if not (whole and stored.agg(F.max(newest)).first()[0] <= rows.agg(F.max(newest)).first()[0] and _all_among(stored, rows, keys)):
            rows = stored.unionByName(rows)
    table.write_placed(latest_versions(_by_part(rows, keys), ["_part", *keys]), touched, all_filled=True)


def upsert_by_id(table: SnapshotTable, rows: DataFrame, keys: Sequence[str], known: DataFrame | None = None,
                 whole: bool = False, in_parts: bool = False) -> None:
    """Insert or replace rows in a table split by ``id_part``; ``rows`` has one row per key.

    ``known`` has the same keys where they are cheaper to read; without it, ``rows`` is read twice.
    ``whole`` tells that ``rows`` are likely to replace all stored ones; if they do, these are not
    merged.  ``in_parts`` tells that ``rows`` come from files of one part each and are still in their tasks.
    """
    known = rows if known is None else known
    if not (touched := _touched(known, id_part(*[F.col(k) for k in keys]))):
        return
    existing = table.part_paths()
    old = [existing[name] for name in touched if name in existing]
    stored = rows.sparkSession.read.schema(rows.schema).parquet(*old) if old else None
    if stored is not None and not (whole and _all_among(stored, known, keys)):
        both = _by_part(stored.withColumn("_new", F.lit(False)).unionByName(rows.withColumn("_new", F.lit(True))), keys)
        placed = latest_versions(both, ["_part", *keys], "_new").drop("_new")
    else:
        placed = _with_part(rows, keys) if in_parts else _by_part(rows, keys)
    table.write_placed(placed, touched, all_filled=True)


#: Batches that are stored side by side before they are merged into one run.
RUNS = 8


def add_batch(table: SnapshotTable, rows: DataFrame, keys: Sequence[str], batch: int) -> None:
    """Add the extract rows of a batch, numbered from 1, to a table that is stored as runs of batches.

    A batch writes its own rows only.  Every eighth merges the runs since the last
    such one, every 64th the merged ones, and so on, so a row is rewritten as often as the
    number of batches has digits to the base ``RUNS``.  A key may have a row in several runs;
    its newest version counts.  A repeated batch starts from the runs before it.
    """
    level = 0
    while batch % RUNS ** (level + 1) == 0:
        level += 1
    name = f"{level}.{batch // RUNS ** level % RUNS}"
    existing = table.part_paths(batch)
    merged = sorted(part for part in existing if part == name or int(part.split(".")[0]) < level)
    if merged:
        old = rows.sparkSession.read.schema(rows.schema).parquet(*[existing[part] for part in merged])
        rows = latest_versions(old.unionByName(rows), keys)
    table.write(rows, part=name, version=batch, instead_of=[part for part in merged if part != name])
