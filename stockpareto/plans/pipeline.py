"""Nightly jobs: incremental sync of one company and the full rebuild.

The warehouse keeps, per versioned landing table, the newest extract row of
every key it has read, and the warehouse tables derived from them with the
full-load rules (``plans.warehouse``): dimensions, catalog names, products,
document headers and lines (``ExtractStore``).  Extracts, headers and lines are
split by company and range of ids, so a refresh rewrites only the ranges it
touches.  A full load of whole tables goes into the same tables through the same
functions.  Every stored table is written as a new snapshot and switched
atomically; rerunning a load merges the same rows again (newest version wins) and
logs nothing twice, so a rerun after a crash gives the same state.
"""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from collections.abc import Callable, Collection
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property, partial, reduce
from operator import or_
from typing import TypeVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpareto.functions.expressions import ntz
from stockpareto.operators.joins import only_known
from stockpareto.operators.keys import assign_ids
from stockpareto.operators.merge import SnapshotTable, count_ids, merge_versions, upsert, upsert_by_id
from stockpareto.operators.versions import latest_versions, versions_up_to
from stockpareto.plans import catalog as cat
from stockpareto.plans import product_abc as pabc
from stockpareto.plans.analysis_abc import GroupAnalysis
from stockpareto.plans.reports import registered_company
from stockpareto.plans.sync import LOOKBACK
from stockpareto.plans.warehouse import (Warehouse, dimension_rows, header_core, header_line_quantities, line_table,
                                         movement_table, product_table)
from stockpareto.session import materialize
from stockpareto.sources.catalog_file import catalog_store
from stockpareto.sources.erp import SCHEMAS, VERSION_KEYS, SourceTables

T = TypeVar("T")
LOG_TABLE = {"producto": "product", "movimiento": "movements", "movimientodetalle": "movements_detail"}


DIMENSIONS = ("family", "subfamily", "brand")
KEY = ["enterprise", "id_admin"]


class ExtractStore:
    """Newest extract row per key of the versioned landing tables, the load log and the warehouse tables."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.warehouse = {t: SnapshotTable(spark, root, t)
                          for t in (*DIMENSIONS, "catalog", "product", "movements", "movements_detail")}
        self.uploads = catalog_store(spark, root)
        self.tables = {t: SnapshotTable(spark, root, f"extract_{t}") for t in LOG_TABLE}
        self.log = SnapshotTable(spark, root, "table_update")
        self.ids = SnapshotTable(spark, root, "warehouse_ids")

    def read(self, table: str, companies: str | Collection[str] | None = None) -> DataFrame | None:
        """Stored extract rows of ``table``, of every company or of one or some."""
        return self._rows(self.tables[table], companies)

    def stored(self, table: str, companies: str | Collection[str] | None = None) -> DataFrame | None:
        """Stored rows of a warehouse table, of every company or of one or some."""
        return self._rows(self.warehouse[table], companies)

    def _rows(self, table: SnapshotTable, companies: str | Collection[str] | None) -> DataFrame | None:
        if companies is None:
            return table.read()
        companies = [companies] if isinstance(companies, str) else companies
        paths = sorted({path for name, path in table.part_paths().items() if name in companies or name.rpartition("__")[0] in companies})
        return self.spark.read.parquet(*paths).where(F.col("enterprise").isin(*companies)) if paths else None

    def mapping(self, base: SourceTables) -> DataFrame:
        """The code-to-catalog mapping in force: the stored upload, else the one among the landing tables."""
        stored = self.uploads.read()
        return base.catalog_codes if stored is None else stored

    def sources(self, base: SourceTables) -> SourceTables:
        """Landing tables where the versioned ones are the stored extracts."""
        frames = {t: (self.read(t) if self.read(t) is not None
                      else self.spark.createDataFrame([], SCHEMAS[t])) for t in LOG_TABLE}
        log = self.log.read()
        if log is not None:
            frames["table_update"] = log
        return base.override(**frames)

    # -- writes of the warehouse tables, shared by every kind of load ------------

    def put_dimension(self, kind: str, rows: DataFrame) -> None:
        """Insert new rows of ``family``, ``subfamily`` or ``brand`` and rename known ones."""
        table = self.warehouse[kind]
        table.write(upsert(table.read(), rows.select(*KEY, "name"), KEY))

    def put_catalog_names(self, mapping: DataFrame) -> int:
        """Insert the names that are not yet present; their number."""
        names = self.warehouse["catalog"]
        known = names.read()
        if known is None:
            known = self.spark.createDataFrame([], "name string")
        listed = materialize(cat.insert_catalog_names(known, mapping), "catalog-names")
        if added := listed.count() - known.count():
            names.write(listed)
        return added

    def put_products(self, products: DataFrame, mapping: DataFrame) -> None:
        """Replace the products of each company among the rows, which hold all of its products, and link their catalogs."""
        links = cat.product_catalogs(products, mapping).select(*KEY, "catalog")
        linked = materialize(products.join(links, KEY), "linked-products")
        if companies := [r[0] for r in linked.select("enterprise").distinct().collect()]:
            self.warehouse["product"].write_parts(linked, "enterprise", companies, all_filled=True)

    def put_documents(self, table: str, rows: DataFrame, keys: DataFrame | None = None, whole: bool = False, in_parts: bool = False) -> None:
        """Insert or replace rows of the header table ``movements`` or the line table ``movements_detail``.

        With ``keys``, the company and id of each row as another table has them, rows are
        derived once, as they are written; else they are stored in between.  For ``whole`` and
        ``in_parts`` see ``upsert_by_id``.
        """
        upsert_by_id(self.warehouse[table], materialize(rows, table) if keys is None else rows, KEY, keys, whole, in_parts)

    def number_keys(self, as_of: dt.datetime) -> None:
        """Give every dimension, catalog, product and header without one a permanent id, gapless within its table."""
        found = []
        for name in (*DIMENSIONS, "catalog", "product", "movements"):
            if (rows := self.warehouse[name].read()) is not None:
                company, key = (F.lit(None).cast("string"), "name") if name == "catalog" else (F.col("enterprise"), "id_admin")
                found.append(rows.select(F.lit(name).alias("table_name"), company.alias("enterprise"), F.col(key).cast("string").alias("source_key")))
        if found:
            assign_ids(self.ids, reduce(DataFrame.unionByName, found), "table_name", as_of)


def result_table(spark: SparkSession, root: str, name: str) -> SnapshotTable:
    """The stored results ``product_abc`` or ``analysis_abc``: company and pooled rows together, told apart by ``scope``."""
    return SnapshotTable(spark, f"{root}/results", name)


def _seed(store: ExtractStore, seen: SourceTables, companies: Collection[str]) -> None:
    """Start the extracts of companies that have none from what past loads saw: rows extracted up to each one's last load."""
    log = seen.table_update
    for table, log_name in LOG_TABLE.items():
        stored = {name.rpartition("__")[0] for name in store.tables[table].part_paths()}
        if not (new := [company for company in companies if company not in stored]):
            continue
        since = (log.where((F.col("table_name") == log_name) & F.col("enterprise").isin(*new))
                    .groupBy("enterprise").agg(F.max("created_at").alias("_since")))
        rows = (getattr(seen, table).join(F.broadcast(since), ["enterprise"], "inner")
                .where(F.col("extracted_at") <= F.col("_since")).drop("_since"))
        merge_versions(store.tables[table], rows, VERSION_KEYS[table])


def _last_loads(log: DataFrame, companies: Collection[str]) -> dict[str, dict[str, dt.datetime | None]]:
    """Per logged table, the time of each company's last load; None for a company without one."""
    rows = (log.where(F.col("enterprise").isin(*companies)).groupBy("table_name", "enterprise")
               .agg(F.max("created_at").alias("since")).collect())
    found = {(r["table_name"], r["enterprise"]): r["since"] for r in rows}
    return {t: {company: found.get((t, company)) for company in companies} for t in LOG_TABLE.values()}


def _later(columns: Collection[str], since: dict[str, dt.datetime | None], lookback: dt.timedelta = dt.timedelta(0)) -> Column:
    """Whether one of the times in ``columns`` is after the row's company was last loaded; true for a company that never was."""
    loaded = defaultdict(list)
    for company, time in since.items():
        loaded[time].append(company)
    return reduce(or_, [F.col("enterprise").isin(*companies) & (F.lit(True) if time is None else
                                                                reduce(or_, [F.col(c) > ntz(time - lookback) for c in columns]))
                        for time, companies in loaded.items()])


def _current_among(candidates: DataFrame, versions: DataFrame, keys: list[str]) -> DataFrame:
    """The candidate rows that are their key's newest version.

    ``candidates`` are wide rows picked by a filter, ``versions`` the whole log, of
    which only keys and extraction times are read.
    """
    newest = (versions.select(*keys, "extracted_at").join(candidates.select(*keys).distinct(), keys, "left_semi")
              .groupBy(*keys).agg(F.max("extracted_at").alias("extracted_at")))
    return latest_versions(candidates, keys).join(newest, [*keys, "extracted_at"], "left_semi")


def read_changes(own: SourceTables, since: dict[str, dict[str, dt.datetime | None]]) -> dict[str, DataFrame]:
    """The rows that an incremental load reads from each versioned table, given each company's last loads.

    Date limits reach the scans, so a nightly load reads recent lines and no history.
    """
    prod = (latest_versions(own.producto, VERSION_KEYS["producto"]).where(F.col("creado").isNotNull())
            .where(_later(["creado", "modificado"], since["product"])))
    ledger = own.poliza.where(_later(["fecha"], since["movements"], LOOKBACK))
    lines = _current_among(own.movimientodetalle.where(_later(["fecha"], since["movements_detail"], LOOKBACK)), own.movimientodetalle,
                           VERSION_KEYS["movimientodetalle"])
    return {"producto": prod, "movimiento": latest_versions(own.movimiento.join(_entries(ledger), VERSION_KEYS["movimiento"], "left_semi"), VERSION_KEYS["movimiento"]),
            "movimientodetalle": lines}


def _entries(ledger: DataFrame) -> DataFrame:
    return ledger.select("enterprise", F.col("id").alias("poliza_ptr_id"))


def read_all(own: SourceTables) -> dict[str, DataFrame]:
    """The rows that a full load reads: current products with a creation time, and every version of headers and lines."""
    return {"producto": latest_versions(own.producto, VERSION_KEYS["producto"]).where(F.col("creado").isNotNull()),
            "movimiento": only_known(own.movimiento, _entries(own.poliza), VERSION_KEYS["movimiento"]), "movimientodetalle": own.movimientodetalle}


def append_log(log: SnapshotTable, entries: DataFrame, start: DataFrame | None = None) -> None:
    """Add load-log entries; one already logged for its company, table and time is left as it is.

    ``start`` holds the entries that a log begins with.
    """
    stored = log.read()
    old = start if stored is None else stored
    new = entries.join(old, ["enterprise", "table_name", "created_at"], "left_anti").select(*old.columns)
    if stored is None or not new.isEmpty():
        log.write(old.unionByName(new))


def write_warehouse(store: ExtractStore, own: SourceTables, companies: Collection[str]) -> dict[str, int]:
    """Bring the companies' dimensions, catalog names and products with their catalogs up to date.

    ``own`` has their landing rows.  The catalogs follow the uploaded mapping
    that is stored, else the given one.  Returns the rows written per table.
    """
    dimensions = dimension_rows(own.linea, own.sublinea, own.productomarca).where(F.col("enterprise").isin(*companies))
    mapping, extracts = store.mapping(own), store.read("producto", companies)

    def dimension(kind: str) -> int:
        rows = materialize(dimensions.where(F.col("kind") == kind), kind)
        if n := rows.count():
            store.put_dimension(kind, rows)
        return n

    def products() -> int:
        if extracts is not None:
            store.put_products(product_table(extracts, own.linea, own.sublinea, own.productomarca)[0], mapping)
        return 0

    steps = {kind: partial(dimension, kind) for kind in DIMENSIONS} | {"catalog": partial(store.put_catalog_names, mapping), "product": products}
    return {name: n for name, n in zip(steps, at_once(*steps.values()), strict=True) if n}


def at_once(*steps: Callable[[], T]) -> list[T]:
    """Results of steps that do not depend on each other; their Spark jobs share the cluster."""
    with ThreadPoolExecutor(len(steps)) as pool:
        return [f.result() for f in [pool.submit(step) for step in steps]]


def _or_empty(store: ExtractStore, found: DataFrame | None, schema) -> DataFrame:
    return store.spark.createDataFrame([], schema) if found is None else found


def write_all_documents(store: ExtractStore, own: SourceTables, companies: Collection[str]) -> None:
    """Derive every header and line of the companies from the stored extracts.

    Stored lines are split by company and id as the line table is, so they are written where they are read.
    """
    heads, lines = (_or_empty(store, store.read(t, companies), SCHEMAS[t]) for t in ("movimiento", "movimientodetalle"))
    heads = only_known(heads, _entries(own.poliza), VERSION_KEYS["movimiento"])
    store.put_documents("movements", movement_table(header_core(heads, own.poliza), own.moneda, header_line_quantities(lines)),
                        heads.select("enterprise", F.col("poliza_ptr_id").alias("id_admin")), whole=True)
    found, products = (_or_empty(store, store.stored(t, companies), "enterprise string, id_admin long") for t in ("movements", "product"))
    rows, in_parts = line_table(lines, found, products, own.um)
    store.put_documents("movements_detail", rows, lines.select("enterprise", F.col("id").alias("id_admin")), whole=True, in_parts=in_parts)


def write_documents(store: ExtractStore, own: SourceTables, companies: Collection[str], read: dict[str, DataFrame],
                    known: DataFrame | None) -> None:
    """Bring the header and line tables of companies that have some up to date with the rows that a load has read.

    Headers are derived again if they or any of their lines were read, and lines if they
    were read or if their header or product became known or unknown.  ``known`` are
    the products stored before the load.  Names of currencies and units are those of the day
    a document was written.
    """
    def among(table: DataFrame, keys: DataFrame, column: str) -> DataFrame:
        return table.join(keys.toDF("enterprise", column), ["enterprise", column], "left_semi")

    read = {table: rows.where(F.col("enterprise").isin(*companies)) for table, rows in read.items()}
    heads, lines = (_or_empty(store, store.read(t, companies), SCHEMAS[t]) for t in ("movimiento", "movimientodetalle"))
    keys = "enterprise string, id_admin long"
    products, known = (_or_empty(store, found, keys).select(*KEY) for found in (store.stored("product", companies), known))
    known = known.where(F.col("enterprise").isin(*companies))
    old_heads, old_lines = store.stored("movements", companies), store.stored("movements_detail", companies)
    read_heads = read["movimiento"].select("enterprise", "poliza_ptr_id")
    read_lines = read["movimientodetalle"].select("enterprise", "id")
    left = among(_or_empty(store, old_lines, f"{keys}, movement_id long"), read_lines, "id_admin").select("enterprise", "movement_id")
    touched = materialize(reduce(DataFrame.union, [read_heads, read["movimientodetalle"].select("enterprise", "movimiento_id"), left])
                          .where("poliza_ptr_id IS NOT NULL").distinct(), "touched-headers")
    new_heads = read_heads.toDF(*KEY).join(old_heads, KEY, "left_anti")
    other_products = products.join(known, KEY, "left_anti").union(known.join(products, KEY, "left_anti"))
    again = [read_lines, among(lines, new_heads, "movimiento_id").select("enterprise", "id"),
             among(lines, other_products, "producto_id").select("enterprise", "id")]
    heads, quantified = among(heads, touched, "poliza_ptr_id"), among(lines, touched, "movimiento_id")
    lines = materialize(among(lines, reduce(DataFrame.union, again).distinct(), "id"), "touched-lines")
    store.put_documents("movements", movement_table(header_core(heads, own.poliza), own.moneda, header_line_quantities(quantified)))
    store.put_documents("movements_detail", line_table(lines, _or_empty(store, store.stored("movements", companies), keys), products, own.um)[0],
                        lines.select("enterprise", F.col("id").alias("id_admin")))


def refresh_tenant(spark: SparkSession, base: SourceTables, store: ExtractStore, company: str | None,
                   update_all: bool, as_of: dt.datetime) -> DataFrame:
    """Sync one company into the store; return (table_name, rows_written) per touched table."""
    scope = registered_company(base.tenants, company)
    counts = refresh_companies(spark, base, store, [scope], update_all, as_of) if scope is not None else {}
    return spark.createDataFrame([(t, int(n)) for t, n in counts.items()], "table_name string, rows_written bigint")


def refresh_companies(spark: SparkSession, base: SourceTables, store: ExtractStore, companies: Collection[str],
                      update_all: bool, as_of: dt.datetime) -> dict[str, int]:
    """Sync companies, given by schema name, into the store together; rows written per touched table.

    Each source table is read once for all of them.  A full load reads every row, so it
    does not start from what past loads saw.
    """
    seen = base.override(**{t: versions_up_to(getattr(base, t), as_of) for t in LOG_TABLE})
    if not update_all:
        _seed(store, seen, companies)
    if not store.log.current_paths():
        store.log.write(seen.table_update)
    # Only the companies' rows are read: the filter reaches the Parquet scans.
    own = seen.override(**{t: getattr(seen, t).where(F.col("enterprise").isin(*companies)) for t in (*LOG_TABLE, "poliza")})

    def merge(table: str, rows: DataFrame) -> tuple[DataFrame, dict[str, int]]:
        keys = VERSION_KEYS[table]
        if not update_all:
            rows = materialize(rows, f"read-{table}")
        merge_versions(store.tables[table], rows, keys, whole=update_all)
        return rows, count_ids(rows, keys)

    changes = read_all(own) if update_all else read_changes(own, _last_loads(store.log.read(), companies))
    read, counted = {}, {}
    for table, (rows, n) in zip(changes, at_once(*[partial(merge, *change) for change in changes.items()]), strict=True):
        read[table], counted[LOG_TABLE[table]] = rows, n
    known = store.stored("product", companies)
    counts = {t: sum(n.values()) for t, n in counted.items()} | write_warehouse(store, own, companies)
    written = set() if update_all else {name.rpartition("__")[0] for name in store.warehouse["movements"].part_paths()}
    if whole := [company for company in companies if company not in written]:
        write_all_documents(store, own, whole)
    if changed := [company for company in companies if company in written]:
        write_documents(store, own, changed, read, known)
    if entries := [(company, t, as_of, n) for t, found in counted.items() for company, n in sorted(found.items())]:
        append_log(store.log, spark.createDataFrame(entries, SCHEMAS["table_update"]))
    return counts


class SyncedWarehouse(Warehouse):
    """A warehouse over the extracts of a store, which hold just the newest version of every key."""

    @property
    def producto_current(self) -> DataFrame:
        return self.src.producto

    @property
    def movimiento_current(self) -> DataFrame:
        return self.src.movimiento

    @property
    def lines_current(self) -> DataFrame:
        return self.src.movimientodetalle


class StoredWarehouse(Warehouse):
    """What reports need of a warehouse, read from the tables that a night stored."""

    def __init__(self, store: ExtractStore, src: SourceTables):
        super().__init__(src)
        self.store = store

    @cached_property
    def _linked(self) -> DataFrame:
        return self.store.stored("product")

    @cached_property
    def product(self) -> DataFrame:
        return self._linked.drop("catalog")

    @cached_property
    def links(self) -> DataFrame:
        return self._linked.select(*KEY, "code", "catalog")

    @cached_property
    def dimensions(self) -> DataFrame:
        return reduce(DataFrame.unionByName, [self.store.stored(kind).select(F.lit(kind).alias("kind"), *KEY, "name") for kind in DIMENSIONS])

    @cached_property
    def headers(self) -> DataFrame:
        return self.store.stored("movements").select(
            "enterprise", F.col("id_admin").alias("poliza_ptr_id"), "movement_date", F.col("movement_type").alias("tipo_movimiento"),
            F.col("canceled").alias("cancelado"))

    @property
    def monthly_sales(self) -> None:
        return None

    @cached_property
    def lines_current(self) -> DataFrame:
        return self.store.stored("movements_detail").select(
            "enterprise", F.col("movement_id").alias("movimiento_id"), F.col("product_id").alias("producto_id"),
            F.col("movement_detail_date").alias("fecha"), F.col("quantity").alias("cantidad"), F.col("amount").alias("importe"),
            F.col("cost_of_sale").alias("costo_venta"))


def registered_companies(tenants: DataFrame) -> list[str]:
    return [r["schema_name"] for r in tenants.select("schema_name").distinct().orderBy("schema_name").collect()]


def load_companies(spark: SparkSession, base: SourceTables, store: ExtractStore, as_of: dt.datetime, update_all: bool = False) -> None:
    """One night's load: clear the catalog names, sync every registered company and give new keys their ids."""
    store.warehouse["catalog"].write(spark.createDataFrame([], "name string"))
    if companies := registered_companies(base.tenants):
        refresh_companies(spark, base, store, companies, update_all, as_of)
    store.number_keys(as_of)


def full_rebuild(spark: SparkSession, base: SourceTables, root: str, as_of: dt.datetime,
                 update_all: bool = False) -> DataFrame:
    """Sync every registered company, recompute all classes and switch the result tables.

    With ``update_all`` every company is reloaded in full, which also repairs what
    incremental loads have missed.

    Result rows are stamped ``last_update = as_of``.  Each result table is
    written as a new snapshot and switched only when complete, so readers see
    either the previous results or the new ones.  Output: rows written per
    result table and scope.
    """
    store = ExtractStore(spark, f"{root}/warehouse")
    load_companies(spark, base, store, as_of, update_all)
    seen = base.override(**{t: versions_up_to(getattr(base, t), as_of) for t in LOG_TABLE})
    wh = SyncedWarehouse(store.sources(seen))
    return write_results(wh, GroupAnalysis(wh, store.mapping(seen)), spark, root, as_of)


def write_results(wh: Warehouse, ga: GroupAnalysis, spark: SparkSession, root: str, as_of: dt.datetime) -> DataFrame:
    """Replace both result tables with the classes of a warehouse; rows written per table and scope."""
    products = pabc.product_abc(wh).withColumn("scope", F.col("enterprise")).unionByName(pabc.product_abc_pooled(wh))
    groups = ga.analysis_abc(as_of).withColumn("scope", F.col("enterprise")).unionByName(ga.analysis_abc(as_of, pooled=True))
    out = []
    for name, rows in (("product_abc", products), ("analysis_abc", groups)):
        table = result_table(spark, root, name)
        table.write(pabc.stamped(rows, as_of))
        out.append(table.read().groupBy("scope").count().select(
            F.lit(name).alias("result_table"), "scope", F.col("count").alias("rows_written")))
    return out[0].unionByName(out[1])


def full_reload_repairs(spark: SparkSession, base: SourceTables, root: str, as_of: dt.datetime) -> DataFrame:
    """What a full reload of every company corrects after the nightly incremental load, and leaves in the store.

    Rows: table_name, enterprise, id and the problem, ``missing`` or ``outdated``.
    """
    store = ExtractStore(spark, root)
    companies = registered_companies(base.tenants)
    refresh_companies(spark, base, store, companies, False, as_of)
    before = {table: store.read(table) for table in LOG_TABLE}
    refresh_companies(spark, base, store, companies, True, as_of)
    found = []
    for table, keys in VERSION_KEYS.items():
        content = F.struct(*[c for c in SCHEMAS[table].fieldNames() if c not in (*keys, "extracted_at")])
        old = before[table].select(*keys, content.alias("old"), F.lit(True).alias("known"))
        rows = store.read(table).select(*keys, content.alias("new")).join(old, keys, "left")
        problem = F.when(F.col("known").isNull(), "missing").when(~F.col("new").eqNullSafe(F.col("old")), "outdated")
        found.append(rows.select(F.lit(LOG_TABLE[table]).alias("table_name"), "enterprise", F.col(keys[1]).cast("bigint").alias("id"),
                                 problem.alias("problem")).where(F.col("problem").isNotNull()))
    return found[0].unionByName(found[1]).unionByName(found[2])


def apply_upload(wh: Warehouse, store: ExtractStore, upload: DataFrame) -> DataFrame:
    """Replace the stored mapping with an upload and link all products anew; the products whose catalog changes.

    Columns: enterprise, product_id, code, old_catalog and new_catalog.  The new names and
    links are stored.
    """
    old = cat.product_catalogs(wh.product, store.mapping(wh.src)).withColumnRenamed("catalog", "old_catalog")
    old = materialize(old, "old-links")
    store.uploads.write(cat.clean_mapping(upload))
    mapping = store.mapping(wh.src)
    store.warehouse["catalog"].write(cat.catalog_names(mapping))
    store.put_products(wh.product, mapping)
    links = store.warehouse["product"].read()
    return (old.join(links.select("enterprise", "id_admin", F.col("catalog").alias("new_catalog")), ["enterprise", "id_admin"])
            .where(~F.col("old_catalog").eqNullSafe(F.col("new_catalog")))
            .select("enterprise", F.col("id_admin").alias("product_id"), "code", "old_catalog", "new_catalog"))
