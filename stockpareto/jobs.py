"""Entry points taking (spark, data_dir, ...parameters) and returning a DataFrame.

``data_dir`` is a folder holding the landing tables as ``<table>.parquet``.
Each function builds its plan from the extracts; nothing is collected to the
driver except where a job's purpose is a side effect (a load, a rebuild, a
stream), and those report small per-table counts.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpareto.functions.expressions import SUM5, as_date, as_timestamp, ntz, payment_method_label
from stockpareto.operators.merge import SnapshotTable, upsert_into
from stockpareto.operators.versions import versions_up_to
from stockpareto.plans import analysis_abc as analysis
from stockpareto.plans import catalog as cat
from stockpareto.plans import changed_years, facts, forecast, insights, pipeline, purchasing, reports, restatement, sync
from stockpareto.plans import product_abc as pabc
from stockpareto.plans.warehouse import Warehouse
from stockpareto.session import materialize, scratch_path
from stockpareto.sources.catalog_file import read_upload, store_mapping
from stockpareto.sources.erp import SourceTables, table_path
from stockpareto.sources.sinks import write_json

DEFAULT_AS_OF = dt.datetime(2024, 7, 15)
DEFAULT_PREV_AS_OF = dt.datetime(2024, 7, 1)


def warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """The warehouse of an extract folder, shared by the jobs of one session."""
    return Warehouse.shared(spark, data_dir)


def product_abc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pareto classes of each company's products per year, by sales and by profit."""
    wh = warehouse(spark, data_dir)
    return wh.memo("product_abc", lambda: materialize(pabc.product_abc(wh), "product_abc"))


def _groups(spark: SparkSession, data_dir: str):
    wh = warehouse(spark, data_dir)
    return wh.memo("groups", lambda: analysis.GroupAnalysis(wh))


def analysis_abc(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Per company, group and year: sales, monthly flow and stock, inventory KPIs and classes."""
    return _group_result(spark, data_dir, _as_ts(as_of), pooled=False)


def _group_result(spark: SparkSession, data_dir: str, as_of: dt.datetime, pooled: bool) -> DataFrame:
    """Group classes of the companies or of the pooled scope, stored once per warehouse and as_of."""
    ga = _groups(spark, data_dir)
    name = "analysis_abc_pooled" if pooled else "analysis_abc"
    return ga.wh.memo((name, as_of), lambda: materialize(ga.analysis_abc(as_of, pooled=pooled), name))


def _as_ts(value) -> dt.datetime:
    return as_timestamp(value)


def _warehouse_as_extracted(spark: SparkSession, data_dir: str, cutoff: dt.datetime) -> Warehouse:
    """The warehouse as a load at ``cutoff`` saw it: later extraction batches are unseen."""
    src = SourceTables(spark, data_dir)
    seen = src.override(**{t: versions_up_to(getattr(src, t), cutoff)
                           for t in ("producto", "movimiento", "movimientodetalle")})
    return Warehouse(seen)


# -- product classes ------------------------------------------------------------

def product_abc_pooled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product classes per year ranked over all companies together (scope 'TODO')."""
    wh = warehouse(spark, data_dir)
    return wh.memo("product_abc_pooled", lambda: materialize(pabc.product_abc_pooled(wh), "product_abc_pooled"))


def product_abc_sales_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product classes where amounts count only uncanceled sales, like the totals."""
    return pabc.product_abc(warehouse(spark, data_dir), sales_only=True)


def product_abc_rank_each_measure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product classes with profit shares accumulated in profit order."""
    return pabc.product_abc_rank_each_measure(warehouse(spark, data_dir))


def _upsert_results(table: SnapshotTable, rows: DataFrame, keys: list[str]) -> None:
    upsert_into(table, rows, ["scope", *keys])


def _company_scope(rows: DataFrame) -> DataFrame:
    return rows.withColumn("scope", F.col("enterprise"))


PRODUCT_YEAR = ["enterprise", "product_id", "year"]


def product_abc_incremental(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                            prev_as_of=DEFAULT_PREV_AS_OF, results_root: str | None = None) -> DataFrame:
    """Product result rows a nightly run writes when results from ``prev_as_of`` are stored.

    The rows are upserted into the product result table under ``results_root``, the
    one that ``full_rebuild`` writes (started from the ``prev_as_of`` results when it
    does not exist yet), and returned.
    """
    as_of, prev_as_of = _as_ts(as_of), _as_ts(prev_as_of)
    table = pipeline.result_table(spark, results_root or scratch_path(spark, "nightly"), "product_abc")
    if table.read() is None:
        table.write(_company_scope(pabc.stamped(pabc.product_abc(_warehouse_as_extracted(spark, data_dir, prev_as_of)), prev_as_of)))
    stored = table.read().where(F.col("scope") == F.col("enterprise"))
    written = materialize(changed_years.due_product_rows(warehouse(spark, data_dir), stored, as_of), "product_rows_written")
    _upsert_results(table, _company_scope(written), PRODUCT_YEAR)
    return written


def nightly_results_table(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, prev_as_of=DEFAULT_PREV_AS_OF,
                          results_root: str | None = None) -> DataFrame:
    """The stored product results after a rebuild at ``prev_as_of`` and an incremental run at ``as_of``.

    Company and pooled rows share one table.  The second night upserts what it writes
    and clears nothing; the group results are kept in the same way.
    """
    as_of, prev_as_of = _as_ts(as_of), _as_ts(prev_as_of)
    root = results_root or scratch_path(spark, "nightly")
    products, groups = (pipeline.result_table(spark, root, name) for name in ("product_abc", "analysis_abc"))
    if products.read() is None:
        before = _warehouse_as_extracted(spark, data_dir, prev_as_of)
        pipeline.write_results(before, analysis.GroupAnalysis(before), spark, root, prev_as_of)
    # The pooled classes need the facts of all years, so they are there for the changed ones too.
    _ = warehouse(spark, data_dir).facts
    product_abc_incremental(spark, data_dir, as_of, prev_as_of, root)
    _upsert_results(products, pabc.stamped(product_abc_pooled(spark, data_dir), as_of), PRODUCT_YEAR)
    analysis_abc_incremental(spark, data_dir, as_of, prev_as_of, root)
    _upsert_results(groups, pabc.stamped(analysis_abc_pooled(spark, data_dir, as_of), as_of), analysis.GROUP_YEAR)
    return products.read().select("scope", *PRODUCT_YEAR, *pabc.RESULT_COLUMNS, "last_update")


def nightly_class_changes(spark: SparkSession, data_dir: str, prev_as_of=DEFAULT_PREV_AS_OF) -> DataFrame:
    """Products whose sales or profit class changed since an earlier night, and whether their own sales did."""
    prev = _as_ts(prev_as_of)
    return changed_years.nightly_class_changes(_warehouse_as_extracted(spark, data_dir, prev), warehouse(spark, data_dir), prev)


def abc_class_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-over-year change of each product's sales and profit class."""
    return pabc.class_migration(product_abc(spark, data_dir))


def yearly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uncanceled sales and profit per company and pooled per year (the Pareto denominators)."""
    return pabc.yearly_totals(warehouse(spark, data_dir))


def product_year_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amount, profit and quantity of every product in every active year since its creation."""
    return pabc.product_year_sales(warehouse(spark, data_dir)).select(
        "enterprise", "product_id", F.col("year").cast("int"),
        *[F.col(c).cast(SUM5).alias(c) for c in ("amount", "profit", "quantity")])


def activity_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Years with document headers and with document lines, per company and pooled."""
    wh = warehouse(spark, data_dir)
    line_years = wh.lines_current.select("enterprise", F.year("fecha").alias("year")).distinct()
    h = facts.with_pooled_scope(wh.header_years).withColumn("basis", F.lit("headers"))
    ln = facts.with_pooled_scope(line_years).withColumn("basis", F.lit("lines"))
    return h.unionByName(ln).select("scope", "basis", F.col("year").cast("int"))


# -- group analysis -------------------------------------------------------------

def analysis_abc_pooled(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Group analysis ranked over all companies together (scope 'TODO')."""
    return _group_result(spark, data_dir, _as_ts(as_of), pooled=True)


def analysis_abc_sales_only(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Group analysis whose monthly sales count only uncanceled sales."""
    return _groups(spark, data_dir).analysis_abc(_as_ts(as_of), sales_only=True)


def analysis_abc_elapsed_closings(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Group analysis whose current-year average inventory uses only elapsed months."""
    return _groups(spark, data_dir).analysis_abc(_as_ts(as_of), elapsed_closings=True)


def analysis_abc_incremental(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                             prev_as_of=DEFAULT_PREV_AS_OF, results_root: str | None = None) -> DataFrame:
    """Group result rows a nightly run writes when results from ``prev_as_of`` are stored.

    The rows are upserted into the group result table under ``results_root``, the one
    that ``full_rebuild`` writes, and returned.
    """
    as_of, prev_as_of = _as_ts(as_of), _as_ts(prev_as_of)
    table = pipeline.result_table(spark, results_root or scratch_path(spark, "nightly"), "analysis_abc")
    if table.read() is None:
        previous = analysis.GroupAnalysis(_warehouse_as_extracted(spark, data_dir, prev_as_of))
        table.write(_company_scope(pabc.stamped(previous.analysis_abc(prev_as_of), prev_as_of)))
    stored = table.read().where(F.col("scope") == F.col("enterprise"))
    written = materialize(analysis.rows_to_write_groups(analysis_abc(spark, data_dir, as_of), stored, as_of), "group_rows_written")
    _upsert_results(table, _company_scope(written), analysis.GROUP_YEAR)
    return written


def complete_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups with catalog, family and subfamily, and the first year any member existed."""
    return _groups(spark, data_dir).complete_groups().select(
        "enterprise", "catalog", "family_id", "subfamily_id",
        F.col("first_year").cast("int"), F.col("n_products").cast("bigint"))


def group_year_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uncanceled sales, profit and units per group and year."""
    return _groups(spark, data_dir).group_year_sales().drop("units_sold_exact")


def group_monthly_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units and amount moved per group and month over documents applied to stock."""
    return _groups(spark, data_dir).group_monthly_flow()


def group_stock_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-end stock in units and value per group, over all history."""
    return _groups(spark, data_dir).group_stock_ledger()


def group_stock_ledger_pooled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-end stock per group over the pooled years, those in which only another company traded included."""
    return _groups(spark, data_dir).group_stock_ledger(pooled=True).select(F.lit(facts.TODO_SCOPE).alias("scope"), "*")


def group_inventory_kpis(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Year-end stock, monthly averages, days of inventory and monthly ROI per group-year."""
    return _groups(spark, data_dir).group_values(_as_ts(as_of)).select(
        "enterprise", "catalog", "family_id", "subfamily_id", "year", "inventory_close_u",
        "inventory_close_p", "actual_inventory", "sold_average_month", "profit_average_month",
        "average_selling_cost", "inventory_average_u", "inventory_average_p", "inventory_days",
        "monthly_roi")


def group_profit_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profit margin of uncanceled sales per group and year, in percent."""
    return analysis.profit_margin(_groups(spark, data_dir).group_year_sales())


def _stored_group_results(spark: SparkSession, data_dir: str, as_of: dt.datetime) -> DataFrame:
    """Company and pooled group results stacked with a scope column (stored once per as_of)."""
    company = _group_result(spark, data_dir, as_of, pooled=False)
    pooled = _group_result(spark, data_dir, as_of, pooled=True)
    return company.withColumn("scope", F.col("enterprise")).unionByName(pooled)


def group_performance_bands(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Traffic-light bands of each group result's profit figures."""
    return analysis.performance_bands(_stored_group_results(spark, data_dir, _as_ts(as_of)))


def catalog_year_rollup(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Sales, profit, units and year-end stock per catalog and year, with yearly totals."""
    company = analysis_abc(spark, data_dir, _as_ts(as_of))
    rows = company.withColumn("scope", F.col("enterprise")).unionByName(
        company.withColumn("scope", F.lit("TODO")))
    return analysis.catalog_year_rollup(rows)


# -- warehouse tables -----------------------------------------------------------

def _load(spark: SparkSession, data_dir: str, root: str | None, tables: tuple[str, ...], put: Callable[[pipeline.ExtractStore], None],
          as_of: dt.datetime | None = None) -> dict[str, DataFrame]:
    """Put a full load into the warehouse store under ``root``, the one of the nightly sync; with ``as_of``, log the rows per company.

    Returns the stored ``tables``.  Without ``root`` the store is new, and a repeated call returns its tables as they are.
    """
    def load() -> dict[str, DataFrame]:
        folder = root or scratch_path(spark, "warehouse")
        store = pipeline.ExtractStore(spark, folder)
        put(store)
        found = {name: store.warehouse[name].read() for name in tables}
        if as_of is not None:
            counts = found[tables[0]].groupBy("enterprise").count().withColumn("table_name", F.lit(tables[0]))
            _log_load(spark, data_dir, folder, sync.log_entries(counts, as_of))
        return found

    return load() if root else warehouse(spark, data_dir).memo(("loaded", tables, as_of), load)


def _log_load(spark: SparkSession, data_dir: str, root: str, entries: DataFrame) -> DataFrame:
    """Append to the load log under ``root``, which starts from the one among the landing tables."""
    log = SnapshotTable(spark, root, "table_update")
    pipeline.append_log(log, entries, SourceTables(spark, data_dir).table_update)
    return log.read()


def dimension_snapshot(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Warehouse family, subfamily and brand rows after a full sync."""
    rows = warehouse(spark, data_dir).dimensions

    def put(store: pipeline.ExtractStore) -> None:
        for kind in pipeline.DIMENSIONS:
            store.put_dimension(kind, rows.where(F.col("kind") == kind))

    stored = _load(spark, data_dir, root, pipeline.DIMENSIONS, put)
    return reduce(DataFrame.unionByName, [table.select(F.lit(kind).alias("kind"), "*") for kind, table in stored.items()])


def _linked_products(spark: SparkSession, data_dir: str, as_of: dt.datetime, root: str | None) -> DataFrame:
    """The stored products with their catalogs after a full load of products and catalog names."""
    wh = warehouse(spark, data_dir)

    def put(store: pipeline.ExtractStore) -> None:
        store.put_catalog_names(store.mapping(wh.src))
        store.put_products(wh.product, store.mapping(wh.src))

    return _load(spark, data_dir, root, ("product",), put, as_of)["product"]


def product_snapshot(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, root: str | None = None) -> DataFrame:
    """Warehouse product table after a full load (products merged by code)."""
    return _linked_products(spark, data_dir, _as_ts(as_of), root).drop("catalog")


def product_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products rejected by a full load because their family or subfamily is unknown."""
    return warehouse(spark, data_dir).product_quarantine


def movement_snapshot(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, root: str | None = None) -> DataFrame:
    """Warehouse document-header table after a full load."""
    rows = warehouse(spark, data_dir).movements
    return _load(spark, data_dir, root, ("movements",), lambda store: store.put_documents("movements", rows), _as_ts(as_of))["movements"]


def movement_detail_snapshot(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, root: str | None = None) -> DataFrame:
    """Warehouse document-line table after a full load."""
    wh, name = warehouse(spark, data_dir), "movements_detail"
    keys = wh.lines_current.select("enterprise", F.col("id").alias("id_admin"))
    return _load(spark, data_dir, root, (name,), lambda store: store.put_documents(name, wh.lines, keys), _as_ts(as_of))[name]


def payment_method_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment-form label of each current document header."""
    return warehouse(spark, data_dir).movimiento_current.select(
        "enterprise", F.col("poliza_ptr_id").alias("id_admin"),
        payment_method_label(F.col("metodo_pago")).alias("payment_method"))


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source rows that would break warehouse keys, required values or foreign keys."""
    return sync.constraint_violations(warehouse(spark, data_dir))


# -- catalogs ---------------------------------------------------------------------

def catalog_names(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The catalog name table after inserting the uploaded mapping's names that it lacks."""
    table = SnapshotTable(spark, root or scratch_path(spark, "warehouse"), "catalog")
    known = table.read()
    if known is None:
        known = spark.createDataFrame([], "name string")
    table.write(cat.insert_catalog_names(known, SourceTables(spark, data_dir).catalog_codes))
    return table.read()


def catalog_code_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product codes listed under each catalog of the uploaded mapping."""
    return cat.catalog_code_lists(SourceTables(spark, data_dir).catalog_codes)


def product_catalog_assignment(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, root: str | None = None) -> DataFrame:
    """Catalog of each warehouse product after applying the uploaded mapping; names and links are stored."""
    return _linked_products(spark, data_dir, _as_ts(as_of), root).select("enterprise", "id_admin", "code", "catalog")


def catalog_upload(spark: SparkSession, data_dir: str, upload_path: str | None = None,
                   store_root: str | None = None) -> DataFrame:
    """Validate and clean an uploaded mapping file, replace the stored mapping, return it.

    The upload defaults to the folder's ``catalog_codes`` table; Excel workbooks, CSV, JSON and
    Parquet files are accepted.  A bad file raises ``CatalogFileError`` and the
    stored mapping is left as it was.
    """
    upload = read_upload(spark, upload_path or table_path(data_dir, "catalog_codes"))
    return store_mapping(spark, upload, store_root)


# -- reports ------------------------------------------------------------------------

DEFAULT_REPORT_START = "2024-01-01"
DEFAULT_REPORT_END = "2024-06-30"


def _product_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Company and pooled product classes stacked with a scope column (stored once)."""
    return reports.stacked_product_results(product_abc(spark, data_dir), product_abc_pooled(spark, data_dir))


def min_movement_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest document header date over all companies."""
    return reports.min_movement_date(warehouse(spark, data_dir))


def validate_report_range(spark: SparkSession, data_dir: str, start: str = DEFAULT_REPORT_START) -> DataFrame:
    """Whether a report start date is present and not before the first document date."""
    return reports.validate_report_range(warehouse(spark, data_dir), start)


def group_range_totals(spark: SparkSession, data_dir: str, start: str = DEFAULT_REPORT_START,
                       end: str = DEFAULT_REPORT_END) -> DataFrame:
    """Uncanceled sales, profit and units per group between two dates."""
    ga = _groups(spark, data_dir)
    return reports.group_range_totals(ga.members, ga.complete_groups(), ga.wh, as_date(start), as_date(end))


_NIGHTS: dict = {}


def _night(spark: SparkSession, data_dir: str, root: str) -> tuple[analysis.GroupAnalysis, DataFrame, DataFrame]:
    """The stored warehouse and the product and group results of the last ``full_rebuild`` under ``root``.

    One is kept per session, until the night's results are replaced.
    """
    tables = [pipeline.result_table(spark, root, name) for name in ("product_abc", "analysis_abc")]
    key = (spark.sparkContext.applicationId, data_dir, *[path for table in tables for path in table.current_paths()])
    if key not in _NIGHTS:
        wh = pipeline.StoredWarehouse(pipeline.ExtractStore(spark, f"{root}/warehouse"), SourceTables(spark, data_dir))
        _NIGHTS.clear()
        _NIGHTS[key] = (analysis.GroupAnalysis(wh, links=wh.links), *[table.read() for table in tables])
    return _NIGHTS[key]


def product_abc_report(spark: SparkSession, data_dir: str, start: str = DEFAULT_REPORT_START,
                       end: str | None = DEFAULT_REPORT_END, company: str | None = "", family: str = "",
                       subfamily: str = "", brand: str = "", catalog: str = "", page=1, per_page: int = 10,
                       grain: str = "group", night: str | None = None) -> DataFrame:
    """Filtered, paged product report with the group's range totals and yearly statistics.

    With ``night``, the folder of a ``full_rebuild``, it is answered from what that night stored.
    """
    return _product_report(spark, data_dir, start, end, company, family, subfamily, brand, catalog,
                           [page], per_page, grain, night).drop("page")


def _product_report(spark: SparkSession, data_dir: str, start: str, end: str | None, company: str | None = "",
                    family: str = "", subfamily: str = "", brand: str = "", catalog: str = "", pages=(1,),
                    per_page: int = 10, grain: str = "group", night: str | None = None) -> DataFrame:
    ga, results = _night(spark, data_dir, night)[:2] if night else (_groups(spark, data_dir), _product_results(spark, data_dir))
    return reports.product_abc_report(ga.wh, results, ga.product_links, ga.members, ga.complete_groups(),
                                      start, end, company, family, subfamily, brand, catalog,
                                      pages, per_page, grain)


def product_abc_report_deep_page(spark: SparkSession, data_dir: str, start: str = "2022-01-01",
                                 end: str = DEFAULT_REPORT_END) -> DataFrame:
    """The middle page, the last one and the one after it of the whole product report, numbered in their order."""
    return _product_report(spark, data_dir, start, end, pages=lambda n: [math.ceil(n / 2), n, n + 1])


def product_abc_report_product_grain(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    """The product report with each product's own range totals instead of its group's."""
    return product_abc_report(spark, data_dir, grain="product", **params)


def analysis_abc_report(spark: SparkSession, data_dir: str, company: str | None = "", year=None,
                        family: str = "", subfamily: str = "", top_product: str = "", page=1,
                        per_page: int = 10, as_of=DEFAULT_AS_OF, night: str | None = None) -> DataFrame:
    """Filtered, paged group report over stored group results, or over those of a ``full_rebuild`` in the folder ``night``."""
    if night:
        ga, _, results = _night(spark, data_dir, night)
        wh = ga.wh
    else:
        wh, results = warehouse(spark, data_dir), _stored_group_results(spark, data_dir, _as_ts(as_of))
    return reports.analysis_abc_report(wh, results, company, year, family,
                                       subfamily, top_product, page, per_page)


def morning_reports(spark: SparkSession, data_dir: str, as_of="2024-07-01", root: str | None = None) -> DataFrame:
    """All rows of the product report as the night of ``as_of`` stored them; newer source rows wait for the next night.

    The night's group report is stored beside its results.
    """
    as_of, root = _as_ts(as_of), root or scratch_path(spark, "nightly")
    if pipeline.result_table(spark, root, "product_abc").read() is None:
        full_rebuild(spark, data_dir, as_of, root, True)
    groups = analysis_abc_report(spark, data_dir, night=root)
    SnapshotTable(spark, f"{root}/reports", "groups").write(groups)
    return _product_report(spark, data_dir, "2022-01-01", "2024-06-30", pages=None, night=root).drop("page", "n_pages")


def product_catalog_report(spark: SparkSession, data_dir: str, company: str | None = "", family: str = "",
                           subfamily: str = "", brand: str = "", catalog: str = "", description: str = "",
                           page=1, per_page: int = 10) -> DataFrame:
    """Filtered, paged product search."""
    ga = _groups(spark, data_dir)
    return reports.product_catalog_report(ga.wh, ga.product_links, company, family, subfamily, brand,
                                          catalog, description, page, per_page)


def group_drilldown_products(spark: SparkSession, data_dir: str, enterprise: str | None = None,
                             catalog: str | None = None) -> DataFrame:
    """Products shown when a group row is opened: its company's products in catalogs containing its name.

    Without arguments the group with the most member products is opened.
    """
    ga = _groups(spark, data_dir)
    if enterprise is None or catalog is None:
        top = (ga.complete_groups().orderBy(F.col("n_products").desc(), "enterprise", "catalog",
                                            "family_id", "subfamily_id").select("enterprise", "catalog").first())
        if top is None:
            return product_catalog_report(spark, data_dir, company=None, page=1, per_page=1000).where(F.lit(False))
        enterprise, catalog = top["enterprise"], top["catalog"]
    return product_catalog_report(spark, data_dir, company=enterprise, catalog=catalog, page=1, per_page=1000)


def product_abc_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored year of each product's classes and shares, as one map per product and scope."""
    return reports.product_history(_product_results(spark, data_dir))


def product_abc_history_wide(spark: SparkSession, data_dir: str, years=(2022, 2023, 2024)) -> DataFrame:
    """Product classes and shares of several years side by side."""
    return reports.product_history_wide(_product_results(spark, data_dir), years)


def report_json_export(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                       out_path: str | None = None) -> DataFrame:
    """Stored group results as JSON documents, also written as files to ``out_path``."""
    as_of = _as_ts(as_of)
    rows = _stored_group_results(spark, data_dir, as_of).withColumn(
        "last_update", ntz(as_of))
    cols = ["scope", "enterprise", "catalog", "family_id", "subfamily_id", "year"]
    rows = rows.select(*cols, *[c for c in rows.columns if c not in cols])
    docs = reports.json_documents(rows, cols)
    docs = materialize(docs, "group-documents")
    write_json(docs, out_path or scratch_path(spark, "group-json"))
    return docs


# -- facets ---------------------------------------------------------------------------

def facet_families(spark: SparkSession, data_dir: str, company: str | None = "") -> DataFrame:
    """Family names used by at least one product of the chosen company."""
    return reports.facet_families(warehouse(spark, data_dir), company)


def facet_subfamilies(spark: SparkSession, data_dir: str, company: str | None = "",
                      family: str | None = "") -> DataFrame:
    """Subfamily names of products whose family name matches the family term."""
    ga = _groups(spark, data_dir)
    return reports.facet_subfamilies(ga.wh, ga.product_links, company, family)


def facet_brands(spark: SparkSession, data_dir: str, company: str | None = "") -> DataFrame:
    """Every brand name of the chosen company, used or not."""
    return reports.facet_brands(warehouse(spark, data_dir), company)


def facet_catalogs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog names shared by all companies."""
    return reports.facet_catalogs(catalog_names(spark, data_dir))


def facet_top_flags(spark: SparkSession, data_dir: str, company: str | None = "", year=None,
                    family: str = "", subfamily: str = "") -> DataFrame:
    """Top-product flag values present among the stored product results matching the filters."""
    return reports.facet_top_flags(warehouse(spark, data_dir), _product_results(spark, data_dir),
                                   company, year, family, subfamily)


def facet_tenants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Companies a user can choose."""
    return SourceTables(spark, data_dir).tenants.select("display_name", "schema_name")


# -- incremental loads and the load log -------------------------------------------------

def last_load_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest load per company and table, and whether the next load is a full one."""
    src = SourceTables(spark, data_dir)
    return sync.last_load_time(src.tenants, src.table_update)


def changed_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products created or modified after the company's last product load."""
    wh = warehouse(spark, data_dir)
    return sync.changed_products(wh.producto_current, wh.src.table_update)


def lookback_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headers dated after the last header load minus five days."""
    wh = warehouse(spark, data_dir)
    return sync.lookback_headers(wh.headers, wh.src.table_update)


def lookback_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines dated after the last line load minus five days."""
    wh = warehouse(spark, data_dir)
    return sync.lookback_lines(wh.lines_current, wh.src.table_update)


def load_log_after_sync(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, root: str | None = None) -> DataFrame:
    """The load log after a full sync of every company at ``as_of``: its entries are kept, and new ones appended."""
    entries = sync.log_entries(sync.load_counts(warehouse(spark, data_dir)), _as_ts(as_of))
    return _log_load(spark, data_dir, root or scratch_path(spark, "warehouse"), entries)


# -- nightly jobs -------------------------------------------------------------------------

def _default_company(spark: SparkSession, data_dir: str) -> str | None:
    """The first registered company (by schema name) that has products."""
    src = SourceTables(spark, data_dir)
    row = (src.tenants.join(src.producto.select(F.col("enterprise").alias("schema_name")).distinct(),
                            ["schema_name"], "left_semi")
           .orderBy("schema_name").select("schema_name").first())
    return row[0] if row else None


def refresh_tenant(spark: SparkSession, data_dir: str, company: str | None = None, update_all: bool = False,
                   as_of=DEFAULT_AS_OF, state_root: str | None = None) -> DataFrame:
    """Incremental nightly sync of one company into the warehouse store under ``state_root``.

    Without a store, one is started from what the past loads in the load log
    had seen.  Returns rows written per warehouse table.
    """
    root = state_root or scratch_path(spark, "warehouse")
    company = company if company is not None else _default_company(spark, data_dir)
    return pipeline.refresh_tenant(spark, SourceTables(spark, data_dir), pipeline.ExtractStore(spark, root), company,
                   update_all, _as_ts(as_of))


def full_rebuild(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, root: str | None = None,
                 update_all: bool = False) -> DataFrame:
    """Nightly rebuild: sync every company, recompute all classes, switch the result tables."""
    return pipeline.full_rebuild(spark, SourceTables(spark, data_dir), root or scratch_path(spark, "nightly"),
                                 _as_ts(as_of), update_all)


def approx_product_abc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product sales classes with a running share accurate to half a point, without a full sort."""
    return pabc.approx_product_abc(warehouse(spark, data_dir))


def approx_active_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate number of distinct products sold per company and year, and pooled."""
    return pabc.approx_active_products(warehouse(spark, data_dir))


# -- buying and planning --------------------------------------------------------------------

def product_stock_aging(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Stock on hand of each product with its value, last sale and class."""
    return insights.product_stock_aging(warehouse(spark, data_dir), product_abc(spark, data_dir), _as_ts(as_of))


def products_sold_together(spark: SparkSession, data_dir: str, min_documents: int = 5) -> DataFrame:
    """Pairs of products bought in the same sale, and how strongly one goes with the other."""
    return insights.products_sold_together(warehouse(spark, data_dir), min_documents)


def demand_forecast(spark: SparkSession, data_dir: str, as_of: str | dt.date = "2024-04-01") -> DataFrame:
    """Units of each product expected to sell in each of the next three months."""
    return forecast.demand_forecast(warehouse(spark, data_dir), as_date(as_of))


def reorder_plan(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, cover_days: int = 30) -> DataFrame:
    """What to buy now, as the stock will not last the coming days at its recent pace."""
    return purchasing.reorder_plan(warehouse(spark, data_dir), product_abc(spark, data_dir), _as_ts(as_of), cover_days)


def stock_layers(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Age and cost of the stock on hand, by the receipts it comes from."""
    return purchasing.stock_layers(warehouse(spark, data_dir), _as_ts(as_of))


def open_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders not yet fully delivered, per product."""
    return purchasing.open_orders(warehouse(spark, data_dir))


def profit_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Why each product's profit changed from one year to the next: units, price or cost."""
    return purchasing.profit_bridge(warehouse(spark, data_dir))


def restated_sales(spark: SparkSession, data_dir: str, close_days: int = 5) -> DataFrame:
    """How much each month's sales changed after they were reported."""
    return restatement.restated_sales(SourceTables(spark, data_dir), close_days)


def latest_extraction(src: SourceTables) -> dt.datetime:
    """The time of the newest extraction batch."""
    times = [getattr(src, t).agg(F.max("extracted_at")).first()[0] for t in pipeline.LOG_TABLE]
    return max((t for t in times if t is not None), default=DEFAULT_AS_OF)


def sales_mart(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Flat table of every uncanceled sale line, written from the warehouse tables after a full sync of all companies."""
    src, root = SourceTables(spark, data_dir), root or scratch_path(spark, "mart")
    store = pipeline.ExtractStore(spark, root)
    pipeline.load_companies(spark, src, store, latest_extraction(src), True)
    mart = SnapshotTable(spark, root, "sales_mart")
    mart.write(insights.sales_mart({name: table.read() for name, table in store.warehouse.items()}, src.tenants))
    return mart.read()


def load_reconciliation(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """What became of every source row in a full load, after which whole snapshots were loaded into the same tables once more."""
    src, root = SourceTables(spark, data_dir), root or scratch_path(spark, "reconciled")
    store, as_of = pipeline.ExtractStore(spark, root), latest_extraction(src)
    pipeline.load_companies(spark, src, store, as_of, True)
    dimension_snapshot(spark, data_dir, root)
    for load in (product_snapshot, movement_snapshot, movement_detail_snapshot):
        load(spark, data_dir, as_of, root)
    return sync.load_reconciliation(warehouse(spark, data_dir), {name: table.read() for name, table in store.warehouse.items()})


def full_reload_repairs(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Rows that incremental loads leave missing or outdated and a full reload repairs."""
    src = SourceTables(spark, data_dir)
    return pipeline.full_reload_repairs(spark, src, root or scratch_path(spark, "repairs"), latest_extraction(src))
