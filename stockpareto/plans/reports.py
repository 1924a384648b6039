"""Reports over stored results: filters, names, range totals, paging and facets.

Text filters are case- and accent-insensitive substring tests on names
(``functions.expressions.contains_ci_ai``); a blank term is no filter.  Facet
values collapse names equal ignoring case and accents to their smallest
spelling in code-point order.  Company parameters are resolved against the
tenant registry, a small fixed-size table.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockpareto.functions.expressions import SUM5, ci_ai, contains_ci_ai, is_sale, line_profit, ntz
from stockpareto.operators.paging import Report, paginate, paginate_clamped
from stockpareto.plans.facts import TODO_SCOPE
from stockpareto.plans.warehouse import Warehouse

#: Rows of a page up to which pages are broadcast.
PAGE_ROWS = 1000
STAT_FIELDS = ["sales_percentage", "acc_sales_percentage", "sold_abc", "profit_percentage",
               "acc_profit_percentage", "profit_abc", "top_products"]
def _zero():
    return F.lit(0).cast(SUM5)


class InvalidReportRange(ValueError):
    """The report's start date is missing or before the first document date."""


# -- parameters -------------------------------------------------------------------

def registered_company(tenants: DataFrame, company: str | None) -> str | None:
    """Schema name of a registered company given its display or schema name, else None."""
    if company is None or not str(company).strip():
        return None
    name = str(company).strip()
    hit = (tenants.where((F.col("display_name") == name) | (F.col("schema_name") == name))
                  .select("schema_name").limit(1).collect())
    return hit[0][0] if hit else None


def parse_year(year) -> int | None:
    try:
        return int(str(year).strip())
    except (TypeError, ValueError):
        return None


def apply_terms(df: DataFrame, terms: dict[str, str | None]) -> DataFrame:
    """AND of substring filters {column: term}; blank terms are skipped."""
    for column, term in terms.items():
        pred = contains_ci_ai(F.col(column), term)
        if pred is not None:
            df = df.where(pred)
    return df


def canonical_values(df: DataFrame, column: str, out: str = "name") -> DataFrame:
    """Distinct non-blank values, one per case/accent class, in the smallest spelling."""
    v = df.select(F.col(column).alias("_v")).where(
        F.col("_v").isNotNull() & (F.trim(F.col("_v")) != ""))
    return v.groupBy(ci_ai(F.col("_v")).alias("_k")).agg(F.min("_v").alias(out)).select(out)


# -- names ------------------------------------------------------------------------

def product_names(wh: Warehouse, links: DataFrame) -> DataFrame:
    """Products with family, subfamily, brand and catalog names."""
    dims = wh.dimensions
    def names(kind: str, key: str, out: str) -> DataFrame:
        return dims.where(F.col("kind") == kind).select(
            "enterprise", F.col("id_admin").alias(key), F.col("name").alias(out))
    return (wh.product
            .join(names("family", "family_id", "family_name"), ["enterprise", "family_id"], "left")
            .join(names("subfamily", "subfamily_id", "subfamily_name"), ["enterprise", "subfamily_id"], "left")
            .join(names("brand", "brand_id", "brand_name"), ["enterprise", "brand_id"], "left")
            .join(links.select("enterprise", "id_admin", F.col("catalog").alias("catalog_name")),
                  ["enterprise", "id_admin"], "left"))


# -- range totals -----------------------------------------------------------------

def range_sale_lines(wh: Warehouse, start: dt.date, until: dt.date) -> DataFrame:
    """Current sale lines dated from start 00:00 up to, not including, ``until`` 00:00."""
    lo, hi = (dt.datetime(day.year, day.month, day.day) for day in (start, until))
    lines = wh.lines_current.where((F.col("fecha") >= ntz(lo)) & (F.col("fecha") < ntz(hi)))
    h = wh.headers.select("enterprise", F.col("poliza_ptr_id").alias("movimiento_id"),
                          F.col("tipo_movimiento").alias("h_type"), F.col("cancelado").alias("h_canceled"))
    return (lines.join(h, ["enterprise", "movimiento_id"], "inner")
                 .where(is_sale(F.col("h_type"), F.col("h_canceled"))))


def _range_sums(amount: str | Column, profit: Column, units: str | Column) -> list[Column]:
    return [F.sum(amount).cast(SUM5).alias("total_amount"), F.sum(profit).cast("decimal(38,10)").alias("profit"),
            F.sum(units).cast(SUM5).alias("units_sold")]


def product_range_totals(wh: Warehouse, start: dt.date, end: dt.date | None) -> DataFrame:
    """Per (enterprise, product_id): sale amount, profit and units in the range.

    Whole months come from the monthly sums where the warehouse has them; lines are read only
    for the days before and after.
    """
    until = start if end is None or end < start else end + dt.timedelta(days=1)
    # The first month begun within the range, and the one in which it ends.
    first, last = ((day.year * 12 + day.month - 1) for day in (start - dt.timedelta(days=1), until))
    first += 1
    spans, parts = [(start, until)], []
    if wh.monthly_sales is not None and first < last:
        spans = [(start, dt.date(first // 12, first % 12 + 1, 1)), (dt.date(last // 12, last % 12 + 1, 1), until)]
        number = F.col("year") * 12 + F.col("month") - 1
        parts.append(wh.monthly_sales.where((number >= first) & (number < last)).groupBy("enterprise", "product_id")
                     .agg(*_range_sums("sale_amount", F.col("sale_profit"), "sale_qty")))
    pk = wh.product.select("enterprise", F.col("id_admin").alias("product_id"))
    for since, before in spans:
        if since < before or not parts:
            profit = line_profit(F.col("importe"), F.col("costo_venta"), F.col("cantidad"))
            parts.append(range_sale_lines(wh, since, before).groupBy("enterprise", F.col("producto_id").alias("product_id"))
                         .agg(*_range_sums("importe", profit, "cantidad")).join(pk, ["enterprise", "product_id"]))
    if len(parts) == 1:
        return parts[0]
    return reduce(DataFrame.unionByName, parts).groupBy("enterprise", "product_id").agg(
        *_range_sums("total_amount", F.col("profit"), "units_sold"))


def group_range_totals(members: DataFrame, groups: DataFrame, wh: Warehouse,
                       start: dt.date, end: dt.date) -> DataFrame:
    """Per complete group: uncanceled sales, profit and units between two dates (zeros when none)."""
    keys = ["enterprise", "catalog", "family_id", "subfamily_id"]
    g = groups.select(*keys)
    if end < start:
        return g.select(*keys, _zero().alias("total_amount"), _zero().alias("profit"), _zero().alias("units_sold"))
    per_product = product_range_totals(wh, start, end)
    sums = (per_product.join(members.select("enterprise", "product_id", *keys[1:]),
                             ["enterprise", "product_id"], "inner")
            .groupBy(*keys)
            .agg(F.sum("total_amount").alias("a"), F.sum("profit").alias("p"), F.sum("units_sold").alias("u")))
    return g.join(sums, keys, "left").select(
        *keys, F.coalesce(F.col("a"), _zero()).cast(SUM5).alias("total_amount"),
        F.coalesce(F.col("p"), _zero()).cast(SUM5).alias("profit"),
        F.coalesce(F.col("u"), _zero()).cast(SUM5).alias("units_sold"))


# -- validation ---------------------------------------------------------------------

def min_movement_date(wh: Warehouse) -> DataFrame:
    return wh.headers.agg(F.min("movement_date").alias("min_date"))


def validate_report_range(wh: Warehouse, start: str | None) -> DataFrame:
    """One row: valid (start present and not before the first document date) and earliest."""
    earliest = F.date_format(F.col("min_date"), "yyyy-MM-dd")
    s = "" if start is None else str(start).strip()
    valid = F.when(F.lit(s) == "", F.lit(False)).when(earliest.isNull(), F.lit(True)) \
             .otherwise(F.lit(s) >= earliest)
    return min_movement_date(wh).select(valid.alias("valid"), earliest.alias("earliest"))


def check_report_start(wh: Warehouse, start: str | None) -> dt.date:
    row = validate_report_range(wh, start).first()
    if row is None or not row["valid"]:
        raise InvalidReportRange(f"invalid report start {start!r}; earliest is {row and row['earliest']}")
    return dt.date.fromisoformat(str(start).strip()[:10])


# -- stored product results -----------------------------------------------------------

def stacked_product_results(company: DataFrame, pooled: DataFrame) -> DataFrame:
    return company.withColumn("scope", F.col("enterprise")).unionByName(pooled)


def stats_struct() -> Column:
    return F.struct(*[F.col(c) for c in STAT_FIELDS])


def product_history(results: DataFrame, years: Sequence[int] | None = None) -> DataFrame:
    """(scope, enterprise, product_id, stats): year -> the seven stored fields."""
    r = results if years is None else results.where(F.col("year").isin(list(years)))
    return (r.groupBy("scope", "enterprise", "product_id")
             .agg(F.map_from_entries(F.array_sort(F.collect_list(
                 F.struct(F.col("year").cast("int").alias("key"), stats_struct().alias("value"))))).alias("stats")))


def product_history_wide(results: DataFrame, years: Sequence[int]) -> DataFrame:
    """One column per field and year: <field>_<year>."""
    years = [int(y) for y in years]
    r = results.where(F.col("year").isin(years))
    wide = (r.groupBy("scope", "enterprise", "product_id")
             .pivot("year", years)
             .agg(*[F.first(c).alias(c) for c in STAT_FIELDS]))
    cols = [F.col(f"{y}_{c}").alias(f"{c}_{y}") for y in years for c in STAT_FIELDS]
    return wide.select("scope", "enterprise", "product_id", *cols)


def product_abc_report(wh: Warehouse, results: DataFrame, links: DataFrame, members: DataFrame,
                       groups: DataFrame, start: str, end: str | None, company: str | None,
                       family: str | None, subfamily: str | None, brand: str | None,
                       catalog: str | None, pages=(1,), per_page: int = 10,
                       grain: str = "group") -> DataFrame:
    """Filtered, paged product report with range totals and per-year statistics.

    ``pages`` lists the pages shown, is a function of their number, or is None for all.
    All pages of one choice of filters and dates share one stored order.  Results with a
    ``last_update`` keep it.
    """
    start_d = check_report_start(wh, start)
    end_d = dt.date.fromisoformat(str(end).strip()[:10]) if end and str(end).strip() else None
    scope = registered_company(wh.src.tenants, company)
    names = product_names(wh, links).select(
        "enterprise", F.col("id_admin").alias("product_id"), "code", "description", "family_id",
        "subfamily_id", "family_name", "subfamily_name", "brand_name", "catalog_name")
    terms = {"family_name": family, "subfamily_name": subfamily, "brand_name": brand, "catalog_name": catalog}
    keys = ["scope", "enterprise", "product_id", "year"]
    measures = ["total_amount", "profit", "units_sold"]
    stamp = [c for c in results.columns if c == "last_update"]

    def ordered() -> Report:
        rows = _with_range_totals(wh, results if scope is None else results.where(F.col("scope") == scope), names, terms,
                                  members, groups, start_d, end_d, grain)
        # Only what the order needs is ranked; names and history are looked up for the rows shown.
        return Report(rows.select(*keys, *measures, *stamp, F.lower("description").alias("_text")),
                      [F.col("total_amount").desc(), F.col("_text").asc(), *[F.col(k).asc() for k in keys]])

    report = wh.memo(("product report", results.semanticHash(), scope, *terms.values(), start_d, end_d, grain), ordered)
    paged = paginate(report, pages, per_page).drop("_text")
    last_year = end_d.year if end_d is not None else start_d.year
    # A few pages are sent to the tables that hold their names and history; many are joined like any table.
    few = F.broadcast if pages is not None and per_page <= PAGE_ROWS else (lambda df: df)
    shown = few(paged.select("scope", "enterprise", "product_id").distinct())
    hist = product_history(results.join(shown, ["scope", "enterprise", "product_id"], "left_semi"),
                           list(range(start_d.year, last_year + 1)))
    none = F.create_map().cast(hist.schema["stats"].dataType)
    return (few(paged).join(names, ["enterprise", "product_id"])
            .join(hist, ["scope", "enterprise", "product_id"], "left")
            .select("scope", "enterprise", "product_id", F.col("year").cast("int"), "code",
                    "description", "family_name", "subfamily_name", "brand_name", "catalog_name", *measures,
                    F.coalesce("stats", none).alias("stats"), "position", "page", "n_pages", *stamp).orderBy("position"))


def _with_range_totals(wh: Warehouse, rows: DataFrame, names: DataFrame, terms: dict[str, str | None], members: DataFrame,
                       groups: DataFrame, start_d: dt.date, end_d: dt.date | None, grain: str) -> DataFrame:
    """Results that match the terms, with the sales in the range of their group, or of the product itself."""
    rows = apply_terms(rows.join(names, ["enterprise", "product_id"], "inner"), terms)
    if grain == "product":
        totals = product_range_totals(wh, start_d, end_d).select(
            "enterprise", "product_id", F.col("total_amount").alias("_a"),
            F.col("profit").alias("_p"), F.col("units_sold").alias("_u"))
        rows = rows.join(totals, ["enterprise", "product_id"], "left")
    elif end_d is not None:
        totals = group_range_totals(members, groups, wh, start_d, end_d).select(
            "enterprise", F.col("catalog").alias("catalog_name"), "family_id", "subfamily_id",
            F.col("total_amount").alias("_a"), F.col("profit").alias("_p"), F.col("units_sold").alias("_u"))
        rows = rows.join(totals, ["enterprise", "catalog_name", "family_id", "subfamily_id"], "left")
    else:
        rows = rows.withColumn("_a", _zero()).withColumn("_p", _zero()).withColumn("_u", _zero())
    return (rows.withColumn("total_amount", F.coalesce(F.col("_a"), _zero()).cast(SUM5))
                .withColumn("profit", F.coalesce(F.col("_p"), _zero()).cast(SUM5))
                .withColumn("units_sold", F.coalesce(F.col("_u"), _zero()).cast(SUM5)))


def analysis_abc_report(wh: Warehouse, results: DataFrame, company: str | None, year,
                        family: str | None, subfamily: str | None, top_product: str | None,
                        page=1, per_page: int = 10) -> DataFrame:
    """Filtered, paged group report over stored group results."""
    comp = None if company is None else str(company).strip()
    if comp == TODO_SCOPE:
        rows = results.where(F.col("scope") == TODO_SCOPE)
    else:
        scope = registered_company(wh.src.tenants, comp)
        rows = results if scope is None else results.where(F.col("scope") == scope)
    y = parse_year(year)
    if y is not None:
        rows = rows.where(F.col("year") == y)
    dims = wh.dimensions
    fam = dims.where(F.col("kind") == "family").select(
        "enterprise", F.col("id_admin").alias("family_id"), F.col("name").alias("family_name"))
    sub = dims.where(F.col("kind") == "subfamily").select(
        "enterprise", F.col("id_admin").alias("subfamily_id"), F.col("name").alias("subfamily_name"))
    rows = (rows.join(fam, ["enterprise", "family_id"], "left")
                .join(sub, ["enterprise", "subfamily_id"], "left"))
    rows = apply_terms(rows, {"family_name": family, "subfamily_name": subfamily})
    if top_product is not None and str(top_product).strip():
        rows = rows.where(F.col("top_products") == str(top_product).strip())
    order = [F.col("total_amount").desc(), F.col("scope").asc(), F.col("enterprise").asc(),
             F.col("catalog").asc(), F.col("family_id").asc(), F.col("subfamily_id").asc(),
             F.col("year").asc()]
    choice = ("group report", results.semanticHash(), comp, y, family, subfamily, top_product)
    paged = paginate_clamped(wh.memo(choice, lambda: Report(rows.drop("months"), order)), page, per_page)
    return paged.select("scope", "enterprise", "catalog", "family_id", "subfamily_id", "year",
                        "family_name", "subfamily_name", "total_amount", "profit", "units_sold",
                        "actual_inventory", "inventory_days", "monthly_roi", "sales_percentage",
                        "acc_sales_percentage", "sold_abc", "profit_percentage",
                        "acc_profit_percentage", "profit_abc", "top_products", "position", "page",
                        "n_pages", "has_next", "has_previous").orderBy("position")


def product_catalog_report(wh: Warehouse, links: DataFrame, company: str | None, family: str | None,
                           subfamily: str | None, brand: str | None, catalog: str | None,
                           description: str | None, page=1, per_page: int = 10) -> DataFrame:
    """Filtered, paged product search."""
    scope = registered_company(wh.src.tenants, company)
    rows = product_names(wh, links)
    if scope is not None:
        rows = rows.where(F.col("enterprise") == scope)
    rows = apply_terms(rows, {"family_name": family, "subfamily_name": subfamily, "brand_name": brand,
                              "catalog_name": catalog, "description": description})
    rows = rows.withColumnRenamed("id_admin", "product_id")
    order = [F.lower(F.col("code")).asc(), F.col("enterprise").asc(), F.col("product_id").asc()]
    choice = ("product search", scope, family, subfamily, brand, catalog, description)
    paged = paginate_clamped(wh.memo(choice, lambda: Report(rows, order)), page, per_page)
    return paged.select("enterprise", "product_id", "code", "description", "family_name",
                        "subfamily_name", "brand_name", "catalog_name", "position", "page", "n_pages",
                        "has_next", "has_previous").orderBy("position")


# -- facets -----------------------------------------------------------------------------

def _selected(df: DataFrame, scope: str | None) -> DataFrame:
    return df if scope is None else df.where(F.col("enterprise") == scope)


def facet_families(wh: Warehouse, company: str | None) -> DataFrame:
    scope = registered_company(wh.src.tenants, company)
    used = _selected(wh.product, scope).select("enterprise", F.col("family_id").alias("id_admin")).distinct()
    fam = wh.dimensions.where(F.col("kind") == "family").join(used, ["enterprise", "id_admin"], "left_semi")
    return canonical_values(fam, "name")


def facet_subfamilies(wh: Warehouse, links: DataFrame, company: str | None, family: str | None) -> DataFrame:
    scope = registered_company(wh.src.tenants, company)
    rows = apply_terms(_selected(product_names(wh, links), scope), {"family_name": family})
    return canonical_values(rows, "subfamily_name")


def facet_brands(wh: Warehouse, company: str | None) -> DataFrame:
    scope = registered_company(wh.src.tenants, company)
    return canonical_values(_selected(wh.dimensions.where(F.col("kind") == "brand"), scope), "name")


def facet_catalogs(catalog_names: DataFrame) -> DataFrame:
    return canonical_values(catalog_names, "name")


def facet_top_flags(wh: Warehouse, results: DataFrame, company: str | None, year,
                    family: str | None, subfamily: str | None) -> DataFrame:
    scope = registered_company(wh.src.tenants, company)
    rows = results if scope is None else results.where(F.col("scope") == scope)
    y = parse_year(year)
    if y is not None:
        rows = rows.where(F.col("year") == y)
    dims = wh.dimensions
    fam = dims.where(F.col("kind") == "family").select(
        "enterprise", F.col("id_admin").alias("family_id"), F.col("name").alias("family_name"))
    sub = dims.where(F.col("kind") == "subfamily").select(
        "enterprise", F.col("id_admin").alias("subfamily_id"), F.col("name").alias("subfamily_name"))
    prods = (wh.product.select("enterprise", F.col("id_admin").alias("product_id"), "family_id", "subfamily_id")
             .join(fam, ["enterprise", "family_id"], "left").join(sub, ["enterprise", "subfamily_id"], "left"))
    rows = apply_terms(rows.join(prods, ["enterprise", "product_id"], "inner"),
                       {"family_name": family, "subfamily_name": subfamily})
    return (rows.where(F.col("top_products").isNotNull() & (F.trim(F.col("top_products")) != ""))
                .select("top_products").distinct())


# -- export -------------------------------------------------------------------------------

def json_documents(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key columns plus ``json``: every column as a JSON object, NULL fields kept."""
    doc = F.to_json(F.struct(*[F.col(c) for c in rows.columns]),
                    {"ignoreNullFields": "false", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss"})
    return rows.select(*keys, doc.alias("json"))
