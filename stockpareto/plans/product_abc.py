"""Pareto (ABC) classes of products per company and year, and their variants.

For a scope (a company, or all companies pooled) and a year y:

* the rows are the scope's products created in or before y, for each year in
  which the scope had document headers;
* a product's amount and profit sum all of its lines dated in y (any header, or
  none); a zero or empty sum is NULL;
* the totals sum the scope's uncanceled sale lines in y, any product;
* sellers are ranked by amount descending, lower-cased description, key; each
  share is 100 x value / total (0 when the total is not positive), running
  shares accumulate in that one order, and the classes are A up to 80, B up to
  95, else C.  Non-sellers get shares 0, running shares 100 and C, C.

The ranking uses ``operators.pareto``, a distributed prefix sum, so a company
with millions of products is not ranked in a single task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockpareto.functions.expressions import SUM5, ntz
from stockpareto.operators import pareto
from stockpareto.plans.facts import TODO_SCOPE
from stockpareto.plans.warehouse import Warehouse

RESULT_COLUMNS = ["sales_percentage", "acc_sales_percentage", "profit_percentage",
                  "acc_profit_percentage", "sold_abc", "profit_abc", "top_products"]


def yearly_totals(wh: Warehouse) -> DataFrame:
    """Uncanceled sale amount and profit per (scope, line year), companies and 'TODO'.

    Only years with at least one sale line appear.  Computed from the monthly
    facts, whose sale sums are NULL exactly when a month had no sale line terms.
    """
    f = wh.facts
    per = (f.groupBy("enterprise", "year")
             .agg(F.sum("sale_amount").alias("total_amount"),
                  F.sum("sale_profit").alias("total_profit"),
                  (F.sum("sale_lines") > 0).alias("_any")))
    return _yearly_totals_from(per)


def _yearly_totals_from(per: DataFrame) -> DataFrame:
    per = per.where(F.col("_any"))
    pooled = (per.groupBy("year")
                 .agg(F.sum("total_amount").alias("total_amount"),
                      F.sum("total_profit").alias("total_profit"))
                 .select(F.lit(TODO_SCOPE).alias("scope"), "year", "total_amount", "total_profit"))
    return (per.select(F.col("enterprise").alias("scope"), "year", "total_amount", "total_profit")
               .unionByName(pooled)
               .select("scope", F.col("year").cast("int"),
                       F.col("total_amount").cast(SUM5), F.col("total_profit").cast(SUM5)))


def company_totals(wh: Warehouse) -> DataFrame:
    """(enterprise, year, total_amount, total_profit) of uncanceled sale lines; 0 when none."""
    return (wh.facts.groupBy("enterprise", "year")
              .agg(F.coalesce(F.sum("sale_amount"), F.lit(0)).alias("total_amount"),
                   F.coalesce(F.sum("sale_profit"), F.lit(0)).alias("total_profit")))


def pooled_totals(wh: Warehouse) -> DataFrame:
    """(year, total_amount, total_profit) over all companies."""
    return (wh.facts.groupBy("year")
              .agg(F.coalesce(F.sum("sale_amount"), F.lit(0)).alias("total_amount"),
                   F.coalesce(F.sum("sale_profit"), F.lit(0)).alias("total_profit")))


def product_year_measures(wh: Warehouse, sales_only: bool = False) -> DataFrame:
    """(enterprise, product_id, year, amount, profit, quantity) over the product's lines."""
    prefix = "sale" if sales_only else "all"
    return (wh.facts.where(F.col("product_id").isNotNull())
              .groupBy("enterprise", "product_id", "year")
              .agg(F.sum(f"{prefix}_amount").alias("amount"),
                   F.sum(f"{prefix}_profit").alias("profit"),
                   F.sum(f"{prefix}_qty").alias("quantity")))


def product_year_spine(products: DataFrame, years: DataFrame, pooled: bool = False) -> DataFrame:
    """Each product for each active year from its creation year on.

    ``years`` has one row per (enterprise, year), or per year when pooled; it is
    bounded by companies x calendar years, so it is broadcast and the theta
    condition runs inside the broadcast join.
    """
    p = products.select("enterprise", F.col("id_admin").alias("product_id"), "description",
                        F.year("create_date").alias("create_year"))
    if pooled:
        y = years.select("year").distinct()
        last = y.agg(F.max("year")).first()[0]
        if last is None:
            return p.withColumn("year", F.lit(None).cast("int")).where(F.lit(False)).drop("create_year")
        # Each product's own run of years, then an equi-join to the active years.
        own = p.withColumn("year", F.explode(F.sequence(F.col("create_year"),
                                                        F.greatest(F.col("create_year"), F.lit(last)))))
        spine = own.join(F.broadcast(y), ["year"], "inner").where(F.col("year") >= F.col("create_year"))
    else:
        y = F.broadcast(years.select("enterprise", "year"))
        spine = p.join(y, ["enterprise"], "inner").where(F.col("year") >= F.col("create_year"))
    return spine.drop("create_year")


def product_year_sales(wh: Warehouse, sales_only: bool = False, pooled: bool = False) -> DataFrame:
    """Products in every active year since their creation, with exact amount, profit and quantity.

    A sum that is 0 or empty is NULL.
    """
    spine = product_year_spine(wh.product, wh.header_years, pooled=pooled)
    m = product_year_measures(wh, sales_only=sales_only)
    out = spine.join(m, ["enterprise", "product_id", "year"], "left")
    for c in ("amount", "profit", "quantity"):
        out = out.withColumn(c, F.nullif(F.col(c), F.lit(0)))
    return out


def _finish(df: DataFrame, extra: list[str] | None = None) -> DataFrame:
    out = df.withColumn("top_products", pareto.top_flag(F.col("sold_abc"), F.col("profit_abc")))
    return out.select(*(extra or []), "enterprise", "product_id", F.col("year").cast("int"),
                      *RESULT_COLUMNS)


def _rank_company(rows: DataFrame, totals: DataFrame, order: list[Column],
                  is_seller: Column, n_blocks: int | None) -> DataFrame:
    joined = rows.join(F.broadcast(totals.withColumnRenamed("total_amount", "t_amount")
                                         .withColumnRenamed("total_profit", "t_profit")),
                       ["enterprise", "year"], "left")
    return pareto.classify(
        joined, ["enterprise", "year"], order, is_seller,
        [("amount", "t_amount", "sales_percentage", "sold"),
         ("profit", "t_profit", "profit_percentage", "profit")],
        n_blocks=n_blocks)


def product_abc(wh: Warehouse, sales_only: bool = False, n_blocks: int | None = None) -> DataFrame:
    """Classes per company, product and year (see the module docstring).

    ``sales_only`` counts only uncanceled sale lines in each product's amount and
    profit, so they add up to the totals.
    """
    rows = product_year_sales(wh, sales_only=sales_only)
    order = [F.col("amount").desc(), F.lower(F.col("description")).asc(), F.col("product_id").asc()]
    seller = F.coalesce(F.col("amount") != 0, F.lit(False))
    ranked = _rank_company(rows, company_totals(wh), order, seller, n_blocks)
    return _finish(ranked)


def product_abc_rank_each_measure(wh: Warehouse, n_blocks: int | None = None) -> DataFrame:
    """Sales classes as ``product_abc``; profit classes ranked in their own profit order."""
    rows = product_year_sales(wh).join(
        F.broadcast(company_totals(wh).withColumnRenamed("total_amount", "t_amount")
                                      .withColumnRenamed("total_profit", "t_profit")),
        ["enterprise", "year"], "left")
    by_sales = pareto.classify(
        rows, ["enterprise", "year"],
        [F.col("amount").desc(), F.lower(F.col("description")).asc(), F.col("product_id").asc()],
        F.coalesce(F.col("amount") != 0, F.lit(False)),
        [("amount", "t_amount", "sales_percentage", "sold")], n_blocks=n_blocks)
    by_profit = pareto.classify(
        by_sales, ["enterprise", "year"],
        [F.col("profit").desc(), F.lower(F.col("description")).asc(), F.col("product_id").asc()],
        F.coalesce(F.col("profit") != 0, F.lit(False)),
        [("profit", "t_profit", "profit_percentage", "profit")], n_blocks=n_blocks)
    return _finish(by_profit)


def product_abc_pooled(wh: Warehouse, n_blocks: int | None = None) -> DataFrame:
    """One ranking per year over every company's products, scope 'TODO'.

    Years are the union of all companies' header years and totals sum every
    company's sale lines.  Products with a negative amount are left out of the
    output (their lines still count in the totals); sellers have amount > 0.
    """
    rows = product_year_sales(wh, pooled=True).where(
        F.col("amount").isNull() | (F.col("amount") > 0))
    totals = F.broadcast(pooled_totals(wh).withColumnRenamed("total_amount", "t_amount")
                                          .withColumnRenamed("total_profit", "t_profit"))
    joined = rows.join(totals, ["year"], "left")
    order = [F.col("amount").desc(), F.lower(F.col("description")).asc(),
             F.col("enterprise").asc(), F.col("product_id").asc()]
    ranked = pareto.classify(
        joined, ["year"], order, F.col("amount").isNotNull(),
        [("amount", "t_amount", "sales_percentage", "sold"),
         ("profit", "t_profit", "profit_percentage", "profit")],
        n_blocks=n_blocks)
    return _finish(ranked.withColumn("scope", F.lit(TODO_SCOPE)), extra=["scope"])


def stamped(df: DataFrame, as_of: dt.datetime) -> DataFrame:
    return df.withColumn("last_update", ntz(as_of))


def rows_to_write_products(new_rows: DataFrame, stored: DataFrame, as_of: dt.datetime,
                           keys: list[str]) -> DataFrame:
    """Rows a nightly run writes over stored product results.

    A row is written when its key is not stored, or when the stored
    ``last_update`` falls in the same calendar year as the row's year.  Ranks
    come from the full ranking, computed before this filter.
    """
    s = stored.select(*keys, F.year("last_update").alias("_stored_year"))
    return (new_rows.join(s, keys, "left")
                    .where(F.col("_stored_year").isNull() | (F.col("_stored_year") == F.col("year")))
                    .drop("_stored_year")
                    .transform(lambda d: stamped(d, as_of)))


def class_migration(abc: DataFrame) -> DataFrame:
    """Year-over-year change of each product's classes within its company."""
    cur = abc.select("enterprise", "product_id", "year", "sold_abc", "profit_abc")
    prev = abc.select("enterprise", "product_id", (F.col("year") + 1).alias("year"),
                      F.col("sold_abc").alias("prev_sold_abc"),
                      F.col("profit_abc").alias("prev_profit_abc"))
    return (cur.join(prev, ["enterprise", "product_id", "year"], "inner")
               .select("enterprise", "product_id", F.col("year").cast("int"),
                       "prev_sold_abc", "sold_abc", "prev_profit_abc", "profit_abc",
                       ((F.col("sold_abc") != F.col("prev_sold_abc"))
                        | (F.col("profit_abc") != F.col("prev_profit_abc"))).alias("changed")))


def approx_product_abc(wh: Warehouse, ratio: float = 1.01, max_error: float = 0.5,
                       n_blocks: int | None = None) -> DataFrame:
    """Sales classes with a running share accurate to ``max_error`` points, without a full sort.

    Sellers are bucketed by amount on a geometric grid (bucket edges a factor
    ``ratio`` apart).  A per-bucket table, bounded by the number of grid cells
    and not by the number of products, gives each bucket's total and the sum of
    all buckets before it.  A product's running sum lies between the sum before
    its bucket plus its own amount and the sum through its bucket; the midpoint
    is off by at most half the bucket's share.  Buckets whose share could
    exceed 2 x ``max_error`` are ranked exactly inside the bucket, so every
    estimate stays within ``max_error`` points.  Classes follow the estimate.
    """
    rows = product_year_sales(wh)
    totals = company_totals(wh).withColumnRenamed("total_amount", "t_amount").drop("total_profit")
    seller = F.coalesce(F.col("amount") != 0, F.lit(False))
    a = F.col("amount").cast("double")
    cell = F.signum(a) * F.pow(F.lit(ratio), F.floor(F.log(ratio, F.abs(a))))
    sellers = rows.where(seller).withColumn("cell", cell)
    part = ["enterprise", "year"]
    cells = (sellers.groupBy(*part, "cell").agg(F.sum("amount").alias("cell_sum"))
             .join(F.broadcast(totals), part, "left"))
    w = Window.partitionBy(*part).orderBy(F.col("cell").desc()).rowsBetween(Window.unboundedPreceding, -1)
    cells = (cells.withColumn("before", F.coalesce(F.sum("cell_sum").over(w), F.lit(0)))
                  .withColumn("heavy", (F.col("t_amount") > 0)
                              & (F.abs(F.col("cell_sum")).cast("double") * 100.0
                                 > F.col("t_amount").cast("double") * (2 * max_error))))
    placed = sellers.join(cells, [*part, "cell"], "inner")
    heavy = running_sums_in_cells(placed.where(F.col("heavy")), part, n_blocks)
    light = placed.where(~F.col("heavy")).withColumn(
        "running", F.col("before") + (F.col("cell_sum") + F.col("amount")) / 2)
    est = heavy.unionByName(light.select(*heavy.columns))
    est = (est.withColumn("acc_sales_percentage", F.round(pareto.share(F.col("running"), F.col("t_amount")), 5))
              .withColumn("sold_abc", pareto.abc_class(F.col("running"), F.col("t_amount"))))
    others = rows.where(~seller).select(*part, "product_id",
                                        F.lit(100.0).alias("acc_sales_percentage"), F.lit("C").alias("sold_abc"))
    return (est.select(*part, "product_id", "acc_sales_percentage", "sold_abc").unionByName(others)
               .select("enterprise", "product_id", F.col("year").cast("int"), "acc_sales_percentage", "sold_abc"))


def running_sums_in_cells(placed: DataFrame, part: list[str], n_blocks: int | None) -> DataFrame:
    """Exact running sums inside heavy cells, offset by the sum of earlier cells."""
    order = [F.col("amount").desc(), F.lower(F.col("description")).asc(), F.col("product_id").asc()]
    ranked = pareto.running_sums(placed, [*part, "cell"], order, ["amount"], n_blocks, suffix="_in_cell")
    return ranked.withColumn("running", F.col("before") + F.col("amount_in_cell")).drop("amount_in_cell")


#: Binary logarithm of the entries of a sketch.  65,536 entries keep the standard error at 0.4%,
#: and sets of fewer members are counted exactly.
SKETCH_SIZE = 16


def approx_active_products(wh: Warehouse) -> DataFrame:
    """Approximate distinct products with an uncanceled sale per (scope, year), companies and 'TODO'.

    One Theta sketch per company and year is built from the monthly facts, and the
    pooled counts merge the companies' sketches instead of shuffling product ids.
    """
    key = F.to_json(F.struct("enterprise", "product_id"))
    sold = (wh.facts.where(F.col("product_id").isNotNull() & (F.col("sale_lines") > 0))
              .groupBy("enterprise", "year").agg(F.theta_sketch_agg(key, SKETCH_SIZE).alias("products")))
    pooled = sold.groupBy("year").agg(F.theta_union_agg("products", SKETCH_SIZE).alias("products"))
    return (sold.withColumnRenamed("enterprise", "scope")
                .unionByName(pooled.withColumn("scope", F.lit(TODO_SCOPE)))
                .select("scope", F.col("year").cast("int"),
                        F.theta_sketch_estimate("products").cast("bigint").alias("n_products")))
