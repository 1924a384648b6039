"""Group analysis: sales, monthly flow, stock ledger, inventory KPIs and classes.

A group is (catalog, family, subfamily) within a company; it exists from the
first year any member product was created.  Group-years are the group's years
of its company's line activity (or of any company's, for the pooled ranking)
from that first year on.

Everything starts from the monthly product facts, joined once to each
product's group and aggregated to (group, year, month).  The stock ledger is a
running sum per group over months of all history; a group has at most one row
per calendar month, so that window is bounded by the calendar, not the data.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockpareto.functions.expressions import (SUM5, months_elapsed, ntz, pct5, round_half_away_int,
                                               safe_div)
from stockpareto.operators import pareto
from stockpareto.plans import catalog as cat
from stockpareto.plans.facts import TODO_SCOPE
from stockpareto.plans.warehouse import Warehouse
from stockpareto.session import materialize

GROUP = ["enterprise", "catalog", "family_id", "subfamily_id"]
GROUP_YEAR = [*GROUP, "year"]
RANK_COLUMNS = ["sales_percentage", "acc_sales_percentage", "profit_percentage",
                "acc_profit_percentage", "sold_abc", "profit_abc", "top_products"]
VALUE_COLUMNS = ["total_amount", "profit", "units_sold", "months", "inventory_close_u",
                 "inventory_close_p", "actual_inventory", "sold_average_month",
                 "profit_average_month", "average_selling_cost", "inventory_average_u",
                 "inventory_average_p", "inventory_days", "monthly_roi"]
def _zero():
    return F.lit(0).cast(SUM5)


class GroupAnalysis:
    """Group-level plans over one warehouse; properties share sub-plans."""

    def __init__(self, wh: Warehouse, mapping: DataFrame | None = None, links: DataFrame | None = None):
        self.wh = wh
        self._links = links
        self.mapping = mapping if mapping is not None else wh.src.catalog_codes
        self._values: dict[tuple, DataFrame] = {}

    # -- groups -------------------------------------------------------------
    @cached_property
    def product_links(self) -> DataFrame:
        """Each product's catalog: the stored links, if given, else those that follow from the mapping."""
        return materialize(cat.product_catalogs(self.wh.product, self.mapping)) if self._links is None else self._links

    @cached_property
    def members(self) -> DataFrame:
        return cat.product_groups(self.wh.product, self.product_links)

    def complete_groups(self) -> DataFrame:
        return (self.members.groupBy(*GROUP)
                .agg(F.min(F.year("create_date")).alias("first_year"),
                     F.count("*").alias("n_products")))

    @cached_property
    def _pooled_group_years(self) -> DataFrame:
        g = self.complete_groups().select(*GROUP, "first_year")
        y = self.wh.line_years.select("year").distinct()
        last = y.agg(F.max("year")).first()[0]
        if last is None:
            return g.withColumn("year", F.lit(None).cast("int")).where(F.lit(False)).drop("first_year")
        # Each group's own run of years, then an equi-join to the active years.
        own = g.withColumn("year", F.explode(F.sequence(F.col("first_year"),
                                                        F.greatest(F.col("first_year"), F.lit(last)))))
        gy = own.join(F.broadcast(y), ["year"], "inner").where(F.col("year") >= F.col("first_year"))
        return gy.select(*GROUP, F.col("year").cast("int").alias("year"))

    def group_years(self, pooled: bool = False) -> DataFrame:
        """Each group with each line year of its company (any company when pooled) >= first_year."""
        gy = self._pooled_group_years
        return gy if pooled else self.company_rows(gy)

    def company_rows(self, df: DataFrame) -> DataFrame:
        """Rows of group-years whose year is a line year of the group's own company."""
        return df.join(F.broadcast(self.wh.line_years), ["enterprise", "year"], "left_semi")

    # -- monthly facts per group ---------------------------------------------
    @cached_property
    def _group_month_facts(self) -> DataFrame:
        m = self.members.select("enterprise", "product_id", "catalog", "family_id", "subfamily_id")
        f = self.wh.facts.where(F.col("product_id").isNotNull())
        return materialize(f.join(m, ["enterprise", "product_id"], "inner")
                 .groupBy(*GROUP, "year", "month")
                 .agg(*[F.sum(c).alias(c) for c in
                        ("sale_amount", "sale_profit", "sale_qty", "flow_qty", "flow_amount",
                         "stock_qty", "stock_value")]))

    def group_month_facts(self) -> DataFrame:
        return self._group_month_facts

    def group_year_sales(self, pooled: bool = False, _gmf: DataFrame | None = None) -> DataFrame:
        gmf = _gmf if _gmf is not None else self.group_month_facts()
        yearly = (gmf.groupBy(*GROUP_YEAR)
                     .agg(F.sum("sale_amount").alias("sa"), F.sum("sale_profit").alias("sp"),
                          F.sum("sale_qty").alias("sq")))
        return (self.group_years(pooled).join(yearly, GROUP_YEAR, "left")
                .select(*GROUP_YEAR,
                        F.coalesce(F.col("sa"), _zero()).cast(SUM5).alias("total_amount"),
                        F.coalesce(F.col("sp"), _zero()).cast(SUM5).alias("profit"),
                        round_half_away_int(F.coalesce(F.col("sq"), _zero())).alias("units_sold"),
                        F.coalesce(F.col("sq"), _zero()).cast(SUM5).alias("units_sold_exact")))

    def _month_spine(self, group_years: DataFrame) -> DataFrame:
        return group_years.select(*GROUP_YEAR, F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month"))

    def group_monthly_flow(self, pooled: bool = False, sales_only: bool = False,
                           _gmf: DataFrame | None = None) -> DataFrame:
        """Units and amount per group-month; stock documents, or uncanceled sales if ``sales_only``."""
        gmf = _gmf if _gmf is not None else self.group_month_facts()
        u, a = ("sale_qty", "sale_amount") if sales_only else ("flow_qty", "flow_amount")
        spine = self._month_spine(self.group_years(pooled))
        return (spine.join(gmf.select(*GROUP_YEAR, "month", F.col(u).alias("_u"), F.col(a).alias("_a")),
                           [*GROUP_YEAR, "month"], "left")
                .select(*GROUP_YEAR, F.col("month").cast("int"),
                        F.coalesce(F.col("_u"), _zero()).cast(SUM5).alias("units"),
                        F.coalesce(F.col("_a"), _zero()).cast(SUM5).alias("amount")))

    def group_stock_ledger(self, pooled: bool = False, _gmf: DataFrame | None = None) -> DataFrame:
        """Month-end stock (units, value) per group-month, summed over all earlier history.

        Signed monthly flows and the output month spine are stacked and one
        running sum per group runs over month order; flows sort before the spine
        row of the same month, so a month's closing includes its own flow.
        """
        gmf = _gmf if _gmf is not None else self.group_month_facts()
        flows = gmf.where(F.col("stock_qty").isNotNull() | F.col("stock_value").isNotNull()).select(
            *GROUP, (F.col("year") * 12 + F.col("month") - 1).alias("ym"), F.lit(0).alias("is_out"),
            F.coalesce(F.col("stock_qty"), _zero()).alias("dq"), F.coalesce(F.col("stock_value"), F.lit(0)).alias("dv"),
            F.lit(None).cast("int").alias("year"), F.lit(None).cast("int").alias("month"))
        spine = self._month_spine(self.group_years(pooled)).select(
            *GROUP, (F.col("year") * 12 + F.col("month") - 1).alias("ym"), F.lit(1).alias("is_out"),
            F.lit(0).alias("dq"), F.lit(0).alias("dv"), "year", "month")
        w = (Window.partitionBy(*GROUP).orderBy("ym", "is_out")
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
        stacked = flows.unionByName(spine, allowMissingColumns=False)
        return (stacked
                .withColumn("closing_units", F.sum("dq").over(w))
                .withColumn("closing_value", F.sum("dv").over(w))
                .where(F.col("is_out") == 1)
                .select(*GROUP, F.col("year").cast("int"), F.col("month").cast("int"),
                        F.col("closing_units").cast(SUM5), F.col("closing_value").cast(SUM5)))

    # -- yearly values --------------------------------------------------------
    def group_values(self, as_of: dt.datetime, pooled: bool = False, sales_only: bool = False,
                     elapsed_closings: bool = False) -> DataFrame:
        """All non-ranking columns of a group-year (see ``inventory_kpis``).

        Computed once over the pooled group-years, a superset of each company's,
        and stored; a group-year's values do not depend on the ranking scope.
        """
        key = (as_of, sales_only, elapsed_closings)
        if key not in self._values:
            self._values[key] = materialize(self._group_values(as_of, sales_only, elapsed_closings))
        values = self._values[key]
        return values if pooled else self.company_rows(values)

    def _group_values(self, as_of: dt.datetime, sales_only: bool, elapsed_closings: bool) -> DataFrame:
        pooled = True
        gmf = self.group_month_facts()
        sales = self.group_year_sales(pooled, _gmf=gmf)
        flow = self.group_monthly_flow(pooled, sales_only=sales_only, _gmf=gmf)
        ledger = self.group_stock_ledger(pooled, _gmf=gmf)
        d = months_elapsed(F.col("year"), as_of)
        monthly = (flow.join(ledger, [*GROUP_YEAR, "month"], "inner")
                   .groupBy(*GROUP_YEAR)
                   .agg(F.array_sort(F.collect_list(F.struct(
                           "month", F.col("units").alias("month_sale_u"), F.col("amount").alias("month_sale_p"),
                           F.col("closing_units").alias("inventory_close_u"),
                           F.col("closing_value").alias("inventory_close_p")))).alias("_m"),
                        F.sum("closing_units").alias("_sum_cu"), F.sum("closing_value").alias("_sum_cv"),
                        F.sum(F.when(F.col("month") <= d, F.col("closing_units"))).alias("_el_cu"),
                        F.sum(F.when(F.col("month") <= d, F.col("closing_value"))).alias("_el_cv"),
                        F.max(F.when(F.col("month") == 12, F.col("closing_units"))).alias("inventory_close_u"),
                        F.max(F.when(F.col("month") == 12, F.col("closing_value"))).alias("inventory_close_p")))
        out = sales.join(monthly, GROUP_YEAR, "inner")
        return inventory_kpis(out, d, elapsed_closings)

    def analysis_abc(self, as_of: dt.datetime, pooled: bool = False, sales_only: bool = False,
                     elapsed_closings: bool = False, n_blocks: int | None = None) -> DataFrame:
        values = self.group_values(as_of, pooled=pooled, sales_only=sales_only,
                                   elapsed_closings=elapsed_closings)
        return rank_groups(values, pooled=pooled, n_blocks=n_blocks)


def inventory_kpis(df: DataFrame, d, elapsed_closings: bool = False) -> DataFrame:
    """Averages, days of inventory and monthly ROI of group-years.

    d is the months-elapsed divisor; with d = 0 the five averages are 0.
    Computed unrounded in double; ratios rounded to 5 places at the end.
    """
    cu = F.col("_el_cu") if elapsed_closings else F.col("_sum_cu")
    cv = F.col("_el_cv") if elapsed_closings else F.col("_sum_cv")
    dpos = d > 0
    sold_avg = F.when(dpos, F.col("total_amount").cast("double") / d).otherwise(F.lit(0.0))
    profit_avg = F.when(dpos, F.col("profit").cast("double") / d).otherwise(F.lit(0.0))
    cost_avg = F.when(dpos & (F.col("total_amount") != 0),
                      (F.col("total_amount") - F.col("profit")).cast("double") / d).otherwise(F.lit(0.0))
    inv_u = F.when(dpos, F.coalesce(cu, F.lit(0)).cast("double") / d).otherwise(F.lit(0.0))
    inv_p = F.when(dpos, F.coalesce(cv, F.lit(0)).cast("double") / d).otherwise(F.lit(0.0))
    out = (df.withColumn("actual_inventory", F.col("inventory_close_p"))
             .withColumn("_sold_avg", sold_avg).withColumn("_profit_avg", profit_avg)
             .withColumn("_cost_avg", cost_avg).withColumn("_inv_u", inv_u).withColumn("_inv_p", inv_p))
    return (out
            .withColumn("months", F.transform("_m", lambda s: F.struct(
                s["month_sale_u"].alias("month_sale_u"), s["month_sale_p"].alias("month_sale_p"),
                s["inventory_close_u"].alias("inventory_close_u"),
                s["inventory_close_p"].alias("inventory_close_p"))))
            .withColumn("sold_average_month", pct5(F.col("_sold_avg")))
            .withColumn("profit_average_month", pct5(F.col("_profit_avg")))
            .withColumn("average_selling_cost", pct5(F.col("_cost_avg")))
            .withColumn("inventory_average_u", pct5(F.col("_inv_u")))
            .withColumn("inventory_average_p", pct5(F.col("_inv_p")))
            .withColumn("inventory_days", round_half_away_int(
                safe_div(F.col("actual_inventory"), F.col("_cost_avg")) * 30.0))
            .withColumn("monthly_roi", pct5(safe_div(F.col("_profit_avg"), F.col("_inv_p"))))
            .select(*GROUP_YEAR, "units_sold_exact", *VALUE_COLUMNS))


def rank_groups(values: DataFrame, pooled: bool = False, n_blocks: int | None = None) -> DataFrame:
    """Classes per (company, year), or per year over all companies when pooled.

    Sellers have total_amount > 0; shares divide by the sellers' summed amount
    and profit.
    """
    part = ["year"] if pooled else ["enterprise", "year"]
    seller = F.col("total_amount") > 0
    totals = (values.where(seller).groupBy(*part)
                    .agg(F.sum("total_amount").alias("t_amount"), F.sum("profit").alias("t_profit")))
    order = ([F.col("total_amount").desc(), F.col("catalog").asc(), F.col("enterprise").asc(),
              F.col("family_id").asc(), F.col("subfamily_id").asc()] if pooled else
             [F.col("total_amount").desc(), F.col("catalog").asc(),
              F.col("family_id").asc(), F.col("subfamily_id").asc()])
    # Only sellers are ranked, without the columns that the ranking does not need.
    sellers = values.where(seller).select(*GROUP_YEAR, "total_amount", "profit").join(F.broadcast(totals), part)
    ranked = pareto.classify(
        sellers, part, order, seller,
        [("total_amount", "t_amount", "sales_percentage", "sold"),
         ("profit", "t_profit", "profit_percentage", "profit")], n_blocks=n_blocks)
    ranked = ranked.withColumn("top_products", pareto.top_flag(F.col("sold_abc"), F.col("profit_abc")))
    unranked = {"sales_percentage": 0.0, "acc_sales_percentage": 100.0, "profit_percentage": 0.0,
                "acc_profit_percentage": 100.0, "sold_abc": "C", "profit_abc": "C"}
    rows = values.join(ranked.select(*GROUP_YEAR, *RANK_COLUMNS), GROUP_YEAR, "left").fillna(unranked)
    cols = [*GROUP_YEAR, *VALUE_COLUMNS, *RANK_COLUMNS]
    if pooled:
        return rows.select(F.lit(TODO_SCOPE).alias("scope"), *cols)
    return rows.select(*cols)


def rows_to_write_groups(new_rows: DataFrame, stored: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Group rows a nightly run writes: not stored, or stored in a year not later than the row's."""
    s = stored.select(*GROUP_YEAR, F.year("last_update").alias("_stored_year"))
    return (new_rows.join(s, GROUP_YEAR, "left")
                    .where(F.col("_stored_year").isNull() | (F.col("_stored_year") <= F.col("year")))
                    .drop("_stored_year")
                    .withColumn("last_update", ntz(as_of)))


def profit_margin(sales: DataFrame) -> DataFrame:
    """100 x profit / total_amount per group-year, 0 when the amount is 0."""
    return sales.select(*GROUP_YEAR, pct5(safe_div(F.col("profit") * 100, F.col("total_amount"))).alias("margin"))


def performance_bands(rows: DataFrame) -> DataFrame:
    from stockpareto.functions.expressions import performance_band
    return rows.select("scope", *GROUP_YEAR,
                       *[performance_band(F.col(c)).alias(f"{c}_band") for c in
                         ("profit", "profit_percentage", "acc_profit_percentage", "monthly_roi")])


def catalog_year_rollup(rows: DataFrame) -> DataFrame:
    """Sums per (scope, catalog, year) plus a NULL-catalog total per (scope, year)."""
    agg = [F.sum("total_amount").cast(SUM5).alias("total_amount"),
           F.sum("profit").cast(SUM5).alias("profit"),
           F.sum("units_sold").cast("bigint").alias("units_sold"),
           F.sum("actual_inventory").cast(SUM5).alias("actual_inventory")]
    return (rows.rollup("scope", "year", "catalog").agg(*agg, F.grouping_id().alias("_g"))
                .where(F.col("_g") <= 1)
                .select("scope", "catalog", "year", "total_amount", "profit", "units_sold",
                        "actual_inventory"))


MONTH_NAMES = ["january", "february", "march", "april", "may", "june", "july", "august",
               "september", "october", "november", "december"]


def monthly_wide(rows: DataFrame) -> DataFrame:
    """The twelve month structs as 48 columns <measure>_<english month>, as the result table stores them."""
    cols = [F.col("months")[i][m].alias(f"{m}_{name}")
            for m in ("month_sale_u", "month_sale_p", "inventory_close_u", "inventory_close_p")
            for i, name in enumerate(MONTH_NAMES)]
    return rows.select(*[c for c in rows.columns if c != "months"], *cols)
