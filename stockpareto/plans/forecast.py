"""Units of each product expected to sell in the next months, to plan purchases.

A product's level is its monthly mean over two years: one year alone follows chance too much.
The earlier year is first lifted by the growth of the product's family, and the months ahead are bent by the
family's season.  Growth of a small family is drawn toward that of its company, and every season toward none.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockpareto.plans.warehouse import Warehouse

PRODUCT = ["enterprise", "product_id"]
#: What the company's growth weighs, in families of average size.
COMPANY_WEIGHT = 0.5
#: Growth from one year to the next is taken as no less and no more than this.
GROWTH = (0.5, 2.0)
#: Share of a family's season of the last three years that is expected to come again.
SEASON_WEIGHT = 0.25


def _sum_where(condition: Column, value: str = "units") -> Column:
    return F.coalesce(F.sum(F.when(condition, F.col(value))), F.lit(0.0))


def _family_outlook(monthly: DataFrame, months: int) -> DataFrame:
    """Growth of every family and its season in each of the months ahead; ``ago`` counts months back, from 1."""
    ago = F.col("ago")
    families = monthly.groupBy("enterprise", "family_id").agg(
        _sum_where(ago <= 12).alias("new"), _sum_where(ago.between(13, 24)).alias("old"), (_sum_where(ago <= 36) / 12).alias("mean"),
        F.array(*[_sum_where(ago.isin([y * 12 - k % 12 for y in (1, 2, 3)])) for k in range(months)]).alias("same_month"))
    companies = families.groupBy("enterprise").agg(F.sum("old").alias("all_old"), F.sum("new").alias("all_new"), F.count("*").alias("families"))
    pull = F.lit(COMPANY_WEIGHT) / F.col("families")
    growth = F.try_divide(F.col("new") + pull * F.col("all_new"), F.col("old") + pull * F.col("all_old"))
    season = F.transform("same_month", lambda units: F.when(F.col("mean") > 0, 1 + SEASON_WEIGHT * (units / F.col("mean") - 1)).otherwise(1.0))
    return families.join(companies, "enterprise").select(
        "enterprise", "family_id", F.least(F.lit(GROWTH[1]), F.greatest(F.lit(GROWTH[0]), growth)).alias("growth"), season.alias("season"))


def demand_forecast(wh: Warehouse, as_of: dt.date, months: int = 3) -> DataFrame:
    """Expected units of every product ever sold before ``as_of``, the first day of a month, for each of the next months.

    A forecast is never negative, and nothing sold later is looked at.  A product not
    sold in the earlier year has the mean of the last twelve months as its level.
    """
    first = as_of.year * 12 + as_of.month - 1
    ago = F.lit(first) - (F.col("year") * 12 + F.col("month") - 1)
    families = wh.product.select("enterprise", F.col("id_admin").alias("product_id"), F.col("family_id"))
    monthly = (wh.facts.where(F.col("product_id").isNotNull() & (F.col("sale_lines") > 0) & (ago > 0))
               .select(*PRODUCT, ago.alias("ago"), F.col("sale_qty").cast("double").alias("units")).join(families, PRODUCT))
    products = monthly.groupBy(*PRODUCT, "family_id").agg(
        _sum_where(F.col("ago") <= 12).alias("new"), _sum_where(F.col("ago").between(13, 24)).alias("old"))
    level = F.when(F.col("old") > 0, (F.col("new") + F.col("old") * F.coalesce("growth", F.lit(1.0))) / 24).otherwise(F.col("new") / 12)
    ahead = [F.struct(F.lit(dt.date((first + k) // 12, (first + k) % 12 + 1, 1)).alias("month"),
                      F.greatest(F.lit(0.0), level * F.col("season")[k]).alias("forecast_units")) for k in range(months)]
    return products.join(_family_outlook(monthly, months), ["enterprise", "family_id"]).select(*PRODUCT, F.inline(F.array(*ahead)))
