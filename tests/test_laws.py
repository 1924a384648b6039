"""Laws the rules promise, checked on whole tables (sf0.01 and the odd copy)."""

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from stockpareto import jobs


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base(request, data_root):
    return os.path.join(data_root, request.param)


def test_sales_only_months_add_up_to_total_amount(spark, base):
    rows = jobs.analysis_abc_sales_only(spark, base)
    month_sum = F.aggregate("months", F.lit(0).cast("decimal(38,5)"), lambda acc, m: acc + m["month_sale_p"])
    assert rows.where(month_sum != F.col("total_amount")).count() == 0


def test_group_sales_shares_add_up_to_100(spark, base):
    rows = jobs.analysis_abc(spark, base).where(F.col("total_amount") > 0)
    sums = rows.groupBy("enterprise", "year").agg(F.sum("sales_percentage").alias("s"))
    assert sums.where(F.abs(F.col("s") - 100) > 1e-3).count() == 0


def test_ledger_closing_adds_the_months_signed_flow(spark, base):
    ledger = jobs.group_stock_ledger(spark, base)
    keys = ["enterprise", "catalog", "family_id", "subfamily_id"]
    w = Window.partitionBy(*keys).orderBy("year", "month")
    steps = ledger.withColumn("prev", F.lag("closing_units").over(w)).withColumn(
        "prev_ym", F.lag(F.col("year") * 12 + F.col("month")).over(w))
    consecutive = steps.where(F.col("prev_ym") == F.col("year") * 12 + F.col("month") - 1)
    wh = jobs.warehouse(spark, base)
    ga = jobs._groups(spark, base)
    flows = ga.group_month_facts().select(*keys, "year", "month", F.col("stock_qty").alias("dq"))
    joined = consecutive.join(flows, [*keys, "year", "month"], "left")
    bad = joined.where(F.col("closing_units") != F.col("prev") + F.coalesce(F.col("dq"), F.lit(0)))
    assert consecutive.count() > 0
    assert bad.count() == 0
    assert wh is ga.wh


def test_pooled_products_have_no_negative_amounts_and_ids_stay_per_company(spark, base):
    pooled = jobs.product_abc_pooled(spark, base)
    sales = jobs.product_year_sales(spark, base)
    negative = sales.where(F.col("amount") < 0).select("enterprise", "product_id", "year")
    assert pooled.join(negative, ["enterprise", "product_id", "year"], "left_semi").count() == 0
    assert pooled.groupBy("enterprise", "product_id", "year").count().where("count > 1").count() == 0
