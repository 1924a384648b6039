"""Queries without a SQL statement: approximations against exact results, and the JSON round trip."""

import json
import os

import pytest
from pyspark.sql import functions as F

from stockpareto import jobs


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base(request, data_root):
    return os.path.join(data_root, request.param)


def test_approx_product_abc_is_within_half_a_point(spark, base):
    exact = jobs.product_abc(spark, base).select(
        "enterprise", "product_id", "year", F.col("acc_sales_percentage").alias("e"), F.col("sold_abc").alias("ec"))
    approx = jobs.approx_product_abc(spark, base)
    joined = exact.join(approx, ["enterprise", "product_id", "year"], "full")
    assert joined.count() == exact.count() == approx.count()
    assert joined.where(F.abs(F.col("e") - F.col("acc_sales_percentage")) > 0.5).count() == 0
    near_cut = (F.abs(F.col("e") - 80) <= 0.5) | (F.abs(F.col("e") - 95) <= 0.5)
    assert joined.where((F.col("ec") != F.col("sold_abc")) & ~near_cut).count() == 0


def test_approx_active_products_within_3_percent_and_exact_when_small(spark, base):
    wh = jobs.warehouse(spark, base)
    sold = wh.facts.where("product_id IS NOT NULL AND sale_lines > 0")
    exact = (sold.groupBy(F.col("enterprise").alias("scope"), "year").agg(F.countDistinct("product_id").alias("x"))
             .unionByName(sold.groupBy("year").agg(F.countDistinct("enterprise", "product_id").alias("x"))
                          .select(F.lit("TODO").alias("scope"), "year", "x")))
    got = jobs.approx_active_products(spark, base).join(exact, ["scope", "year"], "full")
    assert got.where(F.col("x").isNull() | F.col("n_products").isNull()).count() == 0
    assert got.where(F.abs(F.col("n_products") - F.col("x")) > 0.03 * F.col("x")).count() == 0
    assert got.where((F.col("x") < 100) & (F.col("n_products") != F.col("x"))).count() == 0


def test_json_export_round_trips_the_stored_rows(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    docs = jobs.report_json_export(spark, base).collect()
    stored = {(r.scope, r.enterprise, r.catalog, r.family_id, r.subfamily_id, r.year): r.asDict(recursive=True)
              for r in jobs.analysis_abc(spark, base).withColumn("scope", F.col("enterprise")).collect()}
    pooled = jobs.analysis_abc_pooled(spark, base).collect()
    stored.update({(r.scope, r.enterprise, r.catalog, r.family_id, r.subfamily_id, r.year): r.asDict(recursive=True)
                   for r in pooled})
    assert len(docs) == len(stored)
    for d in docs:
        doc = json.loads(d.json)
        row = stored[(d.scope, d.enterprise, d.catalog, d.family_id, d.subfamily_id, d.year)]
        assert doc["last_update"].startswith("2024-07-15T00:00:00")
        for name, value in row.items():
            assert name in doc
            if name == "months":
                assert [float(m["inventory_close_p"]) for m in value] == [float(m["inventory_close_p"])
                                                                          for m in doc[name]]
            elif value is None:
                assert doc[name] is None
            elif isinstance(value, (int, float)) or hasattr(value, "as_tuple"):
                assert abs(float(doc[name]) - float(value)) < 1e-6
            else:
                assert doc[name] == value
