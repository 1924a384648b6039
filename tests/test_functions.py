"""Column functions, sources, sinks and paging on small rows built here (including odd ones)."""

import math
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from stockpareto.functions import expressions as X
from stockpareto.operators.paging import Report, paginate, paginate_clamped
from stockpareto.plans import catalog as cat
from stockpareto.plans.analysis_abc import MONTH_NAMES, monthly_wide
from stockpareto.sources.csv_source import read_csv
from stockpareto.sources.erp import union_tenants
from stockpareto.sources.sinks import write_table


def test_payment_labels(spark):
    df = spark.createDataFrame([("01",), ("",), (None,), ("99",), ("07",), (" 01",), ("31",)], "c string")
    got = [r.l for r in df.select(X.payment_method_label(F.col("c")).alias("l")).collect()]
    assert got == ["01 Efectivo", "99 Por definir", "99 Por definir", "99 Por definir", None, None,
                   "31 Intermediario pagos"]


def test_years_in_range(spark):
    rows = [("2021-03-01", "2023-01-01"), ("2022-01-01", ""), ("2022-01-01", None),
            ("2023-01-01", "2021-01-01"), ("garbage", "2022-01-01")]
    df = spark.createDataFrame(rows, "s string, e string")
    got = [r.y for r in df.select(X.years_in_range(F.col("s"), F.col("e")).alias("y")).collect()]
    assert got == [[2021, 2022, 2023], [2022], [2022], [], []]


def test_contains_ignores_case_accents_and_treats_wildcards_as_text(spark):
    df = spark.createDataFrame([("Línea Hogar",), ("LINEA 50%",), ("linea_x",), (None,)], "n string")
    def hits(term):
        return sorted(r.n for r in df.where(X.contains_ci_ai(F.col("n"), term)).collect())
    assert hits("  linea ") == ["LINEA 50%", "Línea Hogar", "linea_x"]
    assert hits("%") == ["LINEA 50%"]
    assert hits("_") == ["linea_x"]
    assert X.contains_ci_ai(F.col("n"), "   ") is None


def test_bands(spark):
    df = spark.createDataFrame([(-0.1,), (0.0,), (10.0,), (10.5,), (None,)], "x double")
    assert [r.b for r in df.select(X.performance_band(F.col("x")).alias("b")).collect()] == \
        ["negative", "low", "low", "high", None]


def test_catalog_headers_cleaning_and_insertion(spark):
    # Upload rows are made up for the test, with repeats, NULLs and spelling variants.
    raw = spark.createDataFrame(
        [("Básicos", "ab-1"), ("Básicos", "ab-1"), ("BASICOS", "0012"), (None, "x"), ("Temporada ", None),
         ("Básicos ", "ab-2")], "`Catálogo` string, Codigo string")
    clean = cat.clean_mapping(cat.catalog_columns(raw))
    assert clean.count() == 3
    assert sorted(r.name for r in cat.catalog_names(clean).collect()) == ["BASICOS", "Básicos "]
    existing = spark.createDataFrame([("basicos",)], "name string")
    assert sorted(r.name for r in cat.insert_catalog_names(existing, clean).collect()) == ["Básicos ", "basicos"]
    with pytest.raises(cat.CatalogFileError):
        cat.catalog_columns(spark.createDataFrame([("a", "b")], "x string, y string"))


def test_paging_covers_the_report_once_and_clamps(spark):
    df = spark.range(23).withColumn("v", (F.col("id") * 7) % 5)
    order = [F.col("v").desc(), F.col("id")]
    seen = []
    for page in range(1, 4):
        rows = paginate(Report(df, order), [page], 10).collect()
        assert all(r.n_pages == 3 for r in rows)
        seen += [(r.position, r.id) for r in rows]
    assert [p for p, _ in seen] == list(range(1, 24))
    assert len({i for _, i in seen}) == 23
    assert paginate(Report(df, order), [4], 10).count() == 0
    last = paginate_clamped(Report(df, order), 99, 10).collect()
    assert {(r.page, r.n_pages, r.has_next, r.has_previous) for r in last} == {(3, 3, False, True)}
    assert paginate_clamped(Report(df, order), "abc", 10).first().page == 1
    empty = paginate_clamped(Report(df.where("id < 0"), order), 1, 10)
    assert empty.count() == 0


def test_csv_nan_becomes_null_and_union_tenants(spark):
    folder = tempfile.mkdtemp(prefix="csv-test-")
    path = os.path.join(folder, "mock.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("a,b\n1,NaN\n2,2.5\n")
    rows = read_csv(spark, path).orderBy("a").collect()
    assert rows[0].b is None and rows[1].b == 2.5
    a = spark.createDataFrame([(1,)], "id long")
    b = spark.createDataFrame([(2,)], "id long")
    assert sorted((r.enterprise, r.id) for r in union_tenants({"x": a, "y": b}).collect()) == [("x", 1), ("y", 2)]


def test_write_table_counts_rows(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="sink-test-"), "t")
    df = spark.range(17).withColumn("p", F.col("id") % 3)
    assert write_table(df, path, partition_by=["p"]) == 17
    assert spark.read.parquet(path).count() == 17


def test_monthly_wide_has_48_named_columns(spark):
    months = F.array(*[F.struct(F.lit(Decimal(i)).alias("month_sale_u"), F.lit(Decimal(0)).alias("month_sale_p"),
                                F.lit(Decimal(0)).alias("inventory_close_u"),
                                F.lit(Decimal(0)).alias("inventory_close_p")) for i in range(1, 13)])
    wide = monthly_wide(spark.range(1).withColumn("months", months))
    assert len([c for c in wide.columns if c != "id"]) == 48
    row = wide.first()
    assert float(row[f"month_sale_u_{MONTH_NAMES[11]}"]) == 12 and not math.isnan(float(row["month_sale_u_january"]))


def test_left_lookup_equals_a_left_join_with_null_keys(spark):
    from stockpareto.operators.joins import left_lookup
    rows = spark.createDataFrame([("a", 1, 10), ("a", None, 11), (None, 2, 12), ("b", 3, 13), ("a", 1, 14)],
                                 "e string, k long, v int")
    lookup = spark.createDataFrame([("a", 1, "x"), ("b", 9, "y")], "e string, k long, name string")
    got = left_lookup(rows, lookup, ["e", "k"])
    exp = rows.join(lookup, ["e", "k"], "left")
    assert got.exceptAll(exp).count() == 0 and exp.exceptAll(got).count() == 0


@pytest.mark.parametrize("how", ["left", "inner", "left_anti"])
def test_skew_split_join_equals_a_plain_join_with_a_hot_key(spark, how):
    from stockpareto.operators.joins import skew_split_join
    rows = [("a", 1, i) for i in range(400)] + [("a", k, k) for k in range(2, 60)] + [("a", None, 0), (None, 5, 1)]
    df = spark.createDataFrame(rows, "e string, k long, v int")
    lookup = spark.createDataFrame([("a", k, f"n{k}") for k in range(1, 40)], "e string, k long, name string")
    got = skew_split_join(df, lookup, ["e", "k"], how=how, hot_fraction=0.1)
    exp = df.join(lookup, ["e", "k"], how)
    assert got.exceptAll(exp).count() == 0 and exp.exceptAll(got).count() == 0


def test_newest_versions_sort_rows_only_after_the_shuffle(spark):
    from stockpareto.operators.versions import latest_versions
    rows = spark.createDataFrame([("e", 1, 1, "old"), ("e", 1, 3, "new"), ("e", 1, 3, "new"), ("e", 1, 2, None), ("e", None, 1, "x"), ("f", 1, 1, None)],
                                 "e string, k long, extracted_at long, v string")
    newest = latest_versions(rows, ["e", "k"])
    assert sorted(map(str, newest.collect())) == sorted(map(str, [r for i, r in enumerate(rows.collect()) if i in (1, 4, 5)]))
    plan = newest._jdf.queryExecution().executedPlan().toString()
    before_shuffle = plan[plan.rindex("Exchange hashpartitioning"):]
    assert "Sort" not in before_shuffle and "WindowGroupLimit" not in before_shuffle
