"""Filtered reports against the reference statements with the same filters applied."""

import datetime as dt
import os

import duckdb
from pyspark.sql import functions as F

from stockpareto import jobs
from stockpareto.plans import product_abc as pabc
from stockpareto.plans import reports
from stockpareto.plans.analysis_abc import GroupAnalysis

from helpers import duckdb_views


def _con(base):
    con = duckdb.connect()
    duckdb_views(con, base)
    return con


def _ci(expr, term):
    return f"contains(strip_accents(lower({expr})), strip_accents(lower('{term}')))"


def test_invalid_report_start_is_rejected(spark, sf001):
    import pytest
    from stockpareto.plans.reports import InvalidReportRange
    with pytest.raises(InvalidReportRange):
        jobs.product_abc_report(spark, sf001, start="1990-01-01")
    with pytest.raises(InvalidReportRange):
        jobs.product_abc_report(spark, sf001, start="  ")


def test_blank_end_gives_zero_totals_and_start_year_stats(spark, sf001):
    rows = jobs.product_abc_report(spark, sf001, start="2023-02-01", end="", per_page=50).collect()
    assert rows
    assert all(float(r.total_amount) == 0 and float(r.units_sold) == 0 for r in rows)
    assert all(set(r.stats) <= {2023} for r in rows)
    assert [r.position for r in rows] == list(range(1, len(rows) + 1))


def test_pages_of_one_report_join_up(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    whole = jobs.product_abc_report(spark, base, start="2022-01-01", per_page=10**6).collect()
    n_pages = -(-len(whole) // 10)
    middle, last = -(-n_pages // 2), n_pages
    deep = jobs.product_abc_report_deep_page(spark, base).collect()
    assert [r.position for r in whole] == list(range(1, len(whole) + 1))
    assert {(r.page, r.n_pages) for r in deep} == {(middle, n_pages), (last, n_pages)}
    wanted = [r for r in whole if (r.position - 1) // 10 + 1 in (middle, last)]
    assert [(r.position, r.scope, r.product_id, r.year, r.stats) for r in deep] == [
        (r.position, r.scope, r.product_id, r.year, r.stats) for r in wanted]


def test_pages_outside_a_group_report_show_its_last_page(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    first = jobs.analysis_abc_report(spark, base, page="x").collect()
    last = first[0].n_pages
    assert first[0].page == 1 and last > 2
    assert {jobs.analysis_abc_report(spark, base, page=page).first().page for page in (0, -3, last + 5)} == {last}
    assert jobs.analysis_abc_report(spark, base, page=2).first().position == 11


def test_reports_of_a_night_come_from_what_it_stored(spark, data_root, tmp_path):
    folder, night = f"{data_root}/sf0.001", dt.datetime(2024, 7, 1)
    served = jobs.morning_reports(spark, folder, night, str(tmp_path))
    wh = jobs._warehouse_as_extracted(spark, folder, night)
    ga = GroupAnalysis(wh)
    results = reports.stacked_product_results(pabc.product_abc(wh), pabc.product_abc_pooled(wh))
    want = reports.product_abc_report(wh, results, ga.product_links, ga.members, ga.complete_groups(), "2022-01-01", "2024-06-30",
                                      "", "", "", "", "", None).drop("page", "n_pages")
    assert {r.last_update for r in served.collect()} == {night}
    assert sorted(map(tuple, served.drop("last_update").collect()), key=lambda r: r[14]) == sorted(map(tuple, want.collect()), key=lambda r: r[14])
    second = jobs.product_abc_report(spark, folder, "2022-01-01", "2024-06-30", page=2, night=str(tmp_path))
    assert [r.position for r in second.collect()] == list(range(11, 21))


def test_range_totals_equal_the_sums_of_the_lines(spark, sf001):
    wh = jobs.warehouse(spark, sf001)
    known = wh.product.select("enterprise", F.col("id_admin").alias("producto_id"))
    for start, end in (("2023-11-15", "2024-03-10"), ("2024-02-01", "2024-02-10"), ("2024-01-31", "2024-02-29"), ("2024-02-03", "2024-02-20"),
                       ("2023-12-01", "2023-12-31"), ("2024-03-05", "2024-03-05"), ("2024-03-05", "2024-03-01")):
        start, end = dt.date.fromisoformat(start), dt.date.fromisoformat(end)
        plain = reports.range_sale_lines(wh, start, end + dt.timedelta(days=1)).join(known, ["enterprise", "producto_id"]).groupBy(
            "enterprise", "producto_id").agg(F.sum("importe"), F.sum("cantidad"))
        got = reports.product_range_totals(wh, start, end).select("enterprise", "product_id", "total_amount", "units_sold")
        assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, map(tuple, plain.collect()))), (start, end)
