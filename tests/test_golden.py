"""Hand-worked cases for product classes and the group stock ledger."""

import datetime as dt

from stockpareto.plans import product_abc as pabc
from stockpareto.plans.analysis_abc import GroupAnalysis

from helpers import ENT, dims, header, line, product, warehouse

T = dt.datetime


def test_product_abc_golden_case(spark):
    created = T(2023, 1, 1)
    rows = dims()
    rows["producto"] = [product(i, created) for i in range(1, 6)]
    rows["poliza"] = [(ENT, 100 + i, T(2024, 3, i)) for i in range(1, 5)]
    rows["movimiento"] = [header(100 + i, 2, False, True) for i in range(1, 5)]
    rows["movimientodetalle"] = [
        line(1, 101, 1, T(2024, 3, 1), 10, 500, 40),
        line(2, 102, 2, T(2024, 3, 2), 10, 300, 10),
        line(3, 103, 3, T(2024, 3, 3), 5, 150, 40),
        line(4, 104, 4, T(2024, 3, 4), 5, 50, 0),
    ]
    out = pabc.product_abc(warehouse(spark, **rows)).collect()
    got = {r.product_id: (r.acc_sales_percentage, r.sold_abc, r.acc_profit_percentage, r.profit_abc,
                          r.top_products) for r in out}
    assert got == {
        1: (50.0, "A", 33.33333, "A", "AA"),
        2: (80.0, "A", 100.0, "C", None),
        3: (95.0, "B", 83.33333, "B", None),
        4: (100.0, "C", 100.0, "C", None),
        5: (100.0, "C", 100.0, "C", None),
    }


def _stock_case(spark):
    rows = dims()
    rows["producto"] = [product(1, T(2023, 6, 1), code="AB-1")]
    rows["catalog_codes"] = [("Básicos", "ab-1")]
    rows["poliza"] = [(ENT, 201, T(2023, 12, 10)), (ENT, 202, T(2024, 1, 20)),
                      (ENT, 203, T(2024, 3, 5)), (ENT, 204, T(2024, 3, 20))]
    rows["movimiento"] = [header(201, 1, True, False), header(202, 2, False, True),
                          header(203, 2, False, True), header(204, 2, False, True, canceled=True)]
    rows["movimientodetalle"] = [
        line(1, 201, 1, T(2023, 12, 10), 100, 1000, 10),
        line(2, 202, 1, T(2024, 1, 20), 20, 300, 10),
        line(3, 203, 1, T(2024, 3, 5), 30, 600, 10),
        line(4, 204, 1, T(2024, 3, 20), 10, 200, 10),
    ]
    return GroupAnalysis(warehouse(spark, **rows))


def test_group_analysis_golden_case(spark):
    ga = _stock_case(spark)
    rows = {r.year: r for r in ga.analysis_abc(T(2024, 4, 15)).collect()}
    assert set(rows) == {2023, 2024}
    r23, r24 = rows[2023], rows[2024]
    assert r23.catalog == "Básicos"
    assert (float(r23.total_amount), float(r23.profit), r23.units_sold) == (0, 0, 0)
    assert [float(m.inventory_close_u) for m in r23.months] == [0] * 11 + [100]
    assert float(r23.months[11].month_sale_u) == 100 and float(r23.months[11].month_sale_p) == 1000
    assert float(r23.inventory_close_p) == 1000
    assert (r23.inventory_average_u, r23.inventory_average_p) == (8.33333, 83.33333)
    assert (r23.inventory_days, r23.monthly_roi) == (0, 0.0)
    assert (r23.sales_percentage, r23.acc_sales_percentage, r23.sold_abc, r23.profit_abc) == (0.0, 100.0, "C", "C")

    assert (float(r24.total_amount), float(r24.profit), r24.units_sold) == (900, 400, 50)
    assert [float(m.month_sale_u) for m in r24.months[:3]] == [20, 0, 40]
    assert [float(m.month_sale_p) for m in r24.months[:3]] == [300, 0, 800]
    assert [float(m.inventory_close_u) for m in r24.months] == [80, 80] + [40] * 10
    assert float(r24.inventory_close_p) == 400
    assert (r24.sold_average_month, r24.profit_average_month, r24.average_selling_cost) == (300.0, 133.33333, 166.66667)
    assert (r24.inventory_average_u, r24.inventory_average_p) == (186.66667, 1866.66667)
    assert (r24.inventory_days, r24.monthly_roi) == (72, 0.07143)
    assert (r24.sales_percentage, r24.acc_sales_percentage, r24.sold_abc, r24.profit_abc) == (100.0, 100.0, "C", "C")


def test_ledger_law_closing_adds_monthly_flow(spark):
    ga = _stock_case(spark)
    ledger = sorted(ga.group_stock_ledger().collect(), key=lambda r: (r.year, r.month))
    assert [float(r.closing_units) for r in ledger][-12:] == [80, 80] + [40] * 10
    elapsed = ga.analysis_abc(T(2024, 4, 15), elapsed_closings=True).where("year = 2024").first()
    assert elapsed.inventory_average_u == round((80 + 80 + 40) / 3, 5)
