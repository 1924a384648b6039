"""Stock aging, products sold together and quarantined products on small tables made for the test."""

import datetime as dt
from decimal import Decimal as D

import pytest

from stockpareto.functions.expressions import times
from stockpareto.plans import insights
from stockpareto.plans import product_abc as pabc

from helpers import ENT, dims, header, line, product, warehouse

DAY = dt.datetime(2024, 4, 1)


@pytest.fixture(scope="module")
def wh(spark):
    created = dt.datetime(2020, 1, 1)
    sales = {1: [1, 2], 2: [1, 2, 2], 3: [1, 3], 4: [1, 2]}
    dates = {1: dt.datetime(2023, 5, 10), 2: dt.datetime(2024, 1, 5), 3: dt.datetime(2024, 3, 31, 12), 4: dt.datetime(2024, 4, 1)}
    return warehouse(
        spark, **dims(), producto=[*[product(k, created) for k in (1, 2, 3, 4)], (*product(9, created)[:7], 77, 1, LOADED_AT)],
        poliza=[(ENT, h, dates.get(h, created)) for h in (*sales, 8, 9)],
        movimiento=[*[header(h, 2, False, True, canceled=h == 4) for h in sales], header(8, 1, True, False), header(9, 2, False, True)],
        movimientodetalle=[*[line(10 * h + k, h, p, dates[h], 2, 30, 5) for h, items in sales.items() for k, p in enumerate(items)],
                           line(80, 8, 1, created, 100, 0, 5), line(90, 9, None, created, 1, 1, 1)])


LOADED_AT = dt.datetime(2025, 1, 1, 2, 0)


def test_stock_aging(wh):
    got = {r.product_id: r for r in insights.product_stock_aging(wh, pabc.product_abc(wh), DAY).collect()}
    assert set(got) == {1, 2, 3, 4}
    one = got[1]
    assert (one.stock_units, one.stock_value, one.last_sale, one.days_without_sale, one.units_sold_365) == (
        94, 470, dt.datetime(2024, 3, 31, 12), 0, 6)
    assert (got[2].days_without_sale, got[2].units_sold_365, got[2].stock_units) == (87, 6, -6)
    assert (got[4].stock_units, got[4].last_sale, got[4].days_without_sale, got[4].units_sold_365) == (0, None, None, 0)


def test_products_sold_together(wh):
    rows = insights.products_sold_together(wh, min_documents=2).collect()
    assert [(r.product_a, r.product_b, r.documents, r.confidence_a, r.confidence_b, r.lift) for r in rows] == [
        (1, 2, 2, pytest.approx(2 / 3), 1.0, 1.0)]
    assert {(r.product_a, r.product_b) for r in insights.products_sold_together(wh, 1).collect()} == {(1, 2), (1, 3)}


def test_a_product_of_an_unknown_family_is_quarantined(wh):
    assert [(r.id_admin, r.reason) for r in wh.product_quarantine.collect()] == [(9, "unknown_family")]


def test_products_of_large_and_fine_amounts_are_exact(spark):
    pairs = [(D("12345678901234.56789"), D("3.00001")), (D("-99999999999999999999.99999"), D("0.00001")), (D("0.99999"), D("0.99999")),
             (D("-1234.50000"), D("98765432109876.12345"))]
    rows = spark.createDataFrame(pairs, "a decimal(25,5), b decimal(25,5)")
    assert [r[0] for r in rows.select(times(rows.a, rows.b)).collect()] == [a * b for a, b in pairs]
