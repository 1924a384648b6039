"""Rankings of changed years alone, against rankings of everything."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stockpareto import jobs
from stockpareto.plans import changed_years, warehouse
from stockpareto.plans import product_abc as pabc
from stockpareto.plans.warehouse import Warehouse

from helpers import ENT, dims, header, line, product, sources

KEYS = ["enterprise", "product_id", "year"]
NIGHT = dt.datetime(2024, 7, 1)


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_class_changes_equal_those_between_two_full_rankings(spark, request, folder):
    data = request.getfixturevalue(folder)
    now, before = jobs.warehouse(spark, data), jobs._warehouse_as_extracted(spark, data, NIGHT)
    sides = []
    for side, wh in (("old", before), ("new", now)):
        sales = pabc.product_year_sales(wh).select(*KEYS, "amount", "profit")
        sides.append(pabc.product_abc(wh).select(*KEYS, "sold_abc", "profit_abc").join(sales, KEYS)
                     .select(*KEYS, *[F.col(c).alias(f"{side}_{c}") for c in ("sold_abc", "profit_abc", "amount", "profit")]))
    want = set()
    for r in sides[0].join(sides[1], KEYS, "full").collect():
        classes = (r.old_sold_abc, r.new_sold_abc, r.old_profit_abc, r.new_profit_abc)
        if classes[0] != classes[1] or classes[2] != classes[3]:
            want.add((r.enterprise, r.product_id, r.year, *classes, (r.old_amount, r.old_profit) != (r.new_amount, r.new_profit)))
    got = [tuple(r) for r in jobs.nightly_class_changes(spark, data, NIGHT).collect()]
    assert len(got) == len(set(got)) and set(got) == want and want


def test_one_changed_line_touches_one_year(spark):
    created, read = dt.datetime(2020, 1, 1), dt.datetime(2025, 1, 1, 2)
    years = (2021, 2022, 2023)
    old_line = line(1, 2022, 1, dt.datetime(2022, 3, 1), 1, 10, 5)
    again = line(2, 2023, 1, dt.datetime(2023, 3, 1), 1, 10, 5)
    tables = dict(dims(), producto=[product(1, created)], poliza=[(ENT, y, dt.datetime(y, 2, 1)) for y in years],
                  movimiento=[header(y, 2, False, True) for y in years])
    later = read + dt.timedelta(days=1)
    # The first line gets another amount; the second is read again as it was.
    newer = [(*old_line[:9], old_line[9] * 2, *old_line[10:-1], later), (*again[:-1], later)]
    before = Warehouse(sources(spark, **tables, movimientodetalle=[old_line, again]))
    now = Warehouse(sources(spark, **tables, movimientodetalle=[old_line, again, *newer]))
    assert [tuple(r) for r in changed_years.changed_years(before, now, read).collect()] == [(ENT, 2022)]


def test_one_pass_gives_the_lines_of_both_nights(spark):
    night, day = dt.datetime(2025, 1, 3), dt.timedelta(days=1)

    def version(lid, amount, read):
        return (*line(lid, 1, 1, dt.datetime(2022, 3, 1), 1, amount, 5)[:-1], read)

    log = [version(1, 10, night - 2 * day), version(1, 11, night - day), version(1, 12, night + day), version(1, 13, night + 2 * day),
           version(2, 20, night), version(2, 20, night), version(3, 30, night + day)]
    found = changed_years.line_states(sources(spark, movimientodetalle=log).movimientodetalle, night).collect()
    assert sorted((r.id, int(r.importe), r.is_old, r.is_new) for r in found) == [
        (1, 11, True, False), (1, 13, False, True), (2, 20, True, True), (3, 30, False, True)]


def test_facts_at_hand_are_not_derived_again(spark, monkeypatch):
    days = [dt.datetime(year, 3, 1) for year in (2022, 2023)]
    wh = Warehouse(sources(spark, **dims(), producto=[product(1, days[0])], movimiento=[header(1, 2, False, True)], poliza=[(ENT, 1, days[0])],
                           movimientodetalle=[line(k, 1, 1, day, k, 2, 1) for k, day in enumerate(days, 1)]))
    years = spark.createDataFrame([(ENT, 2023)], "enterprise string, year int")
    derived = changed_years.YearsOnly(wh, years).facts.collect()
    assert len(derived) == 1 and wh.facts.count() == 2
    monkeypatch.setattr(warehouse, "materialize", lambda *_, **__: pytest.fail("derived again"))
    found = changed_years.YearsOnly(wh, years).facts
    assert found.select(*derived[0].asDict()).collect() == derived
