"""Which rankings a night's changes can alter, and rankings of those years alone.

A product's class depends on the lines, headers and products of its company and year, and in the
pooled ranking on those of all companies in that year.  So from the rows that changed since the
last night follow the years to rank again; all others keep their results.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockpareto.functions.expressions import ntz
from stockpareto.operators.joins import spread
from stockpareto.plans import product_abc as pabc
from stockpareto.plans.warehouse import Warehouse
from stockpareto.session import materialize
from stockpareto.sources.erp import VERSION_KEYS

COMPANY_YEAR = ["enterprise", "year"]
PRODUCT_YEAR = ["enterprise", "product_id", "year"]
#: What a ranking reads of a line.
LINE_VALUES = ["movimiento_id", "producto_id", "fecha", "cantidad", "importe", "costo_venta"]


class YearsOnly(Warehouse):
    """A warehouse's products with only the lines and document years of the given companies and years.

    ``years`` has one row per company and calendar year at most, so it is broadcast.
    ``lines`` are the warehouse's current lines where they are already at hand.
    """

    def __init__(self, whole: Warehouse, years: DataFrame, lines: DataFrame | None = None):
        super().__init__(whole.src)
        self.whole = whole
        self.years = years
        self.lines_at_hand = lines

    @property
    def product(self) -> DataFrame:
        return self.whole.product

    @property
    def headers(self) -> DataFrame:
        return self.whole.headers

    @cached_property
    def lines_current(self) -> DataFrame:
        # The span of years is given as constants too, which lets the scan skip files.
        first, last = self.years.agg(F.min("year"), F.max("year")).first()
        span = F.lit(False) if first is None else ((F.col("fecha") >= ntz(dt.datetime(first, 1, 1))) & (F.col("fecha") < ntz(dt.datetime(last + 1, 1, 1))))
        lines = self.whole.lines_current if self.lines_at_hand is None else self.lines_at_hand
        lines = lines.where(span).withColumn("year", F.year("fecha"))
        return lines.join(F.broadcast(self.years), COMPANY_YEAR, "left_semi").drop("year")

    @cached_property
    def facts(self) -> DataFrame:
        """The monthly facts of the years, taken from those of the whole warehouse if it has them already."""
        if "facts" in vars(self.whole):
            return self.whole.facts.join(F.broadcast(self.years), COMPANY_YEAR, "left_semi")
        return super().facts

    @cached_property
    def header_years(self) -> DataFrame:
        return self.whole.header_years.join(F.broadcast(self.years), COMPANY_YEAR, "left_semi")


def _changed(log: DataFrame, table: str, content: list[str], since: dt.datetime) -> DataFrame:
    """Keys whose ``content`` differs from what it was at ``since``, as (keys, old, new); re-read rows alone are no change."""
    keys, read = VERSION_KEYS[table], F.col("extracted_at")
    touched = log.where(read > ntz(since)).select(*keys).distinct()
    value = F.struct(*content)
    return (log.join(touched, list(keys), "left_semi").groupBy(*keys)
            .agg(F.max_by(value, F.when(read <= ntz(since), read)).alias("old"), F.max_by(value, read).alias("new"))
            .where(~F.col("old").eqNullSafe(F.col("new"))))


def line_states(log: DataFrame, since: dt.datetime) -> DataFrame:
    """The lines as they stood at ``since`` (``is_old``) and as they stand now (``is_new``), in one pass over the log.

    A line that was not read again since then is one row with both flags.
    """
    keys, read, newer = VERSION_KEYS["movimientodetalle"], F.col("extracted_at"), F.col("_newer")
    rows = spread(log.select(*keys, *LINE_VALUES, "extracted_at"), keys, log.count())
    return (rows.withColumn("_newer", F.lag(read).over(Window.partitionBy(*keys).orderBy(read.desc())))
            .select(*keys, *LINE_VALUES, newer.isNull().alias("is_new"),
                    ((read <= ntz(since)) & F.coalesce(newer > ntz(since), F.lit(True))).alias("is_old"))
            .where("is_old OR is_new"))


def changed_years(before: Warehouse, now: Warehouse, since: dt.datetime, states: DataFrame | None = None) -> DataFrame:
    """(enterprise, year) whose company ranking can differ between the extracts up to ``since`` and all of them.

    ``states`` are the ``line_states`` of the log, where they are already stored.
    """
    states = materialize(line_states(now.src.movimientodetalle, since), "line-states") if states is None else states
    value = F.struct(*LINE_VALUES)
    lines = (states.where("is_old != is_new").groupBy(*VERSION_KEYS["movimientodetalle"])
             .agg(*[F.max_by(value, F.when(F.col(f"is_{side}"), 1)).alias(side) for side in ("old", "new")])
             .where(~F.col("old").eqNullSafe(F.col("new"))))
    heads = materialize(_changed(now.src.movimiento, "movimiento", ["tipo_movimiento", "cancelado"], since)
                        .select("enterprise", "poliza_ptr_id"), "changed-headers")
    dated = now.headers.join(heads, ["enterprise", "poliza_ptr_id"], "left_semi").select("enterprise", F.year("movement_date").alias("year"))
    held = states.where("is_new").join(heads.withColumnRenamed("poliza_ptr_id", "movimiento_id"), ["enterprise", "movimiento_id"], "left_semi")
    # A product that is new or was altered can stand in every year since its creation.
    shown = ["description", "create_date"]
    old, new = (wh.product.select("enterprise", "id_admin", F.struct(*shown).alias(side)) for wh, side in ((before, "old"), (now, "new")))
    products = old.join(new, ["enterprise", "id_admin"], "full").where(~F.col("old").eqNullSafe(F.col("new")))
    since_year = products.groupBy("enterprise").agg(F.min(F.year(F.least("old.create_date", "new.create_date"))).alias("from"))
    active = before.header_years.union(now.header_years).distinct()
    parts = [lines.select("enterprise", F.year(f"{side}.fecha").alias("year")) for side in ("old", "new")]
    parts += [dated, held.select("enterprise", F.year("fecha").alias("year")),
              active.join(since_year, "enterprise").where(F.col("year") >= F.col("from")).select(*COMPANY_YEAR)]
    return materialize(reduce(DataFrame.union, parts).where(F.col("year").isNotNull()).distinct(), "changed-years")


def nightly_class_changes(before: Warehouse, now: Warehouse, since: dt.datetime) -> DataFrame:
    """Products whose class changed since an earlier night, and whether their own sales of the year did.

    Only the changed years are ranked, once as they were and once as they are.
    """
    states = materialize(line_states(now.src.movimientodetalle, since), "line-states")
    years = changed_years(before, now, since, states)
    sides = []
    for side, wh in (("old", before), ("new", now)):
        part = YearsOnly(wh, years, states.where(f"is_{side}"))
        sales = pabc.product_year_sales(part).select(*PRODUCT_YEAR, F.struct("amount", "profit").alias(f"{side}_sales"))
        sides.append(pabc.product_abc(part).select(*PRODUCT_YEAR, *[F.col(c).alias(f"{side}_{c}") for c in ("sold_abc", "profit_abc")])
                     .join(sales, PRODUCT_YEAR))
    both = sides[0].join(sides[1], PRODUCT_YEAR, "full")

    def differs(name: str):
        return ~F.col(f"old_{name}").eqNullSafe(F.col(f"new_{name}"))

    own = differs("sales.amount") | differs("sales.profit")
    return (both.where(differs("sold_abc") | differs("profit_abc"))
            .select(*PRODUCT_YEAR, "old_sold_abc", "new_sold_abc", "old_profit_abc", "new_profit_abc", own.alias("own_sales_changed")))


def due_product_rows(wh: Warehouse, stored: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Product result rows that a night writes over the stored ones (``rows_to_write_products``), ranking only their years.

    Which rows are due follows from the products and years alone, before any line is read.
    """
    keys = pabc.product_year_spine(wh.product, wh.header_years).select(*PRODUCT_YEAR)
    due = materialize(pabc.rows_to_write_products(keys, stored, as_of, PRODUCT_YEAR).select(*PRODUCT_YEAR), "due-rows")
    ranked = pabc.product_abc(YearsOnly(wh, due.select(*COMPANY_YEAR).distinct()))
    return pabc.stamped(ranked.join(due, PRODUCT_YEAR, "left_semi"), as_of)
