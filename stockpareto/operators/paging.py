"""Ordered, paged slices of a report.

A report's rows are dealt in their order into blocks, and the block sizes tell
which blocks hold a page.  Only those are sorted and numbered, so a page far down the
report costs as much as the first one.  The ordered rows are stored once (``Report``) and
serve all pages.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockpareto.operators.pareto import default_blocks
from stockpareto.session import materialize


def parse_page(page) -> int:
    """The page asked for; anything that is not an integer asks for page 1."""
    try:
        return int(str(page).strip())
    except (TypeError, ValueError):
        return 1


class Report:
    """The rows of a report in blocks of a total order, stored once for all of its pages."""

    def __init__(self, df: DataFrame, order: Sequence[Column]):
        self.order = order
        # Stored, because range bounds are sampled anew whenever the exchange runs.
        self.rows = materialize(df.repartitionByRange(default_blocks(df), *order).withColumn("_block", F.spark_partition_id()), "report")
        self.starts: dict[int, tuple[int, int]] = {}
        self.n_rows = 0
        for block, size in self.rows.groupBy("_block").count().orderBy("_block").collect():
            self.starts[block] = (self.n_rows, size)
            self.n_rows += size

    def pages(self, wanted: set[int] | None, per_page: int) -> DataFrame:
        """The rows of some pages, or of all for None, with their ``position`` from 1 and their ``page``."""
        held = {block: start for block, (start, size) in self.starts.items()
                if wanted is None or any(start < page * per_page and start + size > (page - 1) * per_page for page in wanted)}
        start = F.create_map(*[F.lit(x) for pair in (held or {0: 0}).items() for x in pair])[F.col("_block")]
        number = F.row_number().over(Window.partitionBy("_block").orderBy(*self.order))
        shown = F.lit(True) if wanted is None else F.col("page").isin(sorted(wanted))
        return (self.rows.where(F.col("_block").isin(list(held)))
                .withColumn("position", (number + start).cast("bigint"))
                .withColumn("page", F.ceil(F.col("position") / per_page).cast("bigint"))
                .where(shown).drop("_block"))


def paginate(report: Report, pages=(1,), per_page: int = 10) -> DataFrame:
    """Pages of the ordered report with ``position``, ``page`` and ``n_pages``.

    ``pages`` lists the pages, is a function of their number, or is None for all.  Outside
    the report a page is empty, and a report without rows has 0 pages.
    """
    n_pages = math.ceil(report.n_rows / per_page)
    wanted = None if pages is None else {parse_page(page) for page in (pages(n_pages) if callable(pages) else pages)}
    return report.pages(wanted, per_page).withColumn("n_pages", F.lit(n_pages).cast("bigint"))


def paginate_clamped(report: Report, page=1, per_page: int = 10) -> DataFrame:
    """Page of a report with at least one page; any page outside the report shows the last one.

    Adds ``position``, ``page``, ``n_pages``, ``has_next`` and ``has_previous``.
    """
    n_pages = max(1, math.ceil(report.n_rows / per_page))
    requested = parse_page(page)
    shown = requested if 1 <= requested <= n_pages else n_pages
    return (report.pages({shown}, per_page)
            .withColumn("page", F.lit(shown).cast("int"))
            .withColumn("n_pages", F.lit(n_pages).cast("bigint"))
            .withColumn("has_next", F.lit(shown < n_pages))
            .withColumn("has_previous", F.lit(shown > 1)))
