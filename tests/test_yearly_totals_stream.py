"""Streamed yearly totals against those of a full load, after every batch of made-up corrections."""

import datetime as dt
import random
from decimal import Decimal as D

from stockpareto.plans import product_abc as pabc
from stockpareto.plans.warehouse import Warehouse
from stockpareto.sources.erp import SCHEMAS
from stockpareto.streaming.yearly_totals import YearlyTotalsStream

from helpers import ENT, header, line, sources


def _versions(rng, night):
    """Versions read in one night: headers turn canceled, lines change document, year, amount or lose their values."""
    read = dt.datetime(2024, 1, 1 + night)
    heads = [(*header(h, rng.choice([1, 2, 2]), False, True, canceled=rng.random() < 0.3)[:-1], read) for h in rng.sample(range(9), 4)]
    lines = []
    for key in rng.sample(range(25), 12):
        row = list(line(key, rng.choice([*range(10), None]), 1, dt.datetime(rng.choice([2022, 2023]), 5, 1), rng.randint(1, 9),
                        D("98765432109876543.12345"), D("1.00001")))
        if rng.random() < 0.2:
            row[9] = None
        lines.append((*row[:-1], read))
    return heads, lines


def test_totals_equal_a_full_load_after_every_batch(spark, tmp_path):
    rng = random.Random(7)
    src = sources(spark, tenants=[(ENT, "Acme")], poliza=[(ENT, h, dt.datetime(2023, 1, 1)) for h in range(8)])
    folders = [f"{tmp_path}/{name}" for name in ("movimiento", "movimientodetalle")]
    nights = [_versions(rng, night) for night in range(4)]
    read = ([], [])
    # The last night comes early, so older versions arrive after it; the first one comes twice.
    for night in (0, 3, 1, 0, 2):
        for folder, kept, rows, table in zip(folders, read, nights[night], ("movimiento", "movimientodetalle")):
            kept.extend(rows)
            spark.createDataFrame(rows, SCHEMAS[table]).coalesce(1).write.mode("append").parquet(folder)
        stream = YearlyTotalsStream(spark, *folders, f"{tmp_path}/state", src)
        stream.run_available()
        full = Warehouse(src.override(**{table: spark.createDataFrame(rows, SCHEMAS[table]) for table, rows in
                                         zip(("movimiento", "movimientodetalle"), read)}))
        assert sorted(map(tuple, stream.totals().collect())) == sorted(map(tuple, pabc.yearly_totals(full).collect()))


def test_neighbouring_lines_and_documents_share_one_entry_of_the_state(spark, tmp_path):
    src = sources(spark, tenants=[(ENT, "Acme")], poliza=[(ENT, h, dt.datetime(2023, 1, 1)) for h in range(8)])
    folders = [f"{tmp_path}/{name}" for name in ("movimiento", "movimientodetalle")]
    for folder, rows, table in zip(folders, _versions(random.Random(7), 0), ("movimiento", "movimientodetalle")):
        spark.createDataFrame(rows, SCHEMAS[table]).coalesce(1).write.parquet(folder)
    YearlyTotalsStream(spark, *folders, f"{tmp_path}/state", src).run_available()
    for stream in ("lines", "totals"):
        assert spark.read.format("statestore").load(f"{tmp_path}/state/_checkpoint/{stream}").count() == 1
