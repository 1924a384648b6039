"""Nightly jobs: refresh, rebuild and upload properties on the smallest tables."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from stockpareto import jobs
from stockpareto.plans import product_abc as pabc
from stockpareto.plans.catalog import CatalogFileError
from stockpareto.plans.pipeline import ExtractStore, full_rebuild, refresh_tenant
from stockpareto.plans.warehouse import Warehouse
from stockpareto.sources.erp import SourceTables

AS_OF = dt.datetime(2024, 7, 15)


def _diff(a, b):
    return a.exceptAll(b).count() + b.exceptAll(a).count()


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def test_full_refresh_of_every_company_equals_the_full_load(spark, small):
    base = SourceTables(spark, small)
    store = ExtractStore(spark, tempfile.mkdtemp(prefix="refresh-"))
    for row in base.tenants.collect():
        refresh_tenant(spark, base, store, row.display_name, True, AS_OF)
    synced = Warehouse(store.sources(base))
    seen = {t: getattr(base, t).where(F.col("extracted_at") <= F.lit(AS_OF))
            for t in ("producto", "movimiento", "movimientodetalle")}
    full = Warehouse(base.override(**seen))
    assert _diff(synced.product, full.product) == 0
    assert _diff(synced.movements, full.movements) == 0
    assert _diff(synced.lines, full.lines) == 0


def test_repeated_refresh_writes_the_same_state_and_log(spark, small):
    base = SourceTables(spark, small)
    store = ExtractStore(spark, tempfile.mkdtemp(prefix="refresh-twice-"))
    company = base.tenants.orderBy("schema_name").first().schema_name
    refresh_tenant(spark, base, store, company, False, AS_OF)
    lines_once, log_once = store.read("movimientodetalle"), store.log.read()
    lines_once, log_once = lines_once.cache(), log_once.cache()
    lines_once.count(), log_once.count()
    refresh_tenant(spark, base, store, company, False, AS_OF)
    assert _diff(store.read("movimientodetalle"), lines_once) == 0
    assert _diff(store.log.read(), log_once) == 0


def test_unregistered_company_changes_nothing(spark, small):
    base = SourceTables(spark, small)
    store = ExtractStore(spark, tempfile.mkdtemp(prefix="refresh-none-"))
    assert refresh_tenant(spark, base, store, "no such company", False, AS_OF).count() == 0
    assert store.log.read() is None


def test_rebuild_twice_gives_identical_results(spark, small):
    base = SourceTables(spark, small)
    root_a, root_b = tempfile.mkdtemp(prefix="rebuild-a-"), tempfile.mkdtemp(prefix="rebuild-b-")
    counts_a = full_rebuild(spark, base, root_a, AS_OF).collect()
    counts_b = full_rebuild(spark, base, root_b, AS_OF).collect()
    assert sorted(counts_a) == sorted(counts_b)
    for name in ("product_abc", "analysis_abc"):
        a = spark.read.parquet(*[p for p in _snapshots(root_a, name)])
        b = spark.read.parquet(*[p for p in _snapshots(root_b, name)])
        cols = [c for c in a.columns if c != "months"]
        assert _diff(a.select(*cols), b.select(*cols)) == 0
        assert a.where(F.col("last_update") != F.lit(AS_OF)).count() == 0


def _snapshots(root, name):
    from stockpareto.operators.merge import SnapshotTable
    from pyspark.sql import SparkSession
    return SnapshotTable(SparkSession.getActiveSession(), os.path.join(root, "results"), name).current_paths()


def test_block_count_does_not_change_the_ranking(spark, small):
    wh = Warehouse(SourceTables(spark, small))
    a = pabc.product_abc(wh, n_blocks=1)
    b = pabc.product_abc(wh, n_blocks=13)
    assert _diff(a, b) == 0


def test_bad_catalog_upload_is_rejected_and_mapping_kept(spark, small):
    root = tempfile.mkdtemp(prefix="upload-")
    stored = jobs.catalog_upload(spark, small, store_root=root).count()
    with pytest.raises(CatalogFileError):
        jobs.catalog_upload(spark, small, upload_path=os.path.join(root, "missing.csv"), store_root=root)
    bad = os.path.join(root, "bad.csv")
    with open(bad, "w", encoding="utf-8") as fh:
        fh.write("nombre,precio\nx,1\n")
    with pytest.raises(CatalogFileError):
        jobs.catalog_upload(spark, small, upload_path=bad, store_root=root)
    good = os.path.join(root, "good.csv")
    with open(good, "w", encoding="utf-8") as fh:
        # A made-up upload with accented headers and a numeric-looking code.
        fh.write("Catálogo,Código\nBásicos,0012\nBásicos,0012\n")
    again = jobs.catalog_upload(spark, small, upload_path=good, store_root=root)
    assert stored > 0
    assert [(r.catalog, r.code) for r in again.collect()] == [("Básicos", "0012")]


def test_results_do_not_depend_on_the_session_time_zone(spark, small):
    from stockpareto.plans import reports, sync
    from stockpareto.plans.analysis_abc import GroupAnalysis

    def compute():
        wh = Warehouse(SourceTables(spark, small))
        ga = GroupAnalysis(wh)
        totals = reports.group_range_totals(ga.members, ga.complete_groups(), wh,
                                            dt.date(2023, 1, 1), dt.date(2023, 6, 30))
        lines = sync.lookback_lines(wh.lines_current, wh.src.table_update)
        seen = Warehouse(SourceTables(spark, small).override(
            movimientodetalle=SourceTables(spark, small).movimientodetalle.where(
                F.col("extracted_at") <= F.lit("2023-06-30 12:00:00").cast("timestamp_ntz"))))
        return [d.collect() for d in (totals, lines, pabc.stamped(pabc.product_abc(wh), AS_OF), seen.lines)]

    utc = compute()
    spark.conf.set("spark.sql.session.timeZone", "America/Mexico_City")
    try:
        other = compute()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    for a, b in zip(utc, other):
        assert sorted(map(tuple, a)) == sorted(map(tuple, b))
