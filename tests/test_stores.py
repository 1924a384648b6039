"""Stored tables: parts of any name, damaged stores, one result table, and what the nightly sync writes."""

import datetime as dt
import os
import shutil
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from stockpareto import jobs
from stockpareto.operators.merge import PART_IDS, DamagedTableError, SnapshotTable, add_batch, merge_versions, upsert_by_id
from stockpareto.plans import catalog as cat
from stockpareto.plans import sync
from stockpareto.plans.pipeline import ExtractStore, append_log, refresh_tenant
from stockpareto.plans.warehouse import Warehouse
from stockpareto.sources.catalog_file import store_mapping
from stockpareto.sources.erp import SCHEMAS, SourceTables

AS_OF = dt.datetime(2024, 7, 15)


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def _diff(a, b):
    return a.exceptAll(b).count() + b.exceptAll(a).count()


def test_parts_of_any_name_come_back_whole(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path), "t")
    names = ["a:b", "a=b", "a%b", "a/b", "ñ ", "c"]
    table.write_parts(spark.createDataFrame([(n, k) for k, n in enumerate(names)], "name string, v int"), "name", [*names, "none"])
    assert {(r.name, r.v) for r in table.read().collect()} == {(n, k) for k, n in enumerate(names)}
    assert [r.v for r in table.read("a=b").collect()] == [1] and table.read("none").count() == 0
    with pytest.raises(ValueError):
        table.write_parts(spark.createDataFrame([("x", 1)], "name string, v int"), "name", ["y"])


def test_a_damaged_store_is_an_error_and_a_new_one_is_empty(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path), "t")
    assert table.read() is None
    path = table.write(spark.range(3))
    assert table.read().count() == 3
    shutil.move(path, tmp_path / "elsewhere")
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        table.read().count()
    for name in os.listdir(tmp_path / "t" / "_manifest"):
        if name.startswith("part-"):
            shutil.move(tmp_path / "t" / "_manifest" / name, tmp_path / f"moved-{name}")
    with pytest.raises(DamagedTableError):
        table.read()


def test_the_newest_version_of_a_line_stays(spark, tmp_path):
    def line(day, hour, quantity):
        row = {f.name: None for f in SCHEMAS["movimientodetalle"]} | {
            "enterprise": "e", "id": 1, "fecha": day, "cancelado": False, "cantidad": quantity, "extracted_at": dt.datetime(2024, 1, 1, hour)}
        return spark.createDataFrame([tuple(row.values())], SCHEMAS["movimientodetalle"])

    table = SnapshotTable(spark, str(tmp_path), "lines")

    def merge(*version):
        merge_versions(table, line(*version), ["enterprise", "id"])

    merge(dt.datetime(2024, 1, 1), 5, Decimal(5))
    merge(dt.datetime(2023, 1, 1), 4, Decimal(4))
    assert [r.cantidad for r in table.read().collect()] == [5]
    merge(dt.datetime(2023, 1, 1), 6, Decimal(6))
    assert [r.cantidad for r in table.read().collect()] == [6]


def test_a_merge_writes_one_file_for_each_range_of_ids(spark, tmp_path):
    rows = spark.range(0, 6 * PART_IDS, PART_IDS // 50).select(F.lit("e").alias("enterprise"), "id", F.lit(1).alias("extracted_at")).repartition(4)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        for name, put in (("versions", merge_versions), ("upserts", upsert_by_id)):
            table = SnapshotTable(spark, str(tmp_path), name)
            for extracted_at in (1, 2):
                put(table, rows.withColumn("extracted_at", F.lit(extracted_at)), ["enterprise", "id"])
                assert {r.extracted_at for r in table.read().collect()} == {extracted_at}
                assert table.read().count() == rows.count()
                assert len(table.read().inputFiles()) == len(table.part_paths()) == 6
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_a_batch_leaves_most_stored_batches_alone(spark, tmp_path):
    table, written = SnapshotTable(spark, str(tmp_path), "t"), []
    for batch in [*range(1, 11), 10]:
        rows = spark.createDataFrame([("e", 0, batch), ("e", batch, batch)], "enterprise string, id long, extracted_at long")
        before = set(table.current_paths())
        add_batch(table, rows, ["enterprise", "id"], batch)
        written.append(spark.read.parquet(*(set(table.current_paths()) - before or before)).count())
    assert written[:10] == [2] * 7 + [9] + [2] * 2
    newest = table.read().groupBy("id").agg(F.max("extracted_at")).collect()
    assert sorted(map(tuple, newest)) == [(0, 10), *[(k, k) for k in range(1, 11)]]
    assert table.read(below=9).count() == 9


def test_logged_entries_never_change(spark, tmp_path):
    log = SnapshotTable(spark, str(tmp_path), "log")
    first = [("e", "product", AS_OF, 124), ("e", "product", AS_OF, 124)]
    log.write(spark.createDataFrame(first, SCHEMAS["table_update"]))
    append_log(log, spark.createDataFrame([("e", "product", AS_OF, 26), ("e", "movements", AS_OF, 3)], SCHEMAS["table_update"]))
    assert sorted(map(tuple, log.read().collect())) == sorted([*first, ("e", "movements", AS_OF, 3)])


def test_refresh_reads_what_changed_and_writes_the_warehouse(spark, small, tmp_path):
    src = SourceTables(spark, small)
    company = src.movimientodetalle.groupBy("enterprise").count().orderBy(F.desc("count")).first().enterprise
    store = ExtractStore(spark, str(tmp_path))
    mapping = store_mapping(spark, cat.clean_mapping(src.catalog_codes).limit(40), str(tmp_path))
    late = dt.datetime(2100, 1, 1)
    counts = {r.table_name: r.rows_written for r in refresh_tenant(spark, src, store, company, False, late).collect()}
    wh = Warehouse(src)
    for name, rows in (("product", sync.changed_products(wh.producto_current, src.table_update)),
                       ("movements", sync.lookback_headers(wh.headers, src.table_update)),
                       ("movements_detail", sync.lookback_lines(wh.lines_current, src.table_update))):
        assert counts[name] == rows.where(F.col("enterprise") == company).count(), name
    for kind in ("family", "subfamily", "brand"):
        want = wh.dimensions.where((F.col("kind") == kind) & (F.col("enterprise") == company)).drop("kind")
        assert _diff(store.warehouse[kind].read(), want) == 0
    assert _diff(store.warehouse["catalog"].read(), cat.catalog_names(mapping)) == 0
    stored = store.warehouse["product"].read()
    assert _diff(stored.select("enterprise", "id_admin", "code", "catalog"), cat.product_catalogs(stored.drop("catalog"), mapping)) == 0


def test_one_result_table_for_both_nights(spark, small, tmp_path):
    root, keys = str(tmp_path), ["scope", "enterprise", "product_id", "year"]
    prev = dt.datetime(2024, 1, 1)
    jobs.full_rebuild(spark, small, as_of=prev, root=root)
    before = SnapshotTable(spark, f"{root}/results", "product_abc").read()
    after = jobs.nightly_results_table(spark, small, AS_OF, prev, root)
    assert after.groupBy(*keys).count().where("count > 1").count() == 0
    assert before.join(after, keys, "left_anti").count() == 0
    assert {r[0] for r in after.select("scope").distinct().collect()} >= {"TODO"}
    again = jobs.nightly_results_table(spark, small, AS_OF, prev, root)
    assert _diff(after, again) == 0
