"""The stored warehouse tables: every kind of load writes them alike, keys keep their ids, and all source rows are accounted for."""

import datetime as dt
import os

from helpers import ENT, dims, header, line, product, sources
from pyspark.sql import functions as F

from stockpareto.operators import joins, merge
from stockpareto.operators.keys import assign_ids
from stockpareto.operators.merge import SnapshotTable
from stockpareto.plans import pipeline, warehouse
from stockpareto.plans.pipeline import ExtractStore, refresh_tenant
from stockpareto.plans.sync import load_reconciliation
from stockpareto.plans.warehouse import Warehouse
from stockpareto.session import materialize

DAY = dt.datetime(2024, 3, 1)


def _diff(a, b):
    return a.exceptAll(b).count() + b.exceptAll(a).count()


def _seen(row, day):
    return (*row[:-1], day)


def test_a_nightly_load_keeps_headers_and_lines_as_a_full_one_would(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(merge, "PART_IDS", 4)
    first, second = dt.datetime(2024, 3, 2), dt.datetime(2024, 3, 4)
    heads = [_seen(header(k, 2, False, True), first) for k in range(1, 9)]
    lines = [_seen(line(k, k % 9 + 1, k % 3 + 1, DAY, k, 10 * k, 5), first) for k in range(1, 20)]
    # The next day a header and a product arrive that lines already name, a line moves to another header, and one is new.
    later = [_seen(header(9, 2, False, True), second), _seen(header(2, 2, False, True, canceled=True), second)]
    moved = [_seen(line(1, 5, 1, DAY, 7, 70, 5), second), _seen(line(30, 3, 3, DAY, 1, 1, 1), second)]
    goods = [_seen(product(k, DAY), first) for k in (1, 2)] + [_seen(product(3, dt.datetime(2024, 3, 3)), second)]
    src = sources(spark, **dims(), producto=goods, movimiento=heads + later, movimientodetalle=lines + moved, poliza=[(ENT, k, DAY) for k in range(1, 10)])
    store = ExtractStore(spark, str(tmp_path))
    refresh_tenant(spark, src, store, ENT, False, first)
    assert store.stored("movements_detail").where("movement_id IS NULL").count() == 2
    refresh_tenant(spark, src, store, ENT, False, second)
    whole = Warehouse(src)
    for name, want in (("movements", whole.movements), ("movements_detail", whole.lines)):
        assert _diff(store.stored(name, ENT), want) == 0, name
    counts = load_reconciliation(whole, {name: table.read() for name, table in store.warehouse.items()})
    assert {r.table_name: tuple(r)[2:] for r in counts.collect()} == {
        "family": (1, 1, 0, 0, 0, None), "subfamily": (1, 1, 0, 0, 0, None), "brand": (1, 1, 0, 0, 0, None),
        "product": (3, 3, 0, 0, 0, 0), "movements": (9, 9, 0, 0, 0, None), "movements_detail": (20, 20, 0, 0, 0, 20)}


def test_every_source_row_is_accounted_for(spark):
    goods = [product(1, DAY, "A"), product(2, DAY, "A"), product(3, None), product(4, DAY, "B")[:7] + (9,) + product(4, DAY, "B")[8:], product(5, DAY)]
    wh = Warehouse(sources(spark, **dims(), producto=goods, movimiento=[header(1, 2, False, True), header(2, 2, False, True)], poliza=[(ENT, 1, DAY)]))
    stored = {"product": wh.product.withColumn("catalog", F.when(F.col("code") == "A", "c")), "movements": wh.movements}
    got = {r.table_name: tuple(r)[2:] for r in load_reconciliation(wh, stored).collect()}
    assert got["product"] == (5, 2, 1, 1, 1, 1) and got["movements"] == (2, 1, 1, 0, 0, None)


def test_keys_keep_their_ids_and_new_ones_follow(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path), "ids")

    def keys(n, scope="a"):
        return spark.range(n, numPartitions=3).select(F.lit(scope).alias("scope"), F.when(F.col("id") > 0, F.col("id")).cast("string").alias("key"))

    first = assign_ids(table, keys(50).union(keys(7, "b")), "scope", DAY)
    assert sorted(r.id for r in first.where("scope = 'a'").collect()) == list(range(1, 51))
    second = assign_ids(table, keys(80), "scope", DAY + dt.timedelta(days=1))
    assert first.exceptAll(second).count() == 0
    assert sorted(r.id for r in second.exceptAll(first).collect()) == list(range(51, 81))
    assert _diff(assign_ids(table, keys(3, "b"), "scope", DAY), second) == 0


def test_loaded_lines_are_stored_once(spark, tmp_path, monkeypatch):
    src = sources(spark, tenants=[(ENT, "Acme")], poliza=[(ENT, 1, dt.datetime(2024, 1, 1))], movimiento=[header(1, 2, False, True)],
                  movimientodetalle=[line(n, 1, None, dt.datetime(2024, 1, 1), 1, 2, 1) for n in (1, 2)])
    stored = []
    monkeypatch.setattr(pipeline, "materialize", lambda rows, name="stage", **_: stored.append(name) or materialize(rows, name))
    store = ExtractStore(spark, str(tmp_path))
    refresh_tenant(spark, src, store, ENT, True, dt.datetime(2030, 1, 1))
    assert store.stored("movements_detail").count() == 2 and "movements_detail" not in stored


def test_a_full_load_writes_the_rows_of_all_companies_once(spark, tmp_path, monkeypatch):
    first, second = dt.datetime(2024, 3, 2), dt.datetime(2024, 3, 4)
    names, stored = [ENT, "other"], []
    lines = [_seen(line(k, k, None, DAY, k, 2, 1, ent=name), first) for k in (1, 2, 3) for name in names]
    src = sources(spark, tenants=[(name, name.title()) for name in names], poliza=[(name, k, DAY) for k in (1, 2) for name in names],
                  movimiento=[_seen(header(k, 2, False, True, ent=name), first) for k in (1, 2) for name in names], movimientodetalle=lines,
                  table_update=[(ENT, "movements_detail", first, 3)])
    monkeypatch.setattr(pipeline, "materialize", lambda rows, name="stage", **_: stored.append(name) or materialize(rows, name))
    store = ExtractStore(spark, str(tmp_path))
    pipeline.load_companies(spark, src, store, first, True)
    for name in ("movements_detail", "extract_movimientodetalle", "movements", "extract_movimiento"):
        assert len([f for f in os.listdir(tmp_path / name) if f.startswith("snapshot=")]) == 1, name
    assert not [name for name in stored if "movimiento" in name]
    assert _diff(store.warehouse["movements_detail"].read(), Warehouse(src).lines) == 0
    # The log has lost a line since, and has a new version of another.
    changed = [_seen(line(2, 1, None, DAY, 9, 2, 1), second)]
    later = src.override(movimientodetalle=spark.createDataFrame([row for row in lines if row[:2] != (ENT, 3)] + changed, src.movimientodetalle.schema))
    pipeline.load_companies(spark, later, store, second, True)
    whole = Warehouse(src.override(movimientodetalle=spark.createDataFrame(lines + changed, src.movimientodetalle.schema)))
    assert _diff(store.warehouse["movements_detail"].read(), whole.lines) == 0
    assert _diff(store.warehouse["movements"].read(), whole.movements) == 0
    counts = {(r.enterprise, r.table_name, r.created_at): r.affected_rows for r in store.log.read().collect()}
    assert counts[ENT, "movements_detail", second] == 2 and counts["other", "movements_detail", second] == 3


def test_synced_extracts_are_current_without_another_pass(spark, tmp_path, monkeypatch):
    first, second = dt.datetime(2024, 3, 2), dt.datetime(2024, 3, 4)
    src = sources(spark, **dims(), producto=[_seen(product(1, DAY), first)], poliza=[(ENT, 1, DAY)], movimiento=[_seen(header(1, 2, False, True), first)],
                  movimientodetalle=[_seen(line(k, 1, 1, DAY, n, 2, 1), day) for k in (1, 2) for n, day in ((3, first), (4, second))])
    store, stored = ExtractStore(spark, str(tmp_path)), []
    refresh_tenant(spark, src, store, ENT, True, second)
    want = Warehouse(src).facts.collect()
    monkeypatch.setattr(warehouse, "materialize", lambda rows, name="stage", **_: stored.append(name) or materialize(rows, name))
    assert pipeline.SyncedWarehouse(store.sources(src)).facts.collect() == want
    assert "lines_current" not in stored


def test_unknown_keys_are_left_out_whether_few_or_many(spark, monkeypatch):
    rows = spark.createDataFrame([("e", 1), ("e", 2), ("f", 1), ("e", None), ("e", 2)], "enterprise string, head long")
    lookup = spark.createDataFrame([("e", 2), ("f", 3)], "enterprise string, id_admin long")
    for most, in_place in ((5, True), (0, False)):
        monkeypatch.setattr(joins, "BROADCAST_ROWS", most)
        known = joins.only_known(rows, lookup.withColumnRenamed("id_admin", "head"), ["enterprise", "head"])
        assert sorted(map(tuple, known.collect())) == [("e", 2), ("e", 2)]
        found, same_tasks = joins.without_unknown(rows, {"found": ("head", lookup)}, "enterprise")
        assert same_tasks == in_place and {(r.enterprise, r.head, r.found) for r in found.collect()} == {
            ("e", 1, None), ("e", 2, 2), ("f", 1, None), ("e", None, None)} and found.count() == 5
