"""Small hand-built source tables and result comparison helpers for the tests."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from decimal import Decimal

from stockpareto.plans.warehouse import Warehouse
from stockpareto.sources.erp import SCHEMAS, SourceTables

D = Decimal
ENT = "acme"
LOADED = dt.datetime(2025, 1, 1, 2, 0)


def sources(spark, **rows) -> SourceTables:
    """SourceTables whose tables are the given row lists (missing tables are empty)."""
    src = SourceTables(spark, "/nonexistent")
    frames = {name: spark.createDataFrame(rows.get(name, []), SCHEMAS[name]) for name in SCHEMAS}
    return src.override(**frames)


def warehouse(spark, **rows) -> Warehouse:
    return Warehouse(sources(spark, **rows))


def dims(ent=ENT):
    return {
        "tenants": [(ent, "Acme Comercial")],
        "linea": [(ent, 1, "Abarrotes")],
        "sublinea": [(ent, 1, "Granos")],
        "productomarca": [(ent, 1, "Marca")],
    }


def product(pid, created, code=None, desc=None, ent=ENT):
    return (ent, pid, code or f"P-{pid:04d}", desc or f"Producto {pid}", created, None, 1, 1, 1, LOADED)


def header(hid, mtype, inp, out, pending=True, canceled=False, ent=ENT):
    return (ent, hid, mtype, hid, "A", None, None, None, False, inp, out, pending, False, canceled,
            "01", None, None, None, None, None, None, LOADED)


def line(lid, hid, pid, when, qty, amount, cost, ent=ENT):
    return (ent, lid, hid, pid, None, when, D(qty), D(1), None, D(amount), None, None, None, D(cost),
            False, LOADED)


def duckdb_views(con, folder: str) -> None:
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[:-len(".parquet")]
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if type(v).__name__ == "NaTType":
        return None
    if hasattr(v, "to_pydatetime"):
        return v.to_pydatetime()
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        # pandas has no dates, only times.
        return dt.datetime(v.year, v.month, v.day)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict) and set(v) == {"key", "value"}:
        return tuple(sorted((int(k), _norm(x)) for k, x in zip(v["key"], v["value"])))
    if isinstance(v, dict) and v and all(isinstance(k, int) for k in v):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if isinstance(v, (Decimal, float, int)) and not isinstance(v, bool):
        return float(v)
    return v


def _close(a, b, tol):
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, float) and isinstance(b, float):
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b)) if abs(a) > 1e6 else abs(a - b) <= tol
    return a == b


def assert_same_rows(got_rows, exp_rows, keys, tol=2e-5):
    """Rows keyed by ``keys`` must match column by column, numbers within ``tol``.

    With ``keys`` None the rows are compared as multisets (tables that may hold
    repeated rows).
    """
    if keys is None:
        def bag(rows):
            return sorted(tuple(repr(_norm(v)) for _, v in sorted(r.items())) for r in rows)
        assert bag(got_rows) == bag(exp_rows)
        return
    def keyed(rows):
        out = {}
        for r in rows:
            d = {k: _norm(v) for k, v in r.items()}
            out[tuple(d[k] for k in keys)] = d
        return out
    g, e = keyed(got_rows), keyed(exp_rows)
    assert len(g) == len(got_rows), "duplicate keys in result"
    missing, extra = set(e) - set(g), set(g) - set(e)
    assert not missing and not extra, f"missing {list(missing)[:5]} extra {list(extra)[:5]}"
    bad = []
    for k, row in e.items():
        for col, val in row.items():
            if not _close(val, g[k].get(col), tol):
                bad.append((k, col, val, g[k].get(col)))
    assert not bad, f"{len(bad)} differing cells, e.g. {bad[:3]}"
