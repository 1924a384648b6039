"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each ``<name>.sql`` file holds the tail of one query; ``warehouse_views.sql``
holds the shared common table expressions that rebuild the warehouse tables
from the landing extracts, registered as views under their table names.  The
SQL is a second, independent statement of the rules (plain window functions and
correlated ``<=`` conditions instead of the distributed operators), used by the
tests to check the Spark plans.
"""

from __future__ import annotations

from importlib import resources


def _read(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


_SHARED = ("warehouse_views", "group_views")


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql") and p.name[:-4] not in _SHARED)


def reference_sql(name: str) -> str:
    """Full statement for ``name``: the shared views it uses followed by the query.

    A query file whose first line names ``group_views`` also gets the group views.
    """
    body = _read(name)
    parts = [_read("warehouse_views")]
    if body.lstrip().startswith("-- uses group_views"):
        parts.append(_read("group_views"))
    return "WITH " + "\n".join(parts) + "\n" + body

