"""Reference SQL: an independent statement of what each query returns.

Each ``.sql`` file beside a module states one query in plain SQL over the
source tables (as DuckDB views named after them). A first line
``-- over: pol, pmp, packs`` names the fact definitions it is written over;
they are added as common table expressions. The tests compare every query
with its reference SQL.
"""

from __future__ import annotations

from importlib import resources

FOLDERS = ("plans", "operators", "streaming")
# Shared definitions a reference query may be written over.
DEFINITIONS = {"pol": "purchase_order_lines", "packs": "purchased_packs",
               "pmp": "purchase_material_products"}


def _read(folder: str, name: str) -> str:
    return resources.files(f"timbertrace.{folder}").joinpath(f"{name}.sql").read_text("utf-8")


def _raw() -> dict[str, str]:
    out = {}
    for folder in FOLDERS:
        for entry in resources.files(f"timbertrace.{folder}").iterdir():
            if entry.name.endswith(".sql"):
                out[entry.name[:-4]] = entry.read_text("utf-8")
    return out


def _uses(sql: str) -> list[str]:
    first = sql.lstrip().splitlines()[0] if sql.strip() else ""
    if not first.startswith("-- over:"):
        return []
    return [d.strip() for d in first[len("-- over:"):].split(",") if d.strip()]


def compose(name: str, raw: dict[str, str] | None = None) -> str:
    """The self-contained statement for ``name``, with the definitions it uses."""
    raw = raw or _raw()
    sql = raw[name]
    needed: list[str] = []

    def visit(n: str) -> None:
        for dep in _uses(raw[DEFINITIONS[n]] if n in DEFINITIONS else raw[n]):
            visit(dep)
            if dep not in needed:
                needed.append(dep)

    visit(name)
    if not needed:
        return sql
    ctes = ",\n".join(f"{d} AS (\n{raw[DEFINITIONS[d]]}\n)" for d in needed)
    return f"WITH {ctes}\nSELECT * FROM (\n{sql}\n)"


def reference_sql() -> dict[str, str]:
    """Reference SQL of every query that has one, by query name."""
    raw = _raw()
    helpers = {"purchased_packs"}
    return {name: compose(name, raw) for name in raw if name not in helpers}
