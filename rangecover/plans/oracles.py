"""Reference SQL (DuckDB dialect) for reports whose result SQL can state exactly.

Each report's SQL lives in ``sql/<report>.sql`` beside this module; the
tables are expected as views named after them. These are independent
single-window formulations used to test the distributed plans.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    folder = resources.files("rangecover.plans") / "sql"
    out: dict[str, str] = {}
    if not folder.is_dir():
        return out
    for f in folder.iterdir():
        if f.name.endswith(".sql"):
            out[f.name[: -len(".sql")]] = f.read_text()
    return out
