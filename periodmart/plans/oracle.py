"""DuckDB SQL stating what each warehouse query returns, for cross-checking.

The SQL runs over the input tables registered as views under their own names
(``ae_files``, ``ae_raw_rows``, ``pub_pages``). ``warehouse_ctes.sql`` holds the
shared chain (loaded rows through the flows); each query file adds its own CTEs
and the final SELECT. Queries whose result needs HTML parsing, or that have no
fixed output (pivot series, forecast), have no SQL.
"""

from __future__ import annotations

import re
from functools import lru_cache
from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"

_CTE_START = re.compile(r"^\s*\w+\s+AS\s*\(", re.IGNORECASE)

# Queries whose SQL file is named for what it computes rather than the query.
_FILES = {
    "load_raw_domain": "loaded_rows",
    "stream_load_new_files": "loaded_rows",
    "stream_duplicate_alerts": "duplicate_keys_with_fetch_times",
    "stream_coverage_alerts": "audit_monthly_coverage",
}


@lru_cache(maxsize=None)
def _read(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")


def warehouse_sql(name: str) -> str:
    """Full SQL of one query: the shared CTE chain, then the query's own part."""
    base, tail = _read("warehouse_ctes"), _read(_FILES.get(name, name))
    if _CTE_START.match(tail):
        return base.rstrip() + ",\n" + tail
    return base + tail


def oracle_queries() -> dict[str, str]:
    """SQL for every query that has one, keyed by query name."""
    names = sorted({p.stem for p in SQL_DIR.glob("*.sql")} - {"warehouse_ctes", *set(_FILES.values())}
                   | set(_FILES))
    return {n: warehouse_sql(n) for n in names}
