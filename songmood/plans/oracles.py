"""Reference SQL of the jobs, for tests: DuckDB over the tables as views.

Each ``sql/{name}.sql`` file states in SQL what the job of that name
returns.  Files starting with ``_`` are shared fragments (common table
expressions), included where ``{{_name}}`` appears.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
_INCLUDE = re.compile(r"\{\{(_\w+)\}\}")


def expand(text: str, depth: int = 0) -> str:
    if depth > 8:
        raise ValueError("fragment includes nest too deeply")
    return _INCLUDE.sub(lambda m: expand((SQL_DIR / f"{m.group(1)}.sql").read_text(), depth + 1), text)


def oracle_queries() -> dict[str, str]:
    """Query name to its reference SQL, fragments expanded."""
    if not SQL_DIR.is_dir():
        return {}
    return {p.stem: expand(p.read_text()) for p in sorted(SQL_DIR.glob("*.sql")) if not p.stem.startswith("_")}
