"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each ``sql/<name>.sql`` file is one statement over the collector tables
registered as views under their own names. Files may start from the shared
common table expressions in ``sql/_records.sql`` (runs, current downloads,
landed lines, parsed records and the lakes) by beginning with
``-- uses records``; the rest of such a file is either the final SELECT or
further common table expressions starting with a comma.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
PRELUDE = "_records.sql"
USES_PRELUDE = "-- uses records"


def statement(name: str) -> str:
    """The full SQL text of one job's reference query."""
    body = (SQL_DIR / f"{name}.sql").read_text()
    if body.startswith(USES_PRELUDE):
        prelude = (SQL_DIR / PRELUDE).read_text().rstrip()
        body = body[len(USES_PRELUDE) :].lstrip()
        return f"{prelude}\n{body}"
    return body


def queries() -> dict[str, str]:
    """Job name -> reference SQL, for every job that has one."""
    return {p.stem: statement(p.stem) for p in sorted(SQL_DIR.glob("*.sql")) if not p.name.startswith("_")}
