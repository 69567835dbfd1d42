"""Reference SQL (DuckDB dialect) stating what each report returns.

Each `<name>.sql` is a query over the tables registered as views under their own
names. Queries over the export read the CTEs `cleaned` (missing-value tokens as
NULL) and `prepared` (the prepared request table); `reference_sql` adds them.
Tests run these in DuckDB and compare with the Spark plans.
"""

from __future__ import annotations

from pathlib import Path

_DIR = Path(__file__).parent


def _read(name: str) -> str:
    return (_DIR / f"{name}.sql").read_text()


def _strip_comments(sql: str) -> str:
    return "\n".join(line for line in sql.splitlines() if not line.lstrip().startswith("--"))


def available() -> list[str]:
    skip = {"cleaned_requests", "prepared_table"}
    return sorted(p.stem for p in _DIR.glob("*.sql") if p.stem not in skip)


def reference_sql(name: str) -> str:
    """The full DuckDB query for `name`, with the shared cleaning and preparation CTEs in front."""
    body = _strip_comments(_read(name)).strip().rstrip(";")
    cleaned = _strip_comments(_read("cleaned_requests")).strip()
    prepared = _strip_comments(_read("prepared_table")).strip()
    return f"WITH cleaned AS (\n{cleaned}\n),\nprepared AS (\n{prepared}\n)\nSELECT * FROM (\n{body}\n) q"
