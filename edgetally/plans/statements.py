"""Reference SQL implementations of the plans, in DuckDB's dialect.

They favour clarity over scalability, and the tests compare plan output against them. Each is
a file in ``sql/`` named after its plan and may use the shared views in ``sql/views/``.
"""

import re
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")

# Listed in dependency order: each view depends only on earlier views.
_VIEWS = (
    "requests",
    "timed_requests",
    "timely_requests",
    "site_requests",
    "json_lines",
    "json_requests",
    "csv_lines",
    "region_entries",
    "site_entries",
    "region_days",
    "site_days",
    "region_hours",
    "first_copies",
    "distinct_requests",
    "timed_distinct_requests",
    "runs",
)


def load_statement(name: str, sql_dir: Path = SQL_DIR) -> str:
    """Load a SQL statement by name, ready to run against the warehouse tables."""
    return prepend_views(_read(sql_dir / f"{name}.sql"))


def prepend_views(query: str) -> str:
    """Prepend the shared views that a query depends on as CTEs."""
    ctes: list[str] = []
    for view in reversed(_VIEWS):
        if re.search(rf"\b(FROM|JOIN) {view}\b", " ".join([query, *ctes])):
            ctes.insert(0, f"{view} AS (\n{_read(SQL_DIR / 'views' / f'{view}.sql')})")
    return f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{query})" if ctes else query


def _read(path: Path) -> str:
    """Read a SQL file, recursively replacing each ``$name`` placeholder with the matching fragment."""

    def load_fragment(match: re.Match) -> str:
        return _read(SQL_DIR / "fragments" / f"{match[1]}.sql").strip()

    return re.sub(r"\$([a-z_]+)", load_fragment, path.read_text(encoding="utf-8"))
