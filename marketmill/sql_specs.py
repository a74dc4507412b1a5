"""Reference SQL queries for validating job outputs with DuckDB.

Each query is stored in a `.sql` file next to the code it describes. A `-- uses: a, b` line
includes the queries in `a.sql` and `b.sql` as CTEs with those names.
"""

from __future__ import annotations

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def load_sql_spec(name: str, *extra_dirs: Path) -> str:
    """Load a self-contained query over the `shop_` tables from the package or `extra_dirs`."""
    files = {
        path.stem: path
        for root in (_PACKAGE_DIR, *extra_dirs)
        for path in root.rglob("*.sql")
    }
    statements: dict[str, str] = {}

    def add_with_dependencies(table: str) -> None:
        sql = files[table].read_text(encoding="utf-8")
        for line in _USES_PATTERN.findall(sql):
            for dependency in line.split(", "):
                add_with_dependencies(dependency)
        statements.setdefault(table, sql)

    add_with_dependencies(name)
    ctes = ",\n".join(f"{table} AS (\n{sql})" for table, sql in statements.items())
    return f"WITH {ctes}\nSELECT * FROM {name}"
