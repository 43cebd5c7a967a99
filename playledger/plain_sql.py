"""Plain SQL reference implementations of the queries, which the tests run on DuckDB.

Each package keeps the statements for its queries in its ``sql`` directory. A ``-- uses: a, b`` line
declares dependencies on other statements, which are included as CTEs.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_plain_sql(name: str) -> bool:
    """Return whether the query ``name`` has a reference SQL implementation."""
    return name in _SQL_FILES


def build_plain_sql(name: str) -> str:
    """Build a self-contained SQL statement for the query ``name`` over a dataset's tables."""
    ctes = ",\n".join(
        f"{cte} AS (\n{sql})" for cte, sql in _resolve_sql_dependencies(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_sql_dependencies(name: str) -> dict[str, str]:
    sql = _SQL_FILES[name].read_text(encoding="utf-8")
    ctes = {}
    for line in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
        for dependency in line.split(", "):
            ctes |= _resolve_sql_dependencies(dependency)
    return ctes | {name: sql}
