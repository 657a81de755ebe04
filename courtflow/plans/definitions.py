"""Reference SQL definitions (DuckDB dialect) that the queries are tested against.

Each file in ``sql/`` reads the source tables and the results of the dependencies in its ``-- uses:`` line.
"""

import re
from importlib.resources import files

_SQL_DIR = files("courtflow.plans") / "sql"


def list_sql_definitions() -> list[str]:
    """List the names of all SQL definitions. A few are shared CTEs rather than queries."""
    return sorted(entry.name.removesuffix(".sql") for entry in _SQL_DIR.iterdir())


def build_sql_query(name: str) -> str:
    """Build the named query with its dependencies as CTEs, so that it needs only the source tables."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql}\n)" for cte_name, sql in _steps(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _steps(name: str) -> dict[str, str]:
    sql = (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8").strip()
    ctes = {}
    for line in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
        for dependency in line.split(", "):
            ctes |= _steps(dependency)
    return ctes | {name: sql}
