"""Reference SQL statements for validating plan output on a single machine.

The statements use the DuckDB dialect, expect each input table as a view of the same name, and
return timezone-naive timestamps in UTC.
"""

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"


def _read_sql_files(directory) -> dict[str, str]:
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in directory.iterdir()
        if file.name.endswith(".sql")
    }


def list_sql_plans() -> list[str]:
    """Return the sorted names of the plans that have a SQL statement."""
    return sorted(_read_sql_files(_SQL_DIR))


def build_statement(plan_name: str) -> str:
    """Build a plan's SQL statement, prepending its dependencies from ``sql/shared`` as CTEs."""
    shared_queries = _read_sql_files(_SQL_DIR / "shared")
    ctes = {}

    def resolve_dependencies(sql: str) -> None:
        for name in re.findall(r"(?:FROM|JOIN) (\w+)", sql):
            if name in shared_queries and name not in ctes:
                resolve_dependencies(shared_queries[name])
                ctes[name] = f"{name} AS (\n{shared_queries[name]})"

    query = (_SQL_DIR / f"{plan_name}.sql").read_text(encoding="utf-8")
    resolve_dependencies(query)
    if not ctes:
        return query
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM (\n{query})"
