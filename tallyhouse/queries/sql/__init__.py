"""Reference implementations of the queries in plain DuckDB SQL, over the same input tables.

The tests compare each query with the SQL statement of the same name. A statement can reference other
statements as tables by declaring them as dependencies in a `-- uses: a, b` line.
"""

import re
from importlib.resources import files


def names() -> set[str]:
    return {
        entry.name.removesuffix(".sql")
        for entry in files(__name__).iterdir()
        if entry.name.endswith(".sql")
    }


def build_statement(name: str) -> str:
    """Build a self-contained SELECT that includes all of the statement's dependencies as CTEs."""
    sql_by_name = _resolve_dependencies(name)
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in sql_by_name.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> dict[str, str]:
    sql = files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    sql_by_name: dict[str, str] = {}
    for line in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
        for dependency in line.split(", "):
            sql_by_name |= _resolve_dependencies(dependency)
    return sql_by_name | {name: sql}
