"""Reference DuckDB SQL that defines each query's expected result, independently of the Spark implementation.

`sql/<name>.sql` references the input tables by name. A first line like `-- uses: a, b` declares dependencies on
other statements.
"""

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
_DEPENDENCY_PREFIX = "-- uses:"


def load_query_sql(name: str) -> str:
    """Load the full SQL statement for a query, including its dependencies."""
    return prepend_dependency_ctes(_read_sql_file(name))


def prepend_dependency_ctes(statement: str) -> str:
    """Prepend the statement's direct and transitive dependencies as common table expressions."""
    dependencies = dict.fromkeys(_resolve_dependencies(statement))
    if not dependencies:
        return statement
    ctes = ",\n".join(
        f"{name} AS MATERIALIZED (\n{_read_sql_file(name)})" for name in dependencies
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})"


def _read_sql_file(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")


def _resolve_dependencies(statement: str) -> list[str]:
    first_line = statement.partition("\n")[0]
    direct_deps = (
        first_line.removeprefix(_DEPENDENCY_PREFIX).replace(",", " ").split()
        if first_line.startswith(_DEPENDENCY_PREFIX)
        else []
    )
    return [
        name
        for dep in direct_deps
        for name in (*_resolve_dependencies(_read_sql_file(dep)), dep)
    ]
