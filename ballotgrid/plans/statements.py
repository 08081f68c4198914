"""DuckDB SQL reference implementations of the jobs, used by the tests to verify results.

A job's query is `sql/<job>.sql` in its own package. An optional first line `-- uses: a, b` declares
dependencies on other files, from any `sql` directory, which are included as CTEs.
"""

from pathlib import Path

_DEPENDENCY_PREFIX = "-- uses:"
_SQL_FILES = {path.stem: path for path in Path(__file__).parents[1].rglob("sql/*.sql")}


def build_sql_statement(name: str) -> str | None:
    """Build a self-contained query over the input tables, or return None if the job has no SQL equivalent."""
    if name not in _SQL_FILES:
        return None
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})"
        for cte_name, sql in _resolve_dependencies(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> dict[str, str]:
    sql = _SQL_FILES[name].read_text(encoding="utf-8")
    ctes = {}
    if sql.startswith(_DEPENDENCY_PREFIX):
        for dependency in (
            sql.partition("\n")[0].removeprefix(_DEPENDENCY_PREFIX).split(",")
        ):
            ctes |= _resolve_dependencies(dependency.strip())
    return ctes | {name: sql}
