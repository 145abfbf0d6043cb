"""DuckDB reference queries for the jobs' expected output, written for clarity rather than scale.

The tests compare each job with the query of the same name. A first-line directive such as
``-- uses: ratings, clean_lines`` declares a file's dependencies in ``shared/``.

NaN is detected by string comparison because DuckDB incorrectly infers from Parquet statistics that
no NaN values are present.
"""

from pathlib import Path

_SQL_DIR = Path(__file__).parent
_USES_DIRECTIVE = "-- uses:"


def names() -> list[str]:
    """Return the sorted names of the jobs that have a reference query."""
    return sorted(path.stem for path in _SQL_DIR.glob("*.sql"))


def load_statement(name: str) -> str:
    """Load a job's reference query, including its shared dependencies as CTEs."""
    ctes: dict[str, str] = {}
    body = _read_sql_file(_SQL_DIR / f"{name}.sql", ctes)
    if not ctes:
        return body
    cte_definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM (\n{body})"


def _read_sql_file(path: Path, ctes: dict[str, str]) -> str:
    sql = path.read_text(encoding="utf-8")
    if sql.startswith(_USES_DIRECTIVE):
        for cte_name in (
            sql.splitlines()[0].removeprefix(_USES_DIRECTIVE).replace(",", " ").split()
        ):
            ctes[cte_name] = _read_sql_file(
                _SQL_DIR / "shared" / f"{cte_name}.sql", ctes
            )
    return sql
