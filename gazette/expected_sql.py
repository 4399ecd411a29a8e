"""DuckDB SQL reference implementations of the jobs, used by the tests to compute expected results.

Each file in a ``sql`` directory is one query over the input tables. A ``-- uses: a, b`` line makes other
files available to it as common table expressions.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/**/*.sql")}


def list_job_names() -> list[str]:
    """Return the names of the jobs that have a reference query."""
    return sorted(
        name for name, path in _SQL_FILES.items() if path.parent.name == "sql"
    )


def build_query(name: str) -> str:
    """Build a self-contained query for a job or shared step, including its dependencies as CTEs."""
    ctes = {}

    def add_cte(cte: str) -> None:
        sql = _SQL_FILES[cte].read_text(encoding="utf-8")
        for line in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
            for dependency in line.split(", "):
                add_cte(dependency)
        ctes.setdefault(cte, sql)

    add_cte(name)
    return (
        "WITH "
        + ",\n".join(f"{cte} AS (\n{sql})" for cte, sql in ctes.items())
        + f"\nSELECT * FROM {name}"
    )
