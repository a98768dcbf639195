"""DuckDB reference queries that the tests use to verify job output.

They implement the definitions directly, without the jobs' scalability optimizations. A directive such as
``-- uses: transaction_view`` makes another query available as a CTE.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def load_statement(name: str) -> str:
    """Load the named ``.sql`` file as a self-contained statement that includes its dependencies."""
    return with_dependencies(_read_sql_file(name))


def with_dependencies(query: str) -> str:
    """Prepend the query's direct and transitive dependencies as CTEs."""
    dependencies: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for line in _USES_PATTERN.findall(sql):
            for name in line.split(", "):
                collect_dependencies(_read_sql_file(name))
                dependencies.setdefault(name, _read_sql_file(name))

    collect_dependencies(query)
    ctes = ",\n".join(
        f"{name} AS (\n{body})"
        for name, body in {**dependencies, "result": query}.items()
    )
    return f"WITH {ctes}\nSELECT * FROM result"


def _read_sql_file(name: str) -> str:
    return (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
