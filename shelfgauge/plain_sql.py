"""Reference implementations of the queries in plain DuckDB SQL.

The statements are stored in the `sql` folders next to the queries. They are not tuned for scale and
share no code with the Spark plans, so they serve as both a readable specification and an
independent test oracle. A `-- uses: a, b` line declares other statements to include as CTEs.
"""

import re
from pathlib import Path

_SQL_FILES = {file.stem: file for file in Path(__file__).parent.glob("*/sql/**/*.sql")}
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def has_statement(name: str) -> bool:
    """Return whether the query `name` has a reference SQL statement."""
    return name in _SQL_FILES


def build_statement(name: str) -> str:
    """Build a self-contained statement for the query `name`, with its dependencies as CTEs."""
    *dependencies, (_, body) = _resolve_dependencies(name).items()
    if not dependencies:
        return body
    ctes = ",\n".join(
        f"{cte_name} AS (\n{cte_sql})" for cte_name, cte_sql in dependencies
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{body})"


def _resolve_dependencies(name: str) -> dict[str, str]:
    sql = _SQL_FILES[name].read_text(encoding="utf-8")
    statements = {}
    for line in _USES_PATTERN.findall(sql):
        for dependency in line.split(", "):
            statements |= _resolve_dependencies(dependency)
    return statements | {name: sql}
