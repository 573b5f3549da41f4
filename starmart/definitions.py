"""Reference SQL definitions of the queries, in the DuckDB dialect.

They favor readability over performance, and the tests validate the Spark jobs against them. Each is stored in the
``sql`` folder next to its query and can reference another definition as ``$name``.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_sql_definition(name: str) -> bool:
    return name in _SQL_FILES


def load_sql_definition(name: str) -> str:
    """Load the named SQL definition, recursively expanding ``$name`` references into subqueries."""
    sql = _SQL_FILES[name].read_text(encoding="utf-8")
    return re.sub(
        r"\$([a-z_]+)", lambda match: f"(\n{load_sql_definition(match[1])})", sql
    )
