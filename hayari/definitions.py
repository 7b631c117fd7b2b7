"""Reference implementations of the jobs in plain DuckDB SQL.

Each query lives in the `sql` directory of its job's package. The queries favor clarity over speed
and share no logic with the Spark code, so the tests use them to cross-check results. They read
the input tables as views and require the UTC time zone.

A `{{name}}` placeholder expands to the query in `name.sql`. A fragment may read relations defined
by the enclosing query; these are listed in its header comment.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def list_sql_definitions() -> list[str]:
    """Return the sorted names of all job queries and shared fragments."""
    return sorted(_SQL_FILES)


def load_sql_definition(name: str) -> str:
    """Load the named query and expand its fragments."""
    return expand_sql_fragments(_SQL_FILES[name].read_text(encoding="utf-8"))


def expand_sql_fragments(sql: str) -> str:
    """Recursively expand the fragment placeholders in a SQL string."""
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"\n{load_sql_definition(match[1])}", sql
    )
