"""Independent DuckDB SQL reference implementations of some jobs, over views named after the input tables.

Each statement is a file in ``sql/``. A ``{{name}}`` placeholder inlines the file of that name as a subquery, and
files prefixed with ``_`` are used only as subqueries. Timestamps are returned as timezone-naive UTC.
"""

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"


def _load_sql(name: str) -> str:
    template = (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(r"\{\{(\w+)\}\}", lambda match: f"({_load_sql(match[1])})", template)


def sql_statements() -> dict[str, str]:
    """Return a mapping from job name to SQL statement."""
    names = sorted(file.name.removesuffix(".sql") for file in _SQL_DIR.iterdir())
    return {name: _load_sql(name) for name in names if not name.startswith("_")}
