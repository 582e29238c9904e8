"""Reference implementations of the queries in DuckDB SQL, over views named after the four input tables.

The statements favour clear correctness over scalability and share no logic with the Spark jobs.
Within a file, ``${name}`` expands to ``name.sql`` as a subquery.
"""

import re
from importlib import resources

_SQL_FILES = resources.files(__name__)


def has_statement(name: str) -> bool:
    """Return whether a SQL file exists for ``name``."""
    return (_SQL_FILES / f"{name}.sql").is_file()


def load_statement(name: str) -> str:
    """Load the SQL for ``name``, recursively expanding placeholders into subqueries."""
    template = (_SQL_FILES / f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\$\{(\w+)\}", lambda match: f"(\n{load_statement(match[1])})", template
    )
