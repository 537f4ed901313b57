"""Reference SQL for each job, run in DuckDB against views named after the source tables.

The queries are stored in the ``sql`` directory next to each job. They define the expected result as
simply as possible, without regard for scalability, and the tests compare job output against them.
"""

from __future__ import annotations

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


def has_plain_sql(name: str) -> bool:
    """Return whether a reference query with this name exists."""
    return any(_PACKAGE_DIR.glob(f"*/sql/{name}.sql"))


def load_plain_sql(name: str) -> str:
    """Load the named query, recursively expanding each ``${other}`` placeholder into a subquery."""
    (path,) = _PACKAGE_DIR.glob(f"*/sql/{name}.sql")
    return re.sub(
        r"\$\{(\w+)\}",
        lambda match: f"(\n{load_plain_sql(match[1])})",
        path.read_text("utf-8"),
    )
