"""Reference DuckDB SQL for each query, written against views named after the input tables.

The statements live in the ``sql`` folder next to each query's code. They favour clarity over speed, and the tests
validate the Spark jobs against them. A ``{{name}}`` placeholder expands to the contents of ``name.sql`` in parentheses.
"""

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


def definition(name: str) -> str:
    """Load the named SQL definition and expand its placeholders."""
    path = next(_PACKAGE_DIR.glob(f"*/sql/{name}.sql"), None)
    if path is None:
        raise KeyError(f"there is no SQL definition named '{name}'")
    return expand_definitions(path.read_text(encoding="utf-8"))


def expand_definitions(statement: str) -> str:
    """Recursively replace each ``{{name}}`` placeholder with its SQL definition."""
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{definition(match[1])})", statement
    )
