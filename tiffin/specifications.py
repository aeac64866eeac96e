"""Reference DuckDB queries that define each job's expected output from the source tables.

The queries live in a ``sql`` folder next to the code they specify. They favor clarity over speed,
share no code with the jobs, and provide the expected results for the tests.
A ``${name}`` placeholder expands to the query with that name, as a subquery.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def load_specification(name: str) -> str:
    """Load the named SQL query, recursively expanding its placeholders."""
    sql = _SQL_FILES[name].read_text(encoding="utf-8")
    return re.sub(
        r"\$\{(\w+)\}", lambda match: f"(\n{load_specification(match[1])})", sql
    )
