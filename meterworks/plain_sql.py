"""Reference DuckDB queries that define each exact result, using views named after the tables.

Each query lives in the ``sql`` directory of the package that implements the job. The queries favour
clarity over performance, and the tests compare the Spark jobs against them.
"""

import re
from pathlib import Path

_SQL_FILES = {file.stem: file for file in Path(__file__).parent.glob("*/sql/*.sql")}
_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)}}")


def statement(name: str) -> str:
    """Load the named SQL statement, recursively expanding each ``{{other}}`` include into a subquery."""
    return _INCLUDE_PATTERN.sub(
        lambda match: f"(\n{statement(match[1])})", _SQL_FILES[name].read_text("utf-8")
    )
