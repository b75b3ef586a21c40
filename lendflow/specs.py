"""Reference SQL queries for validating job outputs against a second engine.

Each package keeps its queries in its ``sql`` directory. They are written for DuckDB, run against
views named after the input tables, and assume the jobs' default parameters. A ``{{name}}``
placeholder expands to the query of that name as a subquery.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def load_spec_sql(name: str) -> str:
    """Load the query called ``name`` with all placeholders expanded."""
    return expand_sql(_SQL_FILES[name].read_text(encoding="utf-8"))


def expand_sql(sql: str) -> str:
    """Recursively replace each ``{{name}}`` placeholder in ``sql`` with its subquery."""
    return re.sub(r"\{\{(\w+)\}\}", lambda match: f"(\n{load_spec_sql(match[1])})", sql)
