"""Reference DuckDB SQL definitions of the named queries, used by the tests to validate the Spark results.

Each `sql` directory in the package has one file per query or shared term. A `${name}` placeholder expands to
the contents of `name.sql`. Table names match the keys of `vidmetrics.schemas.TABLE_SCHEMAS`.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


@cache
def definition_files() -> dict[str, Path]:
    return {path.stem: path for path in _PACKAGE_DIR.glob("*/sql/*.sql")}


def load_definition(name: str) -> str:
    """Return the fully expanded SQL for a query or shared term."""
    return expand_terms(definition_files()[name].read_text(encoding="utf-8"))


def expand_terms(sql: str) -> str:
    """Replace each `${name}` placeholder in `sql` with its parenthesized definition."""
    return re.sub(r"\$\{(\w+)\}", lambda match: f"(\n{load_definition(match[1])})", sql)
