"""Reference SQL implementations of the queries, in DuckDB's dialect.

Each package keeps them in its `sql` folder. They are written for clarity, not for scale, and the
tests compare every Spark query with its reference statement. `$name` in a statement expands to the
statement of that name, as a subquery.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_INCLUDE = re.compile(r"\$([a-z][a-z_]*)")


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def names() -> list[str]:
    return sorted(_files())


def statement(name: str) -> str:
    """Load the named statement, ready to run against views named after the input tables."""
    return expand_includes(_files()[name].read_text(encoding="utf-8"))


def expand_includes(text: str) -> str:
    """Replace each `$name` reference in `text` with that statement as a subquery."""
    return _INCLUDE.sub(lambda match: f"(\n{statement(match[1])})", text)
