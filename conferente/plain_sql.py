"""Reference implementations of the jobs in plain DuckDB SQL, not optimized for scale.

Each statement is a file in the `sql` folder of its job's package, named for what it computes. The
tests compare the Spark jobs against them, and they are often the quickest way to read a job's
rules. A statement selects from the input tables, and from other statements via `{name}`
placeholders.
"""

import re
from pathlib import Path

_SQL_FILES = {file.stem: file for file in Path(__file__).parent.glob("*/sql/*.sql")}


def list_statement_names() -> set[str]:
    """Return the names of all statements, including those used only as subqueries."""
    return set(_SQL_FILES)


def render_statement(name: str) -> str:
    """Return the named statement's SQL, with referenced statements inlined as subqueries."""
    template = _SQL_FILES[name].read_text(encoding="utf-8")
    return re.sub(
        r"\{([a-z_]+)\}", lambda match: f"(\n{render_statement(match[1])})", template
    )
