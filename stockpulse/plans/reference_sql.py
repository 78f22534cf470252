"""Reference SQL (DuckDB dialect) stating what some queries return.

Each ``sql/<query>.sql`` file computes one query from the store tables,
registered as views under their table names.  Steps that several queries share
stand once in ``sql/blocks``; a query names those that it uses in its first
line, in the order in which they build on each other.  Tests run the SQL and
the Spark query on the same folder and compare the results.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def composed(text: str) -> str:
    """A query's SQL with the shared steps that its first line names put before its own."""
    uses = re.match(r"-- uses: (.*)\n(WITH )?", text)
    if not uses:
        return text
    steps = [f"{name} AS (\n{(SQL_DIR / 'blocks' / f'{name}.sql').read_text()})" for name in uses[1].split()]
    return "WITH " + ",\n".join(steps) + (",\n" if uses[2] else "\n") + text[uses.end():]


def load_reference_sql() -> dict[str, str]:
    """Map each query name to the text of its SQL."""
    return {p.stem: composed(p.read_text()) for p in sorted(SQL_DIR.glob("*.sql"))}


REFERENCE_SQL = load_reference_sql()
