"""DuckDB SQL stating what the queries return, used to test them.

``common.sql`` holds the shared steps (cleaning, enrichment, catalogs) as
common table expressions; each ``<query>.sql`` adds the query's own steps.
The SQL runs over views named after the tables.
"""

from __future__ import annotations

import re
from pathlib import Path

from airledger.functions.text import NAN_PATTERN, NULL_TOKENS, NUMBER_PATTERN

_HERE = Path(__file__).parent


def _common() -> str:
    tokens = ", ".join("'" + t.replace("'", "''") + "'" for t in NULL_TOKENS)
    text = (_HERE / "common.sql").read_text()
    return (
        text.replace("{TOKENS}", tokens)
        .replace("{NUMBER}", NUMBER_PATTERN.replace("'", "''"))
        .replace("{NAN}", NAN_PATTERN.replace("'", "''"))
    )


def oracle_query(name: str) -> str:
    """Full SQL text of one query."""
    body = (_HERE / f"{name}.sql").read_text().strip()
    common = _common().rstrip()
    head = re.match(r"WITH(\s+RECURSIVE)?\s+", body, flags=re.IGNORECASE)
    if head is None:
        return f"{common}\n{body}"
    if head.group(1):
        common = common.replace("WITH nulled AS", "WITH RECURSIVE nulled AS", 1)
    return f"{common},\n{body[head.end():]}"


def oracle_queries() -> dict[str, str]:
    """Query name -> SQL text, for every query with a ``.sql`` file."""
    return {p.stem: oracle_query(p.stem) for p in sorted(_HERE.glob("*.sql")) if p.stem != "common"}
