"""DuckDB statements that state what report queries return, used to test them.

Each ``sql/<query>.sql`` file holds the body of one query over the landed
tables, registered as views under their own names. ``statement`` prefixes the
shared common table expressions: the enriched ledger and the default summary
scope. A body whose first line is ``-- landed: <select>`` replaces the landed
rows the ledger is built from (for example, rows known at a cutoff); a line
``-- with: a, b`` adds the results of statements ``a`` and ``b`` as named
expressions, so a report can build on the queries it is made of; and a line
``-- known <name>: <condition>`` adds ``name``, the ledger built from the landed
rows that meet the condition. The
statements are written independently of the Spark plans, as plain SQL over
the same tables, so that a disagreement points at a real mistake.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
SHARED = ("ledger", "summary_scope_cte")


@cache
def _text(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text(encoding="utf-8").strip()


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem not in SHARED)


LANDED = "landed AS (\n    SELECT * FROM bank_txns\n)"


def statement(name: str) -> str:
    """Complete DuckDB statement for query ``name``."""
    prefix = "WITH " + ",\n".join(_text(s) for s in SHARED)
    body = _text(name)
    first, _, rest = body.partition("\n")
    if first.startswith("-- landed:"):
        prefix = prefix.replace(LANDED, f"landed AS (\n    {first[len('-- landed:'):].strip()}\n)")
        body = rest.strip()
        first, _, rest = body.partition("\n")
    while first.startswith("-- known "):
        name, _, condition = first.removeprefix("-- known ").partition(":")
        landed = f"landed AS (\n    SELECT * FROM bank_txns WHERE {condition.strip()}\n)"
        known = f"WITH {_text('ledger')}".replace(LANDED, landed)
        prefix += f",\n{name} AS (\n{known}\nSELECT * FROM ledger\n)"
        body = rest.strip()
        first, _, rest = body.partition("\n")
    if first.startswith("-- with:"):
        parts = [n.strip() for n in first[len("-- with:"):].split(",") if n.strip()]
        prefix += "".join(f",\n{n} AS (\n{_text(n)}\n)" for n in parts)
        body = rest.strip()
    if body[:4].upper() == "WITH":
        return prefix + ",\n" + body[4:].lstrip()
    return prefix + "\n" + body
