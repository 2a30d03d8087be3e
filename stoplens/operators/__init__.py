"""DataFrame-to-DataFrame operators over the stop ledger and its inputs.

Some operators have a DuckDB SQL text beside them (``<operator>.sql``) that
states the same result over the same tables; the test suite compares the two.
"""

from __future__ import annotations

from pathlib import Path

_PACKAGE_ROOT = Path(__file__).resolve().parent.parent


def reference_sql(name: str) -> str | None:
    """The SQL text stored beside operator ``name``, or None if it has none."""
    for folder in ("operators", "plans", "streaming"):
        path = _PACKAGE_ROOT / folder / f"{name}.sql"
        if path.exists():
            return path.read_text()
    return None


def reference_sql_names() -> list[str]:
    """Names of all operators that have a reference SQL text."""
    names = []
    for folder in ("operators", "plans", "streaming"):
        names += [p.stem for p in sorted((_PACKAGE_ROOT / folder).glob("*.sql"))]
    return names
