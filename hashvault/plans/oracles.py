"""SQL statements of what some jobs return, for checking them with an independent engine.

Each ``sql/<job>.sql`` file states, over the landing tables registered as views
under their own names, the rows the job of that name returns.  A statement
may embed another with a ``{name}`` placeholder: a shared stage from
``sql/fragments/`` or another job's statement, so each stage is written once.
Statements in ``sql/partial/`` cover every column of their job except the run
time stamp (``updated_at``), which no second engine can reproduce; tests
compare them without that column.  The SQL is DuckDB's dialect.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
_PLACEHOLDER = re.compile(r"\{([a-z_][a-z0-9_]*)\}")


def _read(folder: Path) -> dict[str, str]:
    if not folder.is_dir():
        return {}
    return {p.stem: p.read_text().strip() for p in sorted(folder.glob("*.sql"))}


def _resolve(text: str, lookup: dict[str, str], depth: int = 0) -> str:
    if depth > 20:
        raise ValueError("placeholders nest too deeply")

    def sub(m: re.Match) -> str:
        name = m.group(1)
        if name not in lookup:
            return m.group(0)
        return _resolve(lookup[name], lookup, depth + 1)

    return _PLACEHOLDER.sub(sub, text)


def _lookup() -> tuple[dict[str, str], dict[str, str], dict[str, str]]:
    jobs = _read(SQL_DIR)
    partial = _read(SQL_DIR / "partial")
    fragments = _read(SQL_DIR / "fragments")
    return jobs, partial, {**jobs, **partial, **fragments}


def oracle_statements() -> dict[str, str]:
    """Job name -> complete SQL for jobs whose every column a second engine can state."""
    jobs, _, lookup = _lookup()
    return {name: _resolve(text, lookup) for name, text in jobs.items()}


def partial_statements() -> dict[str, str]:
    """Job name -> SQL of every column except the run time stamp."""
    _, partial, lookup = _lookup()
    return {name: _resolve(text, lookup) for name, text in partial.items()}
