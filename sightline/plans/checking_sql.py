"""Plain-SQL statements of what each job returns, for checking the jobs.

Each ``<job>.sql`` file beside this module is a single SELECT over the raw
tables (registered as views under their table names) and over the models of
``sightline/operators/model_chain.sql``, which are in scope as CTEs. The SQL is
written for DuckDB and is independent of the Spark code, so the two can be
compared row for row. ``$name`` placeholders take job parameters.
"""

from __future__ import annotations

import datetime as dt
from pathlib import Path
from string import Template

_HERE = Path(__file__).parent
_CHAIN = _HERE.parent / "operators" / "model_chain.sql"


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def _literal(value) -> str:
    if isinstance(value, (dt.date, dt.datetime)):
        return f"DATE '{value.isoformat()[:10]}'"
    return str(value)


def statement(name: str, **params) -> str:
    """The checking SQL of job ``name`` with its parameters filled in."""
    return statement_at(_HERE / f"{name}.sql", **params)


def statement_at(path, **params) -> str:
    """The checking SQL in file ``path``, evaluated inside the model chain."""
    body = Template(Path(path).read_text()).substitute(
        {k: _literal(v) for k, v in params.items()})
    chain = _CHAIN.read_text()
    lines = [ln for ln in chain.splitlines() if not ln.lstrip().startswith("--")]
    return "\n".join(lines) + f"\nSELECT * FROM (\n{body.strip().rstrip(';')}\n) AS result\n"
