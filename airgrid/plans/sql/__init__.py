"""Reference SQL (DuckDB dialect) for jobs whose result SQL can state exactly.

Each file is named after the job it describes and reads the input tables as
views under their own names.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    """The reference SQL text of job ``name``.

    A file whose first line is ``-- uses: <part>`` continues the common table
    expressions of ``<part>.sql`` (the shared preparation chain).
    """
    text = (_HERE / f"{name}.sql").read_text()
    first, _, rest = text.partition("\n")
    if first.startswith("-- uses:"):
        part = first.split(":", 1)[1].strip()
        return (_HERE / f"{part}.sql").read_text() + rest
    return text


def available() -> list[str]:
    """Names of all jobs that have reference SQL."""
    return sorted(p.stem for p in _HERE.glob("*.sql") if not p.stem.startswith("_"))


def chained_sql(body: str, part: str = "_chain") -> str:
    """``body`` appended to the shared common table expressions of ``part``."""
    return (_HERE / f"{part}.sql").read_text() + body
