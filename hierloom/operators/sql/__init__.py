"""Reference SQL (DuckDB dialect) stating what each query returns, at its default parameters.

Each file is named for the query it describes and reads the domain tables as
views named after them.  Tests run the Spark job and the SQL over the same
tables and compare the two results.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def load(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()
