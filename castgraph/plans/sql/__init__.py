"""Reference SQL (DuckDB dialect) for the jobs whose result plain SQL can state.

Each file computes one result over the input tables, registered as views
under their table names; the tests run it next to the Spark job and compare.
A file may name another file as ``{{other}}``; the loader puts the other
file's query there, so the shared steps of the novel graph (mentions,
pairs, edges, rounds) are written once.
"""

from __future__ import annotations

import re
from pathlib import Path

_HERE = Path(__file__).resolve().parent
_INCLUDE = re.compile(r"\{\{(\w+)\}\}")


def load(name: str) -> str:
    """Text of the reference query stored as <name>.sql beside this module."""
    text = (_HERE / f"{name}.sql").read_text(encoding="utf-8")
    return _INCLUDE.sub(lambda m: load(m.group(1)), text)
