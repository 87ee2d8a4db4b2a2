"""Reference SQL of the queries, one file per query named after it.

Each statement states in plain SQL (DuckDB dialect, over views named after the raw tables) what the
query of the same name returns; the test suite runs both and compares the results.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    out = {}
    for entry in resources.files(__name__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text(encoding="utf-8")
    return dict(sorted(out.items()))
