"""Reference SQL for checking queries against an independent engine.

Each ``<query>.sql`` file beside the job modules states, in DuckDB SQL over the
source tables registered as views under their own names, what the query of the
same name returns. The test suite runs both and compares the results.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """``{query name: SQL text}`` for every query that has reference SQL."""
    pkg = resources.files("permitmap.plans")
    return {
        entry.name[:-4]: entry.read_text()
        for entry in sorted(pkg.iterdir(), key=lambda e: e.name)
        if entry.name.endswith(".sql")
    }
