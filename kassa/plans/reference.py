"""Reference answers in DuckDB SQL for jobs whose result is fully specified.

Each ``<job>.sql`` beside the plan modules reads the raw tables as views
named after them and returns what the job of the same name returns.  They
serve as independent checks of the Spark plans.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Job name to reference SQL text."""
    out = {}
    for entry in resources.files("kassa.plans").iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text()
    return dict(sorted(out.items()))
