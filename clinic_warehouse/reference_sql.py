"""Reference SQL for the queries whose results can be stated in plain SQL.

Each ``<query>.sql`` file beside the operator modules states, in DuckDB's
dialect over the operational tables registered as views under their names,
what the query of that name returns. The tests run both and compare.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Query name -> SQL text, for every ``.sql`` file shipped with the operators."""
    base = resources.files("clinic_warehouse.operators")
    return {
        entry.name[: -len(".sql")]: entry.read_text(encoding="utf-8")
        for entry in base.iterdir()
        if entry.name.endswith(".sql")
    }
