"""Reference SQL for DuckDB, one file per query in ``sql/``, stating what each query returns.

The statements read the input tables as views named after them (``card_txn_feed`` and so on)
and are used by the test suite to check the Spark jobs on small inputs.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Query name -> DuckDB SQL text."""
    folder = resources.files("sparkledger.plans").joinpath("sql")
    return {
        entry.name[: -len(".sql")]: entry.read_text(encoding="utf-8")
        for entry in folder.iterdir()
        if entry.name.endswith(".sql")
    }
