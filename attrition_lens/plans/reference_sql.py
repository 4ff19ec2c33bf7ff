"""Reference SQL (DuckDB dialect) for the queries whose result SQL can state.

Each ``.sql`` file beside this module computes one job's result over views
named as the tables (``staff``, ``cohort_filters``, ``staff_export_lines``).
Tests run the SQL in DuckDB and compare it with the Spark job.
"""

from __future__ import annotations

from importlib import resources


def reference_queries() -> dict[str, str]:
    """Job name to SQL text, for every ``.sql`` file in this package folder."""
    folder = resources.files(__package__)
    return {p.name[:-4]: p.read_text() for p in folder.iterdir() if p.name.endswith(".sql")}
