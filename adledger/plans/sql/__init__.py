"""Reference SQL (DuckDB dialect), one file per query, named after the query.

Each statement states what its query returns, over the same Parquet tables
registered as views under their table names.  Dates and hours are taken in
UTC explicitly, text compares byte-wise, and double-to-integer conversions
truncate (``trunc``) as Spark's casts do.  Tests compare every query that has
a file here with its statement.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Query name -> SQL text, for every ``.sql`` file in this folder."""
    folder = resources.files(__name__)
    return {
        entry.name[: -len(".sql")]: entry.read_text()
        for entry in sorted(folder.iterdir(), key=lambda e: e.name)
        if entry.name.endswith(".sql")
    }
