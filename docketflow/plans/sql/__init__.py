"""Independent SQL statements of what some queries return.

Each ``<name>.sql`` states the result of the query ``<name>`` in flat-row SQL
(``UNNEST``, ``row_number``, ``lag``) over the tables registered as views
under their own names. The tests run them with DuckDB and compare the
results with the DataFrame jobs, which work on arrays instead.
"""

from __future__ import annotations

from importlib import resources


def statements() -> dict[str, str]:
    """Map of query name to its SQL statement."""
    out = {}
    for item in resources.files(__name__).iterdir():
        if item.name.endswith(".sql"):
            out[item.name[:-4]] = item.read_text(encoding="utf-8")
    return dict(sorted(out.items()))
