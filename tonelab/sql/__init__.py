"""DuckDB SQL stating the results of queries that SQL can express.

Each ``.sql`` file in this folder is named for the query whose result it
states and runs over views named after the input tables.  The tests compare
the Spark query with it; they are not used at run time.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    folder = resources.files(__name__)
    return {p.name[:-4]: p.read_text() for p in folder.iterdir() if p.name.endswith(".sql")}
