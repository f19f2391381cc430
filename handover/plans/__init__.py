"""End-to-end jobs and reports. Each query is a function of (spark, root) that
returns a lazy DataFrame over the feeds stored under `root`.

Some queries have a reference statement in SQL beside their code (a `.sql` file in
this folder); `reference_sql(name)` returns its text. The statements run on DuckDB
with the feeds registered as views under their table names, and the test suite
compares each query with its statement.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """Text of the reference SQL statement `name`.sql stored beside the plans."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()
