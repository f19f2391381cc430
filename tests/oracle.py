"""Comparing a Spark result with a reference SQL statement run on DuckDB.

The feeds are registered in DuckDB as views under their table names, the statement
runs there, and both results are compared as multisets of rows after normalising
values (floats rounded to a relative tolerance, lists compared whole).
"""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from collections.abc import Iterable

import duckdb
from pyspark.sql import DataFrame

TABLES = (
    "device_switches",
    "telco_profiles",
    "affluence_scores",
    "lifestage_members",
    "home_locations",
    "households",
    "geohash_areas",
    "switch_history",
)


def duckdb_connection(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v, digits: int = 6):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, int):
        return float(v) if abs(v) < 2**53 else v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return _norm(v.asDict(recursive=True), digits)
    return v


def normalise(rows: Iterable[Iterable], digits: int = 6) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in row) for row in rows)


def spark_rows(df: DataFrame) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def duckdb_rows(con: duckdb.DuckDBPyConnection, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def compare(df: DataFrame, con: duckdb.DuckDBPyConnection, sql: str, digits: int = 6) -> str | None:
    """None when equal, else a short description of the difference."""
    cols, expected = duckdb_rows(con, sql)
    if list(cols) != list(df.columns):
        return f"columns differ: spark {df.columns} vs sql {cols}"
    got = normalise(spark_rows(df), digits)
    want = normalise(expected, digits)
    if got == want:
        return None
    missing = want - got
    extra = got - want
    return (
        f"rows differ: spark {sum(got.values())} vs sql {sum(want.values())}; "
        f"missing {sum(missing.values())} e.g. {list(missing)[:2]}; extra {sum(extra.values())} e.g. {list(extra)[:2]}"
    )
