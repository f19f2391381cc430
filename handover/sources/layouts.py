"""The layout each feed is expected to have, and the check that stops a job on another."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

SWITCHES = "device_switches"
TELCO = "telco_profiles"
AFFLUENCE = "affluence_scores"
LIFESTAGE = "lifestage_members"
HOME = "home_locations"
HOUSEHOLDS = "households"
GEOHASH_AREAS = "geohash_areas"
SWITCH_HISTORY = "switch_history"

_DEVICE = (
    "struct<device_vendor:string,device_name:string,device_manufacturer:string,device_model:string,"
    "device_year_of_release:string,platform:string,major_os:string,device_category:string,"
    "price:float,pricegrade:string>"
)

# The layout each feed is expected to have: column name -> Spark type.
EXPECTED_LAYOUTS: dict[str, dict[str, str]] = {
    SWITCHES: {
        "market": "string", "period": "string", "old_ifa": "string", "new_ifa": "string",
        "device_new": _DEVICE, "device_old": _DEVICE, "ingested_at": "timestamp",
    },
    TELCO: {
        "market": "string", "period": "string", "ifa": "string", "gender": "string", "age_cat": "string",
        "cellular_carriers": "array<string>", "connection_type": "string", "active_days": "int",
        "updated_at": "timestamp",
    },
    AFFLUENCE: {
        "market": "string", "period": "string", "ifa": "string", "final_affluence": "string",
        "affluence_score": "double",
    },
    LIFESTAGE: {"market": "string", "period": "string", "segment": "string", "ifa": "string"},
    HOME: {
        "snapshot_period": "string", "market": "string", "ifa": "string", "home_geohash": "string",
        "home_latitude": "double", "home_longitude": "double", "home_total_month": "bigint",
        "home_total_days": "bigint", "home_total_weekdays": "int", "home_total_hour": "bigint",
        "home_weekdays": "array<string>", "home_average_days_per_month": "double", "home_country": "string",
        "home_state": "string", "home_district": "string", "home_parlimen": "string",
        "home_province": "string", "home_sub_district": "string",
    },
    HOUSEHOLDS: {
        "household_id": "bigint", "market": "string", "home_geohash": "string", "household_size": "int",
        "household_members": "array<string>",
    },
    GEOHASH_AREAS: {
        "geohash6": "string", "market": "string", "admin1": "string", "admin2": "string", "admin3": "string",
        "geo_area": "string",
    },
}

# The monthly feeds and the log of changes over a longer time.
_LAYOUTS = EXPECTED_LAYOUTS | {
    SWITCH_HISTORY: {"market": "string", "switched_on": "date", "old_ifa": "string", "new_ifa": "string"}
}


def flatten_layout(fields: dict[str, T.DataType]) -> dict[str, str]:
    """column -> type, with a struct's fields added as column.field."""
    out: dict[str, str] = {}
    for name, dtype in fields.items():
        out[name] = dtype.simpleString()
        if isinstance(dtype, T.StructType):
            for f in dtype.fields:
                out[f"{name}.{f.name}"] = f.dataType.simpleString()
    return out


class SchemaMismatch(ValueError):
    """A feed lacks an expected column or stores it with another type."""


def compare_layout(df: DataFrame, table: str) -> list[tuple]:
    """(table, column, expected type, found type, status) for every column and struct
    field of a feed; status is ok, missing, wrong_type or unexpected."""
    expected = flatten_layout({k: T.DataType.fromDDL(v) for k, v in _LAYOUTS[table].items()})
    found = flatten_layout({f.name: f.dataType for f in df.schema.fields})
    rows = []
    for col, etype in expected.items():
        ftype = found.get(col)
        status = "missing" if ftype is None else ("ok" if ftype == etype else "wrong_type")
        rows.append((table, col, etype, ftype, status))
    rows.extend((table, col, None, ftype, "unexpected") for col, ftype in found.items() if col not in expected)
    return rows


def require_layout(df: DataFrame, table: str) -> DataFrame:
    """`df` itself; SchemaMismatch when an expected column is missing or mistyped."""
    bad = [r for r in compare_layout(df, table) if r[4] in ("missing", "wrong_type")]
    if bad:
        raise SchemaMismatch(f"{table} does not match its layout: " + "; ".join(f"{r[1]} {r[4]}" for r in bad))
    return df
