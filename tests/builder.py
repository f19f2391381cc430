"""Writing small hand-made feeds to a folder, in the stored layouts.

All IDs and attribute values built here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession
from pyspark.sql import types as T

from handover.sources.layouts import EXPECTED_LAYOUTS


def schema(table: str) -> T.StructType:
    return T.StructType([T.StructField(n, T.DataType.fromDDL(t)) for n, t in EXPECTED_LAYOUTS[table].items()])


def device(vendor="V", name="V One", model="m1", year="2019", platform="Andromeda", os_="Andromeda 9",
           category="Smartphone", price=100.0, grade="3"):
    return {"device_vendor": vendor, "device_name": name, "device_manufacturer": vendor, "device_model": model,
            "device_year_of_release": year, "platform": platform, "major_os": os_, "device_category": category,
            "price": price, "pricegrade": grade}


def switch(old, new, period="202101", market="MY", old_device=None, new_device=None, landed=None):
    return {"market": market, "period": period, "old_ifa": old, "new_ifa": new,
            "device_new": new_device if new_device is not None else device(),
            "device_old": old_device if old_device is not None else device(),
            "ingested_at": landed or dt.datetime(int(period[:4]), int(period[4:]), 28, tzinfo=dt.timezone.utc)}


def telco(ifa, period="202101", market="MY", carriers=("c1",), gender="F", age="25-34", conn="cellular"):
    return {"market": market, "period": period, "ifa": ifa, "gender": gender, "age_cat": age,
            "cellular_carriers": None if carriers is None else list(carriers), "connection_type": conn,
            "active_days": 20, "updated_at": dt.datetime(2021, 4, 1, tzinfo=dt.timezone.utc)}


def affluence(ifa, period="202101", cls="mid", market="MY"):
    return {"market": market, "period": period, "ifa": ifa, "final_affluence": cls, "affluence_score": 0.5}


def lifestage(ifa, period="202101", segment="single", market="MY"):
    return {"market": market, "period": period, "segment": segment, "ifa": ifa}


def home(ifa, market="MY", geohash="w2g09tabc", area=("S", "D", "P")):
    row = {k: None for k in EXPECTED_LAYOUTS["home_locations"]}
    row.update({"snapshot_period": "202106", "market": market, "ifa": ifa, "home_geohash": geohash,
                "home_total_days": 10, "home_total_hour": 100})
    names = ("home_state", "home_district", "home_parlimen") if market == "MY" else (
        "home_province", "home_district", "home_sub_district")
    row.update(dict(zip(names, area)))
    return row


def household(hid, members, market="MY", geohash="w2g09tabc", size=2):
    return {"household_id": hid, "market": market, "home_geohash": geohash, "household_size": size,
            "household_members": members}


def area(cell, market="MY"):
    return {"geohash6": cell, "market": market, "admin1": "A1", "admin2": "A2", "admin3": "A3", "geo_area": "A2 district"}


def write_feeds(spark: SparkSession, root: str, **tables: list[dict]) -> str:
    """Write every domain table under `root`; tables not given are written empty."""
    for name in EXPECTED_LAYOUTS:
        key = {"device_switches": "switches", "telco_profiles": "telco", "affluence_scores": "affluence",
               "lifestage_members": "lifestage", "home_locations": "home", "households": "households",
               "geohash_areas": "areas"}[name]
        rows = tables.get(key, [])
        s = schema(name)
        spark.createDataFrame([tuple(r.get(f.name) for f in s.fields) for r in rows], s).coalesce(1).write.parquet(
            f"{root}/{name}.parquet"
        )
    return root
