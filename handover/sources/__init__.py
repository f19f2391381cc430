"""Sources and sinks: feed readers, Parquet writers and shared working folders."""
from handover.sources.storage import checkpoint_root, cut_lineage, fresh_dir
from handover.sources.tables import (
    AFFLUENCE,
    DOMAIN_TABLES,
    GEOHASH_AREAS,
    HOME,
    HOUSEHOLDS,
    LIFESTAGE,
    SWITCHES,
    TELCO,
    read_feed,
    read_table,
    scan_paths,
    scan_snapshot,
    table_path,
    tag_month,
    tag_period,
    union_periods,
)

__all__ = [
    "AFFLUENCE",
    "DOMAIN_TABLES",
    "GEOHASH_AREAS",
    "HOME",
    "HOUSEHOLDS",
    "LIFESTAGE",
    "SWITCHES",
    "TELCO",
    "checkpoint_root",
    "cut_lineage",
    "fresh_dir",
    "read_feed",
    "read_table",
    "scan_paths",
    "scan_snapshot",
    "table_path",
    "tag_month",
    "tag_period",
    "union_periods",
]
