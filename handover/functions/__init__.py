"""Column expressions shared by the jobs; all are built-in Spark expressions."""

from handover.functions.columns import (
    DEVICE_FIELDS,
    DEVICE_NON_YEAR_FIELDS,
    UUID_PATTERN,
    clean_release_year,
    geohash_prefix,
    id_class,
    is_well_formed_id,
    month_position,
    month_position_by_market,
    null_safe_size,
)

__all__ = [
    "DEVICE_FIELDS",
    "DEVICE_NON_YEAR_FIELDS",
    "UUID_PATTERN",
    "clean_release_year",
    "geohash_prefix",
    "id_class",
    "is_well_formed_id",
    "month_position",
    "month_position_by_market",
    "null_safe_size",
]
