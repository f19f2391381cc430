"""Scalar column functions.

All of them compile to built-in Catalyst expressions, so they stay inside
whole-stage code generation; none needs a Python UDF.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from handover.config import ZERO_ID

# Fields of the device_old / device_new structs, in stored order.
DEVICE_FIELDS = (
    "device_vendor",
    "device_name",
    "device_manufacturer",
    "device_model",
    "device_year_of_release",
    "platform",
    "major_os",
    "device_category",
    "price",
    "pricegrade",
)
DEVICE_NON_YEAR_FIELDS = tuple(f for f in DEVICE_FIELDS if f != "device_year_of_release")

# 36 lower-case hex characters in groups 8-4-4-4-12.
UUID_PATTERN = "^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_release_year(c: Column | str) -> Column:
    """Year of manufacture from free-text release year.

    This is character deletion, not parsing: every lower-case letter and underscore
    is removed and everything else is kept, so '2019_june' -> '2019',
    '2020_Q3' -> '2020Q3', 'unknown' -> '' and null stays null. The result stays a
    string, because '' is a legitimate outcome.
    """
    return F.regexp_replace(_col(c), "[a-z_]", "")


def geohash_prefix(c: Column | str, n: int = 6) -> Column:
    """First n characters of a geohash; shorter values pass unchanged, null stays null."""
    return F.substring(_col(c), 1, n)


def month_position(period: Column | str, periods: Sequence[str]) -> Column:
    """1-based position of `period` in `periods` as int; null when it is not listed."""
    pos = F.array_position(F.array(*[F.lit(p) for p in periods]), _col(period)).cast("int")
    return F.when(pos > 0, pos)


def month_position_by_market(
    market: Column | str, period: Column | str, periods_by_market: Mapping[str, Sequence[str]]
) -> Column:
    """month_position with a separate period list per market."""
    m = _col(market)
    expr = None
    for code, periods in periods_by_market.items():
        branch = month_position(period, periods)
        expr = F.when(m == code, branch) if expr is None else expr.when(m == code, branch)
    return expr if expr is not None else F.lit(None).cast("int")


def null_safe_size(c: Column | str) -> Column:
    """Number of array elements, 0 for a null array (independent of ANSI settings)."""
    c = _col(c)
    return F.when(c.isNull(), F.lit(0)).otherwise(F.size(c))


def is_well_formed_id(c: Column | str) -> Column:
    """True for a 36-character lower-case hex UUID; null for null."""
    return _col(c).rlike(UUID_PATTERN)


def _strip_whitespace(c: Column) -> Column:
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def id_class(c: Column | str) -> Column:
    """Why an advertising ID would miss an exact join, first match wins.

    null, zero (the opted-out placeholder), padded (surrounding white space),
    upper (an upper-case letter), malformed (not a lower-case UUID), else ok.
    """
    c = _col(c)
    return (
        F.when(c.isNull(), "null")
        .when(c == ZERO_ID, "zero")
        .when(c != _strip_whitespace(c), "padded")
        .when(c.rlike("[A-Z]"), "upper")
        .when(~c.rlike(UUID_PATTERN), "malformed")
        .otherwise("ok")
    )
