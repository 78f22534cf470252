"""Numeric column helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def round_even(col: Column, digits: int) -> Column:
    """Scale, round half to even, unscale; ``+ 0.0`` turns -0.0 into 0.0.

    Reported figures round this way (0.25 -> 0.2, 0.35 -> 0.4), which differs
    from Spark's ``round`` (half up).
    """
    scale = F.lit(float(10 ** digits))
    return F.rint(col * scale) / scale + F.lit(0.0)


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    days = F.floor(F.unix_micros(ts) / F.lit(float(MICROS_PER_DAY))).cast("int")
    return F.date_from_unix_date(days)
