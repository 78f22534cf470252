"""Parsing of raw upload cells."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal: optional sign, digits with optional fraction (or a bare
# fraction), optional exponent.  Anything else is not a number.
NUMBER_BODY = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
# Anchored to the whole text; \z, unlike $, never matches before a trailing line break.
PLAIN_NUMBER = r"^" + NUMBER_BODY + r"\z"


def strip(cell: Column) -> Column:
    """The cell without white space at its ends: spaces, tabs, line breaks and form feeds."""
    return F.btrim(cell, F.lit(" \t\n\x0b\f\r"))


def parse_number(cell: Column) -> Column:
    """Trimmed cell as double when it is a plain decimal, else 0.0."""
    t = strip(cell)
    return F.coalesce(F.when(t.rlike(PLAIN_NUMBER), t.try_cast("double")), F.lit(0.0))


def truncate_to_long(x: Column) -> Column:
    """Truncate toward zero; values outside the long range read 0."""
    return F.coalesce(x.try_cast("long"), F.lit(0).cast("long"))


def parse_day(cell: Column) -> Column:
    """The text before the first space, parsed as yyyy-MM-dd, else NULL."""
    head = F.substring_index(cell, " ", 1)
    return F.when(head.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"),
                  F.try_to_timestamp(head, F.lit("yyyy-MM-dd")).cast("date"))
