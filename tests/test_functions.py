"""Property tests for cell parsing and half-even rounding (each example is one small DataFrame)."""

from __future__ import annotations

import re

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stockpulse.functions.numeric import round_even
from stockpulse.functions.text import NUMBER_BODY, parse_day, parse_number

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))

cells = st.one_of(
    st.from_regex(r"\A\s?[+-]?[0-9]{1,6}(\.[0-9]{0,3})?([eE][+-]?[0-9])?\s?\Z"),
    st.sampled_from(["", " ", "abc", "1,200", "₹45", "NaN", "N/A", "-3", " 12 ", "12.", ".5", "1e3", "inf"]),
    st.text(max_size=8),
)


def _expected_number(cell):
    # cells lose the white space at their ends, then must be a plain decimal as a whole
    t = cell.strip(" \t\n\x0b\f\r") if cell is not None else None
    if t is None or not re.fullmatch(NUMBER_BODY, t):
        return 0.0
    return float(t)


@SETTINGS
@given(st.lists(cells, min_size=1, max_size=40))
def test_parse_number_matches_plain_decimal_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "c string")
    got = [r[0] for r in df.select(parse_number(F.col("c"))).collect()]
    assert got == [_expected_number(v) for v in values]


@SETTINGS
@given(st.lists(st.floats(min_value=-1e6, max_value=1e6, allow_nan=False), min_size=1, max_size=40),
       st.sampled_from([1, 2, 3]))
def test_round_even_matches_numpy(spark, values, digits):
    # values at exact half-way points are the interesting ones; mix them in
    values = values + [round(v, digits) + 0.5 * 10 ** -digits for v in values[:5]]
    df = spark.createDataFrame([(float(v),) for v in values], "x double")
    got = [r[0] for r in df.select(round_even(F.col("x"), digits)).collect()]
    want = [float(np.round(v, digits)) + 0.0 for v in values]
    assert got == want


def test_parse_day_takes_text_before_first_space(spark):
    rows = [("2025-07-20 00:00:00",), ("20/07/2025",), ("2025-7-2",), (" 2025-07-20",), ("2025-02-30",), (None,)]
    got = [r[0] for r in spark.createDataFrame(rows, "c string").select(parse_day(F.col("c"))).collect()]
    import datetime as dt
    assert got == [dt.date(2025, 7, 20), None, None, None, None, None]
