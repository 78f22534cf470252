"""Column expressions shared by the operators (all JVM-side built-ins)."""

from stockpulse.functions.numeric import round_even, utc_date
from stockpulse.functions.text import parse_number, parse_day

__all__ = ["round_even", "utc_date", "parse_number", "parse_day"]
