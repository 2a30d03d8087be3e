"""Column expressions shared by the operators (all JVM-side, no UDFs)."""

from stoplens.functions.parsing import (
    hour_of,
    leading_number,
    missing_to_null,
    parse_age,
    parse_date,
    parse_flag,
    parse_time,
)
from stoplens.functions.rates import count_true, pct
from stoplens.functions.text import fold_text, long_date, twelve_hour_time, utc_day

__all__ = [
    "count_true",
    "fold_text",
    "hour_of",
    "leading_number",
    "long_date",
    "missing_to_null",
    "parse_age",
    "parse_date",
    "parse_flag",
    "parse_time",
    "pct",
    "twelve_hour_time",
    "utc_day",
]
