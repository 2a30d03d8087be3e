"""Text expressions: folding for spelling checks and display formats."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing Unicode white space.
OUTER_SPACE = r"(?U)^\s+|\s+$"


def fold_text(c: Column | str) -> Column:
    """Lower-cased text without leading or trailing Unicode white space."""
    c = F.col(c) if isinstance(c, str) else c
    return F.lower(F.regexp_replace(c, OUTER_SPACE, ""))


def twelve_hour_time(stop_time: Column | str) -> Column:
    """'HH:mm:ss' text as 'hh:mm AM' / 'hh:mm PM' (00:05:00 -> 12:05 AM)."""
    c = F.col(stop_time) if isinstance(stop_time, str) else stop_time
    return F.date_format(F.try_to_timestamp(c, F.lit("HH:mm:ss")), "hh:mm a")


def long_date(d: Column | str) -> Column:
    """A date as English 'Month dd, yyyy' (2020-01-05 -> January 05, 2020)."""
    c = F.col(d) if isinstance(d, str) else d
    return F.date_format(c, "MMMM dd, yyyy")


def utc_day(t: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(t) / 86400).cast("int"))
