"""Lenient parsing of raw CSV text into ledger values.

Each function maps a text column to a typed column and returns null for text it
cannot read, so a bad value never fails the job or drops its row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stoplens.schema import FALSE_WORDS, NA_TOKENS, TRUE_WORDS

# A number at the start of a text, after optional white space: sign, digits
# with an optional decimal part, optional exponent ("16-30 Min" reads as 16).
LEADING_NUMBER = r"^\s*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)"
DATE_SHAPE = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"
TIME_SHAPE = r"^([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def missing_to_null(c: Column | str) -> Column:
    """Null for a CSV missing-value token (exact match, case and spaces count)."""
    c = _col(c)
    return F.when(~c.isin(NA_TOKENS), c)


def parse_date(c: Column | str) -> Column:
    """Year-month-day text with 1-2 digit month and day, if a real date."""
    c = _col(c)
    return F.when(c.rlike(DATE_SHAPE), F.try_to_date(c, "yyyy-M-d"))


def parse_time(c: Column | str) -> Column:
    """H:m:s text (1-2 digits each, hour < 24) as zero-padded HH:mm:ss.

    The shape is checked first; the time parser then rejects out-of-range
    fields, and formatting pads them. Parsing and formatting use the same
    session time zone on the same day, so the text round-trips unchanged.
    """
    c = _col(c)
    parsed = F.try_to_timestamp(c, F.lit("H:m:s"))
    return F.when(c.rlike(TIME_SHAPE), F.date_format(parsed, "HH:mm:ss"))


def parse_age(c: Column | str) -> Column:
    """A number rounded half away from zero to an integer ('27.0' -> 27)."""
    c = _col(c)
    return F.round(c.try_cast("decimal(38,18)"), 0).try_cast("int")


def _plain_number(v: Column) -> Column:
    """The text as a double if it is written as a plain number; a cast alone also takes ``0d`` or ``0x0p0``."""
    return F.when(v.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?$"), v.try_cast("double"))


def parse_flag(c: Column | str, missing_as: bool = True) -> Column:
    """Boolean from flag text, ignoring case and outer spaces.

    Recognised words map to true or false; any other number is true unless it
    is zero. Anything else, missing values included, becomes ``missing_as``,
    which defaults to true: the ledger's historical loading rule, kept so
    that newly loaded rows count the same way as the rows already stored.
    """
    v = F.lower(F.trim(_col(c)))
    num = _plain_number(v)
    return (
        F.when(v.isin(TRUE_WORDS), F.lit(True))
        .when(v.isin(FALSE_WORDS), F.lit(False))
        .when(num.isNotNull(), num != 0)
        .otherwise(F.lit(missing_as))
    )


def flag_is_readable(c: Column | str) -> Column:
    """True when flag text is a recognised word or a number."""
    v = F.lower(F.trim(_col(c)))
    return v.isin(TRUE_WORDS + FALSE_WORDS) | _plain_number(v).isNotNull()


def leading_number(c: Column | str) -> Column:
    """Number at the start of a text, 0.0 if there is none, null for null."""
    c = _col(c)
    value = F.regexp_extract(c, LEADING_NUMBER, 1).try_cast("double")
    return F.when(c.isNotNull(), F.coalesce(value, F.lit(0.0)))


def hour_of(stop_time: Column | str) -> Column:
    """Hour of day: the first two characters of an HH:mm:ss text."""
    return F.substring(_col(stop_time), 1, 2).try_cast("int")
