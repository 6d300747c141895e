"""Typed views of raw text columns.

Raw purchase lines arrive as text.  These expressions turn the text into
integers, decimals and dates with explicit rules instead of a lenient cast,
so that a malformed value becomes NULL rather than a wrong number.  All of
them are plain Spark SQL expressions and stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign and ASCII digits.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"

# An optional sign, digits, an optional fraction and an optional exponent.
DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"

# YYYY-MM-DD, optionally followed by 'T' or one space and HH:MM[:SS[.fff]],
# then an optional 'Z' or numeric +HH:MM / -HH:MM offset.
# Groups: 1 date, 2 hour, 3 minute, 4 offset sign, 5 offset hour, 6 offset minute.
DATE_TEXT = (r"^([0-9]{4}-[0-9]{2}-[0-9]{2})"
             r"(?:[T ]([01][0-9]|2[0-3]):([0-5][0-9])(?::[0-5][0-9](?:\.[0-9]+)?)?"
             r"(?:Z|([+-])([01][0-9]|2[0-3]):([0-5][0-9]))?)?\z")

MONEY_SCALE = 2
MONEY_TYPE = "decimal(18,2)"


def parse_int64(text: Column) -> Column:
    """Space-trimmed text of a signed 64-bit integer, else NULL.

    Leading zeros are allowed; words, fractions and out-of-range values
    give NULL.
    """
    t = F.trim(text)
    return F.when(t.rlike(INTEGER_TEXT), t.try_cast("bigint"))


def parse_amount(text: Column, scale: int = MONEY_SCALE) -> Column:
    """Space-trimmed decimal text rounded half up to ``scale`` places, else NULL.

    NaN, Infinity, decimal commas, currency signs and words are rejected.
    """
    t = F.trim(text)
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast(f"decimal(18,{scale})"))


def parse_date_text(text: Column) -> Column:
    """Calendar date denoted by a purchase-date text, else NULL.

    Trailing spaces are ignored; a leading space, slashes, unpadded parts,
    impossible days and words give NULL.  A numeric zone offset moves the
    date to the UTC day of that instant.

    One regular-expression test validates the layout; the parts are then
    read at fixed positions, which is much cheaper than extracting groups.
    """
    t = F.rtrim(text)
    n = F.length(t)
    day = F.substring(t, 1, 10).try_cast("date")
    # With a time present (length > 16), a sign five characters from the end
    # can only start a +HH:MM / -HH:MM offset.
    sign = F.when(n > 16, F.substring(t, -6, 1))
    minute_of_day = F.substring(t, 12, 2).cast("int") * 60 + F.substring(t, 15, 2).cast("int")
    offset_minutes = F.substring(t, -5, 2).cast("int") * 60 + F.substring(t, -2, 2).cast("int")
    utc_minute = F.when(sign == "+", minute_of_day - offset_minutes).otherwise(
        minute_of_day + offset_minutes)
    day_shift = F.floor(utc_minute / F.lit(1440)).cast("int")
    shifted = F.when(sign.isin("+", "-"), F.date_add(day, day_shift)).otherwise(day)
    return F.when(t.rlike(DATE_TEXT), shifted)
