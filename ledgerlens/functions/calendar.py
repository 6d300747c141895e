"""Calendar attributes of a date column."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def year_month(d: Column) -> Column:
    """'YYYY-MM' key of a date."""
    return F.date_format(d, "yyyy-MM")


def month_day(d: Column) -> Column:
    """'MM-DD' text of a date, compared as text for year-to-date cut-offs."""
    return F.date_format(d, "MM-dd")


def weekday_num_mon_start(d: Column) -> Column:
    """Monday 1 to Sunday 7."""
    return (F.weekday(d) + 1).cast("int")


def weekday_name(d: Column) -> Column:
    """'Mon' to 'Sun'."""
    return F.date_format(d, "EEE")


def month_name(d: Column) -> Column:
    """'Jan' to 'Dec'."""
    return F.date_format(d, "MMM")


def quarter_label(d: Column) -> Column:
    """'Q1' to 'Q4'."""
    return F.concat(F.lit("Q"), F.quarter(d).cast("string"))


def month_boundaries_between(later: Column, earlier: Column) -> Column:
    """Calendar-month boundaries crossed from ``earlier`` to ``later``.

    Jan 31 to Feb 1 counts as 1, unlike ``months_between``.
    """
    return ((F.year(later) - F.year(earlier)) * 12
            + (F.month(later) - F.month(earlier))).cast("int")


def calendar_parts(d: Column) -> dict[str, Column]:
    """Integer parts and the month key used by the line tables."""
    return {
        "year": F.year(d).cast("int"),
        "month": F.month(d).cast("int"),
        "year_month": year_month(d),
        "day_of_month": F.dayofmonth(d).cast("int"),
    }
