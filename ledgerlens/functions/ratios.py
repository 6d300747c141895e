"""Money and ratio helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_double(c: Column) -> Column:
    return c.cast("double")


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a double, NULL when the divisor is 0 or NULL."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def growth(current: Column, previous: Column) -> Column:
    """(current - previous) / previous, NULL when previous is 0 or NULL."""
    return F.try_divide((current - previous).cast("double"), previous.cast("double"))
