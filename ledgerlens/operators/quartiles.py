"""Global amount quartiles and interquartile-range fences.

Two quartile definitions are in use:

* the lower order statistic ``x[floor((n-1)p) + 1]`` (core rules), with a
  two-sided 1.5 IQR fence;
* linear interpolation between ``x[floor h]`` and ``x[ceil h]`` with
  ``h = (n-1)p + 1`` (mart rules, the same definition as ``percentile``),
  with an upper fence only.

Quartiles are computed exactly in decimal over every valid line of every
country and year.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .positions import order_statistics

# Width of the interquartile fence.
IQR_K = Decimal("1.5")
Q1_P = Decimal("0.25")
Q3_P = Decimal("0.75")


def _dec(value: Decimal) -> Column:
    digits = len(value.as_tuple().digits)
    scale = -value.as_tuple().exponent
    return F.lit(value).cast(f"decimal({max(digits, scale + 1)},{scale})")


def quartiles_lower(lines: DataFrame, k: Decimal = IQR_K, count_col: str | None = None) -> DataFrame:
    """One row ``n, q1, q3, iqr, lower_bound, upper_bound`` by the lower order statistic.

    With ``count_col``, ``lines`` may be counts of amounts instead of lines.
    """
    def ranks(n: Column) -> dict[str, Column]:
        return {"q1": F.floor((n - 1) * _dec(Q1_P)) + 1,
                "q3": F.floor((n - 1) * _dec(Q3_P)) + 1}

    stats = order_statistics(lines, "amount", ranks, count_col)
    iqr = (F.col("q3") - F.col("q1")).cast("decimal(18,2)")
    return stats.select(
        "n",
        F.col("q1").cast("decimal(18,2)").alias("q1"),
        F.col("q3").cast("decimal(18,2)").alias("q3"),
        iqr.alias("iqr"),
        (F.col("q1") - _dec(k) * iqr).cast("decimal(20,3)").alias("lower_bound"),
        (F.col("q3") + _dec(k) * iqr).cast("decimal(20,3)").alias("upper_bound"),
    )


def quartiles_linear(lines: DataFrame, k: Decimal = IQR_K) -> DataFrame:
    """One row ``n, q1, q3, iqr, upper_bound`` by linear interpolation."""
    def h(n: Column, p: Decimal) -> Column:
        return (n - 1) * _dec(p) + 1

    def ranks(n: Column) -> dict[str, Column]:
        return {"q1_lo": F.floor(h(n, Q1_P)), "q1_hi": F.ceil(h(n, Q1_P)),
                "q3_lo": F.floor(h(n, Q3_P)), "q3_hi": F.ceil(h(n, Q3_P))}

    stats = order_statistics(lines, "amount", ranks)

    def interpolate(prefix: str, p: Decimal) -> Column:
        hv = h(F.col("n"), p)
        frac = hv - F.floor(hv)
        lo, hi = F.col(f"{prefix}_lo"), F.col(f"{prefix}_hi")
        return (lo + frac * (hi - lo)).cast("decimal(20,4)")

    q = stats.select("n", interpolate("q1", Q1_P).alias("q1"), interpolate("q3", Q3_P).alias("q3"))
    iqr = (F.col("q3") - F.col("q1")).cast("decimal(20,4)")
    return q.select("n", "q1", "q3", iqr.alias("iqr"),
                    (F.col("q3") + _dec(k) * iqr).cast("decimal(22,5)").alias("upper_bound"))


def iqr_flag_outliers(lines: DataFrame, quartiles: DataFrame) -> DataFrame:
    """Append the fence columns and ``outlier_flag`` (1 strictly outside the fences)."""
    fences = ("q1", "q3", "iqr", "lower_bound", "upper_bound")
    flagged = lines.withColumns({c: quartiles.select(c).scalar() for c in fences})
    outside = (F.col("amount") < F.col("lower_bound")) | (F.col("amount") > F.col("upper_bound"))
    return flagged.withColumn("outlier_flag", F.when(outside, 1).otherwise(0))


def fence_values(quartiles: DataFrame, *names: str) -> list:
    """The fence values of a one-row quartile table, as Python scalars.

    The quartile table is a single aggregate row, so fetching it is the same
    bounded step as an uncorrelated scalar subquery; the fences then enter
    every downstream plan as literals, which Spark pushes into scans.
    """
    row = quartiles.select(*names).first()
    return [row[n] for n in names]


def within(low, high) -> Column:
    """Whether an amount lies between two fence values, which it may equal."""
    return F.col("amount").between(_fence(low), _fence(high))


def iqr_filter_two_sided(lines: DataFrame, quartiles: DataFrame) -> DataFrame:
    """Keep amounts within [lower_bound, upper_bound], bounds included."""
    low, high = fence_values(quartiles, "lower_bound", "upper_bound")
    return lines.where(within(low, high))


def iqr_filter_upper(lines: DataFrame, quartiles: DataFrame) -> DataFrame:
    """Keep amounts at most ``upper_bound``; there is no lower fence."""
    (high,) = fence_values(quartiles, "upper_bound")
    return lines.where(F.col("amount") <= _fence(high))


def _fence(value) -> Column:
    """A fence literal; with no valid lines the fence is NULL and keeps nothing."""
    if value is None:
        return F.lit(None).cast("decimal(22,5)")
    return _dec(value)
