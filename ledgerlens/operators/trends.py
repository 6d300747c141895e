"""Lasting changes in the trend of monthly revenue."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import stage
from .markets import sold_lines

SEGMENT_MONTHS = 3  # shortest segment
BREAK_PENALTY = 4.0
EQUAL_COST = 1e-9  # cuts whose costs differ by less, as a share of the sum of squares, are equally good


def monthly_series(lines: DataFrame, markets: DataFrame, last_landing: DataFrame) -> DataFrame:
    """(market_id, month, revenue): all full months of each market, those without sales as 0.

    The first starts on or after the launch; the month of the latest sale is not over.
    """
    months = stage(sold_lines(lines, markets, last_landing)
                   .groupBy("market_id", F.trunc("transaction_date", "month").alias("month"))
                   .agg(F.sum("amount").alias("revenue")))
    first = F.date_add(F.last_day(F.date_sub("launch_date", 1)), 1)
    calendar = (markets.withColumn("_last", months.agg(F.add_months(F.max("month"), -1).alias("m")).scalar())
                .withColumn("_first", first).where(F.col("_first") <= F.col("_last"))
                .select("market_id", F.explode(F.sequence("_first", "_last", F.expr("interval 1 month"))).alias("month")))
    return (calendar.join(months, ["market_id", "month"], "left")
            .withColumn("revenue", F.coalesce(F.col("revenue").cast("double"), F.lit(0.0))))


def line_errors(values: np.ndarray) -> np.ndarray:
    """[i, j]: squared distances of values i to j - 1 from their least-squares line."""
    n = len(values)
    errors = np.full((n + 1, n + 1), np.inf)
    for i in range(n):
        for j in range(i + 1, n + 1):
            part, x = values[i:j] - values[i:j].mean(), np.arange(j - i) - (j - i - 1) / 2
            errors[i, j] = max(0.0, part @ part - ((x @ part) ** 2 / (x @ x) if j - i > 1 else 0))
    return errors


def cut_into_trends(values: np.ndarray) -> list[int]:
    """Where each segment of the cheapest cut begins.

    A cut costs the squared distances from each segment's line and a penalty for
    each break, which follows from how much neighbouring months scatter.  Among
    cuts that cost the same, fewer breaks win, and then earlier ones.
    """
    n = len(values)
    if n < 2 * SEGMENT_MONTHS:
        return [0]
    scatter = (np.diff(values, 2) ** 2).sum() / (6 * (n - 2))
    penalty, errors = BREAK_PENALTY * math.log(n) * scatter, line_errors(values)
    # rest[k][i]: the least cost of months i to n in k + 1 segments
    rest = [np.array([errors[i, n] if n - i >= SEGMENT_MONTHS else np.inf for i in range(n)])]
    for _ in range(n // SEGMENT_MONTHS - 1):
        rest.append(np.array([min((errors[i, j] + penalty + rest[-1][j] for j in range(i + SEGMENT_MONTHS, n)), default=np.inf)
                              for i in range(n)]))
    limit = min(costs[0] for costs in rest) + EQUAL_COST * (values @ values)
    breaks = next(k for k, costs in enumerate(rest) if costs[0] <= limit)
    begins, spent = [0], 0.0
    for k in range(breaks, 0, -1):
        i = begins[-1]
        j = next(j for j in range(i + SEGMENT_MONTHS, n) if spent + errors[i, j] + penalty + rest[k - 1][j] <= limit)
        spent += errors[i, j] + penalty
        begins.append(j)
    return begins


def trend_segments(series: DataFrame) -> DataFrame:
    """The segments of each market's revenue that follow one line each, from (market_id, month, revenue).

    Each task takes the few months of a market.
    """
    def segments(months: pd.DataFrame) -> pd.DataFrame:
        months = months.sort_values("month")
        values = months["revenue"].to_numpy(float)
        begins = cut_into_trends(values)
        labels = [f"{month:%Y-%m}" for month in months["month"]]
        rows = [(months["market_id"].iloc[0], k + 1, labels[i], labels[j - 1], values[i:j].mean(),
                 np.polyfit(np.arange(j - i), values[i:j], 1)[0] if j - i > 1 else 0.0)
                for k, (i, j) in enumerate(zip(begins, [*begins[1:], len(values)]))]
        return pd.DataFrame(rows, columns=["market_id", "segment", "first_month", "last_month", "mean_revenue", "monthly_change"])

    return series.groupBy("market_id").applyInPandas(
        segments, "market_id long, segment int, first_month string, last_month string, mean_revenue double, monthly_change double")
