"""Revenue forecasts of markets, regions and the whole shop that add up."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import stage

KNOWN_MONTHS = 3  # full months that are forecast as well, to show the error
MONTHS_AHEAD = 3
SERIES = ["level", "region", "market_id"]


def _drift(past: np.ndarray, ahead: int) -> np.ndarray:
    """The mean of the last three months."""
    return np.full(ahead, past[-3:].mean())


def _trend(past: np.ndarray, ahead: int) -> np.ndarray:
    """The least-squares line through the last year."""
    year = past[-12:]
    slope = np.polyfit(np.arange(len(year)), year, 1)[0] if len(year) > 2 else 0.0
    return year.mean() + slope * (np.arange(ahead) + (len(year) + 1) / 2)


def _seasonal(past: np.ndarray, ahead: int) -> np.ndarray:
    """The same months a year before, times the growth since then."""
    if len(past) < 15 or past[-15:-12].sum() <= 0:
        return _drift(past, ahead)
    return past[-12:][:ahead] * past[-3:].sum() / past[-15:-12].sum()


METHODS = (_drift, _trend, _seasonal)


def forecast(past: np.ndarray, ahead: int) -> np.ndarray:
    """Forecast the next months by the method that has been best for this series in the last year; never negative."""
    if not len(past):
        return np.zeros(ahead)
    errors = [sum(np.abs(method(past[:k], ahead)[:len(past) - k] - past[k:k + ahead]).sum()
                  for k in range(max(1, len(past) - 12), len(past))) for method in METHODS]
    return np.maximum(METHODS[int(np.argmin(errors))](past, ahead), 0)


def reconcile(members: np.ndarray, forecasts: np.ndarray) -> np.ndarray:
    """The forecasts nearest to the given ones, by squares, that are sums of market forecasts of 0 or more.

    ``members`` says which markets (columns) each series (row) is the sum of.  Actual
    revenue adds up too, so this never brings the forecasts further from it.
    """
    products, target = members.T @ members, members.T @ forecasts
    markets = np.zeros(members.shape[1])
    free = np.zeros(len(markets), bool)  # markets whose forecast is above 0
    tolerance = 1e-9 * (1 + np.abs(target).max(initial=0))
    while True:
        gain = np.where(free, -np.inf, target - products @ markets)
        if gain.max(initial=-np.inf) <= tolerance:
            return members @ markets
        free[int(np.argmax(gain))] = True
        while True:
            wanted = np.zeros(len(markets))
            wanted[free] = np.linalg.solve(products[np.ix_(free, free)], target[free])
            if wanted[free].min() > 0:
                break
            falling = free & (wanted <= 0)
            step = (markets[falling] / (markets[falling] - wanted[falling])).min()
            markets = markets + step * (wanted - markets)
            free &= markets > tolerance * 1e-3
            markets[~free] = 0
        markets = wanted


def forecast_levels(sold: DataFrame) -> DataFrame:
    """Forecast monthly revenue per market, per region and overall, from lines with their market.

    M is the month of the latest line.  The three months before M are forecast from
    what came before them, and M and the two after it from all months before M.
    Markets without lines by then are left out.  ``separate_revenue`` looks at each
    series alone, and ``predicted_revenue`` is what ``reconcile`` makes of them.

    A task takes the months of one series, or the series of one month; neither
    grows with the number of lines.
    """
    monthly = stage(sold.groupBy("region", "market_id", F.trunc("transaction_date", "month").alias("month"))
                    .agg(F.sum("amount").alias("revenue")))
    now = monthly.agg(F.max("month").alias("m")).scalar()
    monthly = monthly.withColumn("now", now)
    known = F.add_months("now", -KNOWN_MONTHS)
    old = monthly.where(F.col("month") < known).select("market_id").distinct()
    no_region, no_market = F.lit(None).cast("string").alias("region"), F.lit(None).cast("long").alias("market_id")
    level = lambda name, *place: F.struct(F.lit(name).alias("level"), *place)
    levels = F.array(level("market", "region", "market_id"), level("region", "region", no_market), level("all", no_region, no_market))
    series = (monthly.join(old, "market_id", "left_semi").select(F.explode(levels).alias("series"), "month", "now", "revenue")
              .select("series.*", "month", "now", "revenue").groupBy(*SERIES, "month", "now").agg(F.sum("revenue").cast("double").alias("revenue")))

    def alone(rows: pd.DataFrame) -> pd.DataFrame:
        now = pd.Period(rows["now"].iloc[0], "M")
        found = rows.set_index(pd.PeriodIndex(pd.to_datetime(rows["month"]), freq="M"))["revenue"]
        past = found.reindex(pd.period_range(found.index.min(), now - 1, freq="M"), fill_value=0.0)
        values = past.to_numpy()
        months = pd.period_range(now - KNOWN_MONTHS, now + MONTHS_AHEAD - 1, freq="M")
        separate = np.concatenate([forecast(values[:-KNOWN_MONTHS], KNOWN_MONTHS), forecast(values, MONTHS_AHEAD)])
        return pd.DataFrame({**{name: rows[name].iloc[0] for name in SERIES}, "year_month": months.astype(str),
                             "actual_revenue": [*values[-KNOWN_MONTHS:], *[None] * MONTHS_AHEAD], "separate_revenue": separate})

    def together(rows: pd.DataFrame) -> pd.DataFrame:
        markets = rows[rows["level"] == "market"]
        members = np.array([[row.level == "all" or row.region == market.region and (row.level == "region" or row.market_id == market.market_id)
                             for market in markets.itertuples()] for row in rows.itertuples()], float)
        return rows.assign(predicted_revenue=reconcile(members, rows["separate_revenue"].to_numpy(float)))

    columns = "level string, region string, market_id long, year_month string, actual_revenue double, separate_revenue double"
    return (series.groupBy(*SERIES).applyInPandas(alone, columns)
            .groupBy("year_month").applyInPandas(together, f"{columns}, predicted_revenue double"))
