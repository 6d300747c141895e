"""How sure the growth label of a market is, by redrawing its orders."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .periods import as_of_date, market_segmentation, yoy_growth, yoy_previous_period, ytd_filter, ytd_totals

REDRAWS = 4000
# Orders whose totals differ by less than this share are redrawn as one amount.
AMOUNT_STEP = 0.01
LABELS = {"at_risk_share": "At Risk", "volume_driven_share": "Volume-driven", "healthy_share": "Healthy", "other_share": "Other"}


def order_amounts(lines: DataFrame) -> DataFrame:
    """(country, year, is_order, n, amount): how many orders have about the same total, and their mean.

    Lines without an order id stand for themselves and are no orders.  The number of
    rows follows from the range of amounts, not from the number of orders.
    """
    dated = lines.withColumn("year", F.year("transaction_date").cast("int"))
    orders = (dated.where(F.col("transaction_id").isNotNull()).groupBy("country", "year", "transaction_id")
              .agg(F.sum("amount").cast("double").alias("amount")).select("country", "year", F.lit(True).alias("is_order"), "amount"))
    others = dated.where(F.col("transaction_id").isNull()).select(
        "country", "year", F.lit(False).alias("is_order"), F.col("amount").cast("double").alias("amount"))
    step = F.round(F.ln("amount") / AMOUNT_STEP)
    return (orders.union(others).groupBy("country", "year", "is_order", step.alias("step"))
            .agg(F.count(F.lit(1)).alias("n"), F.avg("amount").alias("amount")).drop("step"))


def redraw(amounts: pd.DataFrame, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """Revenue and number of orders in each redraw.

    If each order counts a Poisson number of times with mean 1, n orders count a
    Poisson number of times with mean n.
    """
    times = rng.poisson(amounts["n"].to_numpy(float), (REDRAWS, len(amounts)))
    return times @ amounts["amount"].to_numpy(float), times @ amounts["is_order"].to_numpy(float)


def segment_confidence(lines: DataFrame) -> DataFrame:
    """Each country-year's growth label, and how often redrawn orders would give each label.

    A task redraws one country-year and the year it is compared with.
    """
    as_of = as_of_date(lines)
    compared = yoy_previous_period(ytd_totals(lines, as_of))
    labelled = market_segmentation(yoy_growth(compared)).select("country", "year", "market_segment")
    cell = lambda year: F.struct("country", F.col(year).alias("year")).alias("cell")  # within a struct, NULL equals NULL
    years = compared.select("country", "year", F.explode(F.array(cell("year"), cell("prev_year"))).alias("cell"))
    amounts = order_amounts(ytd_filter(lines, as_of)).select(cell("year"), "is_order", "n", "amount")
    pairs = years.join(amounts, "cell").withColumn("current", F.col("cell.year") == F.col("year")).drop("cell")

    def shares(rows: pd.DataFrame) -> pd.DataFrame:
        country, year = rows["country"].iloc[0], rows["year"].iloc[0]
        rng = np.random.default_rng([int(year), *(country or "").encode()])
        rows = rows.sort_values(["is_order", "amount"])
        (revenue, orders), (before, orders_before) = (redraw(rows[rows["current"] == current], rng) for current in (True, False))
        with np.errstate(divide="ignore", invalid="ignore"):
            growth = np.where(before > 0, np.sign(revenue - before), np.nan)
            value, value_before = revenue / orders, before / orders_before
            change = np.where((orders > 0) & (orders_before > 0) & (value_before > 0), np.sign(value - value_before), np.nan)
        found = {"at_risk_share": ((growth < 0) & (change < 0)).mean(), "volume_driven_share": ((growth > 0) & (change < 0)).mean(),
                 "healthy_share": ((growth > 0) & (change > 0)).mean()}
        return pd.DataFrame([{"country": country, "year": year, **found, "other_share": 1 - sum(found.values())}])

    drawn = pairs.groupBy("country", "year").applyInPandas(
        shares, "country string, year int, " + ", ".join(f"{name} double" for name in LABELS))
    return labelled.select(cell("year"), "market_segment").join(drawn.select(cell("year"), *LABELS), "cell").select(
        "cell.*", "market_segment", *LABELS)
