"""Cohort and repeat-purchase reports over order history features."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import calendar as cal
from ..functions.ratios import ratio


def _cohort_sizes(history: DataFrame) -> DataFrame:
    return history.groupBy("cohort_month").agg(
        F.count_distinct("user_id").alias("cohort_size"))


def cohort_retention(history: DataFrame) -> DataFrame:
    """Distinct buyers per cohort and month offset over the cohort's size."""
    active = history.groupBy("cohort_month", "months_since_first_purchase").agg(
        F.count_distinct("user_id").alias("users"))
    j = active.join(_cohort_sizes(history), "cohort_month")
    return j.select("cohort_month", "months_since_first_purchase", "users", "cohort_size",
                    ratio(F.col("users"), F.col("cohort_size")).alias("retention"))


def cohort_revenue_matrix(history: DataFrame) -> DataFrame:
    """Buyers, orders and revenue per cohort and offset, with cumulative revenue per customer."""
    cells = history.groupBy("cohort_month", "months_since_first_purchase").agg(
        F.count_distinct("user_id").alias("buyers"),
        F.count(F.lit(1)).alias("orders"),
        F.sum("order_amount").alias("_rev"))
    w = (Window.partitionBy("cohort_month").orderBy("months_since_first_purchase")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    j = cells.join(_cohort_sizes(history), "cohort_month")
    return j.select("cohort_month", "months_since_first_purchase", "buyers", "orders",
                    F.col("_rev").cast("double").alias("revenue"), "cohort_size",
                    ratio(F.sum("_rev").over(w), F.col("cohort_size"))
                    .alias("cumulative_revenue_per_user"))


def new_vs_returning_monthly(history: DataFrame) -> DataFrame:
    """Orders and revenue of first versus repeat orders per country and month."""
    per = (history.withColumn("year_month", cal.year_month(F.col("transaction_date")))
           .groupBy("country", "year_month", "user_type")
           .agg(F.count(F.lit(1)).alias("orders"), F.sum("order_amount").alias("_rev")))
    total = F.sum("_rev").over(Window.partitionBy("country", "year_month"))
    return per.select("country", "year_month", "user_type", "orders",
                      F.col("_rev").cast("double").alias("revenue"),
                      ratio(F.col("_rev"), total).alias("revenue_share"))


def repeat_purchase_gaps(history: DataFrame) -> DataFrame:
    """Mean, lower median and same-day share of gaps between consecutive orders.

    The lower median is an exact order statistic per group; gaps are collapsed
    to ``(gap, count)`` first, so each group's sort covers distinct gap values
    (at most a few thousand days) rather than orders.
    """
    repeats = (history.where(F.col("order_sequence") > 1)
               .withColumn("year", F.year("transaction_date").cast("int")))
    stats = repeats.groupBy("country", "year").agg(
        F.count(F.lit(1)).alias("repeat_orders"),
        F.avg(F.col("days_since_last_purchase").cast("double")).alias("avg_gap_days"),
        ratio(F.count_if(F.col("days_since_last_purchase") == 0),
              F.count(F.lit(1))).alias("same_day_share"))
    gaps = repeats.groupBy("country", "year", "days_since_last_purchase").agg(
        F.count(F.lit(1)).alias("_cnt"))
    w = (Window.partitionBy("country", "year").orderBy("days_since_last_purchase")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    cum = gaps.withColumn("_cum", F.sum("_cnt").over(w))
    keys = [stats["country"].eqNullSafe(cum["country"]), stats["year"] == cum["year"]]
    j = cum.join(stats, keys).where(F.col("_cum") >= F.ceil(F.col("repeat_orders") / 2))
    med = j.groupBy(cum["country"], cum["year"]).agg(
        F.min("days_since_last_purchase").cast("int").alias("median_gap_days"))
    out = stats.join(med, [stats["country"].eqNullSafe(med["country"]),
                           stats["year"] == med["year"]], "left")
    return out.select(stats["country"], stats["year"], "repeat_orders", "avg_gap_days",
                      "median_gap_days", "same_day_share")
