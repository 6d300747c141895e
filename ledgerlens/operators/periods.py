"""As-of dates, year-to-date alignment and year-over-year comparison.

Every year is cut at the same month and day as the latest date in the data,
so a partial current year is compared with the same part of earlier years.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import calendar as cal
from ..functions import labels
from ..functions.ratios import growth, ratio

# Only comparisons against a base year from this year on are reported.
MIN_PREVIOUS_YEAR = 2023


def as_of_date(df: DataFrame, date_col: str = "transaction_date") -> DataFrame:
    """One row: ``max_date`` (latest date, NULL without rows) and ``cutoff_mmdd``."""
    return df.agg(F.max(date_col).alias("max_date")).withColumn(
        "cutoff_mmdd", cal.month_day(F.col("max_date")))


def ytd_line_flags(lines: DataFrame, as_of: DataFrame) -> DataFrame:
    """Append ytd_aligned_flag, comparison_year_group and the two YTD flags.

    Alignment compares month * 100 + day, so 29 February is after 28 February
    in every year.
    """
    a = F.col("_as_of")
    d = F.col("transaction_date")
    aligned = (F.month(d) * 100 + F.dayofmonth(d)) <= (F.month(a) * 100 + F.dayofmonth(a))
    current = aligned & (F.year(d) == F.year(a))
    prior = aligned & (F.year(d) == F.year(a) - 1)
    return (lines.withColumn("_as_of", as_of.select("max_date").scalar())
            .withColumn("ytd_aligned_flag", F.when(aligned, 1).otherwise(0))
            .withColumn("comparison_year_group",
                        F.when(current, "Current YTD").when(prior, "Prior YTD").otherwise("Other"))
            .withColumn("is_current_ytd_flag", F.when(current, 1).otherwise(0))
            .withColumn("is_prior_ytd_flag", F.when(prior, 1).otherwise(0))
            .drop("_as_of"))


def ytd_filter(lines: DataFrame, as_of: DataFrame) -> DataFrame:
    """Lines whose 'MM-DD' is at most the as-of cutoff, in every year."""
    return (lines.withColumn("_cutoff", as_of.select("cutoff_mmdd").scalar())
            .where(cal.month_day(F.col("transaction_date")) <= F.col("_cutoff"))
            .drop("_cutoff"))


def kpi_aggregates() -> list:
    """revenue (exact sum shown as double), distinct orders and users, AOV."""
    rev = F.sum("amount")
    orders = F.count_distinct("transaction_id")
    return [rev.cast("double").alias("revenue"),
            orders.alias("orders"),
            F.count_distinct("user_id").alias("users"),
            ratio(rev, orders).alias("AOV")]


def ytd_totals(lines: DataFrame, as_of: DataFrame, group_col: str = "country") -> DataFrame:
    """Year-to-date revenue, orders, users and AOV per group and year."""
    aligned = ytd_filter(lines, as_of)
    return (aligned.withColumn("year", F.year("transaction_date").cast("int"))
            .groupBy(group_col, "year").agg(*kpi_aggregates()))


def yoy_previous_period(totals: DataFrame, group_col: str = "country",
                        min_prev_year: int = MIN_PREVIOUS_YEAR) -> DataFrame:
    """Attach the group's previous available year, then keep base years >= min_prev_year.

    The window runs over the per-group yearly totals, a table with one row
    per group and year.
    """
    w = Window.partitionBy(group_col).orderBy("year")
    out = totals.select(
        "*",
        F.lag("year").over(w).alias("prev_year"),
        F.lag("revenue").over(w).alias("prev_revenue"),
        F.lag("orders").over(w).alias("prev_orders"),
        F.lag("users").over(w).alias("prev_users"),
        F.lag("AOV").over(w).alias("prev_AOV"))
    return out.where(F.col("prev_revenue").isNotNull() & (F.col("prev_year") >= min_prev_year))


def yoy_growth(prev: DataFrame, group_col: str = "country") -> DataFrame:
    """The YoY summary columns from totals with previous-period columns."""
    return prev.select(
        group_col, "year", "revenue", "orders", "users", "AOV",
        growth(F.col("revenue"), F.col("prev_revenue")).alias("revenue_growth"),
        growth(F.col("orders"), F.col("prev_orders")).alias("orders_growth"),
        growth(F.col("AOV"), F.col("prev_AOV")).alias("AOV_change"))


def summary_yoy(lines: DataFrame, group_col: str = "country") -> DataFrame:
    """YTD-aligned YoY growth per group against its previous available year."""
    as_of = as_of_date(lines)
    return yoy_growth(yoy_previous_period(ytd_totals(lines, as_of, group_col), group_col),
                      group_col)


def market_segmentation(yoy: DataFrame) -> DataFrame:
    return yoy.withColumn("market_segment",
                          labels.market_segment(F.col("revenue_growth"), F.col("AOV_change")))


def growth_decomposition(yoy: DataFrame, group_col: str = "country") -> DataFrame:
    """Volume effect, value effect and interaction; they add up to revenue growth."""
    return yoy.select(group_col, "year", "revenue_growth",
                      F.col("orders_growth").alias("volume_effect"),
                      F.col("AOV_change").alias("value_effect"),
                      (F.col("orders_growth") * F.col("AOV_change")).alias("interaction_effect"))
