"""Replays of reports as they stood at past month ends.

Both replays avoid copying the line table once per month end.  The YoY
backfill reduces lines to per-(group, year, month-day) totals and to each
order's and customer's first month-day of the year, so that every month end
only needs cumulative sums over tables bounded by the calendar.  The
lifecycle replay works on one row per customer and active month; the months
between two purchases are listed for counts of customers, not for each one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import calendar as cal
from ..functions import labels
from ..functions.ratios import growth
from . import periods

# First month end replayed by yoy_as_of_backfill.
BACKFILL_FIRST_MONTH_END = "2024-01-31"


def _month_ends(start: Column, stop: Column) -> Column:
    """Array of month-end dates from the month of ``start`` to the month of ``stop``."""
    months = F.sequence(F.trunc(start, "month"), F.trunc(stop, "month"),
                        F.expr("INTERVAL 1 MONTH"))
    return F.transform(months, lambda m: F.last_day(m))


def _months_later(month_end: str, months: int) -> Column:
    """The month end so many months after (or before) another."""
    return F.last_day(F.add_months(month_end, months))


def yoy_as_of_backfill(lines: DataFrame, first_month_end: str = BACKFILL_FIRST_MONTH_END,
                       group_col: str = "country") -> DataFrame:
    """The YoY market segmentation recomputed as of each month end.

    For month end E the lines dated <= E are cut at the month-day of their
    latest date and compared with the group's previous available year.
    """
    d = F.col("transaction_date")
    base = (lines.withColumn("year", F.year(d).cast("int"))
            .withColumn("_mmdd", cal.month_day(d)))
    max_date = lines.agg(F.max(d).alias("_max"))
    last_end = F.when(F.col("_max") == F.last_day("_max"), F.col("_max")).otherwise(
        F.last_day(F.add_months(F.col("_max"), -1)))
    first = F.lit(dt.date.fromisoformat(first_month_end))
    ends = max_date.select(F.explode(F.when(last_end >= first, _month_ends(first, last_end)))
                           .alias("as_of_month_end"))
    days = lines.select(d.alias("_d")).distinct()
    as_of = (days.join(F.broadcast(ends), F.col("_d") <= F.col("as_of_month_end"))
             .groupBy("as_of_month_end").agg(F.max("_d").alias("_max_e"))
             .select("as_of_month_end", F.year("_max_e").alias("_year_e"),
                     cal.month_day(F.col("_max_e")).alias("_cut_e")))

    zero = F.lit(0).cast("long")
    money0 = F.lit(0).cast("decimal(28,2)")
    per_day = base.groupBy(group_col, "year", "_mmdd").agg(
        F.sum("amount").alias("_rev"), F.count(F.lit(1)).alias("_lines"))
    per_day = per_day.select(group_col, "year", "_mmdd", "_rev", "_lines",
                             zero.alias("_orders"), zero.alias("_users"))

    def firsts(id_col: str, out: str) -> DataFrame:
        f = (base.where(F.col(id_col).isNotNull())
             .groupBy(group_col, "year", id_col).agg(F.min("_mmdd").alias("_mmdd"))
             .groupBy(group_col, "year", "_mmdd").agg(F.count(F.lit(1)).alias(out)))
        cols = {"_rev": money0, "_lines": zero, "_orders": zero, "_users": zero}
        cols[out] = F.col(out)
        return f.select(group_col, "year", "_mmdd", *[c.alias(n) for n, c in cols.items()])

    cells = per_day.unionByName(firsts("transaction_id", "_orders")).unionByName(
        firsts("user_id", "_users"))
    joined = cells.join(F.broadcast(as_of), (F.col("year") <= F.col("_year_e"))
                        & (F.col("_mmdd") <= F.col("_cut_e")))
    totals = (joined.groupBy("as_of_month_end", group_col, "year")
              .agg(F.sum("_rev").alias("_rev"), F.sum("_lines").alias("_lines"),
                   F.sum("_orders").alias("orders"), F.sum("_users").alias("users"))
              .where(F.col("_lines") > 0)
              .select("as_of_month_end", group_col, "year",
                      F.col("_rev").cast("double").alias("revenue"), "orders", "users",
                      F.try_divide(F.col("_rev").cast("double"), F.col("orders").cast("double"))
                      .alias("AOV")))
    w = Window.partitionBy("as_of_month_end", group_col).orderBy("year")
    prev = totals.select(
        "*", F.lag("year").over(w).alias("prev_year"),
        F.lag("revenue").over(w).alias("prev_revenue"),
        F.lag("orders").over(w).alias("prev_orders"),
        F.lag("AOV").over(w).alias("prev_AOV")).where(
        F.col("prev_revenue").isNotNull() & (F.col("prev_year") >= periods.MIN_PREVIOUS_YEAR))
    return prev.select(
        "as_of_month_end", group_col, "year", "revenue", "orders", "users", "AOV",
        growth(F.col("revenue"), F.col("prev_revenue")).alias("revenue_growth"),
        growth(F.col("orders"), F.col("prev_orders")).alias("orders_growth"),
        growth(F.col("AOV"), F.col("prev_AOV")).alias("AOV_change")).transform(
        periods.market_segmentation)


def lifecycle_transitions_monthly(orders: DataFrame, as_of: DataFrame) -> DataFrame:
    """Customers moving between lifecycle stages from one month end to the next.

    ``orders`` are mart orders; ``as_of`` is the one-row as-of table of all
    mart orders.  A customer's stage at month end E uses only orders dated
    <= E, with idle days measured to E; before their first order a customer
    is 'None'.
    """
    known = orders.where(F.col("user_id").isNotNull())
    monthly = (known.groupBy("user_id", F.last_day("transaction_date").alias("_m"))
               .agg(F.count(F.lit(1)).alias("_k"), F.max("transaction_date").alias("_last")))
    first_e = known.agg(F.last_day(F.min("transaction_date"))).scalar()
    final_e = as_of.select(F.last_day("max_date")).scalar()
    w = Window.partitionBy("user_id").orderBy("_m")
    states = (monthly
              .withColumn("_k_cum", F.sum("_k").over(w.rowsBetween(Window.unboundedPreceding, 0)))
              .withColumns({"_next": F.lead("_m").over(w), "_next_last": F.lead("_last").over(w),
                            "_next_k": F.lead("_k_cum").over(w), "_is_first": F.row_number().over(w) == 1})
              .withColumns({"_first_e": first_e, "_final_e": final_e}))
    states = states.withColumn("_until", F.coalesce(_months_later("_next", -1), "_final_e"))

    def stage(month_end: Column | str, last: str = "_last", orders: str = "_k_cum") -> Column:
        return labels.lifecycle_stage(F.datediff(month_end, last), F.col(orders))

    def moves(rows: DataFrame, month_end: Column | str, from_stage: Column, to_stage: Column,
              users: Column) -> DataFrame:
        return (rows.select(F.col(month_end).alias("month_end") if isinstance(month_end, str)
                            else month_end.alias("month_end"),
                            from_stage.alias("from_stage"), to_stage.alias("to_stage"), users.alias("users"))
                .groupBy("month_end", "from_stage", "to_stage").agg(F.sum("users").alias("users")))

    one = F.lit(1).cast("long")
    arriving = moves(states.where(F.col("_is_first") & (F.col("_m") > F.col("_first_e"))),
                     _months_later("_m", -1), F.lit("None"), stage("_m"), one)
    buying = moves(states.where(F.col("_next").isNotNull()), "_until", stage("_until"),
                   stage("_next", "_next_last", "_next_k"), one)
    # Months without a purchase: customers alike are counted before the months are listed.
    idle = (states.where(F.col("_m") < F.col("_until")).groupBy("_m", "_until", "_last", "_k_cum")
            .agg(F.count(F.lit(1)).alias("_users"))
            .select("_last", "_k_cum", "_users",
                    F.explode(_month_ends(F.col("_m"), _months_later("_until", -1))).alias("_end")))
    waiting = moves(idle, "_end", stage("_end"), stage(_months_later("_end", 1)), F.col("_users"))
    return (arriving.unionByName(buying).unionByName(waiting)
            .groupBy("month_end", "from_stage", "to_stage").agg(F.sum("users").alias("users")))
