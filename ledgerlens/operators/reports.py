"""Dashboard reports over cleaned lines, orders and customers.

Distinct order and customer counts are always taken over the lines of the
reported group itself, never added up from finer groups.  Every grouped
report aggregates partially on the map side before its shuffle, so a hot
country, month or customer travels as one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import calendar as cal
from ..functions.ratios import ratio
from .periods import as_of_date, kpi_aggregates, ytd_filter


def kpi_overview(lines: DataFrame) -> DataFrame:
    """One row of headline revenue, orders, users and AOV."""
    return lines.agg(*kpi_aggregates())


def monthly_trend(lines: DataFrame) -> DataFrame:
    return (lines.withColumn("year_month", cal.year_month(F.col("transaction_date")))
            .groupBy("year_month").agg(*kpi_aggregates()))


def summary_country_month(enriched: DataFrame) -> DataFrame:
    """Monthly KPIs per country with the shares of returning and low-value lines."""
    rev = F.sum("amount")
    orders = F.count_distinct("transaction_id")
    users = F.count_distinct("user_id")
    lines = F.count(F.lit(1))
    return enriched.groupBy("country", "year", "year_month").agg(
        orders.alias("orders"),
        users.alias("users"),
        rev.cast("double").alias("revenue"),
        ratio(rev, orders).alias("AOV"),
        ratio(rev, users).alias("revenue_per_user"),
        ratio(F.count_if(F.col("user_type") == "Returning"), lines).alias("returning_order_share"),
        ratio(F.count_if(F.col("low_value_flag") == 1), lines).alias("low_value_order_share"))


def growth_by_user_type(enriched: DataFrame) -> DataFrame:
    """YTD totals per country, year and user type with the type's revenue share."""
    aligned = ytd_filter(enriched, as_of_date(enriched))
    rev = F.sum("amount")
    per_type = aligned.groupBy("country", "year", "user_type").agg(
        rev.alias("_rev"),
        F.count_distinct("transaction_id").alias("orders"),
        F.count_distinct("user_id").alias("users"))
    total = F.sum("_rev").over(Window.partitionBy("country", "year"))
    return per_type.select(
        "country", "year", "user_type", F.col("_rev").cast("double").alias("revenue"),
        "orders", "users", ratio(F.col("orders"), F.col("users")).alias("orders_per_user"),
        ratio(F.col("_rev"), total).alias("revenue_share"))


def quarterly_country_kpis(lines: DataFrame) -> DataFrame:
    """Quarterly KPIs per country with revenue change against the same quarter a year earlier."""
    d = F.col("transaction_date")
    q = (lines.withColumn("year", F.year(d).cast("int"))
         .withColumn("quarter", cal.quarter_label(d))
         .groupBy("country", "year", "quarter")
         .agg(F.sum("amount").alias("_rev"),
              F.count_distinct("transaction_id").alias("orders"),
              F.count_distinct("user_id").alias("users")))
    prev = q.select(F.col("country").alias("_pc"), (F.col("year") + 1).alias("_py"),
                    F.col("quarter").alias("_pq"), F.col("_rev").alias("_prev_rev"))
    joined = q.join(prev, (q["country"].eqNullSafe(prev["_pc"])) & (q["year"] == prev["_py"])
                    & (q["quarter"] == prev["_pq"]), "left")
    return joined.select(
        "country", "year", "quarter", F.col("_rev").cast("double").alias("revenue"),
        "orders", "users", ratio(F.col("_rev"), F.col("orders")).alias("AOV"),
        (ratio(F.col("_rev"), F.col("_prev_rev")) - 1).alias("revenue_yoy"))


def weekday_revenue_profile(lines: DataFrame) -> DataFrame:
    d = F.col("transaction_date")
    per_day = (lines.withColumn("weekday_num_mon_start", cal.weekday_num_mon_start(d))
               .groupBy("country", "weekday_num_mon_start")
               .agg(F.count(F.lit(1)).alias("lines"),
                    F.count_distinct("transaction_id").alias("orders"),
                    F.sum("amount").alias("_rev")))
    total = F.sum("_rev").over(Window.partitionBy("country"))
    names = F.element_at(F.array(*[F.lit(n) for n in
                                   ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")]),
                         F.col("weekday_num_mon_start"))
    return per_day.select("country", "weekday_num_mon_start", names.alias("weekday_name"),
                          "lines", "orders", F.col("_rev").cast("double").alias("revenue"),
                          ratio(F.col("_rev"), total).alias("revenue_share"))


def value_bucket_mix(enriched: DataFrame) -> DataFrame:
    per = enriched.groupBy("country", "year", "order_value_bucket").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("amount").alias("_rev"))
    total = F.sum("lines").over(Window.partitionBy("country", "year"))
    return per.select("country", "year", "order_value_bucket", "lines",
                      F.col("_rev").cast("double").alias("revenue"),
                      ratio(F.col("lines"), total).alias("line_share"))


def payment_method_mix(lines: DataFrame) -> DataFrame:
    per = (lines.withColumn("year_month", cal.year_month(F.col("transaction_date")))
           .groupBy("country", "year_month", "payment_method")
           .agg(F.count(F.lit(1)).alias("lines"),
                F.count_distinct("transaction_id").alias("orders"),
                F.sum("amount").alias("_rev")))
    total = F.sum("_rev").over(Window.partitionBy("country", "year_month"))
    return per.select("country", "year_month", "payment_method", "lines", "orders",
                      F.col("_rev").cast("double").alias("revenue"),
                      ratio(F.col("_rev"), total).alias("revenue_share"))


# Hash buckets per country for the first pass of top_users_by_revenue.
TOP_K_BUCKETS = 64


def top_users_by_revenue(lines: DataFrame, k: int = 10,
                         buckets: int = TOP_K_BUCKETS) -> DataFrame:
    """The k customers with the highest revenue per country (ties: smaller user_id).

    Revenue is first aggregated per (country, user).  The ranking then runs
    in two passes so that a country with very many customers never sorts in
    one task: the top k inside each (country, hash bucket of user), then the
    top k among those at most ``buckets * k`` candidates per country.  The
    overall top k of a country is always among its buckets' top k, so the
    result is exact.
    """
    per_user = (lines.where(F.col("user_id").isNotNull() & F.col("country").isNotNull())
                .groupBy("country", "user_id")
                .agg(F.sum("amount").alias("_rev"),
                     F.count_distinct("transaction_id").alias("orders")))
    order = [F.col("_rev").desc(), F.col("user_id").asc()]
    bucket = F.pmod(F.xxhash64("user_id"), F.lit(buckets))
    in_bucket = Window.partitionBy("country", "_bucket").orderBy(*order)
    candidates = (per_user.withColumn("_bucket", bucket)
                  .withColumn("_r", F.row_number().over(in_bucket))
                  .where(F.col("_r") <= k))
    in_country = Window.partitionBy("country").orderBy(*order)
    ranked = candidates.withColumn("rank", F.row_number().over(in_country).cast("int"))
    return ranked.where(F.col("rank") <= k).select(
        "country", "rank", "user_id", F.col("_rev").cast("double").alias("revenue"), "orders")


def outlier_share_by_country(flagged: DataFrame) -> DataFrame:
    per = flagged.groupBy("country").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("outlier_flag") == 1).alias("outlier_lines"),
        F.coalesce(F.sum(F.when(F.col("outlier_flag") == 1, F.col("amount"))),
                   F.lit(0)).alias("_removed"))
    return per.select("country", "lines", "outlier_lines",
                      ratio(F.col("outlier_lines"), F.col("lines")).alias("outlier_share"),
                      F.col("_removed").cast("double").alias("revenue_removed"))


def core_vs_mart_reconciliation(core_lines: DataFrame, mart_lines: DataFrame) -> DataFrame:
    def monthly(df: DataFrame, prefix: str) -> DataFrame:
        return (df.withColumn("year_month", cal.year_month(F.col("transaction_date")))
                .groupBy("year_month")
                .agg(F.count(F.lit(1)).alias(f"{prefix}_lines"),
                     F.sum("amount").alias(f"_{prefix}_rev")))

    j = monthly(core_lines, "core").join(monthly(mart_lines, "mart"), "year_month", "full")
    zero = F.lit(0).cast("decimal(28,2)")
    core_rev = F.coalesce(F.col("_core_rev"), zero)
    mart_rev = F.coalesce(F.col("_mart_rev"), zero)
    return j.select("year_month",
                    F.coalesce(F.col("core_lines"), F.lit(0)).alias("core_lines"),
                    core_rev.cast("double").alias("core_revenue"),
                    F.coalesce(F.col("mart_lines"), F.lit(0)).alias("mart_lines"),
                    mart_rev.cast("double").alias("mart_revenue"),
                    (core_rev - mart_rev).cast("double").alias("revenue_gap"))


def approx_distinct_users_monthly(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact line counts and HyperLogLog++ estimates of monthly distinct buyers."""
    return (lines.withColumn("year_month", cal.year_month(F.col("transaction_date")))
            .groupBy("country", "year_month")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.approx_count_distinct("user_id", rsd).alias("users_estimate")))


# Quantiles reported by approx_amount_quantiles.
MONITORED_QUANTILES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)
# Sketch accuracy: the rank error is at most n / accuracy.
SKETCH_ACCURACY = 10000


def approx_amount_quantiles(lines: DataFrame, probabilities=MONITORED_QUANTILES,
                            accuracy: int = SKETCH_ACCURACY) -> DataFrame:
    """Global quantiles of amount from a mergeable sketch, one row per probability."""
    ps = F.array(*[F.lit(p) for p in probabilities])
    sk = lines.agg(F.percentile_approx("amount", ps, accuracy).alias("_q"),
                   F.count(F.lit(1)).alias("n"))
    exploded = sk.select(F.posexplode(F.col("_q")).alias("_i", "amount"), "n")
    return exploded.select(F.element_at(ps, F.col("_i") + 1).alias("p"),
                           F.col("amount").cast("decimal(18,2)").alias("amount"), "n")


def country_amount_percentiles_approx(lines: DataFrame,
                                      accuracy: int = SKETCH_ACCURACY) -> DataFrame:
    q = lines.groupBy("country").agg(
        F.count(F.lit(1)).alias("lines"),
        F.percentile_approx("amount", F.array(F.lit(0.5), F.lit(0.9)), accuracy).alias("_q"))
    return q.select("country", "lines",
                    F.col("_q")[0].cast("decimal(18,2)").alias("p50"),
                    F.col("_q")[1].cast("decimal(18,2)").alias("p90"))
