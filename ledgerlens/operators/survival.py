"""How long customers stay active, by the product-limit estimate."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .markets import attach_markets

LAPSE_DAYS = 91  # a customer lapses on this day after a purchase if none has followed


def customer_lifetimes(orders: DataFrame, as_of: DataFrame) -> DataFrame:
    """(user_id, country, first_purchase_date, duration, lapsed) per known customer, from orders with their history.

    ``country`` is that of the first order.  A customer who hasn't lapsed by the
    latest date of the data has lasted until then, which isn't an end.
    """
    silence = F.col("days_since_last_purchase") > LAPSE_DAYS
    end = F.date_add(F.max("transaction_date"), LAPSE_DAYS)
    users = orders.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.max(F.when(F.col("order_sequence") == 1, F.col("country"))).alias("country"),
        F.min("transaction_date").alias("first_purchase_date"),
        F.least(F.min(F.when(silence, F.date_add("prev_purchase_date", LAPSE_DAYS))), end).alias("_lapse"))
    users = users.withColumn("_end", as_of.select("max_date").scalar())
    return users.select("user_id", "country", "first_purchase_date",
                        F.datediff(F.least("_lapse", "_end"), "first_purchase_date").alias("duration"),
                        (F.col("_lapse") <= F.col("_end")).alias("lapsed"))


def customer_survival(lifetimes: DataFrame, markets: DataFrame) -> DataFrame:
    """Per market, year of first purchase and duration at which customers lapse: how many, and who is left.

    ``survival`` is the share expected to last longer: the product of the shares that
    did at this and all shorter durations, each among the customers then observed.
    """
    cohort = ["market_id", "cohort_year"]
    per_duration = (attach_markets(lifetimes, markets)
                    .groupBy("market_id", F.year("first_purchase_date").alias("cohort_year"), F.col("duration").alias("days_since_first_purchase"))
                    .agg(F.count(F.lit(1)).alias("_users"), F.count_if("lapsed").alias("lapsed")))
    # One row per day of a cohort's life, however many customers it has.
    longest_first = Window.partitionBy(*cohort).orderBy(F.desc("days_since_first_purchase"))
    so_far = Window.partitionBy(*cohort).orderBy("days_since_first_purchase")
    return (per_duration.withColumn("at_risk", F.sum("_users").over(longest_first)).where(F.col("lapsed") > 0)
            .select(*cohort, "days_since_first_purchase", "at_risk", "lapsed",
                    F.product(1 - F.col("lapsed") / F.col("at_risk")).over(so_far).alias("survival")))
