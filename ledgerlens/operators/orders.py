"""Order roll-up and order-level metrics over mart lines."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import store


def order_rollup(lines: DataFrame, with_line_count: bool = False) -> DataFrame:
    """One row per transaction_id (all NULL ids form one order).

    ``order_amount`` is the exact sum of line amounts.  User, country,
    payment method and date are each an independent minimum over the order's
    non-NULL values, so they may come from different lines.
    """
    aggs = [F.min("user_id").alias("user_id"),
            F.min("country").alias("country"),
            F.min("payment_method").alias("payment_method"),
            F.min("transaction_date").alias("transaction_date"),
            F.sum("amount").cast("decimal(28,2)").alias("order_amount")]
    if with_line_count:
        aggs.append(F.count(F.lit(1)).alias("lines"))
    return lines.groupBy("transaction_id").agg(*aggs)


def global_avg_order_value(orders: DataFrame) -> DataFrame:
    """One row: order count and the mean order total (NULL without orders)."""
    return orders.agg(
        F.count(F.lit(1)).alias("orders"),
        F.try_divide(F.sum("order_amount").cast("double"),
                     F.count(F.lit(1)).cast("double")).alias("global_avg_order_value"))


def country_revenue_rank(orders: DataFrame) -> DataFrame:
    """Dense rank of order countries by all-time revenue, highest first.

    The rank runs over the per-country totals, one row per distinct country
    text, so its single-partition window is bounded by the number of market
    spellings, not by the number of orders.
    """
    totals = orders.groupBy("country").agg(F.sum("order_amount").alias("_revenue"))
    rank = F.dense_rank().over(Window.orderBy(F.col("_revenue").desc()))
    return totals.select("country", F.col("_revenue").cast("double").alias("revenue"),
                         rank.cast("long").alias("country_revenue_rank"))


def mixed_attribute_orders(lines: DataFrame) -> DataFrame:
    """Orders whose lines disagree on user, country, payment method or date.

    Distinct counts treat NULL as one value.  Few orders disagree, so they are found
    first by the least and greatest values, and only their lines are counted.
    """
    columns = {"user_id": "users", "country": "countries", "payment_method": "payment_methods", "transaction_date": "dates"}
    known = lines.where(F.col("transaction_id").isNotNull())
    differs = [~F.min(c).eqNullSafe(F.max(c)) | F.count(c).between(1, F.count(F.lit(1)) - 1) for c in columns]
    mixed = store(known.groupBy("transaction_id").agg(reduce(Column.__or__, differs).alias("_mixed")).where("_mixed")
                  .select("transaction_id"), "mixed-orders")

    def distinct_with_null(c: str) -> Column:
        return F.count_distinct(c) + F.max(F.col(c).isNull().cast("long"))

    return known.join(mixed, "transaction_id", "left_semi").groupBy("transaction_id").agg(
        F.count(F.lit(1)).alias("lines"), *[distinct_with_null(c).alias(name) for c, name in columns.items()])
