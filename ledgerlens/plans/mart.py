"""Mart rule set: cleaned lines, orders, customers and the 49-column mart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import calendar as cal
from ..operators import cleaning, customers, history, orders, periods, quartiles
from ..operators.positions import number_rows
from ..session import store

LINE_ORDER = ("transaction_date", "transaction_id", "user_id", "amount", "country",
              "payment_method")

MART_COLUMNS = (
    "line_id", "transaction_id", "user_id", "country", "transaction_date", "amount",
    "payment_method", "year", "quarter", "month", "month_name", "year_month",
    "year_month_date", "day_of_month", "weekday_name", "weekday_num_mon_start",
    "order_amount", "first_purchase_date", "prev_purchase_date", "latest_purchase_date",
    "order_sequence", "days_since_last_purchase", "days_since_first_purchase",
    "days_since_latest_purchase", "months_since_first_purchase", "cohort_month",
    "user_type", "is_first_order_flag", "is_repeat_order_flag", "order_value_bucket",
    "low_value_flag", "high_value_flag", "user_lifetime_revenue", "user_lifetime_orders",
    "lifecycle_stage", "recency_bucket", "frequency_segment", "pseudo_churn_flag",
    "at_risk_user_flag", "active_user_flag", "user_value_segment", "top20_flag",
    "latest_order_flag", "ytd_aligned_flag", "comparison_year_group", "is_current_ytd_flag",
    "is_prior_ytd_flag", "global_avg_order_value", "country_revenue_rank")

CALENDAR_COLUMNS = ("year", "quarter", "month", "month_name", "year_month",
                    "year_month_date", "day_of_month", "weekday_name", "weekday_num_mon_start")

ORDER_HISTORY_COLUMNS = (
    "transaction_id", "user_id", "country", "transaction_date", "order_amount",
    "order_sequence", "user_type", "is_first_order_flag", "is_repeat_order_flag",
    "prev_purchase_date", "days_since_last_purchase", "latest_purchase_date",
    "latest_order_flag", "first_purchase_date", "cohort_month", "days_since_first_purchase",
    "months_since_first_purchase", "order_value_bucket", "low_value_flag", "high_value_flag")


def standardized_lines(raw: DataFrame) -> DataFrame:
    return cleaning.standardize_text_ids(raw)


def dedup_lines(raw: DataFrame) -> DataFrame:
    return cleaning.dedup_exact(standardized_lines(raw))


def valid_lines(raw: DataFrame) -> DataFrame:
    return cleaning.mart_valid_lines(raw)


def amount_quartiles(raw: DataFrame) -> DataFrame:
    return quartiles.quartiles_linear(valid_lines(raw))


def clean_lines(raw: DataFrame) -> DataFrame:
    """Valid lines at or below the upper fence computed over all of them."""
    valid = store(valid_lines(raw), "valid-lines")
    return quartiles.iqr_filter_upper(valid, quartiles.quartiles_linear(valid))


def calendar_features(lines: DataFrame) -> DataFrame:
    d = F.col("transaction_date")
    return lines.select(
        "*",
        F.year(d).cast("int").alias("year"),
        cal.quarter_label(d).alias("quarter"),
        F.month(d).cast("int").alias("month"),
        cal.month_name(d).alias("month_name"),
        cal.year_month(d).alias("year_month"),
        F.trunc(d, "month").alias("year_month_date"),
        F.dayofmonth(d).cast("int").alias("day_of_month"),
        cal.weekday_name(d).alias("weekday_name"),
        cal.weekday_num_mon_start(d).alias("weekday_num_mon_start"))


def mart_orders(lines: DataFrame) -> DataFrame:
    return orders.order_rollup(lines)


def order_history_features(order_rows: DataFrame) -> DataFrame:
    return history.order_history(order_rows).select(*ORDER_HISTORY_COLUMNS)


def assign_line_id(lines: DataFrame) -> DataFrame:
    """Gapless ``line_id`` from 1 in the mart's global line order."""
    order = [F.col(c).asc_nulls_first() for c in LINE_ORDER]
    return number_rows(lines, order, "line_id")


def build_mart(raw: DataFrame) -> DataFrame:
    """The 49-column mart: one row per mart line, keyed by line_id."""
    lines = assign_line_id(clean_lines(raw))  # numbered while a line has six columns
    order_rows = store(mart_orders(lines), "orders")
    as_of = periods.as_of_date(order_rows)
    users = customers.user_lifetime_metrics(order_rows, as_of)
    segments = customers.user_segments(users)
    # NULL users miss the customer join, so their segments take the final
    # value of every rule.
    seg_cols = customers.segment_columns(
        F.col("days_since_latest_purchase"), F.col("user_lifetime_orders"),
        F.col("user_lifetime_revenue"), F.col("revenue_ntile"),
        F.col("user_lifetime_orders").isNotNull())
    known = segments.where(F.col("user_id").isNotNull()).select(
        "user_id", "user_lifetime_revenue", "user_lifetime_orders",
        "days_since_latest_purchase", "revenue_ntile")
    # Orders go to their lines with the few facts that the other columns follow from.
    facts = history.order_sequence(order_rows).drop("country", "payment_method").join(known, "user_id", "left")
    described = history.describe_orders(
        lines.select("transaction_id", F.struct(*lines.columns).alias("line")).join(facts, "transaction_id", "left"))
    order_columns = {c: F.col(c) for c in ORDER_HISTORY_COLUMNS if c not in cleaning.LINE_COLUMNS} | {
        c: F.col(c) for c in ("user_lifetime_revenue", "user_lifetime_orders", "days_since_latest_purchase")} | seg_cols
    has_order = F.col("order_sequence").isNotNull()
    with_orders = described.select("line.*", *[F.when(has_order, value).alias(c) for c, value in order_columns.items()])
    global_aov = orders.global_avg_order_value(order_rows).select("global_avg_order_value").scalar()
    ranks = store(orders.country_revenue_rank(order_rows).where(F.col("country").isNotNull()).select(
        "country", "country_revenue_rank"), "country-ranks")
    joined = (calendar_features(with_orders).join(ranks, "country", "left")
              .withColumn("global_avg_order_value", global_aov))
    return periods.ytd_line_flags(joined, as_of).select(*MART_COLUMNS)
