"""Threshold labels: value buckets and customer segment rules.

In every rule the first matching branch wins, and a NULL input falls through
to the final ``otherwise`` value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Order or line value thresholds: below LOW is 'Low', below HIGH is 'Mid'.
VALUE_LOW = 50
VALUE_HIGH = 150
# Idle days after which a customer counts as at risk.
CHURN_DAYS = 90
# Idle-day edges of the recency buckets '0-7d', '8-30d', '31-90d', '90d+'.
RECENCY_EDGES = (7, 30, 90)
# Order-count edges of 'One-time', 'Low Frequency', 'Mid Frequency', 'High Frequency'.
FREQUENCY_EDGES = (1, 3, 6)
# Lifetime revenue edges of 'Low Value', 'Mid Value', 'High Value'.
CUSTOMER_VALUE_EDGES = (500, 1500)


def value_bucket(amount: Column, low: float = VALUE_LOW, high: float = VALUE_HIGH) -> Column:
    return (F.when(amount < low, "Low").when(amount < high, "Mid").otherwise("High"))


def low_value_flag(amount: Column, low: float = VALUE_LOW) -> Column:
    return F.when(amount < low, 1).otherwise(0)


def high_value_flag(amount: Column, high: float = VALUE_HIGH) -> Column:
    return F.when(amount >= high, 1).otherwise(0)


def lifecycle_stage(idle_days: Column, orders: Column, churn_days: int = CHURN_DAYS) -> Column:
    return (F.when(idle_days > churn_days, "At-Risk")
            .when(orders == 1, "New")
            .when(orders == 2, "Early Repeat")
            .when(orders >= 3, "Loyal")
            .otherwise("Other"))


def recency_bucket(idle_days: Column, edges: tuple[int, int, int] = RECENCY_EDGES) -> Column:
    a, b, c = edges
    return (F.when(idle_days <= a, f"0-{a}d")
            .when(idle_days <= b, f"{a + 1}-{b}d")
            .when(idle_days <= c, f"{b + 1}-{c}d")
            .otherwise(f"{c}d+"))


def frequency_segment(orders: Column, edges: tuple[int, int, int] = FREQUENCY_EDGES) -> Column:
    a, b, c = edges
    return (F.when(orders == a, "One-time")
            .when(orders <= b, "Low Frequency")
            .when(orders <= c, "Mid Frequency")
            .otherwise("High Frequency"))


def pseudo_churn_flag(idle_days: Column, churn_days: int = CHURN_DAYS) -> Column:
    return F.when(idle_days > churn_days, "At-Risk").otherwise("Active")


def at_risk_flag(idle_days: Column, churn_days: int = CHURN_DAYS) -> Column:
    return F.when(idle_days > churn_days, 1).otherwise(0)


def active_flag(idle_days: Column, churn_days: int = CHURN_DAYS) -> Column:
    return F.when(idle_days <= churn_days, 1).otherwise(0)


def customer_value_segment(revenue: Column,
                           edges: tuple[float, float] = CUSTOMER_VALUE_EDGES) -> Column:
    low, high = edges
    return (F.when(revenue < low, "Low Value")
            .when(revenue < high, "Mid Value")
            .otherwise("High Value"))


def market_segment(revenue_growth: Column, aov_change: Column) -> Column:
    """Growth quadrant of a market-year; zero, NULL and revenue-down/AOV-up are 'Other'."""
    return (F.when((revenue_growth < 0) & (aov_change < 0), "At Risk")
            .when((revenue_growth > 0) & (aov_change < 0), "Volume-driven")
            .when((revenue_growth > 0) & (aov_change > 0), "Healthy")
            .otherwise("Other"))
