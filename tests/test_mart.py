"""The wide mart on a few lines, with figures worked out by hand.

Customer 7 has two orders by 2024-01-02, the last day of all: number 1 with
three lines of 10, 15 and 10, and one without a number for 3.  Order 2 has lines
of 20 and 7 by customers 8 and 6 and counts as customer 6's only one.  The line of
300 is an outlier.  So three orders are worth 65 in all.
"""

import datetime as dt

import pytest

from ledgerlens import jobs
from ledgerlens.plans import mart
from tests.test_incremental import ROWS, SCHEMA

FIRST_ORDER = {
    "user_id": "7", "order_amount": 35, "first_purchase_date": dt.date(2024, 1, 1), "latest_purchase_date": dt.date(2024, 1, 2),
    "order_sequence": 1, "days_since_latest_purchase": 0, "user_type": "New", "order_value_bucket": "Low",
    "user_lifetime_revenue": 38, "user_lifetime_orders": 2, "lifecycle_stage": "Early Repeat", "recency_bucket": "0-7d",
    "frequency_segment": "Low Frequency", "pseudo_churn_flag": "Active", "at_risk_user_flag": 0, "active_user_flag": 1,
    "user_value_segment": "Low Value", "top20_flag": 1, "latest_order_flag": 0, "country_revenue_rank": 1}
SECOND_ORDER = {
    "user_id": "6", "order_amount": 27, "first_purchase_date": dt.date(2023, 12, 31), "days_since_latest_purchase": 2,
    "user_lifetime_revenue": 27, "user_lifetime_orders": 1, "lifecycle_stage": "New", "frequency_segment": "One-time",
    "top20_flag": 0, "latest_order_flag": 1, "comparison_year_group": "Other", "country_revenue_rank": 2}


def test_mart_columns_worked_by_hand(spark):
    table = mart.build_mart(spark.createDataFrame(ROWS, SCHEMA))
    rows = table.orderBy("line_id").collect()
    assert len(table.columns) == 49 and [int(r.line_id) for r in rows] == [1, 2, 3, 4, 5, 6]
    assert all(r.global_avg_order_value == pytest.approx(65 / 3) for r in rows)
    for order, expected in (("1", FIRST_ORDER), ("2", SECOND_ORDER)):
        row = next(r for r in rows if r.transaction_id == order and r.user_id == expected["user_id"])
        assert {name: row[name] for name in expected} == expected


def test_lines_are_not_shuffled_by_country(spark, odd_dir):
    """Countries are few, so ranks are joined by broadcast, also if only small tables may be."""
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "16k")
    try:
        plan = jobs.transactions_mart(spark, odd_dir)._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin [country" in plan and "hashpartitioning(country" not in plan
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
