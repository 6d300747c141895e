"""Market reports on made-up sales."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlens import jobs
from ledgerlens.operators import markets

DAY = dt.date(2024, 1, 1)


@pytest.fixture(scope="module")
def market_list(spark):
    return spark.createDataFrame([(1, "Japan", "Asia", DAY, True)],
                                 "market_id long, country string, region string, launch_date date, is_active boolean")


def test_a_day_far_above_the_last_four_weeks_is_flagged(spark, market_list):
    amounts = [(d, 10) for d in range(28)] + [(28, 100), (30, 10), (-1, 500), (40, 500)]
    lines = spark.createDataFrame([(d, 1, " japan ", DAY + dt.timedelta(days=d), Decimal(a), "card") for d, a in amounts],
                                  "transaction_id long, user_id long, country string, transaction_date date, "
                                  "amount decimal(18,2), payment_method string")
    landed = spark.range(1).select(F.lit(DAY + dt.timedelta(days=35)))
    found = {(r.day - DAY).days: r for r in markets.daily_sales_alerts(lines, market_list, landed).collect()}
    assert sorted(found) == list(range(31))
    assert {found[d].alert for d in range(28)} == {None}
    assert [(found[d].revenue, found[d].lower_bound, found[d].alert) for d in (28, 29, 30)] == [
        (100.0, 10.0, "high"), (0.0, 10.0, "low"), (10.0, 10.0, "none")]


def test_lines_are_not_shuffled_by_country(spark, market_list):
    lines = spark.createDataFrame([("Japan", i) for i in range(9)], "country string, id long")
    plan = markets.attach_markets(lines, market_list)._jdf.queryExecution().sparkPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_order_value_effects_add_up(spark, sample_dir):
    drivers = jobs.aov_change_drivers(spark, sample_dir)
    part = drivers.groupBy("market_id", "year", "driver").agg(
        F.sum(F.col("mix_effect") + F.col("value_effect")).alias("change"),
        F.sum(F.col("order_share") * F.coalesce("AOV", F.lit(0.0))).alias("now"),
        F.sum(F.col("prev_order_share") * F.coalesce("prev_AOV", F.lit(0.0))).alias("then")).collect()
    assert part and all(r.change == pytest.approx(r.now - r.then, abs=1e-6) for r in part)
