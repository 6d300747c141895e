"""Shared buyers, survival, trend breaks, forecasts by level and label confidence, against direct definitions."""

import datetime as dt
import itertools
import math
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens import jobs
from ledgerlens.operators import buyers, confidence, levels, survival, trends

DAY = dt.date(2024, 1, 1)


def test_shared_buyers_of_small_groups_are_exact(spark):
    rng = random.Random(1)
    rows = [(rng.choice([1, 2, 3]), DAY + dt.timedelta(days=rng.randrange(300)), rng.choice([None, *range(40)])) for _ in range(400)]
    groups = defaultdict(set)
    for market, day, user in rows:
        if user is not None:
            groups[market, f"{day.year}-Q{(day.month + 2) // 3}"].add(user)
    found = buyers.buyer_overlap(buyers.buyer_records(spark.createDataFrame(rows, "market_id long, transaction_date date, user_id long")))
    assert sorted(map(tuple, found.collect())) == [
        (*a, *b, len(groups[a]), len(groups[b]), len(groups[a] & groups[b])) for a, b in itertools.combinations(sorted(groups), 2)]


def test_shared_buyers_of_large_groups_are_near(spark):
    ranges = {1: (0, 300_000), 2: (200_000, 500_000), 3: (499_000, 900_000)}
    sold = spark.range(0).select(F.lit(0).alias("market_id"), F.lit(DAY).alias("transaction_date"), F.col("id").alias("user_id"))
    for market, (a, b) in ranges.items():
        sold = sold.union(spark.range(a, b).select(F.lit(market), F.lit(DAY), "id"))
    for r in buyers.buyer_overlap(buyers.buyer_records(sold)).collect():
        a, b = set(range(*ranges[r.market_a])), set(range(*ranges[r.market_b]))
        assert abs(r.buyers_a - len(a)) <= 0.02 * len(a) and abs(r.buyers_b - len(b)) <= 0.02 * len(b)
        assert abs(r.shared_buyers - len(a & b)) <= 0.02 * len(a | b)


def test_survival_of_a_worked_example(spark):
    # Days of purchase of made-up customers; the data end on day 400.
    days = {1: [0], 2: [0, 91], 3: [0, 92, 100], 4: [0, 0, 90, 180, 270, 360], 5: [350], None: [0], 6: [310]}
    orders = []
    for user, bought in days.items():
        for k, day in enumerate(bought):
            before = bought[k - 1] if k else None
            orders.append((user, "A" if k == 0 else "B", DAY + dt.timedelta(days=day), k + 1,
                           None if before is None else DAY + dt.timedelta(days=before), None if before is None else day - before))
    table = spark.createDataFrame(orders, "user_id long, country string, transaction_date date, order_sequence long, "
                                          "prev_purchase_date date, days_since_last_purchase int")
    as_of = spark.createDataFrame([(DAY + dt.timedelta(days=400),)], "max_date date")
    markets = spark.createDataFrame([(7, "A", "R", DAY, True)], "market_id long, country string, region string, launch_date date, is_active boolean")
    lifetimes = survival.customer_lifetimes(table, as_of)
    assert {r.user_id: (r.duration, r.lapsed) for r in lifetimes.collect()} == \
        {1: (91, True), 2: (182, True), 3: (91, True), 4: (400, False), 5: (50, False), 6: (90, False)}
    found = survival.customer_survival(lifetimes, markets).orderBy("days_since_first_purchase").collect()
    assert [tuple(r) for r in found] == [(7, 2024, 91, 4, 2, 0.5), (7, 2024, 182, 2, 1, 0.25)]


def cost(values, begins):
    total = 0.0
    for i, j in zip(begins, [*begins[1:], len(values)]):
        x, y = np.arange(j - i), values[i:j]
        total += ((y - np.polyval(np.polyfit(x, y, 1), x)) ** 2).sum() if j - i > 1 else 0
    n = len(values)
    scatter = sum((values[i] - 2 * values[i + 1] + values[i + 2]) ** 2 for i in range(n - 2)) / (6 * (n - 2))
    return total + 4 * math.log(n) * scatter * (len(begins) - 1)


def test_trend_breaks_are_the_cheapest_cut():
    rng = np.random.default_rng(2)
    for n in (6, 7, 9, 12, 13):
        for _ in range(8):
            values = np.cumsum(rng.choice([0, 0, 0, 30], n)) + rng.integers(0, 4, n) * 1.0
            cuts = [[0, *inner] for k in range(n // 3) for inner in itertools.combinations(range(3, n - 2), k)
                    if all(b - a >= 3 for a, b in zip([0, *inner], [*inner, n]))]
            costs = {tuple(cut): cost(values, cut) for cut in cuts}
            limit = min(costs.values()) + 1e-9 * (values @ values)
            assert tuple(trends.cut_into_trends(values)) == min((cut for cut, c in costs.items() if c <= limit), key=lambda cut: (len(cut), cut))


def test_planted_breaks_are_found_and_straight_lines_stay_whole(spark):
    noise = np.random.default_rng(3).normal(0, 1, 40)
    values = {1: np.where(np.arange(40) < 17, 100, 200) + noise, 2: 5.0 * np.arange(40), 3: np.zeros(5), 4: np.array([3.0])}
    rows = [(market, dt.date(2022 + k // 12, k % 12 + 1, 1), float(v)) for market, series in values.items() for k, v in enumerate(series)]
    found = trends.trend_segments(spark.createDataFrame(rows, "market_id long, month date, revenue double")).collect()
    spans = sorted((r.market_id, r.segment, r.first_month, r.last_month) for r in found)
    assert spans == [(1, 1, "2022-01", "2023-05"), (1, 2, "2023-06", "2025-04"), (2, 1, "2022-01", "2025-04"),
                     (3, 1, "2022-01", "2022-05"), (4, 1, "2022-01", "2022-01")]
    slopes = {(r.market_id, r.segment): (r.mean_revenue, r.monthly_change) for r in found}
    assert slopes[2, 1] == (pytest.approx(97.5), pytest.approx(5)) and slopes[4, 1] == (3, 0)


def test_reconciled_forecasts_are_the_nearest_sums():
    rng = np.random.default_rng(4)
    members = np.array([[1, 1, 1, 1], [1, 1, 0, 0], [0, 0, 1, 1], *np.eye(4)])
    for _ in range(50):
        given, actual = rng.normal(2, 4, 7), members @ rng.exponential(2, 4)
        found = levels.reconcile(members, given)
        assert found.min() >= 0 and found == pytest.approx(members @ found[3:])
        assert ((found - actual) ** 2).sum() <= ((given - actual) ** 2).sum() + 1e-9
        tried = members @ np.maximum(found[3:] + rng.normal(0, 0.1, (200, 4)), 0).T
        assert ((found - given) ** 2).sum() <= ((tried.T - given) ** 2).sum(1).min() + 1e-9


def test_forecasts_of_levels_add_up(spark, sample_dir):
    rows = jobs.revenue_forecast_by_level(spark, sample_dir.replace("sf0.001", "sf0.01")).collect()
    by_month = defaultdict(list)
    for r in rows:
        by_month[r.year_month].append(r)
        assert r.separate_revenue >= 0 and r.predicted_revenue >= 0
    assert len(by_month) == 6 and len(rows) == 6 * len({(r.level, r.region, r.market_id) for r in rows})
    known = [month for month, found in by_month.items() if found[0].actual_revenue is not None]
    assert sorted(known) == sorted(by_month)[:3]
    for month, found in by_month.items():
        markets = [r for r in found if r.level == "market"]
        for total in found:
            parts = [r for r in markets if total.level == "all" or r.region == total.region]
            if total.level != "market":
                assert total.predicted_revenue == pytest.approx(sum(r.predicted_revenue for r in parts))
                assert month not in known or total.actual_revenue == pytest.approx(sum(r.actual_revenue for r in parts))
        if month in known:
            error = lambda name: sum((r[name] - r.actual_revenue) ** 2 for r in found)
            assert error("predicted_revenue") <= error("separate_revenue") * (1 + 1e-9)
    whole = [r for r in rows if r.level == "all" and r.actual_revenue is not None]
    assert sum(abs(r.predicted_revenue - r.actual_revenue) for r in whole) <= 0.3 * sum(r.actual_revenue for r in whole)


def test_label_shares_match_redrawn_orders(spark):
    """Made-up orders of two years, redrawn one by one."""
    rng = np.random.default_rng(6)
    orders = [("A", year, float(round(amount, 2))) for year, n, mean in ((2023, 40, 50), (2024, 45, 48)) for amount in rng.gamma(4, mean / 4, n) + 1]
    orders += [(None, 2023, 10.0), (None, 2024, 20.0)]
    lines = [(country, i, 1, dt.date(year, 3, 1), amount, "card") for i, (country, year, amount) in enumerate(orders)]
    table = spark.createDataFrame(lines, "country string, transaction_id long, user_id long, transaction_date date, amount double, payment_method string")
    table = table.withColumn("amount", F.col("amount").cast("decimal(18,2)"))
    found = {r.country: r for r in confidence.segment_confidence(table).collect()}
    now, before = (np.array([a for country, y, a in orders if country == "A" and y == year]) for year in (2024, 2023))
    times_now, times_before = rng.poisson(1, (20_000, len(now))), rng.poisson(1, (20_000, len(before)))
    growth = times_now @ now - times_before @ before
    change = times_now @ now / times_now.sum(1) - times_before @ before / times_before.sum(1)
    for share, up, higher in (("at_risk_share", -1, -1), ("volume_driven_share", 1, -1), ("healthy_share", 1, 1), ("other_share", -1, 1)):
        assert found["A"][share] == pytest.approx(((growth * up > 0) & (change * higher > 0)).mean(), abs=0.03)
    # One order each: both must be drawn, and the amounts then decide.
    some = 1 - math.exp(-1)
    assert found[None].market_segment == "Healthy" and found[None].other_share >= 1 - some * some - 0.03
    assert all(r.at_risk_share + r.volume_driven_share + r.healthy_share + r.other_share == pytest.approx(1) for r in found.values())
