"""Sketch-based jobs stay within their stated error bounds of the exact answers."""

import math

from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerlens import jobs
from ledgerlens.plans import core
from ledgerlens.sources.tables import read_purchase_lines


def _ranks_of(values, v):
    """1-based positions that value v occupies in the sorted list."""
    lo = sum(1 for x in values if x < v) + 1
    hi = sum(1 for x in values if x <= v)
    return lo, hi


def test_approx_amount_quantiles_rank_error(spark, odd_dir):
    exact = sorted(r.amount for r in core.valid_lines(read_purchase_lines(spark, odd_dir))
                   .select("amount").collect())
    n = len(exact)
    got = jobs.approx_amount_quantiles(spark, odd_dir).collect()
    assert [r.p for r in got] == [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]
    for r in got:
        assert r.n == n
        lo, hi = _ranks_of(exact, r.amount)
        target = math.ceil(r.p * n)
        assert hi >= lo, "value not present in the input"
        assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_approx_distinct_users_within_five_percent(spark, odd_dir):
    got = {(r.country, r.year_month): (r.lines, r.users_estimate)
           for r in jobs.approx_distinct_users_monthly(spark, odd_dir).collect()}
    lines = jobs.core_clean_lines(spark, odd_dir).withColumn(
        "year_month", F.date_format("transaction_date", "yyyy-MM"))
    exact = {(r.country, r.year_month): (r.lines, r.users) for r in lines.groupBy(
        "country", "year_month").agg(F.count(F.lit(1)).alias("lines"),
                                     F.count_distinct("user_id").alias("users")).collect()}
    assert got.keys() == exact.keys()
    for key, (n_lines, users) in exact.items():
        assert got[key][0] == n_lines
        allowed = max(1, round(0.05 * users)) if users else 0
        assert abs(got[key][1] - users) <= allowed, key


def test_country_percentiles_rank_error(spark, odd_dir):
    lines = jobs.core_clean_lines(spark, odd_dir)
    by_country = {}
    for r in lines.select("country", "amount").collect():
        by_country.setdefault(r.country, []).append(r.amount)
    for r in jobs.country_amount_percentiles_approx(spark, odd_dir).collect():
        values = sorted(by_country[r.country])
        n = len(values)
        assert r.lines == n
        for p, v in ((0.5, r.p50), (0.9, r.p90)):
            lo, hi = _ranks_of(values, v)
            slack = max(1, 0.01 * n)
            assert hi >= lo and lo - slack <= math.ceil(p * n) <= hi + slack


def test_top_users_two_pass_matches_single_window(spark, odd_dir):
    lines = jobs.core_clean_lines(spark, odd_dir).where(
        F.col("user_id").isNotNull() & F.col("country").isNotNull())
    per = lines.groupBy("country", "user_id").agg(F.sum("amount").alias("rev"))
    w = Window.partitionBy("country").orderBy(F.col("rev").desc(), F.col("user_id"))
    want = {(r.country, r.rk, r.user_id) for r in per.withColumn("rk", F.row_number().over(w))
            .where("rk <= 10").collect()}
    got = {(r.country, r.rank, r.user_id) for r in jobs.top_users_by_revenue(spark, odd_dir)
           .collect()}
    assert got == want
