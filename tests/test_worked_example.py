"""A hand-worked set of seventeen raw lines on which the two rule sets disagree.

Core rules trim text and de-duplicate on the date text; mart rules keep text
as given and de-duplicate after parsing the date.  The expected figures were
worked out by hand from the rule definitions.
"""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import (cleaning, cohorts, markets, orders, periods, quartiles, reports,
                                   revenue)
from ledgerlens.plans import core, mart

LINES = [
    ("9", "1", "A", "2023-01-15", "40.00", "card"),
    ("10", "1", "A", "2023-01-15", "100.00", "card"),
    ("11", "1", "A", "2024-02-29", "50.00", "card"),
    ("11", "1", "A", "2024-02-29", "100.00", "card"),
    ("11", "1", "A", "2024-02-29", "100.00", "card"),
    ("12", "2", "A", "2024-03-11", "150.00", "cash"),
    ("13", "2", " A ", "2025-03-10", "120.00", "cash"),
    ("14", "3", "A", "2025-01-05", "30.00", "card"),
    ("14", "3", "A", "2025-01-05 10:30:00", "30.00", "card"),
    ("15", "4", "B", "2019-12-31", "80.00", "card"),
    ("16", "4", "B", "1970-01-01", "80.00", "card"),
    ("17", "4", "B", "not-a-date", "80.00", "card"),
    ("18", "4", "B", "2024-06-01", "0.00", "card"),
    ("19", "4", "B", "2024-06-01", "-5.00", "card"),
    ("20", "4", "B", "2025-12-31", "9000.00", "card"),
    ("21", "5", "B", "2024-12-10", "60.00", "cash"),
    ("22", "6", "B", "2024-12-09", "70.00", "cash"),
]


@pytest.fixture(scope="module")
def raw(spark):
    rows = [r + (f"landing/f{i}.csv", dt.datetime(2025, 3, 11, 0, 0, i))
            for i, r in enumerate(LINES)]
    return spark.createDataFrame(
        rows, "transaction_id string, user_id string, country string, transaction_date string, "
              "amount string, payment_method string, source_file string, ingested_at timestamp_ntz")


def test_core_stage_counts(raw):
    dedup = cleaning.dedup_exact(cleaning.standardize_numeric_ids(raw))
    dated = cleaning.filter_valid_dates(dedup)
    valid = cleaning.filter_positive_amounts(dated)
    assert [dedup.count(), dated.count(), valid.count(), core.clean_lines(raw).count()] == \
        [16, 14, 12, 11]


def test_mart_stage_counts(raw):
    dedup = cleaning.dedup_exact(cleaning.standardize_text_ids(raw))
    dated = cleaning.filter_date_floor(dedup)
    valid = cleaning.filter_positive_amounts(dated)
    assert [dedup.count(), dated.count(), valid.count(), mart.clean_lines(raw).count()] == \
        [15, 12, 10, 9]


def test_quartiles_and_fences(raw):
    c = core.amount_quartiles(raw).first()
    assert (c.q1, c.q3, c.lower_bound, c.upper_bound) == (
        Decimal("40.00"), Decimal("100.00"), Decimal("-50.000"), Decimal("190.000"))
    m = mart.amount_quartiles(raw).first()
    assert (m.q1, m.q3, m.upper_bound) == (Decimal("52.5000"), Decimal("115.0000"),
                                           Decimal("208.75000"))


def test_quartile_definitions_on_small_inputs(spark):
    def q(values, fn):
        df = spark.createDataFrame([(Decimal(v),) for v in values], "amount decimal(18,2)")
        r = fn(df).first()
        return r.q1, r.q3

    assert q([1, 2, 3, 4, 5, 6], quartiles.quartiles_lower) == (Decimal(2), Decimal(4))
    assert q([1, 2], quartiles.quartiles_lower) == (Decimal(1), Decimal(1))
    assert q([1, 2], quartiles.quartiles_linear) == (Decimal("1.25"), Decimal("1.75"))
    assert q([1, 2, 3, 4, 5, 6], quartiles.quartiles_linear) == (Decimal("2.25"), Decimal("4.75"))
    empty = spark.createDataFrame([], "amount decimal(18,2)")
    r = quartiles.quartiles_lower(empty).first()
    assert r.n == 0 and r.q1 is None and r.upper_bound is None


def test_revenue_and_as_of(raw):
    c_lines, m_lines = core.clean_lines(raw), mart.clean_lines(raw)
    assert c_lines.agg(F.sum("amount")).first()[0] == Decimal("830.00")
    assert m_lines.agg(F.sum("amount")).first()[0] == Decimal("720.00")
    assert periods.as_of_date(c_lines).first().max_date == dt.date(2025, 3, 10)
    assert periods.as_of_date(mart.mart_orders(m_lines)).first().max_date == dt.date(2025, 3, 10)


def test_first_purchase_and_buckets(raw):
    enriched = core.transactions_enriched(raw)
    new_core = enriched.where((F.col("user_id") == 1) & (F.col("user_type") == "New"))
    assert [r.transaction_id for r in new_core.collect()] == [9]
    assert sorted(r.order_value_bucket for r in
                  enriched.where(F.col("transaction_id") == 11).collect()) == ["Mid", "Mid"]
    hist = mart.order_history_features(mart.mart_orders(mart.clean_lines(raw)))
    new_mart = hist.where((F.col("user_id") == "1") & (F.col("user_type") == "New"))
    assert [r.transaction_id for r in new_mart.collect()] == ["10"]
    assert hist.where(F.col("transaction_id") == "11").first().order_value_bucket == "High"


def test_orders_aov_and_country_ranks(raw):
    o = mart.mart_orders(mart.clean_lines(raw))
    g = orders.global_avg_order_value(o).first()
    assert (g.orders, g.global_avg_order_value) == (8, 90.0)
    ranks = {r.country: (r.country_revenue_rank, r.revenue)
             for r in orders.country_revenue_rank(o).collect()}
    assert ranks == {"A": (1, 470.0), "B": (2, 130.0), " A ": (3, 120.0)}


def test_ytd_groups(raw):
    lines = mart.clean_lines(raw)
    flags = periods.ytd_line_flags(lines, periods.as_of_date(mart.mart_orders(lines)))
    groups = {(r.transaction_id, r.comparison_year_group, r.ytd_aligned_flag)
              for r in flags.collect()}
    assert {g[1] for g in groups if g[0] in ("13", "14")} == {"Current YTD"}
    assert {g[1] for g in groups if g[0] == "11"} == {"Prior YTD"}
    assert {(g[1], g[2]) for g in groups if g[0] in ("9", "10")} == {("Other", 1)}


def _rows(df, *columns):
    return {tuple(None if v is None else round(v, 6) if isinstance(v, float) else v for v in r)
            for r in df.select(*columns).collect()}


def test_year_over_year_growth_and_segments(raw):
    # Cut at 10 March: country A sold 140 in two orders, then 150 in one, then 180 in two.
    # Country B only sold after that day.
    yoy = periods.market_segmentation(periods.summary_yoy(core.clean_lines(raw)))
    assert _rows(yoy, "country", "year", "revenue", "orders", "users", "revenue_growth", "orders_growth",
                 "AOV_change", "market_segment") == {
        ("A", 2024, 150.0, 1, 1, round(10 / 140, 6), -0.5, round(80 / 70, 6), "Healthy"),
        ("A", 2025, 180.0, 2, 2, 0.2, 1.0, -0.4, "Volume-driven")}


def test_growth_skips_missing_years_and_keeps_the_unnamed_country(spark):
    line = lambda i, country, year, amount: (i, 1, country, dt.date(year, 1, 2), Decimal(amount), "card")
    lines = spark.createDataFrame(
        [line(1, "C", 2023, 100), line(2, "C", 2025, 50), line(3, None, 2024, 10), line(4, None, 2025, 10),
         line(5, "D", 2022, 10), line(6, "D", 2024, 20)],
        "transaction_id long, user_id long, country string, transaction_date date, amount decimal(18,2), payment_method string")
    yoy = periods.market_segmentation(periods.summary_yoy(lines))
    assert _rows(yoy, "country", "year", "revenue_growth", "market_segment") == {
        ("C", 2025, -0.5, "At Risk"), (None, 2025, 0.0, "Other")}


def test_monthly_summary(raw):
    months = reports.summary_country_month(core.transactions_enriched(raw)).where("country = 'A'")
    assert {
        ("2023-01", 2, 1, 140.0, 70.0, 140.0, 0.5, 0.5), ("2024-02", 1, 1, 150.0, 150.0, 150.0, 1.0, 0.0),
        ("2025-01", 1, 1, 60.0, 60.0, 60.0, 0.5, 1.0)} <= _rows(
        months, "year_month", "orders", "users", "revenue", "AOV", "revenue_per_user", "returning_order_share",
        "low_value_order_share")


def test_customer_revenue_bridge(raw):
    # 2024: customer 1 grew from 140 to 150.  2025: customer 1 left, customer 2 came
    # back (their line of 11 March 2024 is after the cut), customer 3 is new.
    bridge = revenue.customer_revenue_bridge(core.clean_lines(raw))
    assert _rows(bridge, *bridge.columns) == {
        ("A", 2024, 2023, 140.0, 0.0, 0.0, 10.0, 0.0, 0.0, 150.0, round(150 / 140, 6)),
        ("A", 2025, 2024, 150.0, 60.0, 120.0, 0.0, 0.0, 150.0, 180.0, 0.0)}


def test_refunds_lower_net_revenue(raw):
    net = revenue.net_revenue_monthly(core.dedup_lines(raw))
    assert _rows(net.where("refund_lines > 0"), *net.columns) == {("B", "2024-06", 0.0, 1, 5.0, -5.0, None, 1)}
    assert net.agg(F.sum("gross_revenue")).first()[0] == 830.0


def test_headline_figures(raw):
    lines = core.clean_lines(raw)
    assert _rows(reports.kpi_overview(lines), "revenue", "orders", "users", "AOV") == {(830.0, 9, 6, round(830 / 9, 6))}
    assert _rows(reports.monthly_trend(lines), "year_month", "revenue", "orders", "users", "AOV") == {
        ("2019-12", 80.0, 1, 1, 80.0), ("2023-01", 140.0, 2, 1, 70.0), ("2024-02", 150.0, 1, 1, 150.0),
        ("2024-03", 150.0, 1, 1, 150.0), ("2024-12", 130.0, 2, 2, 65.0), ("2025-01", 60.0, 1, 1, 60.0),
        ("2025-03", 120.0, 1, 1, 120.0)}


def test_growth_effects_add_up(raw):
    effects = periods.growth_decomposition(periods.summary_yoy(core.clean_lines(raw)))
    assert _rows(effects, *effects.columns) == {
        ("A", 2024, round(10 / 140, 6), -0.5, round(80 / 70, 6), round(-40 / 70, 6)), ("A", 2025, 0.2, 1.0, -0.4, -0.4)}


def test_new_and_returning_lines_to_date(raw):
    # Customer 3 bought twice on one day: the first line is new, the second is not.
    types = reports.growth_by_user_type(core.transactions_enriched(raw))
    assert _rows(types, "country", "year", "user_type", "revenue", "orders", "users", "orders_per_user", "revenue_share") == {
        ("A", 2023, "New", 40.0, 1, 1, 1.0, round(40 / 140, 6)), ("A", 2023, "Returning", 100.0, 1, 1, 1.0, round(100 / 140, 6)),
        ("A", 2024, "Returning", 150.0, 1, 1, 1.0, 1.0), ("A", 2025, "New", 30.0, 1, 1, 1.0, round(30 / 180, 6)),
        ("A", 2025, "Returning", 150.0, 2, 2, 1.0, round(150 / 180, 6))}


def test_cohorts_that_come_back(raw):
    history = mart.order_history_features(mart.mart_orders(mart.clean_lines(raw)))
    retention = cohorts.cohort_retention(history)
    assert _rows(retention, "cohort_month", "months_since_first_purchase", "users", "cohort_size", "retention") == {
        ("2023-01", 0, 1, 1, 1.0), ("2023-01", 13, 1, 1, 1.0), ("2024-03", 0, 1, 1, 1.0), ("2024-03", 12, 1, 1, 1.0),
        ("2024-12", 0, 2, 2, 1.0), ("2025-01", 0, 1, 1, 1.0)}


def test_saved_views_select_their_lines(spark, raw):
    day = dt.date
    views = spark.createDataFrame(
        [(1, None, None, None, None), (2, [" A "], ["card"], day(2024, 1, 1), None), (3, [], None, None, None), (4, ["a"], None, None, None),
         (5, ["B", None], None, None, day(2024, 12, 9)), (6, None, None, day(2025, 1, 1), day(2024, 1, 1))],
        "view_id long, countries array<string>, payment_methods array<string>, date_from date, date_to date")
    found = markets.filtered_kpis(core.clean_lines(raw), views)
    assert _rows(found, "view_id", "lines", "revenue", "orders", "users", "AOV") == {
        (1, 11, 830.0, 9, 6, round(830 / 9, 6)), (2, 4, 210.0, 2, 2, 105.0), (5, 2, 150.0, 2, 2, 75.0),
        *((i, 0, 0.0, 0, 0, None) for i in (3, 4, 6))}
