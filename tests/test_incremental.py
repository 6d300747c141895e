"""Incremental order upserts and summary refreshes: resume and idempotence."""

import datetime as dt
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from ledgerlens import jobs
from ledgerlens.operators import reports
from ledgerlens.plans import core, incremental
from tests.frames import normalized

SCHEMA = ("transaction_id string, user_id string, country string, transaction_date string, "
          "amount string, payment_method string, source_file string, ingested_at timestamp_ntz")

# Made-up landed lines over three landing days, with a repeat landing on a
# later day, a clock-time copy, a refund, an early date and a NULL order id.
ROWS = [
    ("1", "7", "A", "2024-01-01", "10.00", "card", "f1", dt.datetime(2024, 1, 1, 9)),
    ("1", "7", "A", "2024-01-01", "15.00", "card", "f1", dt.datetime(2024, 1, 1, 9)),
    ("2", "8", "B", "2024-01-01", "20.00", "cash", "f1", dt.datetime(2024, 1, 1, 10)),
    ("3", "8", "B", "2019-05-01", "20.00", "cash", "f1", dt.datetime(2024, 1, 1, 11)),
    ("1", "7", "A", "2024-01-01", "10.00", "card", "f2", dt.datetime(2024, 1, 2, 9)),
    ("1", "9", "A", "2024-01-01 08:00:00", "10.00", "card", "f2", dt.datetime(2024, 1, 2, 9)),
    ("4", "7", "A", "2024-01-02", "-4.00", "card", "f2", dt.datetime(2024, 1, 2, 10)),
    (None, "7", "C", "2024-01-02", "3.00", "wallet", "f2", dt.datetime(2024, 1, 2, 11)),
    ("2", "6", "B", "2023-12-31", "7.00", "cash", "f3", dt.datetime(2024, 1, 3, 9)),
    ("5", "6", "A", "2024-01-03", "300.00", "card", "f3", dt.datetime(2024, 1, 3, 10)),
]


def _raw(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def _expected_orders(raw):
    from ledgerlens.operators import cleaning
    std = cleaning.standardize_text_ids(raw, keep=("ingested_at",))
    valid = cleaning.filter_positive_amounts(cleaning.filter_date_floor(std))
    lines = valid.groupBy(*cleaning.LINE_COLUMNS).agg(F.min("ingested_at").alias("at"))
    return lines.groupBy("transaction_id").agg(
        F.min("user_id"), F.min("country"), F.min("payment_method"), F.min("transaction_date"),
        F.sum("amount").cast("decimal(28,2)"), F.count(F.lit(1)), F.max("at"))


def test_upsert_resumes_within_a_day_and_matches_one_shot(spark):
    raw = _raw(spark)
    state = tempfile.mkdtemp(prefix="upsert-")
    for hour in (9, 10):  # the first day in parts, then a later day before the rest
        incremental.upsert_order_totals(raw.where(F.hour("ingested_at") <= hour), state)
    incremental.upsert_order_totals(raw, state)
    final = incremental.upsert_order_totals(raw, state)  # nothing new to apply
    drop_time = lambda rows: normalized([tuple(r)[:7] for r in rows])
    assert drop_time(final.select("transaction_id", "user_id", "country", "payment_method", "transaction_date",
                                  "order_amount", "lines").collect()) == drop_time(_expected_orders(raw).collect())
    order1 = final.where(F.col("transaction_id") == "1").first()
    assert (order1.lines, str(order1.order_amount), order1.user_id) == (3, "35.00", "7")
    assert spark.read.parquet(f"{state}/commits").count() == 3


def test_summary_refresh_equals_full_recompute(spark):
    no_country = spark.createDataFrame([("9", "5", None, "2024-01-01", amount, "card", "f9", dt.datetime(2024, 1, day, 12))
                                        for day, amount in ((1, "9.00"), (2, "8.00"))], SCHEMA)
    raw = _raw(spark).union(no_country)
    state = tempfile.mkdtemp(prefix="refresh-")
    incremental.refresh_monthly_summary(raw.where(F.to_date("ingested_at") == F.lit(dt.date(2024, 1, 1))), state)
    incremental.refresh_monthly_summary(raw, state)
    got = incremental.refresh_monthly_summary(raw, state)
    want = reports.summary_country_month(core.transactions_enriched(raw))
    assert normalized(got.collect()) == normalized(want.select(*got.columns).collect())
    log = spark.read.parquet(f"{state}/restated")
    assert {r.batch_id for r in log.collect()} == {0, 1}
    assert {r.change for r in log.where("country is null and batch_id = 1").collect()} == {"update"}


def test_summary_follows_each_landing_day(spark):
    """Made-up lines whose amounts keep moving the fences, landing late and over again."""
    rng = random.Random(9)
    start, rows = dt.date(2024, 1, 1), []
    for landing in range(6):
        for _ in range(40):
            day = start + dt.timedelta(days=rng.randrange(100))
            amount = f"{rng.gammavariate(2, 10 * (landing + 1)):.2f}"
            rows.append((rng.choice([None, str(rng.randrange(60))]), rng.choice([None, "1", "1", *map(str, range(2, 20))]),
                         rng.choice(["A", "B", None]), str(day), amount, "card", "f", dt.datetime(2024, 6, 1 + landing)))
        rows.append((*rng.choice(rows)[:7], dt.datetime(2024, 6, 1 + landing)))
    raw, state = spark.createDataFrame(rows, SCHEMA), tempfile.mkdtemp(prefix="refresh-")
    for landing in range(6):
        landed = raw.where(F.dayofmonth("ingested_at") <= 1 + landing)
        given = landed if landing % 2 else landed.where(F.dayofmonth("ingested_at") == 1 + landing)
        got = incremental.refresh_monthly_summary(given, state)
        want = reports.summary_country_month(core.transactions_enriched(landed))
        assert normalized(got.collect()) == normalized(want.select(*got.columns).collect())
    changes = {(r.batch_id, r.change) for r in spark.read.parquet(f"{state}/restated").collect()}
    assert {"insert", "update"} <= {change for _, change in changes} and len({batch for batch, _ in changes}) == 6


@pytest.mark.parametrize("job", [jobs.upsert_order_totals, jobs.incremental_summary_refresh], ids=lambda job: job.__name__)
def test_public_jobs_merge_what_has_landed_since(spark, tmp_path, job):
    path = f"{tmp_path}/purchase_lines.parquet"
    for day in (1, 3):
        _raw(spark).where(F.dayofmonth("ingested_at") <= day).write.mode("overwrite").parquet(path)
        merged = normalized(job(spark, str(tmp_path), f"{tmp_path}/state").collect())
    assert merged == normalized(job(spark, str(tmp_path)).collect())
