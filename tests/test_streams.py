"""Streaming jobs: several micro-batches, and a restart that must not double count."""

import datetime as dt
import os
import tempfile

import pytest

from ledgerlens import jobs
from tests.frames import normalized

SCHEMA = ("transaction_id string, user_id string, country string, transaction_date string, "
          "amount string, payment_method string, source_file string, ingested_at timestamp_ntz")


def _day(d, h=0):
    return dt.datetime(2024, 1, d, h)


# Made-up landed lines: repeats across files, a clock-time copy, bad dates and
# amounts, NULL keys and a line landing 40 days late.
DELIVERIES = [
    [("1", "7", "A", "2024-01-01", "10.00", "card", "f1", _day(1, 1)),
     ("1", "7", "A", "2024-01-01", "10.00", "card", "f1", _day(1, 1)),
     ("2", "8", " B", "2024-01-01", "5", "cash", "f1", _day(1, 2)),
     ("3", None, "A", "2024-01-01", "7.50", "card", "f1", _day(1, 3)),
     ("x", "7", "A", "not-a-date", "1.00", "card", "f1", _day(1, 4))],
    [("1", "7", "A", "2024-01-01", "10.00", "card", "f2", _day(2, 1)),
     ("1", "7", "A", "2024-01-01 10:00:00", "10.00", "card", "f2", _day(2, 2)),
     ("4", "8", "B", "2024-01-02", "-1.00", "cash", "f2", _day(2, 3)),
     (None, "8", "B", "2024-01-02", "3.00", "wallet", "f2", _day(2, 4))],
    [("5", "9", None, "2023-11-20", "20.00", "card", "f3", _day(3, 1)),
     ("6", "7", "A", "2024-01-03", "1.25", "card", "f3", _day(3, 2)),
     ("2", "8", "B", "2024-01-01", "5.00", "cash", "f3", _day(3, 3))],
]


def _write(spark, folder, i, rows):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(
        os.path.join(folder, f"delivery-{i}"))
    part = [f for f in os.listdir(os.path.join(folder, f"delivery-{i}"))
            if f.endswith(".parquet")][0]
    os.replace(os.path.join(folder, f"delivery-{i}", part), os.path.join(folder, f"d{i}.parquet"))


@pytest.fixture()
def inbox(spark):
    folder = tempfile.mkdtemp(prefix="inbox-")
    return folder


def _all_rows(spark):
    return spark.createDataFrame([r for d in DELIVERIES for r in d], SCHEMA)


@pytest.mark.parametrize("job", [jobs.stream_user_activity, jobs.ingest_file_audit], ids=lambda j: j.__name__)
def test_public_jobs_resume_from_their_state(spark, inbox, job):
    state = tempfile.mkdtemp(prefix="state-")
    for i, rows in enumerate(DELIVERIES):
        _write(spark, inbox, i, rows)
        os.replace(os.path.join(inbox, f"d{i}.parquet"), os.path.join(inbox, f"purchase_lines-{i}.parquet"))
        resumed = job(spark, inbox, state).collect()
    assert normalized(resumed) == normalized(job(spark, inbox).collect())


PUBLIC = [jobs.stream_dedup_lines, jobs.stream_first_purchases, jobs.stream_user_activity,
          jobs.stream_country_month_kpis, jobs.ingest_file_audit]


@pytest.mark.parametrize("job", PUBLIC, ids=lambda j: j.__name__)
def test_a_file_and_a_folder_of_parts_give_the_same(spark, job, tmp_path):
    _all_rows(spark).repartition(3).write.parquet(f"{tmp_path}/folder/purchase_lines.parquet")
    os.mkdir(f"{tmp_path}/file")
    _write(spark, f"{tmp_path}/file", 0, [row for rows in DELIVERIES for row in rows])
    os.replace(f"{tmp_path}/file/d0.parquet", f"{tmp_path}/file/purchase_lines.parquet")
    found = [normalized(job(spark, f"{tmp_path}/{layout}").collect()) for layout in ("file", "folder")]
    assert found[0] == found[1] and found[0]
