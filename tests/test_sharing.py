"""Customer samples written as CSV, and removal of lapsed customers' ids."""

import datetime as dt
from collections import Counter

from ledgerlens import jobs
from ledgerlens.operators.sharing import remove_lapsed_ids, sample_customers
from ledgerlens.sources.tables import BUSINESS_COLUMNS

SCHEMA = ", ".join(f"{c} string" for c in BUSINESS_COLUMNS)


def test_samples_keep_customers_whole(spark):
    rows = [(str(k), text, "A", "d", "1", "p") for i in range(4000) for k, text in enumerate((str(i), f" 000{i} "))]
    drawn = sample_customers(spark.createDataFrame(rows, SCHEMA), 0.25).collect()
    users = Counter(int(r.user_id) for r in drawn)
    assert set(users.values()) == {2} and abs(len(users) - 1000) <= 5 * (4000 * 0.25 * 0.75) ** 0.5 + 1


def test_lapsed_ids_go_and_the_rest_stays(spark):
    start = dt.datetime(2024, 1, 1)
    rows = [("1", 0), (" 01 ", 10), ("2", 0), ("2", 0), ("guest", 0), (None, 0), ("", 5), ("3", 20), ("4", 9)]
    raw = spark.createDataFrame([(u, start + dt.timedelta(days=d)) for u, d in rows], "user_id string, ingested_at timestamp_ntz")
    out = remove_lapsed_ids(raw, 10)
    expected = [("1", 0), (" 01 ", 10), (None, 0), (None, 0), ("guest", 0), (None, 0), ("", 5), ("3", 20), (None, 9)]
    days = lambda df: Counter((r.user_id, (r.ingested_at - start).days) for r in df.collect())
    assert days(out) == Counter(expected) == days(remove_lapsed_ids(out, 10))


def test_stored_lines_keep_no_removed_id(spark, tmp_path):
    """Runs after lines have landed, and in a session whose catalog has lost the table, replace all files."""
    start = dt.datetime(2024, 1, 1)
    schema = f"{SCHEMA}, source_file string, ingested_at timestamp_ntz"
    line = lambda user, day: ("1", user, "A", "2024-01-01", "1.00", "card", "f", start + dt.timedelta(days=day))
    for day, kept in ((0, {"1", "2"}), (800, {"2"}), (1600, {"2"})):
        spark.createDataFrame([line("1", 0), line("2", day)], schema).write.mode("overwrite").parquet(f"{tmp_path}/purchase_lines.parquet")
        stored = jobs.anonymize_lapsed_customers(spark, str(tmp_path))
        assert {r.user_id for r in stored.collect()} - {None} == kept and stored.count() == 2
        folder = stored.inputFiles()[0].rpartition("/")[0]
        assert {r.user_id for r in spark.read.parquet(folder).collect()} - {None} == kept
        if day == 800:
            spark.sql("DROP TABLE retained_raw_lines")
