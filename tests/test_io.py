"""Landing CSV files, stored-table swaps and CSV exports."""

import datetime as dt
import os
import tempfile
import time

import pytest
from pyspark.sql import types as T

from ledgerlens import jobs
from ledgerlens.sources import landing
from ledgerlens.sources.tables import scan_transactions
from tests.frames import normalized

HEADER = "transaction_id,user_id,country,transaction_date,amount,payment_method,ingested_at\n"


def _write(root, rel, body):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(HEADER + body)


def test_landing_keeps_text_and_lands_each_file_once(spark):
    base = tempfile.mkdtemp(prefix="landing-")
    inbox, table, ckpt = (os.path.join(base, n) for n in ("inbox", "table", "ckpt"))
    # Made-up deliveries: padded text, a quoted empty country, an unquoted
    # empty (NULL) amount and a quoted comma inside a value.
    _write(inbox, "dt=2024-01-01/a.csv",
           '"1"," 7 ","A ","2024-01-01","10.00","card","2024-01-01 01:00:00"\n'
           '"2","8","","2024-01-01",,"cash","2024-01-01 02:30:00.5"\n')
    _write(inbox, "dt=2024-01-02/b.csv", '"3","9","x, y","TBD","1e3","CARD ","2024-01-02 00:00:00"\n')
    first = landing.land_raw_lines(spark, inbox, table, ckpt).collect()
    assert len(first) == 3
    by_id = {r.transaction_id: r for r in first}
    assert by_id["1"].user_id == " 7 " and by_id["1"].country == "A "
    assert by_id["2"].country == "" and by_id["2"].amount is None
    assert by_id["3"].country == "x, y" and by_id["3"].payment_method == "CARD "
    assert by_id["1"].source_file == "dt=2024-01-01/a.csv"
    assert by_id["2"].ingested_at == dt.datetime(2024, 1, 1, 2, 30, 0, 500000)
    # A second run lands only the new file.
    _write(inbox, "dt=2024-01-03/c.csv", '"4","9","A","2024-01-03","2.00","card","2024-01-03 00:00:00"\n')
    second = landing.land_raw_lines(spark, inbox, table, ckpt).collect()
    assert len(second) == 4
    assert normalized(second) - normalized(first) == normalized([r for r in second
                                                                  if r.transaction_id == "4"])


def test_csv_keeps_quotes_line_breaks_and_null(spark, tmp_path):
    # Made-up values that need quoting; an empty field without quotes is NULL.
    (tmp_path / "lines.csv").write_text(
        "transaction_id,user_id,country,transaction_date,amount,payment_method\n"
        '1,"say ""hi"", ok","two\nlines","","back\\slash",\n', encoding="utf-8")
    row = scan_transactions(spark, str(tmp_path), "csv").first()
    assert tuple(row) == ("1", 'say "hi", ok', "two\nlines", "", "back\\slash", None)


def test_summary_is_stored_again_on_each_run(spark, odd_dir):
    first = jobs.summary_country_month(spark, odd_dir)
    rows, files = normalized(first.collect()), set(first.inputFiles())
    second = jobs.summary_country_month(spark, odd_dir)
    assert normalized(second.collect()) == rows
    assert not files & set(spark.table("summary_country_month").inputFiles())


def test_files_without_line_breaks_in_text_are_read_in_parts(spark, tmp_path):
    lines = "".join(f'{i},7,"a, b",2024-01-01,,"say ""hi"""\n' for i in range(2000))
    (tmp_path / "lines.csv").write_text("transaction_id,user_id,country,transaction_date,amount,payment_method\n" + lines, encoding="utf-8")
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        whole, parts = (scan_transactions(spark, str(tmp_path), "csv", multi_line) for multi_line in (True, False))
        assert whole.rdd.getNumPartitions() == 1 < parts.rdd.getNumPartitions()
        assert normalized(parts.collect()) == normalized(whole.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)


def test_landing_shares_lookups_and_keeps_text_of_long_files(spark, tmp_path):
    """Many small files are looked up by a few tasks; odd text is kept wherever the parser's buffer ends."""
    for n in range(300):
        _write(tmp_path, f"inbox/small/{n}.csv", f'"{n}","1","A","2024-01-01","1.00","card","2024-01-01 00:00:00"\n')
    # Made-up values that need quoting, moved along by one character from line to line.
    odd = ['say "hi", ok', "two\nlines", "", None, " padded ", "back\\slash", '"', ","]
    rows = [(str(i), "x" * (i % 97), odd[i % 8], odd[i // 8 % 8]) for i in range(20_000)]
    quoted = [["" if v is None else '"' + v.replace('"', '""') + '"' for v in row] for row in rows]
    _write(tmp_path, "inbox/long.csv", "".join(f'{",".join(q)},"1.00","card","2024-01-01 00:00:00"\n' for q in quoted))
    spark.sparkContext.parallelize([0], 1).count()
    tracker = spark.sparkContext.statusTracker()
    stage = max(tracker.getJobInfo(max(tracker.getJobIdsForGroup(None))).stageIds) + 1
    landed = landing.land_raw_lines(spark, str(tmp_path / "inbox"), str(tmp_path / "table"), str(tmp_path / "ckpt"))
    stages = [info for info in map(tracker.getStageInfo, range(stage, stage + 20)) if info]
    assert 0 < max(info.numTasks for info in stages) < 100
    assert landed.count() == 20_300
    back = landed.where("source_file = 'long.csv'").select("transaction_id", "user_id", "country", "transaction_date").collect()
    assert sorted(tuple(r) for r in back) == sorted(rows, key=lambda r: r[0])
