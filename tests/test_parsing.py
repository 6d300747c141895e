"""Parsing rules for raw id, amount and date text."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlens.functions.parsing import parse_amount, parse_date_text, parse_int64

INTS = [("42", 42), (" 0042 ", 42), ("+7", 7), ("-3", -3), ("9223372036854775807", 2**63 - 1),
        ("9223372036854775808", None), ("999999999999999999999999", None), ("guest", None),
        ("N/A", None), ("12.7", None), ("12abc", None), ("", None), (None, None), ("1 2", None)]

AMOUNTS = [("10.10", "10.10"), (" 10.10 ", "10.10"), ("12.345", "12.35"), ("-0.005", "-0.01"),
           ("0.004", "0.00"), ("1e3", "1000.00"), ("1.2E-1", "0.12"), ("7", "7.00"),
           ("10,05", None), ("$10.35", None), ("NaN", None), ("Infinity", None), ("abc", None),
           ("n/a", None), ("", None), (None, None), ("1e400", None),
           ("1.004999999999999999999999", "1.00"), ("1.005", "1.01"), ("9999999999999999.99", "9999999999999999.99"),
           ("9999999999999999.995", None), ("-1.0049999999999999999999999e0", "-1.00")]

DATES = [("2024-03-05", "2024-03-05"), ("2024-03-05  ", "2024-03-05"),
         (" 2024-03-05", None), ("2024-03-05 10:30:00", "2024-03-05"),
         ("2024-03-05T10:30:00Z", "2024-03-05"), ("2024-03-05T10:30", "2024-03-05"),
         ("2024-03-05T10:30:00.123456", "2024-03-05"),
         ("2024-03-05T01:00:00+09:00", "2024-03-04"), ("2024-03-05T23:30:00-02:00", "2024-03-06"),
         ("2024-03-05T09:00:00+09:00", "2024-03-05"), ("2024/03/05", None), ("2024-3-5", None),
         ("2023-02-30", None), ("2024-02-29", "2024-02-29"), ("2023-02-29", None),
         ("0000-00-00", None), ("not-a-date", None), ("TBD", None), ("", None), (None, None),
         ("2024-03-05 24:00:00", None), ("2024-03-05 10:60:00", None),
         ("2024-03-05 10:30:00 10:30:00", None), ("2024-03-05   10:30:00", None),
         ("1970-01-01", "1970-01-01")]


def _run(spark, cases, fn, dtype):
    df = spark.createDataFrame([(a,) for a, _ in cases], "s string")
    return [r[0] for r in df.select(fn(F.col("s")).cast(dtype)).collect()]


def test_int64(spark):
    assert _run(spark, INTS, parse_int64, "bigint") == [e for _, e in INTS]


def test_amount(spark):
    got = _run(spark, AMOUNTS, parse_amount, "decimal(18,2)")
    assert got == [None if e is None else Decimal(e) for _, e in AMOUNTS]


@pytest.mark.parametrize("text,expected", DATES)
def test_date(spark, text, expected):
    got = _run(spark, [(text, expected)], parse_date_text, "date")[0]
    assert got == (None if expected is None else dt.date.fromisoformat(expected))
