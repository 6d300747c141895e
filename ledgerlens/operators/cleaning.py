"""Standardisation, de-duplication and validity filters for raw lines.

Two rule sets exist side by side:

* core rules trim text, type ids as 64-bit integers, de-duplicate on the date
  *text* (so a repeat with a clock time survives) and drop only unparseable
  or placeholder dates;
* mart rules keep ids and text exactly as given, parse the date before
  de-duplicating (so a repeat with a clock time collapses) and drop all dates
  before a floor.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.parsing import parse_amount, parse_date_text, parse_int64

CORE_STANDARD_COLUMNS = ("transaction_id", "user_id", "country", "transaction_date_raw",
                         "amount", "payment_method")
LINE_COLUMNS = ("transaction_id", "user_id", "country", "transaction_date", "amount",
                "payment_method")
# The placeholder date written by the shop front when no date was known.
PLACEHOLDER_DATE = "1970-01-01"
# Mart lines start on this date; anything earlier predates the shop's data.
MART_DATE_FLOOR = "2020-01-01"


def standardize_numeric_ids(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Core typing: integer ids, trimmed text, decimal amount, date as trimmed text.

    ``keep`` names raw columns (such as ``ingested_at``) carried along unchanged.
    """
    return raw.select(
        parse_int64(F.col("transaction_id")).alias("transaction_id"),
        parse_int64(F.col("user_id")).alias("user_id"),
        F.trim("country").alias("country"),
        F.trim("transaction_date").alias("transaction_date_raw"),
        parse_amount(F.col("amount")).alias("amount"),
        F.trim("payment_method").alias("payment_method"),
        *keep,
    )


def standardize_text_ids(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Mart typing: text kept as given, date parsed untrimmed, decimal amount."""
    return raw.select(
        F.col("transaction_id").cast("string").alias("transaction_id"),
        F.col("user_id").cast("string").alias("user_id"),
        F.col("country").cast("string").alias("country"),
        parse_date_text(F.col("transaction_date")).alias("transaction_date"),
        parse_amount(F.col("amount")).alias("amount"),
        F.col("payment_method").cast("string").alias("payment_method"),
        *keep,
    )


def dedup_exact(lines: DataFrame) -> DataFrame:
    """One copy of each row, comparing every column with NULL equal to NULL."""
    return lines.distinct()


def dedup_by_key(lines: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """One row per key (all columns by default)."""
    return lines.dropDuplicates(keys) if keys else lines.distinct()


def filter_valid_dates(lines: DataFrame, placeholder: str = PLACEHOLDER_DATE) -> DataFrame:
    """Parse ``transaction_date_raw`` and drop unparseable and placeholder dates."""
    d = parse_date_text(F.col("transaction_date_raw"))
    cols = [c if c != "transaction_date_raw" else d.alias("transaction_date")
            for c in lines.columns]
    parsed = lines.select(*cols)
    return parsed.where(F.col("transaction_date").isNotNull()
                        & (F.col("transaction_date") != F.lit(dt.date.fromisoformat(placeholder))))


def filter_date_floor(lines: DataFrame, floor: str = MART_DATE_FLOOR) -> DataFrame:
    """Keep dates on or after ``floor``; NULL dates are dropped."""
    return lines.where(F.col("transaction_date") >= F.lit(dt.date.fromisoformat(floor)))


def filter_positive_amounts(lines: DataFrame) -> DataFrame:
    """Drop zero, negative and NULL amounts; refunds are not netted."""
    return lines.where(F.col("amount") > 0)


def core_valid_lines(raw: DataFrame) -> DataFrame:
    """Core standardisation, exact de-duplication, date and amount rules."""
    std = standardize_numeric_ids(raw)
    return filter_positive_amounts(filter_valid_dates(dedup_exact(std)))


def mart_valid_lines(raw: DataFrame) -> DataFrame:
    """Mart standardisation, de-duplication after date parsing, date floor, amounts."""
    std = standardize_text_ids(raw)
    return filter_positive_amounts(filter_date_floor(dedup_exact(std)))
