"""Core rule set: cleaned lines, outlier fences and the enriched line table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import calendar as cal
from ..functions import labels
from ..operators import cleaning, history, quartiles
from ..session import store

ENRICHED_COLUMNS = (
    "transaction_id", "user_id", "country", "transaction_date", "amount", "payment_method",
    "year", "month", "year_month", "day_of_month", "weekday_name", "weekday_num_mon_start",
    "first_purchase_date", "cohort_month", "order_sequence", "user_type",
    "prev_purchase_date", "days_since_last_purchase", "order_value_bucket",
    "low_value_flag", "high_value_flag")


def standardized_lines(raw: DataFrame) -> DataFrame:
    return cleaning.standardize_numeric_ids(raw)


def dedup_lines(raw: DataFrame) -> DataFrame:
    return cleaning.dedup_exact(standardized_lines(raw))


def valid_lines(raw: DataFrame) -> DataFrame:
    return cleaning.core_valid_lines(raw)


def amount_quartiles(raw: DataFrame) -> DataFrame:
    return quartiles.quartiles_lower(valid_lines(raw))


def outlier_flags(raw: DataFrame) -> DataFrame:
    valid = store(valid_lines(raw), "valid-lines")
    return quartiles.iqr_flag_outliers(valid, quartiles.quartiles_lower(valid))


def clean_lines(raw: DataFrame) -> DataFrame:
    """Valid lines inside the two-sided fence computed over all of them."""
    valid = store(valid_lines(raw), "valid-lines")
    return quartiles.iqr_filter_two_sided(valid, quartiles.quartiles_lower(valid))


def label_lines(lines: DataFrame) -> DataFrame:
    """Append what a line's own date and amount tell: calendar parts, weekday and value bucket."""
    d = F.col("transaction_date")
    parts = cal.calendar_parts(d)
    return lines.select(
        "*", *[c.alias(n) for n, c in parts.items()],
        cal.weekday_name(d).alias("weekday_name"),
        cal.weekday_num_mon_start(d).alias("weekday_num_mon_start"),
        labels.value_bucket(F.col("amount")).alias("order_value_bucket"),
        labels.low_value_flag(F.col("amount")).alias("low_value_flag"),
        labels.high_value_flag(F.col("amount")).alias("high_value_flag"))


def enrich_lines(lines: DataFrame) -> DataFrame:
    """Labelled lines with each user's line-level history, in table order."""
    return label_lines(history.line_history(lines)).select(*ENRICHED_COLUMNS)


def transactions_enriched(raw: DataFrame) -> DataFrame:
    return enrich_lines(clean_lines(raw))
