"""Readers of the input tables.

``purchase_lines`` holds raw purchase lines exactly as landed: six business
columns as text plus the landing file and time.  ``market_list`` and
``dashboard_views`` are small reference tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

BUSINESS_COLUMNS = ("transaction_id", "user_id", "country", "transaction_date",
                    "amount", "payment_method")

RAW_LINE_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType(), True) for c in BUSINESS_COLUMNS]
    + [T.StructField("source_file", T.StringType(), True),
       T.StructField("ingested_at", T.TimestampNTZType(), True)])


# Never present in landed text: lets the reader tell NULL from empty text.
NULL_MARKER = "\u0000"

# Quotes inside quoted text are doubled and text may span lines; an unquoted
# empty field is NULL, a quoted one is empty text.
CSV_OPTIONS = {"header": True, "nullValue": NULL_MARKER, "escape": '"', "multiLine": True,
               "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def scan_transactions(spark: SparkSession, source: str, fmt: str = "parquet", multi_line: bool = True) -> DataFrame:
    """Raw purchase lines from a table name, a Parquet path or a CSV folder.

    CSV is read with a header and an all-text schema so that no value is
    altered before the cleaning rules see it.  Where no quoted text spans lines, pass
    ``multi_line=False``: several tasks can then read a file, however large.
    """
    if fmt == "table":
        return spark.table(source)
    if fmt == "csv":
        text_schema = T.StructType(
            [T.StructField(c, T.StringType(), True) for c in BUSINESS_COLUMNS])
        return (spark.read.schema(text_schema)
                .options(**CSV_OPTIONS | {"multiLine": multi_line}).csv(source))
    return spark.read.parquet(source)


def read_purchase_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "purchase_lines")


def read_market_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "market_list")


def read_dashboard_views(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "dashboard_views")
