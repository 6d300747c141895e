"""Turns a ``documents`` table into packed training sequences, stage by stage.

Each stage takes (spark, docs, data_dir) and returns what the next one works on.
doc_id tells documents apart: a row that is there twice is kept or dropped twice.
Columns of any name stay, and an empty table gives an empty one.  ``run`` writes every stage's result as Parquet and reads it back, so a lost
executor never sets the work back by more than a stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.lines import drop_shared_lines
from ledgerlens.llm.near_duplicates import group_near_duplicates
from ledgerlens.llm.packing import pack, token_pieces
from ledgerlens.llm.passages import remove_repeated_passages
from ledgerlens.llm.quality import keep_good
from ledgerlens.llm.texts import read_documents
from ledgerlens.session import scratch_dir

WINDOW_TOKENS = 2048


def _like(docs: DataFrame, changed: DataFrame) -> DataFrame:
    """The changed texts with the columns of ``docs``, and their length brought up to date."""
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return changed.select(docs.columns)


def quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, those with NULL or empty texts among them."""
    return keep_good(docs)


def lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop long lines that five documents or more share, save in the one with the largest doc_id.

    NULL texts become empty.
    """
    return _like(docs, drop_shared_lines(docs))


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near-duplicates.

    Documents without words are no duplicates of each other.
    """
    kept = group_near_duplicates(docs).where("kept").select(F.col("doc_id").alias("kept_id")).distinct()
    return docs.join(kept, F.col("doc_id").eqNullSafe(F.col("kept_id")), "left_semi")


def passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove passages of 13 words or more that a document with a smaller doc_id has; NULL texts stay NULL."""
    return _like(docs, remove_repeated_passages(docs))


def packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place all tokens in sequences of 2,048: a row per piece, with its ids.

    NULL and empty texts are a single end token; long texts are cut into several pieces.
    """
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack(token_pieces(docs, tokenizer, WINDOW_TOKENS), WINDOW_TOKENS)


STAGES = [("quality", quality), ("lines", lines), ("near_duplicates", near_duplicates),
          ("passages", passages), ("packing", packing)]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the folder's ``documents``."""
    docs = read_documents(spark, data_dir)
    for name, stage in STAGES:
        path = scratch_dir(spark, name)
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
