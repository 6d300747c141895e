"""The corpus jobs: each applies one operator to a whole ``documents`` table.

Every function takes a session and the folder that holds the tables, and
returns one row per document (packing: per piece).
"""

from __future__ import annotations

import os
import zlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from ..session import stage
from .benchmarks import mark_benchmark_words
from .encoding import decode, encode, read_ranks
from .fingerprints import compare_with_edits, count_near
from .language import identify_language
from .language_model import score_texts
from .lines import drop_shared_lines
from .near_duplicates import group_near_duplicates
from .packing import pack, token_pieces
from .passages import remove_repeated_passages
from .quality import judge_quality
from .runs import collapse_runs
from .texts import read_documents
from .token_counts import count_tokens
from .whitening import fit_whitening, identity_error, whiten

WINDOW_TOKENS = 2048


def tokenizer_file(name: str) -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(n_folds: int) -> Column:
    """A document's fold, 0 to ``n_folds`` - 1, by the checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % n_folds


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds 512 tokens."""
    return count_tokens(read_documents(spark, data_dir), tokenizer_file("byte_bpe_50k.json"))


def encoding_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of each document's token ids and of the bytes they decode to."""
    ranks = read_ranks(tokenizer_file("byte_bpe_50k.tiktoken"))
    return decode(encode(read_documents(spark, data_dir), ranks), ranks).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


@F.arrow_udf(LongType())
def ids_crc32(ids: pa.Array) -> pa.Array:
    """Checksum of each list's ids as little-endian 32-bit numbers."""
    starts, values = ids.offsets.to_pylist(), ids.values.to_numpy().astype("<i4", copy=False)
    return pa.array([zlib.crc32(values[a:b]) for a, b in zip(starts, starts[1:])], pa.int64())


def packed_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's pieces, with digests of their ids and their places in sequences of 2,048 tokens."""
    pieces = token_pieces(read_documents(spark, data_dir), tokenizer_file("byte_bpe_50k.json"), WINDOW_TOKENS)
    return pack(pieces, WINDOW_TOKENS).select(
        "doc_id", "start", "length", ids_crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of each document, and whether it is good enough."""
    return judge_quality(read_documents(spark, data_dir))


def shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines each document loses because others have them, and a digest of the rest."""
    return drop_shared_lines(read_documents(spark, data_dir)).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """log10 probabilities of each document under a word model of nine tenths of them."""
    return score_texts(read_documents(spark, data_dir), fold(10) != 0)


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, learned from three quarters of them."""
    held_out = (fold(4) == 2).alias("held_out")
    return identify_language(read_documents(spark, data_dir), fold(4) != 2).select(
        "doc_id", held_out, "lang_pred", "score")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    return group_near_duplicates(read_documents(spark, data_dir))


def text_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of each document and of an edited copy, and how alike they are.

    For every hundredth doc_id, ``n_near`` says how many documents lie within 3 bits.
    """
    compared = stage(compare_with_edits(read_documents(spark, data_dir)))
    return count_near(compared, F.col("doc_id") % 100 == 0)


def words_sha256() -> Column:
    """Digest of a text's words joined by one space."""
    return F.sha2(F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[ \t-\r]+", " ")), 256)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words each document loses because an earlier one has the passage, and a digest of the rest."""
    return remove_repeated_passages(read_documents(spark, data_dir)).select(
        "doc_id", "n_words", "n_removed", words_sha256().alias("kept_sha256"))


def run_report(documents: DataFrame) -> DataFrame:
    """Each document's periodic runs: how many, the longest, and digests of all and of the text without repeats.

    Of runs with the same length, the first to start and then the one with the
    least period counts as the longest.
    """
    longest = F.array_max(F.transform("runs", lambda run: F.struct(
        run["length"].alias("length"), (-run["start"]).alias("start"), (-run["period"]).alias("period"))))
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return (collapse_runs(documents.select("doc_id", "text")).withColumn("longest", longest)
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"),
                    "longest.length", (-F.col("longest.period")).alias("period"),
                    F.floor(1000 * F.col("longest.length") / -F.col("longest.period")).alias("exponent_milli"),
                    F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), words_sha256().alias("collapsed_sha256")))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document belong to passages of ten words of benchmark items, and of which."""
    benchmark = spark.read.parquet(f"{data_dir.rstrip('/')}/benchmark.parquet")
    return mark_benchmark_words(read_documents(spark, data_dir), benchmark).select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def whitening_report(vectors: DataFrame) -> DataFrame:
    """Each whole-number vector's whitened coordinates along up to 32 components, a row for each.

    ``deviation`` is the squared distance from the mean times n squared, which is a
    whole number (NULL beyond 64 bits).  ``explained`` is the component's share of all
    variance, and ``identity_error`` tells how far the covariance of all coordinates is from
    the identity.
    """
    fitted = fit_whitening(vectors)
    whitened = whiten(vectors, fitted)
    shares = F.array(*[F.lit(float(share)) for share in fitted.variances / (fitted.total_variance or 1)]).cast("array<double>")
    sums = F.array(*[F.lit(int(total)).cast("long") for total in fitted.sums]).cast("array<long>")
    distances = F.zip_with("embedding", sums, lambda x, total: F.lit(fitted.n) * x - total)
    deviation = F.aggregate(distances, F.lit(0).cast("long"), lambda total, x: F.try_add(total, F.try_multiply(x, x)))
    return (whitened.select("vec_id", deviation.alias("deviation"), F.posexplode("whitened").alias("position", "whitened"))
            .select("vec_id", (F.col("position") + 1).alias("component"), F.lit(fitted.n).cast("long").alias("n"), "deviation",
                    "whitened", F.get(shares, "position").alias("explained"), F.lit(identity_error(whitened)).alias("identity_error")))
