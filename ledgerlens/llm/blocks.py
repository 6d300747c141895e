"""Corpus-wide facts about hashed keys (words, n-grams, windows), without a row for each key.

Documents are dealt into blocks of a few megabytes.  A block sends each of its
distinct keys once, however often it holds it, in arrays sorted by key and cut
into buckets of the key space; a bucket combines what the blocks sent and
answers each of them.  So a key that is everywhere costs one number a block,
and every task holds one block or one bucket.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .texts import text_bytes

BLOCK_BYTES = 8 << 20


def deal(documents: DataFrame, block_bytes: int = BLOCK_BYTES) -> tuple[DataFrame, int]:
    """The documents with a ``_block`` number, and how many blocks there are.

    The document's id and text choose its block, so a repeated id is spread.
    """
    n_blocks = max(1, -(-text_bytes(documents) // block_bytes))
    return documents.withColumn("_block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(n_blocks)).cast("int")), n_blocks


def bucket_width(n_buckets: int) -> int:
    """How much of the key space a bucket takes; keys that differ in their last 20 bits only share a bucket."""
    return 2**64 // n_buckets - 1 >> 20 << 20


def cuts(n_buckets: int, *sorted_keys: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """The buckets of the key space that hold any of the keys, and where each begins in every array (plus the end).

    A block writes no row for a bucket it has no key of, so the rows never
    outnumber the keys, however many blocks and buckets there are.
    """
    width = np.uint64(bucket_width(n_buckets))
    buckets = [np.minimum(keys // width, np.uint64(n_buckets - 1)).astype(np.int32) for keys in sorted_keys]
    held = np.unique(np.concatenate(buckets))
    return held, [np.append(np.searchsorted(of_keys, held), len(of_keys)) for of_keys in buckets]


def packed_counts(counts: np.ndarray) -> np.ndarray:
    """Counts as bytes: how many, a byte for each, and those from 255 on again in 64 bits."""
    counts = counts.astype("<i8")
    return np.concatenate([np.array([len(counts)], "<i8").view("u1"), np.minimum(counts, 255).astype("u1"),
                           counts[counts >= 255].view("u1")])


def unpacked_counts(value: pa.Scalar) -> np.ndarray:
    """The counts that ``packed_counts`` has made a binary value of."""
    data = numbers(value, "u1")
    n = int(data[:8].view("<i8")[0])
    counts = data[8:8 + n].astype(np.int64)
    counts[counts == 255] = np.frombuffer(data[8 + n:].tobytes(), "<i8")
    return counts


def numbers(value: pa.Scalar, kind: str) -> np.ndarray:
    """The numbers in a binary value."""
    return np.frombuffer(value.as_buffer(), kind) if value.is_valid else np.zeros(0, kind)


def binaries(arrays: list[np.ndarray]) -> pa.Array:
    return pa.array([array.tobytes() for array in arrays], pa.binary())


def by_block(table: pa.Table, column: str, kind: str | None = None) -> np.ndarray:
    """A block's answers from all buckets, in the order of its keys; without a ``kind`` they are packed counts."""
    table = table.sort_by("_bucket")
    parts = [numbers(value, kind) if kind else unpacked_counts(value) for value in table[column]]
    return np.concatenate([np.zeros(0, kind or np.int64), *parts])


def combine(sent: DataFrame, columns: str, merge: Callable[[pa.Table], dict[str, list[np.ndarray]]]) -> DataFrame:
    """Let each bucket answer its blocks: ``merge`` gives columns with an array for each row sent."""
    def answer(table: pa.Table) -> pa.Table:
        found = merge(table)
        return pa.table([table["_block"], table["_bucket"], *map(binaries, found.values())],
                        ["_block", "_bucket", *found])

    return sent.groupBy("_bucket").applyInArrow(answer, f"_block int, _bucket int, {columns}")
