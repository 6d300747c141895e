"""Reading and vectorised splitting of text columns.

The functions here see texts as UTF-8 bytes in numpy arrays, many documents at
once, so that word splitting and hashing cost a few nanoseconds a byte.  White
space is the ASCII set (space, tab, line feed, vertical tab, form feed,
carriage return); every other character belongs to a word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Bytes of text handled at once; one longer text is handled alone.
CHUNK_BYTES = 1 << 20

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[32, 9, 10, 11, 12, 13]] = True

# Bytes that don't begin a character.
IS_CONTINUATION = (np.arange(256) & 0xC0) == 0x80

# Random odd numbers that give every byte value its own 64-bit code; the second
# table gives A-Z the codes of a-z.
BYTE_CODES = np.random.default_rng(20240229).integers(1, 2**63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
FOLDED_CODES = BYTE_CODES.copy()
FOLDED_CODES[ord("A"):ord("Z") + 1] = BYTE_CODES[ord("a"):ord("z") + 1]

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 2**64)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``documents`` table of a data folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")


def unused(name: str, columns: list[str]) -> str:
    """The name, with underscores added until no column has it."""
    taken = {column.lower() for column in columns}
    while name.lower() in taken:
        name += "_"
    return name


def text_bytes(documents: DataFrame) -> int:
    """UTF-8 bytes in the ``text`` column."""
    return documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0


class Texts:
    """Consecutive documents: their bytes, and where each begins (plus the end)."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray) -> None:
        self.data, self.offsets = data, offsets

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def sums(self, per_byte: np.ndarray) -> np.ndarray:
        """Per document, the sum of a per-byte array."""
        total = np.concatenate([[0], np.cumsum(per_byte, dtype=np.int64)])
        return total[self.offsets[1:]] - total[self.offsets[:-1]]

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end of each word, and each document's first word (plus the end)."""
        n = len(self.data)
        solid = ~IS_SPACE[self.data]
        inner = self.offsets[(self.offsets > 0) & (self.offsets < n)]
        joined = solid[1:] & solid[:-1]
        joined[inner - 1] = False
        starts, ends = solid.copy(), solid
        starts[1:] &= ~joined
        ends[:-1] &= ~joined
        starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
        return starts, ends, np.searchsorted(starts, self.offsets)


def chunks(column: pa.Array | pa.ChunkedArray) -> Iterator[tuple[int, Texts]]:
    """The column's texts in runs of about ``CHUNK_BYTES``, each with its first row.

    NULL counts as empty text.
    """
    row = 0
    for part in column.chunks if isinstance(column, pa.ChunkedArray) else [column]:
        part = pc.fill_null(part, "").cast(pa.large_string())
        _, offsets, data = part.buffers()
        offsets = np.frombuffer(offsets, np.int64)[part.offset:part.offset + len(part) + 1] \
            if len(part) else np.zeros(1, np.int64)
        data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
        first = 0
        while first < len(part):
            last = int(np.searchsorted(offsets, offsets[first] + CHUNK_BYTES, "right")) - 1
            last = min(max(last, first + 1), len(part))
            yield row + first, Texts(data[offsets[first]:offsets[last]],
                                     offsets[first:last + 1] - offsets[first])
            first = last
        row += len(part)


@lru_cache(1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    out = []
    for base in (_BASE, _INVERSE):
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        out.append(np.multiply.accumulate(steps))
    return out[0], out[1]


def mixed(keys: np.ndarray) -> np.ndarray:
    """Spread 64-bit keys so that every bit of the result depends on all of the input."""
    keys = (keys ^ (keys >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    keys = (keys ^ (keys >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return keys ^ (keys >> np.uint64(32))


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of ``values[start:end]``; equal spans have equal hashes.

    One running polynomial sum serves all spans, so that the cost does not
    depend on how long they are or how much they overlap.
    """
    size = 1 << max(20, int(len(values) + 1).bit_length())
    powers, inverses = _powers(size)
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers[:len(values)], out=total[1:])
    return mixed((total[ends] - total[starts]) * inverses[starts] + (ends - starts).astype(np.uint64))


def windows(first_word: np.ndarray, size: int) -> np.ndarray:
    """Word positions at which a window of ``size`` words fits in its document."""
    n_words = np.diff(first_word)
    fits = np.maximum(n_words - size + 1, 0)
    begin = np.cumsum(fits) - fits
    return np.arange(fits.sum()) + np.repeat(first_word[:-1] - begin, fits)
