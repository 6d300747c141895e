"""Token counts of texts, found by byte-pair merging without naming any token."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .bpe import PRE_TOKEN, Remembered, byte_letters, merge, read_tokenizer, units


class TokenCounter:
    """Counts the tokens that a byte-level byte-pair vocabulary gives a text."""

    def __init__(self, merges: list[list[str]], special: list[str]) -> None:
        self.ranks = {(left, right): rank for rank, (left, right) in enumerate(merges)}
        self.letters = byte_letters()
        self.special = re.compile("|".join(map(re.escape, sorted(special, key=len, reverse=True)))) \
            if special else None
        self.pre_tokens = Remembered(self.count_pre_token, 500_000)
        self.units = Remembered(self.count_unit, 1_000_000)

    def count_pre_token(self, pre_token: str) -> int:
        symbols = [self.letters[b] for b in pre_token.encode()]
        return len(symbols) - merge(symbols, self.ranks)

    def count_unit(self, unit: str) -> int:
        return sum(map(self.pre_tokens.__getitem__, PRE_TOKEN.findall(unit)))

    def count(self, text: str) -> int:
        """Tokens of the text; each special string in it is one token."""
        parts = self.special.split(text) if self.special else [text]
        return len(parts) - 1 + sum(sum(map(self.units.__getitem__, units(part))) for part in parts)


def count_tokens(documents: DataFrame, tokenizer: str, limit: int = 512) -> DataFrame:
    """Per document its UTF-8 bytes, its tokens, and whether these exceed ``limit``.

    ``tokenizer`` is the JSON file of a byte-level byte-pair tokenizer.  Its
    merge list (tens of thousands of pairs, whatever the corpus) goes to all
    executors.  Each pre-token starts as one symbol a byte, the adjacent pair of
    lowest rank merges again and again, and the tokens are what is left: initial
    symbols minus merges.

    NULL and empty texts have 0 tokens.  Rows, repeated ones too, are counted
    each on its own; other columns than ``doc_id`` and ``text`` are not read.
    """
    model = read_tokenizer(tokenizer)
    merges = [pair.split(" ") if isinstance(pair, str) else pair for pair in model["model"]["merges"]]
    shared = documents.sparkSession.sparkContext.broadcast(
        (merges, [token["content"] for token in model["added_tokens"]]))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(*shared.value)
        for batch in batches:
            counts = [counter.count(text) if (text := value.as_py()) else 0 for value in batch["text"]]
            yield pa.record_batch([batch["doc_id"], batch["n_bytes"], pa.array(counts, pa.int64())],
                                  ["doc_id", "n_bytes", "n_tokens"])

    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    return documents.select("doc_id", size, "text").mapInArrow(
        count, "doc_id long, n_bytes long, n_tokens long").withColumn("over_limit", F.col("n_tokens") > limit)
