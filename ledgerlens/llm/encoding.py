"""Byte-level byte-pair encoding of texts of any length, and decoding."""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .bpe import PRE_TOKEN, WHITE, byte_letters, read_tokenizer

CHUNK_CHARS = 1 << 14
OVERLAP_CHARS = 512
# A pre-token is certain if it ends this far from the end of its chunk: the
# pattern looks at most two characters ahead of what it takes.
LOOK_AHEAD = 2
# Text to encode at once.  A part ends before white space, into which no pre-token continues.
PART_CHARS = 1 << 16
PART = re.compile(rf"(?s).{{1,{PART_CHARS}}}[{WHITE}]*[^{WHITE}]*")


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks of a ``.tiktoken`` file."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


def ranks_of_tokenizer(path: str) -> tuple[dict[bytes, int], dict[str, int]]:
    """Token bytes and ids of a byte-level tokenizer's JSON file, and its special strings."""
    model = read_tokenizer(path)
    byte = {letter: b for b, letter in enumerate(byte_letters())}
    special = {token["content"]: token["id"] for token in model["added_tokens"]}
    vocabulary = {token: i for token, i in model["model"]["vocab"].items() if token not in special}
    merged = [vocabulary["".join(pair.split(" ") if isinstance(pair, str) else pair)]
              for pair in model["model"]["merges"]]
    if any(a >= b for a, b in zip(merged, merged[1:])):
        raise ValueError(f"{path}: token ids don't follow the order of merges")
    return {bytes(byte[letter] for letter in token): i for token, i in vocabulary.items()}, special


class Encoder:
    """Gives texts their token ids, as little-endian 32-bit numbers."""

    def __init__(self, ranks: dict[bytes, int], special: dict[str, int] | None = None) -> None:
        self.pieces = tiktoken.Encoding("pieces", pat_str=PRE_TOKEN.pattern, mergeable_ranks=ranks,
                                        special_tokens={})
        self.ranks = ranks
        self.special = {text: np.array([i], "<i4").tobytes() for text, i in (special or {}).items()}
        self.split = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")") \
            if special else None

    @cached_property
    def whole(self) -> tiktoken.Encoding:
        """Encodes a pre-token as it is."""
        return tiktoken.Encoding("whole", pat_str="(?s).+", mergeable_ranks=self.ranks, special_tokens={})

    def encode_part(self, part: str) -> list[int]:
        if len(part) <= 2 * PART_CHARS:
            return self.pieces.encode_ordinary(part)
        # The library's own splitting fails on a million spaces in a row.
        return [i for piece in PRE_TOKEN.findall(part) for i in self.whole.encode_ordinary(piece)]

    def encode_ordinary(self, text: str) -> bytes:
        return b"".join(np.array(self.encode_part(part), "<i4").tobytes() for part in PART.findall(text))

    def encode(self, text: str) -> bytes:
        if self.split is None:
            return self.encode_ordinary(text)
        return b"".join(self.special.get(part) or self.encode_ordinary(part) for part in self.split.split(text))


@lru_cache(1)
def shared_encoder(model: Broadcast) -> Encoder:
    """The encoder for a broadcast vocabulary, kept for a worker's next tasks."""
    return Encoder(*model.value)


def id_lists(encoded: list[bytes]) -> pa.Array:
    """An Arrow column of id lists."""
    offsets = np.cumsum([0, *(len(ids) // 4 for ids in encoded)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(encoded), "<i4")))


def _encode_rows(texts: DataFrame, ranks) -> DataFrame:
    """Replace ``text`` by ``ids``; the other columns stay."""
    others = [name for name in texts.columns if name != "text"]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(ranks)
        for batch in batches:
            ids = [encoder.encode(text.as_py() or "") for text in batch["text"]]
            yield pa.record_batch([*(batch[name] for name in others), id_lists(ids)], [*others, "ids"])

    kept = ", ".join(f"{name} {texts.schema[name].dataType.simpleString()}" for name in others)
    return texts.mapInArrow(encode, f"{kept}, ids array<int>")


def _boundaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-tokenise each chunk by itself; give the boundaries within both overlaps."""
    for batch in batches:
        heads, tails = [], []
        for chunk, is_last, size in zip(batch["chunk"].to_pylist(), batch["is_last"].to_pylist(),
                                        batch["size"].to_pylist()):
            ends = [match.end() for match in PRE_TOKEN.finditer(chunk)]
            sure = len(chunk) if is_last else len(chunk) - LOOK_AHEAD - 1
            heads.append([0, *(end for end in ends if end <= min(sure, len(chunk) - 1, OVERLAP_CHARS))])
            tails.append([end - size for end in ends if size <= end <= sure])
        yield pa.record_batch([batch["row"], batch["doc_id"], batch["k"], batch["size"], batch["chunk"],
                               pa.array(heads, pa.list_(pa.int32())), pa.array(tails, pa.list_(pa.int32()))],
                              ["row", "doc_id", "k", "size", "chunk", "heads", "tails"])


def stitched_pieces(texts: DataFrame, chunk_chars: int = CHUNK_CHARS) -> DataFrame:
    """Cut long texts where pre-tokens end: (row, doc_id, piece, text), pieces numbered in order.

    Chunks overlap by 512 characters and are pre-tokenised in parallel, each as
    if the text began there.  Two neighbours have resynchronised at the first
    boundary that both see in their overlap, and the text is cut there.  If they
    see none (one pre-token fills the overlap), the rest of the text stays whole.
    """
    size = F.lit(chunk_chars)
    last = F.greatest(F.lit(0), F.floor((F.char_length("text") - 1) / size)).cast("int")
    chunks = (texts.select("row", "doc_id", "text", last.alias("last"), F.explode(F.sequence(F.lit(0), last)).alias("k"))
              .select("row", "doc_id", "k", size.alias("size"), (F.col("k") == F.col("last")).alias("is_last"),
                      F.substring("text", F.col("k") * size + 1, size + OVERLAP_CHARS).alias("chunk"))
              .repartition("row", "k"))
    seen = chunks.mapInArrow(_boundaries, "row long, doc_id long, k int, size int, chunk string, "
                                          "heads array<int>, tails array<int>")
    in_text = Window.partitionBy("row").orderBy("k")
    so_far = in_text.rowsBetween(Window.unboundedPreceding, -1)
    cut = F.array_min(F.array_intersect("tails", F.lead("heads").over(in_text)))
    parts = (seen.withColumn("cut", cut)
             .withColumn("whole", F.coalesce(F.max(F.col("cut").isNull()).over(so_far), F.lit(False)))
             .withColumn("cut", F.when(~F.col("whole"), F.col("cut")))
             .withColumn("start", F.coalesce(F.lag("cut").over(in_text), F.lit(0)))
             .withColumn("piece", F.count("cut").over(so_far)))
    end = F.col("size") + F.coalesce("cut", F.lit(0))
    part = F.substring("chunk", F.col("start") + 1, end - F.col("start"))
    return (parts.groupBy("row", "doc_id", "piece").agg(F.array_sort(F.collect_list(F.struct("k", part.alias("part")))).alias("parts"))
            .select("row", "doc_id", "piece", F.concat_ws("", "parts.part").alias("text")))


def encode(documents: DataFrame, ranks: dict[bytes, int], chunk_chars: int = CHUNK_CHARS) -> DataFrame:
    """Token ids of whole texts: (doc_id, ids).

    ``ranks`` (one entry a token, whatever the corpus) goes to all executors.
    Texts up to ``chunk_chars`` characters are one chunk.  Longer ones are cut
    by ``stitched_pieces``, so that one text is encoded by several tasks, and
    the ids of its pieces are joined in order.

    NULL and empty texts have no ids.  Repeated rows each keep their own row.
    """
    spark = documents.sparkSession
    shared = spark.sparkContext.broadcast((ranks,))
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    is_long = F.char_length("text") > chunk_chars
    short = _encode_rows(texts.where(~is_long), shared)
    pieces = stitched_pieces(texts.where(is_long).withColumn("row", F.monotonically_increasing_id()), chunk_chars)
    joined = (_encode_rows(pieces, shared).groupBy("row", "doc_id")
              .agg(F.array_sort(F.collect_list(F.struct("piece", "ids"))).alias("pieces"))
              .select("doc_id", F.flatten("pieces.ids").alias("ids")))
    return short.unionByName(joined)


def decode(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Append ``decoded``, the joined raw bytes of the tokens in ``ids``.

    No ids give no bytes; an id without a token is an error.
    """
    shared = encoded.sparkSession.sparkContext.broadcast({rank: token for token, rank in ranks.items()})
    others = encoded.columns

    def decode_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = shared.value.__getitem__
        for batch in batches:
            column = batch["ids"]
            starts, ids = column.offsets.to_pylist(), column.values.to_numpy()
            decoded = [b"".join(map(token, ids[a:b].tolist())) for a, b in zip(starts, starts[1:])]
            yield pa.record_batch([*batch.columns, pa.array(decoded, pa.binary())], [*others, "decoded"])

    kept = ", ".join(f"{name} {encoded.schema[name].dataType.simpleString()}" for name in others)
    return encoded.mapInArrow(decode_rows, f"{kept}, decoded binary")
