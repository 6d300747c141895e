"""Dropping lines that many documents share."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import stage
from .texts import BYTE_CODES, FOLDED_CODES, IS_CONTINUATION, Texts, chunks, span_hashes, unused

SECOND_CODES = np.random.default_rng(11).permuted(BYTE_CODES)
SECOND_CODES[ord("A"):ord("Z") + 1] = SECOND_CODES[ord("a"):ord("z") + 1]


def line_keys(texts: Texts, min_chars: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Document, position and 128-bit key of each line of at least ``min_chars`` characters.

    Lines are equal if they are so without ASCII white space at either end and
    with A-Z in lower case, which is also how their characters are counted.
    """
    starts, ends, first = texts.words()
    breaks = np.concatenate([[0], np.cumsum(texts.data == ord("\n"))])
    document = np.repeat(np.arange(len(texts)), np.diff(first))
    position = breaks[starts] - breaks[texts.offsets[document]]
    opens = np.ones(len(starts), bool)  # words that begin a line
    opens[1:] = (position[1:] != position[:-1]) | (document[1:] != document[:-1])
    begin, end = starts[opens], ends[np.roll(opens, -1)] if len(starts) else ends
    chars = np.concatenate([[0], np.cumsum(~IS_CONTINUATION[texts.data])])
    long = chars[end] - chars[begin] >= min_chars
    begin, end = begin[long], end[long]
    return (document[opens][long], position[opens][long], span_hashes(FOLDED_CODES[texts.data], begin, end),
            span_hashes(SECOND_CODES[texts.data], begin, end))


def drop_shared_lines(documents: DataFrame, min_chars: int = 40, min_documents: int = 5) -> DataFrame:
    """Drop lines found in at least ``min_documents`` documents, save in the largest doc_id.

    Lines end at ``\\n``.  Only lines (see ``line_keys``) of at least ``min_chars``
    characters count.  ``text`` becomes the other lines in their order, and
    ``n_lines`` (before) and ``n_dropped`` are appended; other columns stay.

    Lines are exploded and counted by a 128-bit hash of their key, so a line that
    a third of all documents hold is one row from each task.  The positions to
    drop then go back to the documents.

    NULL and empty texts are one empty line.  Rows with the same doc_id count
    as one document; each keeps its own row.  A NULL doc_id counts as no
    document and never keeps a shared line.
    """
    documents = documents.drop("n_lines", "n_dropped")
    columns = documents.columns
    text = F.coalesce("text", F.lit(""))

    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in chunks(batch["text"]):
                document, position, low, high = line_keys(texts, min_chars)
                at = pa.array(document + row)
                yield pa.record_batch([batch["doc_id"].take(at), batch["text_id"].take(at), pa.array(position, pa.int32()),
                                       pa.array(low.view(np.int64)), pa.array(high.view(np.int64))],
                                      ["doc_id", "text_id", "position", "low", "high"])

    keys = stage(documents.select("doc_id", F.xxhash64(text).alias("text_id"), "text").mapInArrow(
        explode, "doc_id long, text_id long, position int, low long, high long"))
    shared = stage(keys.groupBy("low", "high")
                   .agg(F.count_distinct("doc_id").alias("n"), F.max("doc_id").alias("keeper"))
                   .where(F.col("n") >= min_documents).drop("n"))
    doc, digest, dropped, lines = (unused(name, columns) for name in ("doc", "digest", "dropped", "lines"))
    drops = (keys.join(shared, ["low", "high"]).where(~F.col("doc_id").eqNullSafe(F.col("keeper")))
             .groupBy(F.col("doc_id").alias(doc), F.col("text_id").alias(digest))
             .agg(F.collect_set("position").alias(dropped)))
    n_lines = F.char_length(text) - F.char_length(F.replace(text, F.lit("\n"), F.lit(""))) + 1
    kept = F.array_except(F.sequence(F.lit(0), F.col("n_lines").cast("int") - 1), dropped)
    return (documents.join(drops, F.col("doc_id").eqNullSafe(F.col(doc)) & (F.xxhash64(text) == F.col(digest)), "left")
            .withColumns({"n_lines": n_lines.cast("long"), "n_dropped": F.coalesce(F.size(dropped), F.lit(0)).cast("long"),
                          lines: F.when(F.col(dropped).isNotNull(), F.split(text, "\n"))})
            .withColumn("text", F.when(F.col(dropped).isNull(), text).otherwise(
                F.array_join(F.transform(kept, lambda i: F.get(lines, i)), "\n")))
            .select(*(f"`{name}`" for name in columns), "n_lines", "n_dropped"))
