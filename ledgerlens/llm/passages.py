"""Removing passages of words that a document shares with an earlier one."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from .blocks import binaries, by_block, combine, cuts, deal, numbers
from .texts import BYTE_CODES, chunks, span_hashes, windows

LAST = np.iinfo(np.int64).max  # stands for a NULL doc_id
WORD = re.compile(rb"[^ \t-\r]+")


def window_lengths(size: int) -> list[int]:
    """Lengths that double up to ``size``, the first of them about 7 to 13 words."""
    lengths = [size]
    while lengths[0] > 13:
        lengths.insert(0, (lengths[0] + 1) // 2)
    return lengths


class Words:
    """The words of a block of documents as keys."""

    def __init__(self, table: pa.Table) -> None:
        keys, counts = [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)]
        for _, texts in chunks(table["text"]):
            starts, ends, first = texts.words()
            keys.append(span_hashes(BYTE_CODES[texts.data], starts, ends))
            counts.append(np.diff(first))
        self.keys, self.first = np.concatenate(keys), np.cumsum(np.concatenate(counts))
        doc_ids = table["doc_id"].to_numpy() if not table["doc_id"].null_count \
            else np.array([LAST if i is None else i for i in table["doc_id"].to_pylist()], np.int64)
        self.document = np.repeat(doc_ids, np.diff(self.first))

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Where windows of ``size`` words begin, and their keys."""
        begin = windows(self.first, size)
        return begin, span_hashes(self.keys, begin, begin + size)

    def anchors(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Where windows of ``size`` words begin, and the least key of a half-long window in each.

        Equal windows have equal anchors, and neighbours mostly share theirs.
        """
        half = (size + 1) // 2
        least = np.full(len(self.keys) + size, np.iinfo(np.uint64).max, np.uint64)
        begin, keys = self.windows(half)
        least[begin] = keys
        begin = windows(self.first, size)
        return begin, np.min([least[begin + i] for i in range(size - half + 1)], axis=0) \
            if len(begin) else np.zeros(0, np.uint64)


def lowest(keys: np.ndarray, document: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys with the lowest document of each, and which of them each key is."""
    known, which = np.unique(keys, return_inverse=True)
    low = np.full(len(known), LAST)
    np.minimum.at(low, which, document)
    return known, low, which


def contains(known: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which keys are among the sorted ``known`` ones."""
    if not len(known):
        return np.zeros(len(keys), bool)
    return known[np.minimum(np.searchsorted(known, keys), len(known) - 1)] == keys


def without_words(text: str, keep: np.ndarray) -> str:
    """Cut each run of words that aren't kept out of a text, with one space after it; the rest stays as it is."""
    data = text.encode()
    spans = [match.span() for match in WORD.finditer(data)]
    edges = np.flatnonzero(np.diff(np.concatenate([[True], keep, [True]])))
    parts, at = [], 0
    for first, end in zip(edges[::2].tolist(), edges[1::2].tolist()):
        parts.append(data[at:spans[first][0]])
        at = spans[end - 1][1]
        at += data[at:at + 1] == b" "
    return b"".join([*parts, data[at:]]).decode()


def remove_repeated_passages(documents: DataFrame, size: int = 13) -> DataFrame:
    """Remove every word in a window of ``size`` words that an earlier document holds.

    Earlier means a smaller doc_id.  The passages are cut out of ``text``, whose
    other words keep their line breaks and indentation; texts that lose no word
    stay as they are.  ``n_words`` (before) and ``n_removed`` are appended, and
    the other columns stay.

    Windows are looked for at doubling lengths.  The first level compares only
    the anchor of each window, half as long; what no two documents share goes no
    further.  A window is compared at the next length only if it begins and ends
    with a repeated one, until ``size`` is reached or no candidates are left.

    NULL and empty texts have no words.  Rows with the same doc_id are no
    earlier than each other; a NULL doc_id is later than all others.
    """
    columns = [name for name in documents.columns if name not in ("n_words", "n_removed")]
    others = [f"`{name}`" for name in columns if name != "text"]
    texts, n_blocks = deal(documents.select("doc_id", "text", F.struct(*others).alias("row")))
    lengths = window_lengths(size)

    def send(table: pa.Table, keys: np.ndarray, document: np.ndarray) -> pa.Table:
        known, low, which = lowest(keys, document)
        several = np.zeros(len(known), bool)
        several[which[document != low[which]]] = True
        buckets, (at,) = cuts(n_blocks, known)
        return pa.table({"_block": np.full(len(buckets), table["_block"][0].as_py(), np.int32), "_bucket": buckets,
                         **{name: binaries([values[a:b] for a, b in zip(at, at[1:])])
                            for name, values in (("keys", known), ("low", low), ("several", several))}})

    def repeated(table: pa.Table) -> dict[str, list[np.ndarray]]:
        """Of each block's keys, those that several documents hold, and whether another block has an earlier one."""
        keys, low, several = ([numbers(value, kind) for value in table[name]]
                              for name, kind in (("keys", "u8"), ("low", "i8"), ("several", "?")))
        sizes = np.cumsum([len(k) for k in keys])[:-1]
        _, first, which = lowest(np.concatenate(keys), np.concatenate(low))
        held = np.bincount(which) + np.bincount(which, np.concatenate(several)) > 1
        again = np.split(held[which], sizes)
        earlier = np.split(first[which] < np.concatenate(low), sizes)
        return {"keys": [k[a] for k, a in zip(keys, again)], "earlier": [e[a] for e, a in zip(earlier, again)]}

    def first_level(table: pa.Table) -> pa.Table:
        words = Words(table)
        begin, keys = words.anchors(lengths[0])
        return send(table, keys, words.document[begin])

    def next_level(length: int, before: int):
        def extend(table: pa.Table, answers: pa.Table) -> pa.Table:
            words, found = Words(table), by_block(answers, "keys", "u8")
            begin, keys = words.windows(length)
            if before:
                shorter = np.zeros(len(words.keys) + 1, bool)
                at, parts = words.windows(before)
                shorter[at] = contains(found, parts)
                candidate = shorter[begin] & shorter[begin + length - before]
            else:
                candidate = contains(found, words.anchors(length)[1])
            return send(table, keys[candidate], words.document[begin[candidate]])
        return extend

    def remove(table: pa.Table, answers: pa.Table) -> pa.Table:
        words = Words(table)
        found = by_block(answers, "keys", "u8")[by_block(answers, "earlier", "?")]
        begin, keys = words.windows(size)
        _, low, which = lowest(keys, words.document[begin])
        gone = begin[contains(found, keys) | (low[which] < words.document[begin])]
        edges = np.zeros(len(words.keys) + 1, np.int64)
        np.add.at(edges, gone, 1)
        np.add.at(edges, np.minimum(gone + size, len(words.keys)), -1)
        keep = np.cumsum(edges)[:-1] == 0
        n_words = np.diff(words.first)
        n_kept = np.diff(np.concatenate([[0], np.cumsum(keep)])[words.first])
        kept = [without_words(text.as_py(), keep[a:b]) if cut else text.as_py()
                for text, a, b, cut in zip(table["text"], words.first, words.first[1:], n_kept < n_words)]
        return pa.table({"row": table["row"], "text": pa.array(kept, pa.string()), "n_words": n_words, "n_removed": n_words - n_kept})

    sent_as = "_block int, _bucket int, keys binary, low binary, several binary"
    sent = texts.groupBy("_block").applyInArrow(first_level, sent_as)
    for before, length in zip([0, *lengths], lengths):
        answers = combine(sent, "keys binary, earlier binary", repeated)
        sent = texts.groupBy("_block").cogroup(answers.groupBy("_block")).applyInArrow(next_level(length, before), sent_as)
    answers = combine(sent, "keys binary, earlier binary", repeated)
    schema = StructType([texts.schema["row"], texts.schema["text"]] + StructType.fromDDL("n_words long, n_removed long").fields)
    return texts.groupBy("_block").cogroup(answers.groupBy("_block")).applyInArrow(remove, schema).select(
        *(F.col("text") if name == "text" else F.col(f"row.`{name}`") for name in columns), "n_words", "n_removed")
