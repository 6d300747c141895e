"""Quality rules for documents, applied as a short-circuit cascade."""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .texts import BYTE_CODES, IS_CONTINUATION, IS_SPACE, Texts, chunks, mixed, span_hashes, windows

SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True
UPPER = np.zeros(256, bool)
UPPER[ord("A"):ord("Z") + 1] = True

# Documents that the costs and selectivities are estimated on, and the longest of them in bytes.
SAMPLE_ROWS, SAMPLE_BYTES = 500, 1 << 16


def _per_document(first: np.ndarray, flags: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return total[first[1:]] - total[first[:-1]]


def word_counts(texts: Texts) -> np.ndarray:
    return np.diff(texts.words()[2])


def word_chars(texts: Texts) -> np.ndarray:
    """Code points within words."""
    return texts.sums(~IS_SPACE[texts.data] & ~IS_CONTINUATION[texts.data])


def symbol_counts(texts: Texts) -> np.ndarray:
    return texts.sums(SYMBOLS[texts.data])


def repeated_keys(keys: np.ndarray, document: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys occur again in their document, and which have occurred before in it."""
    order = np.argsort(mixed(keys + document.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), kind="stable")
    same = (keys[order][1:] == keys[order][:-1]) & (document[order][1:] == document[order][:-1])
    again, before = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    again[order[:-1]] = same
    before[order[1:]] = same
    return again, before


def duplicate_lines(texts: Texts) -> np.ndarray:
    """Lines with a word that equal an earlier line of their document."""
    ends = np.flatnonzero(texts.data == ord("\n"))
    starts = np.union1d(ends + 1, texts.offsets[:-1][texts.offsets[:-1] < len(texts.data)])
    starts = starts[starts < len(texts.data)]
    stops = np.minimum(np.append(starts[1:], len(texts.data)), len(texts.data))
    stops = stops - (texts.data[stops - 1] == ord("\n"))
    total = np.concatenate([[0], np.cumsum(~IS_SPACE[texts.data])])
    solid = total[stops] > total[starts]
    starts, stops = starts[solid], stops[solid]
    document = np.searchsorted(texts.offsets, starts, "right") - 1
    _, before = repeated_keys(span_hashes(BYTE_CODES[texts.data], starts, stops), document)
    return np.bincount(document[before], minlength=len(texts))


def repeated_words(texts: Texts, size: int = 8) -> np.ndarray:
    """Words within a window of ``size`` words that its document holds twice or more."""
    starts, ends, first = texts.words()
    begin = windows(first, size)
    words = span_hashes(BYTE_CODES[texts.data], starts, ends)
    again, before = repeated_keys(span_hashes(words, begin, begin + size),
                                  np.searchsorted(first, begin, "right") - 1)
    edges = np.zeros(len(starts) + 1, np.int64)
    found = begin[again | before]
    np.add.at(edges, found, 1)
    np.add.at(edges, found + size, -1)
    return _per_document(first, np.cumsum(edges)[:-1] > 0)


class Rule(NamedTuple):
    """A reason to reject documents; ``rejects`` judges many at once."""

    name: str
    rejects: Callable[[Texts], np.ndarray]


RULES = (
    Rule("few_words", lambda texts: word_counts(texts) < 20),
    Rule("repeated_words", lambda texts: 100 * repeated_words(texts) > 30 * word_counts(texts)),
    Rule("symbols", lambda texts: 10 * symbol_counts(texts) > word_counts(texts)),
    Rule("duplicate_lines", lambda texts: 2 * duplicate_lines(texts) > 1 + texts.sums(texts.data == ord("\n"))),
    Rule("capitals", lambda texts: 100 * texts.sums(UPPER[texts.data]) > 30 * word_chars(texts)),
)


def cheapest_order(sample: list[str], rules: tuple[Rule, ...]) -> tuple[Rule, ...]:
    """The rules by documents rejected per second of work on the sample, most first."""
    def gain(rule: Rule) -> float:
        began, rejected = time.perf_counter(), 0
        for _, texts in chunks(pa.array(sample, pa.string())):
            rejected += int(rule.rejects(texts).sum())
        return rejected / (time.perf_counter() - began + 1e-9)

    return tuple(sorted(rules, key=gain, reverse=True))


def order_rules(documents: DataFrame, rules: tuple[Rule, ...] = RULES) -> tuple[Rule, ...]:
    """Order the rules by what they cost and reject on at most 500 documents.

    The order decides how much work the cascade does, never what it keeps.
    """
    sample = documents.select("text").where(F.octet_length("text") <= SAMPLE_BYTES).limit(SAMPLE_ROWS).collect()
    return cheapest_order([row["text"] for row in sample], rules)


def passes(texts: Texts, rules: tuple[Rule, ...]) -> np.ndarray:
    """Which documents no rule rejects; each rule sees only what the rules before it let through."""
    alive = np.arange(len(texts))
    for rule in rules:
        keep = ~rule.rejects(texts)
        alive = alive[keep]
        if not keep.all():
            sizes = np.diff(texts.offsets)
            texts = Texts(texts.data[np.repeat(keep, sizes)], np.concatenate([[0], np.cumsum(sizes[keep])]))
        if not len(alive):
            break
    return alive


def keep_good(documents: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Keep the documents that pass every rule, with all their columns.

    The rules run as a short-circuit cascade in the order of ``order_rules``.
    NULL and empty texts have no words and go; repeated rows are judged alike.
    """
    ordered = order_rules(documents, rules)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in chunks(batch["text"]):
                yield batch.take(pa.array(row + passes(texts, ordered)))

    return documents.mapInArrow(judge, documents.schema)


def judge_quality(documents: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Per document its word, symbol and repetition counts, and the cascade's verdict ``kept``.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed (under 20 words, or over 30 % of them in repeated 8-word
    windows) and kept.  NULL and empty texts have no words and fail.
    """
    ordered = order_rules(documents, rules)
    counts = {"n_words": word_counts, "word_chars": word_chars, "n_symbols": symbol_counts,
              "n_dup_lines": duplicate_lines, "n_repeat_words": repeated_words}

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in chunks(batch["text"]):
                found = {name: count(texts) for name, count in counts.items()}
                failed = (found["n_words"] < 20) | (100 * found["n_repeat_words"] > 30 * found["n_words"])
                kept = np.zeros(len(texts), bool)
                kept[passes(texts, ordered)] = True
                yield pa.record_batch([batch["doc_id"].slice(row, len(texts)), *map(pa.array, found.values()),
                                       pa.array(failed), pa.array(kept & ~failed)],
                                      ["doc_id", *found, "base_failed", "kept"])

    return documents.select("doc_id", "text").mapInArrow(
        judge, "doc_id long, " + ", ".join(f"{name} long" for name in counts) + ", base_failed boolean, kept boolean")
