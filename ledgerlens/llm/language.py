"""Language identification by prediction with partial matching."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .texts import chunks

LETTER = re.compile(r"[^\W\d_]")
UNKNOWN = "und"


def context_counts(documents: DataFrame) -> DataFrame:
    """How often each byte follows each two-byte context, by language: (lang, gram, n).

    ``gram`` holds the context and the byte, 256 values a place.  Documents
    without text or lang are left out.  A language has 2^24 grams at most,
    whatever the corpus, and each task sends one row for each gram it saw.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, dict] = {}
        for batch in batches:
            langs = np.array(batch["lang"].to_pylist(), object)
            for row, texts in chunks(batch["text"]):
                data = texts.data.astype(np.int32)
                grams = (data[:-2] << 16) + (data[1:-1] << 8) + data[2:]
                inside = np.ones(len(grams) + 2, bool)
                ends = texts.offsets[1:-1]
                inside[ends[ends > 0] - 1] = False
                inside[ends[ends > 1] - 2] = False
                document = np.repeat(np.arange(row, row + len(texts)), np.diff(texts.offsets))
                code, names = langs[row:row + len(texts)], sorted(set(langs[row:row + len(texts)]))
                of_document = np.array([names.index(name) for name in code])
                of_gram = of_document[document[:len(grams)] - row]
                for i, name in enumerate(names):
                    found, n = np.unique(grams[inside[:len(grams)] & (of_gram == i)], return_counts=True)
                    total = totals.setdefault(name, {})
                    for gram, k in zip(found.tolist(), n.tolist()):
                        total[gram] = total.get(gram, 0) + k
        for name, total in totals.items():
            yield pa.record_batch([pa.array([name] * len(total)), pa.array(list(total), pa.int32()),
                                   pa.array(list(total.values()), pa.int64())], ["lang", "gram", "n"])

    return (documents.where("text is not null and lang is not null").select("lang", "text")
            .mapInArrow(count, "lang string, gram int, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")))


class ContextTrees:
    """One tree of byte contexts (two, one and no bytes long) for each language.

    A byte that a context has not seen escapes to the next shorter one, and from
    the shortest to 256 equally likely bytes.  A context with n bytes of t kinds
    escapes with probability t / (n + t).  As the statistics are frozen, the code
    length of a byte depends on itself and the two before it, so all lengths fit
    one table over the bytes that occur.  A text's first byte has no context and
    its second one byte of it; their lengths have smaller tables.
    """

    def __init__(self, rows: list) -> None:
        self.languages = sorted({row["lang"] for row in rows})
        grams = np.array([(self.languages.index(row["lang"]), row["gram"], row["n"]) for row in rows],
                         np.int64).reshape(-1, 3)
        seen = np.unique(np.stack([grams[:, 1] >> 16, grams[:, 1] >> 8 & 255, grams[:, 1] & 255]))
        self.code = np.full(256, len(seen), np.int32)  # the last code is any other byte
        self.code[seen] = np.arange(len(seen))
        self.size = size = len(seen) + 1
        self.first, self.second, self.bits = (np.empty((len(self.languages), size ** k), np.float32) for k in (1, 2, 3))
        for i in range(len(self.languages)):
            own = grams[grams[:, 0] == i]
            n = np.zeros((size,) * 3)
            n[self.code[own[:, 1] >> 16], self.code[own[:, 1] >> 8 & 255], self.code[own[:, 1] & 255]] = own[:, 2]
            p = np.full(size, 1 / 256)
            for counts, bits in ((n.sum((0, 1)), self.first), (n.sum(0), self.second), (n, self.bits)):
                total, kinds = counts.sum(-1, keepdims=True), (counts > 0).sum(-1, keepdims=True)
                known = np.maximum(total + kinds, 1)
                escape = np.where(total > 0, kinds / known, 1.0)
                p = np.where(counts > 0, counts / known, escape * p)
                bits[i] = -np.log2(p).reshape(-1)

    def code_lengths(self, texts) -> np.ndarray:
        """Bits that each language's tree needs for each text."""
        data = self.code[texts.data]
        grams = (data[:-2] * self.size + data[1:-1]) * self.size + data[2:]
        # The two grams that reach into the next text are not part of either.
        last = np.maximum(texts.offsets[1:] - 2, texts.offsets[:-1])
        sizes, begin = np.diff(texts.offsets), texts.offsets[:-1]
        one, two = begin[sizes > 0], begin[sizes > 1]
        out = np.empty((len(self.languages), len(texts)))
        for i, bits in enumerate(self.bits):
            total = np.concatenate([[0], np.cumsum(bits[grams], dtype=np.float64), [0, 0]])
            total[len(grams) + 1:] = total[len(grams)]
            out[i] = total[last] - total[begin]
            out[i, sizes > 0] += self.first[i, data[one]]
            out[i, sizes > 1] += self.second[i, data[two] * self.size + data[two + 1]]
        return out


def identify_language(documents: DataFrame, learns: Column) -> DataFrame:
    """Per document ``lang_pred`` and ``score``, the chosen language's share of the probability.

    The context trees learn from all documents for which ``learns`` holds and
    which have a language; they are frozen then, and the tree with the shortest
    code for the whole text names its language (the first by name of equals).

    The answer is ``und`` with score 0 for texts that are NULL or have no letter,
    and for all if nothing could be learned.
    """
    rows = context_counts(documents.where(learns)).collect()
    trees = documents.sparkSession.sparkContext.broadcast(ContextTrees(rows)) if rows else None

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = [], []
            for row, texts in chunks(batch["text"]):
                letters = [bool(LETTER.search(text.as_py() or "")) for text in batch["text"].slice(row, len(texts))]
                bits = trees.value.code_lengths(texts) if trees else np.zeros((1, len(texts)))
                best = bits.argmin(0)
                share = 1 / np.exp2(np.minimum(bits.min(0) - bits, 0)).sum(0)
                names += [trees.value.languages[i] if trees and ok else UNKNOWN for i, ok in zip(best, letters)]
                scores += [float(p) if trees and ok else 0.0 for p, ok in zip(share, letters)]
            yield pa.record_batch([batch["doc_id"], pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                                  ["doc_id", "lang_pred", "score"])

    return documents.select("doc_id", "text").mapInArrow(predict, "doc_id long, lang_pred string, score double")
