"""Scoring texts with smoothed word n-grams held as a weighted backoff automaton."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .blocks import binaries, bucket_width, by_block, combine, cuts, deal, numbers, packed_counts, unpacked_counts
from .texts import FOLDED_CODES, chunks, mixed, span_hashes

END = np.uint64(0x5851F42D4C957F2D)  # key of the token that ends, and so precedes, every document
DISCOUNT = 0.5
# How many sightings of a history the single tokens' probabilities weigh.
PRIOR = 10.0
# Bits of an n-gram's key that tell its last token; the others tell its history.
TOKEN_BITS = 20
LAST_TOKEN = np.uint64((1 << TOKEN_BITS) - 1)
# Bits of a history that are sent to its bucket.
SENT_BITS = 28
# Tokens that one walk through the automaton takes; a text is walked in as many stretches as it needs.
STRETCH = 256


def tokens_of(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of all tokens (words with A-Z in lower case, then one end), and each document's first (plus the end)."""
    keys, sizes = [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)]
    for _, texts in chunks(column):
        starts, ends, first = texts.words()
        keys.append(np.insert(span_hashes(FOLDED_CODES[texts.data], starts, ends), first[1:], END))
        sizes.append(np.diff(first) + 1)
    return np.concatenate(keys), np.cumsum(np.concatenate(sizes))


def histories_of(tokens: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Key of the two tokens before each token; a text follows two ends."""
    before = np.concatenate([[END], tokens[:-1]]).astype(np.uint64)
    earlier = np.concatenate([[END], before[:-1]]).astype(np.uint64)
    earlier[first[:-1]] = END
    return mixed(mixed(earlier) * np.uint64(0x9E3779B97F4A7C15) + before)


def ngrams_of(tokens: np.ndarray, histories: np.ndarray) -> np.ndarray:
    """Key of each token with its history; those with the same history are neighbours."""
    return (histories & ~LAST_TOKEN) | (mixed(tokens) & LAST_TOKEN)


def shortened(ngrams: np.ndarray, n_buckets: int) -> np.ndarray:
    """Six bytes of each n-gram's key, counted from where its bucket begins.

    As a bucket holds some million histories at any size of the corpus, about one
    in 300 becomes equal to another.
    """
    width = np.uint64(bucket_width(n_buckets))
    inside = ngrams - np.minimum(ngrams // width, np.uint64(n_buckets - 1)) * width
    history = inside >> np.uint64(TOKEN_BITS + max(0, (int(width) >> TOKEN_BITS).bit_length() - SENT_BITS))
    short = (history << np.uint64(TOKEN_BITS)) | (inside & LAST_TOKEN)
    return short.astype("<u8").view("u1").reshape(-1, 8)[:, :6]


def lengthened(short: np.ndarray) -> np.ndarray:
    """The numbers that ``shortened`` keys stand for."""
    full = np.zeros((len(short) // 6, 8), "u1")
    full[:, :6] = short.reshape(-1, 6)
    return full.view("<u8").reshape(-1)


def training_size(documents: DataFrame, n_buckets: int) -> tuple[int, int]:
    """Tokens, and distinct tokens, in the documents."""
    def distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens, _ = tokens_of(batch["text"])
            keys = np.unique(tokens)
            buckets, (at,) = cuts(n_buckets, keys)
            n = np.zeros(len(buckets), np.int64)
            n[:1] = len(tokens)
            yield pa.record_batch([pa.array(buckets), binaries([keys[a:b] for a, b in zip(at, at[1:])]), pa.array(n)],
                                  ["_bucket", "keys", "n"])

    def count(table: pa.Table) -> pa.Table:
        keys = np.concatenate([numbers(value, "u8") for value in table["keys"]])
        return pa.table({"n": [sum(table["n"].to_pylist())], "distinct": [len(np.unique(keys))]})

    row = (documents.select("text").mapInArrow(distinct, "_bucket int, keys binary, n long")
           .groupBy("_bucket").applyInArrow(count, "n long, distinct long")
           .agg(F.sum("n").alias("n"), F.sum("distinct").alias("distinct")).first())
    return row["n"] or 0, row["distinct"] or 0


class Automaton:
    """States for the last two tokens, for the last one and for none, with weighted arcs and failure arcs.

    With c sightings of an n-gram, h of its history and the last token's own
    probability p, its arc has the probability (c + PRIOR * p) / (h + PRIOR).  Any other
    token takes the failure arc, which has PRIOR / (h + PRIOR), to the state of the
    last token.  That state only remembers the token: what follows has its own
    probability, its discounted share of all tokens.  What the discounts left over is
    for unknown tokens, taken to be as many as the known ones and one more, each of
    which gets an equal share.  So the arcs of each state add up to one.
    """

    def __init__(self, seen: np.ndarray, n_tokens: int, n_distinct: int) -> None:
        """``seen``: how often each token occurs in training."""
        n_tokens = max(n_tokens, 1)
        self.root = np.where(seen > 0, seen - DISCOUNT, DISCOUNT * n_distinct / (n_distinct + 1)) / n_tokens
        self.size = len(seen)
        self.histories = np.zeros(0, np.int64)

    def learn(self, before: np.ndarray, last: np.ndarray, tokens: np.ndarray, seen: np.ndarray, history_seen: np.ndarray) -> None:
        """Add an arc for each n-gram seen in training: two tokens of history and one that follows."""
        known = history_seen > 0
        pairs = before * self.size + last
        self.histories, one = np.unique(pairs[known], return_index=True)
        total = history_seen[known][one] + PRIOR
        self.failure = np.log10(PRIOR / total)
        arcs = np.flatnonzero(seen > 0)
        states = find(self.histories, pairs[arcs])
        keys = states * self.size + tokens[arcs]
        order = np.argsort(keys)
        arcs, states = arcs[order], states[order]
        self.arcs = np.append(keys[order], -1)
        self.first = np.searchsorted(states, np.arange(len(total) + 1))  # the first arc of each state
        self.weights = np.log10((seen[arcs] + PRIOR * self.root[tokens[arcs]]) / total[states])
        self.following = self.state(last[arcs], tokens[arcs])

    def state(self, before: np.ndarray, last: np.ndarray) -> np.ndarray:
        """The state after two tokens: that of both (from 0), or -1, from which the last one is still known."""
        return find(self.histories, before * self.size + last)

    def arc(self, state: np.ndarray, token: np.ndarray) -> np.ndarray:
        """The arc that a token takes from a state of two tokens, or -1.  Most states have a single arc."""
        wanted, at = state * self.size + token, self.first[state]
        several = (self.arcs[at] != wanted) & (self.first[state + 1] > at + 1)
        at[several] = np.searchsorted(self.arcs[:-1], wanted[several])
        return np.where(self.arcs[at] == wanted, at, -1)

    def walk(self, tokens: np.ndarray, begins: np.ndarray, ends: np.ndarray, before: np.ndarray, last: np.ndarray) -> np.ndarray:
        """log10 probability of each token, by walks from left to right that each carry a state.

        A walk takes the tokens from one of ``begins`` to one of ``ends``, after the
        tokens ``before`` and ``last``.  All walks make a step at a time.
        """
        scores = np.log10(self.root[tokens])
        state = self.state(before, last)
        for step in range(int((ends - begins).max(initial=0))):
            going = begins + step < ends
            begins, ends, state, last = begins[going], ends[going], state[going], last[going]
            token, arc = tokens[begins + step], np.full(len(begins), -1)
            known = np.flatnonzero(state >= 0)
            arc[known] = self.arc(state[known], token[known])
            taken, lost = np.flatnonzero(arc >= 0), np.flatnonzero(arc < 0)
            scores[begins[taken] + step] = self.weights[arc[taken]]
            fails = lost[state[lost] >= 0]
            scores[begins[fails] + step] += self.failure[state[fails]]
            state[taken] = self.following[arc[taken]]
            state[lost] = self.state(last[lost], token[lost])
            last = token
        return scores


def find(values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Where each wanted number is among the sorted values, or -1."""
    if not len(values):
        return np.full(len(wanted), -1)
    order = np.argsort(wanted)  # a search is much faster for numbers in order
    at = np.empty(len(wanted), np.int64)
    at[order] = np.minimum(np.searchsorted(values, wanted[order]), len(values) - 1)
    return np.where(values[at] == wanted, at, -1)


def score_texts(documents: DataFrame, learns: Column) -> DataFrame:
    """Score all texts with an n-gram model of those for which ``learns`` holds.

    Returns doc_id, held_out, n_tokens, n_known (tokens seen in training),
    train_tokens, base_score (single tokens with 0.1 added to each count) and
    score (the automaton), both log10 probabilities of the whole text.

    All counts cover all training documents.  Blocks of documents ask for the
    counts of their own tokens and n-grams only, so no task or broadcast holds the
    whole model; a block's automaton has the states and arcs that its texts can
    reach.  Token counts are exact; n-grams go by shortened keys, of which a few
    share a count.  NULL and empty texts are the end token alone; repeated rows count
    each time.  Without training documents every score is 0.
    """
    texts, n_blocks = deal(documents.select("doc_id", "text", F.coalesce(~learns, F.lit(False)).alias("held_out")))
    n_tokens, n_distinct = training_size(documents.where(F.coalesce(learns, F.lit(True))), n_blocks)

    def count(table: pa.Table) -> pa.Table:
        tokens, first = tokens_of(table["text"])
        trains = np.repeat(~table["held_out"].to_numpy(), np.diff(first))
        words, of_word = np.unique(tokens, return_inverse=True)
        ngrams, of_ngram = np.unique(ngrams_of(tokens, histories_of(tokens, first)), return_inverse=True)
        buckets, (word_at, ngram_at) = cuts(n_blocks, words, ngrams)
        parts = lambda values, at: [values[a:b] for a, b in zip(at, at[1:])]
        counts = lambda which, n, at: binaries(list(map(packed_counts, parts(np.bincount(which, trains, n), at))))
        return pa.table({
            "_block": np.full(len(buckets), table["_block"][0].as_py(), np.int32), "_bucket": buckets,
            "words": binaries(parts(words, word_at)), "word_counts": counts(of_word, len(words), word_at),
            "ngrams": binaries(parts(shortened(ngrams, n_blocks), ngram_at)), "ngram_counts": counts(of_ngram, len(ngrams), ngram_at)})

    def total(table: pa.Table) -> dict[str, list[np.ndarray]]:
        def summed(keys: np.ndarray, counts: np.ndarray, ends: np.ndarray) -> list[np.ndarray]:
            _, which = np.unique(keys, return_inverse=True)
            return list(map(packed_counts, np.split(np.bincount(which, counts)[which], ends)))

        answers = {}
        for name, keys in (("word", [numbers(value, "u8") for value in table["words"]]),
                           ("ngram", [lengthened(numbers(value, "u1")) for value in table["ngrams"]])):
            ends, keys = np.cumsum([len(k) for k in keys])[:-1], np.concatenate(keys)
            counts = np.concatenate([unpacked_counts(value) for value in table[f"{name}_counts"]])
            answers[f"{name}_counts"] = summed(keys, counts, ends)
        return answers | {"history_counts": summed(keys >> np.uint64(TOKEN_BITS), counts, ends)}

    def score(table: pa.Table, totals: pa.Table) -> pa.Table:
        tokens, first = tokens_of(table["text"])
        words, token = np.unique(tokens, return_inverse=True)
        last = np.concatenate([[END], tokens[:-1]]).astype(np.uint64)
        last = np.searchsorted(words, last)
        before = np.concatenate([[last[0]], last[:-1]])
        before[first[:-1]] = last[0]
        _, one = np.unique(ngrams_of(tokens, histories_of(tokens, first)), return_index=True)
        seen = by_block(totals, "word_counts")
        automaton = Automaton(seen, n_tokens, n_distinct)
        automaton.learn(before[one], last[one], token[one], by_block(totals, "ngram_counts"), by_block(totals, "history_counts"))
        begins = np.concatenate([np.arange(a, b, STRETCH) for a, b in zip(first, first[1:])])
        ends = np.minimum(begins + STRETCH, np.repeat(first[1:], -(-np.diff(first) // STRETCH)))
        scores = automaton.walk(token, begins, ends, before[begins], last[begins]) if n_tokens else np.zeros(len(token))
        document = np.repeat(np.arange(table.num_rows), np.diff(first))
        base = np.log10((seen[token] + 0.1) / (n_tokens + 0.1 * (n_distinct + 1)))
        per_text = lambda values: np.bincount(document, values, table.num_rows)
        return pa.table({
            "doc_id": table["doc_id"], "held_out": table["held_out"], "n_tokens": np.diff(first),
            "n_known": per_text(seen[token] > 0).astype(np.int64), "train_tokens": np.full(table.num_rows, n_tokens, np.int64),
            "base_score": per_text(base), "score": per_text(scores)})

    sent = texts.groupBy("_block").applyInArrow(
        count, "_block int, _bucket int, words binary, word_counts binary, ngrams binary, ngram_counts binary")
    totals = combine(sent, "word_counts binary, ngram_counts binary, history_counts binary", total)
    return texts.groupBy("_block").cogroup(totals.groupBy("_block")).applyInArrow(
        score, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
               "base_score double, score double")
