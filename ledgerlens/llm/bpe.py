"""Byte-pair merging over a heap of candidate pairs and a linked list of symbols."""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Callable
from functools import lru_cache

import regex

# White space as Unicode defines it; Python's own class has four control characters more.
WHITE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
PRE_TOKEN = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{WHITE}\p{{L}}\p{{N}}]+"
    rf"|[{WHITE}]+(?![^{WHITE}])|[{WHITE}]+")
SEPARATORS = re.compile("[\x1c-\x1f]")


def units(text: str) -> list[str]:
    """Runs of white space, each with the word behind it.

    A pre-token never continues from a character into white space, so each unit
    can be split into pre-tokens without looking around it.
    """
    return [text] if SEPARATORS.search(text) else re.findall(r"\s*\S+|\s+", text)


@lru_cache(1)
def byte_letters() -> list[str]:
    """The printable character that byte-level vocabularies write for each byte.

    Printable Latin-1 characters stand for themselves; the other bytes take the
    characters from U+0100 on, in order.
    """
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in plain else next(others)) for b in range(256)]


def read_tokenizer(path: str) -> dict:
    with open(path, encoding="utf-8") as file:
        return json.load(file)


def merge(symbols: list, ranks: dict[tuple, int]) -> int:
    """Merge ``symbols`` in place and return how many merges took place.

    The adjacent pair with the lowest rank is merged first, the leftmost one of
    equals.  The merged symbol takes the left one's place; the right one's place
    becomes None.  Different pairs have different ranks.
    """
    end = len(symbols)
    rank = ranks.get
    pairs = [*map(rank, zip(symbols, symbols[1:])), None]  # rank of the pair that begins here
    heap = [(r, i) for i, r in enumerate(pairs) if r is not None]
    heapq.heapify(heap)
    after = list(range(1, end + 1))
    before = list(range(-1, end - 1))
    merges = 0
    while heap:
        r, i = heapq.heappop(heap)
        if pairs[i] != r:  # one of the two has been merged since the pair was queued
            continue
        j = after[i]
        merged = symbols[i] = symbols[i] + symbols[j]
        symbols[j] = pairs[j] = None
        merges += 1
        after[i] = k = after[j]
        if k < end:
            before[k] = i
            pairs[i] = r = rank((merged, symbols[k]))
            if r is not None:
                heapq.heappush(heap, (r, i))
        else:
            pairs[i] = None
        h = before[i]
        if h >= 0:
            pairs[h] = r = rank((symbols[h], merged))
            if r is not None:
                heapq.heappush(heap, (r, h))
    return merges


class Remembered(dict):
    """Results of ``compute`` for short strings; it starts anew after ``size`` of them."""

    def __init__(self, compute: Callable[[str], object], size: int) -> None:
        super().__init__()
        self.compute, self.size = compute, size

    def __missing__(self, key: str) -> object:
        value = self.compute(key)
        if len(key) <= 64:
            if len(self) >= self.size:
                self.clear()
            self[key] = value
        return value
