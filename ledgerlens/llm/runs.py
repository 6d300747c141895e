"""Finding and collapsing periodic runs: stretches of words that repeat themselves at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from .passages import without_words
from .quality import repeated_keys
from .texts import BYTE_CODES, chunks, span_hashes, windows

NONE = -1


def suffix_automaton(words: list[int]) -> tuple[list[int], list[int], list[int]]:
    """Each state's longest word sequence, its suffix link, and the state of each prefix of ``words``."""
    longest, link, arcs, prefixes = [0], [NONE], [{}], []
    last = 0
    for word in words:
        new = len(longest)
        longest.append(longest[last] + 1)
        link.append(0)
        arcs.append({})
        at, last = last, new
        prefixes.append(new)
        while at != NONE and word not in arcs[at]:
            arcs[at][word] = new
            at = link[at]
        if at == NONE:
            continue
        to = arcs[at][word]
        if longest[to] > longest[at] + 1:  # only the shorter sequences of this state end here too
            clone = len(longest)
            longest.append(longest[at] + 1)
            link.append(link[to])
            arcs.append(arcs[to].copy())
            link[to] = clone
            while at != NONE and arcs[at].get(word) == to:
                arcs[at][word] = clone
                at = link[at]
            to = clone
        link[new] = to
    return longest, link, prefixes


class LastOccurrences:
    """Where the suffixes of a growing word sequence occurred last, kept as coloured paths of the suffix-link tree.

    The tree is cut into paths, each coloured with the end of the last occurrence
    of all its sequences.  Each path is a splay tree ordered by length, whose root
    holds the colour and knows the node above the path.
    """

    def __init__(self, longest: list[int], link: list[int]) -> None:
        self.longest, self.up = longest, list(link)
        self.shorter, self.longer, self.end = ([NONE] * len(link) for _ in range(3))

    def _rotate(self, node: int, parent: int) -> None:
        """Lift a node over its parent in the splay tree of their path."""
        up, shorter, longer = self.up, self.shorter, self.longer
        above = up[parent]
        near, far = (shorter, longer) if shorter[parent] == node else (longer, shorter)
        near[parent] = inner = far[node]
        if inner != NONE:
            up[inner] = parent
        far[node] = parent
        up[parent], up[node] = node, above
        if above != NONE:
            if shorter[above] == parent:
                shorter[above] = node
            elif longer[above] == parent:
                longer[above] = node

    def _splay(self, node: int) -> None:
        """Make a node the root of its path's splay tree."""
        up, shorter, longer = self.up, self.shorter, self.longer
        while (parent := up[node]) != NONE and (shorter[parent] == node or longer[parent] == node):
            above = up[parent]
            if above != NONE and (shorter[above] == parent or longer[above] == parent):
                alike = (shorter[above] == parent) == (shorter[parent] == node)
                self.end[node] = self.end[above]
                self._rotate(*((parent, above) if alike else (node, parent)))
                self._rotate(node, up[node])
            else:
                self.end[node] = self.end[parent]
                self._rotate(node, parent)

    def access(self, state: int, end: int) -> list[tuple[int, int]]:
        """Colour the path from a prefix's state to the root with its end.

        Returns the path's segments as they were, longest first: the greatest
        length of each, and where its sequences ended last (-1: nowhere).
        """
        segments, below = [], NONE
        while state != NONE:
            self._splay(state)
            segments.append((self.longest[state], self.end[state]))
            if (rest := self.longer[state]) != NONE:
                self.end[rest] = self.end[state]
            self.longer[state] = below
            below, state = state, self.up[state]
        self.end[below] = end
        return segments


def periodic_runs(words: list[int], min_words: int = 12) -> list[tuple[int, int, int]]:
    """(start, length, period) of all runs, by start and period.

    A run is a stretch of at least ``min_words`` words and two periods that can't
    be longer on either side; its period is its smallest.  If a suffix as long as
    its distance from the same words before, or longer, has occurred last at that
    distance, the two make a square.  The first square of a run begins it, and the
    run goes on for as long as words equal those a period before.
    """
    longest, link, prefixes = suffix_automaton(words)
    occurrences = LastOccurrences(longest, link)
    runs, reached = [], {}  # by period: the end of the last run
    for end, state in enumerate(prefixes):
        segments = occurrences.access(state, end)
        for (length, before), (shorter, _) in zip(segments, [*segments[1:], (0, NONE)]):
            period = end - before
            if before == NONE or not shorter < period <= length or reached.get(period, 0) > end:
                continue
            stop = end + 1
            while stop < len(words) and words[stop] == words[stop - period]:
                stop += 1
            reached[period] = stop
            start = end + 1 - 2 * period
            if stop - start >= min_words:
                runs.append((start, stop - start, period))
    return sorted(runs, key=lambda run: (run[0], run[2]))


def repetitive_stretches(keys: np.ndarray, first: np.ndarray, min_words: int) -> list[tuple[int, int]]:
    """Start and end of the stretches of words that can hold runs.

    ``first`` has the first word of each document (plus the end).  In a run, every
    word lies in a window of half of ``min_words`` that the run holds twice.  So
    all other words are left out, again and again, until none are.
    """
    size, n_words = (min_words + 1) // 2, NONE
    inside = np.arange(len(keys))
    while len(inside) != n_words:
        n_words = len(inside)
        begin = windows(first, size)
        again, before = repeated_keys(span_hashes(keys[inside], begin, begin + size), np.searchsorted(first, begin, "right"))
        edges = np.zeros(n_words + 1, np.int64)
        found = begin[again | before]
        np.add.at(edges, found, 1)
        np.add.at(edges, found + size, -1)
        kept = np.cumsum(edges)[:-1] > 0
        # A stretch ends where its document does, or where a word is left out.
        new = np.ones(n_words, bool)
        new[1:] = ~kept[:-1]
        new[first[first < n_words]] = True
        inside = inside[kept]
        first = np.append(np.flatnonzero(new[kept]), len(inside))
    return [(int(inside[a]), int(inside[b - 1]) + 1) for a, b in zip(first, first[1:])]


def collapse_runs(documents: DataFrame, min_words: int = 12) -> DataFrame:
    """Keep only the first period of each run of repeated words.

    A run is a stretch of at least ``min_words`` words that repeats its first
    words, twice or more, without a gap (see ``periodic_runs``).  Words that any run
    holds after its first period are cut out of ``text``; the rest keeps its layout.
    ``n_words`` (before), ``n_removed`` and ``runs``, an array of (start, length,
    period) in words, are appended in place of any columns of these names; the
    other columns stay.

    Each text is judged alone, so nothing is shuffled, and repeated rows are
    judged alike.  NULL and empty texts have no words and no runs.  A task holds some
    500 bytes for each word of the longest repetitive stretch.
    """
    columns = [name for name in documents.columns if name not in ("n_words", "n_removed", "runs")]

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in chunks(batch["text"]):
                starts, ends, first = texts.words()
                keys = span_hashes(BYTE_CODES[texts.data], starts, ends)
                keep, runs = np.ones(len(keys), bool), [[] for _ in range(len(texts))]
                for begin, end in repetitive_stretches(keys, first, min_words):
                    document = int(np.searchsorted(first, begin, "right")) - 1
                    for start, length, period in periodic_runs(np.unique(keys[begin:end], return_inverse=True)[1].tolist(), min_words):
                        keep[begin + start + period:begin + start + length] = False
                        runs[document].append({"start": begin + start - int(first[document]), "length": length, "period": period})
                rows = batch.slice(row, len(texts))
                n_removed = np.diff(np.concatenate([[0], np.cumsum(~keep)])[first])
                kept = [without_words(text.as_py(), keep[a:b]) if cut else text.as_py()
                        for text, a, b, cut in zip(rows["text"], first, first[1:], n_removed)]
                yield pa.record_batch(
                    [*(pa.array(kept, pa.string()) if name == "text" else rows[name] for name in columns),
                     pa.array(np.diff(first)), pa.array(n_removed),
                     pa.array(runs, pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])))],
                    [*columns, "n_words", "n_removed", "runs"])

    added = StructType.fromDDL("n_words long, n_removed long, runs array<struct<start: long, length: long, period: long>>")
    schema = StructType([documents.schema[name] for name in columns] + added.fields)
    return documents.select(*(f"`{name}`" for name in columns)).mapInArrow(collapse, schema)
