"""Periodic runs of words against brute force."""

import hashlib
import random

import numpy as np

from ledgerlens.llm.queries import run_report
from ledgerlens.llm.runs import collapse_runs, periodic_runs, repetitive_stretches
from tests.llm.rows import ROWS, documents, order, words


def all_runs(text_words, min_words=12):
    """Runs by trying every period at every word."""
    n, found = len(text_words), []
    for period in range(1, n // 2 + 1):
        start = 0
        while start + period < n:
            end = start
            while end + period < n and text_words[end] == text_words[end + period]:
                end += 1
            stop = end + period
            has = lambda p: all(text_words[i] == text_words[i + p] for i in range(start, stop - p))
            if stop - start >= max(min_words, 2 * period) and not any(map(has, range(1, period))):
                found.append((start, stop - start, period))
            start = end + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def test_runs_of_random_words():
    rng = random.Random(5)
    for _ in range(1500):
        min_words, n = rng.choice([2, 3, 12]), rng.randint(0, 70)
        text = [rng.randrange(rng.choice([1, 2, 5])) for _ in range(n)]
        if n:
            a, period = rng.randrange(n), rng.randint(1, 12)
            text = [text[i] if i < a else text[a + (i - a) % period] if a + period < n else text[a] for i in range(n)]
        expected = all_runs(text, min_words)
        assert periodic_runs(text, min_words) == expected
        stretches = repetitive_stretches(np.array(text, np.uint64), np.array([0, 0, n]), min_words)
        assert sorted((a + s, length, p) for a, b in stretches for s, length, p in periodic_runs(text[a:b], min_words)) == sorted(expected)


def test_only_the_first_period_of_each_run_stays(spark):
    rows = [*ROWS, (20, "a b\n" + "x\ty  z\n" * 5 + "x end"), (21, "la " * 11), (22, "la " * 12 + "\n\n  ti ta " * 6), (None, "no " * 20)]
    expected = []
    for i, text in rows:
        w = words(text)
        runs = all_runs(w) if len(w) < 1000 or len(set(w)) < len(w) else []
        keep = [True] * len(w)
        for start, length, period in runs:
            keep[start + period:start + length] = [False] * (length - period)
        expected.append((order(i), len(w), len(w) - sum(keep), runs, [x for x, k in zip(w, keep) if k]))
    table = documents(spark, rows).withColumnRenamed("n", "runs")
    found = collapse_runs(table).collect()
    assert collapse_runs(table).columns == ["doc_id", "text", "n_words", "n_removed", "runs"]
    assert sorted((order(r.doc_id), r.n_words, r.n_removed, [tuple(run) for run in r.runs], words(r.text)) for r in found) == sorted(expected)
    texts = {r.doc_id: r.text for r in found}
    assert texts[20] == "a b\nx\ty  z\nend" and texts[21] == "la " * 11 and texts[8] is None
    assert collapse_runs(documents(spark, [])).count() == 0


def test_report_of_the_longest_run(spark):
    rows = [(1, "p q " * 8 + "r " + "s t " * 8), (2, None), (3, "one two three")]
    found = {r.doc_id: tuple(r)[1:] for r in run_report(documents(spark, rows)).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert found == {1: (2, 0, 16, 2, 8000, digest("0,16,2\n17,16,2\n"), digest("p q r s t")),
                     2: (0, None, None, None, None, digest(""), digest("")),
                     3: (0, None, None, None, None, digest(""), digest("one two three"))}
