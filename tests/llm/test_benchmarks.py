"""Benchmark passages in documents against brute force."""

import re

from ledgerlens.llm.benchmarks import benchmark_hits, mark_benchmark_words, remove_benchmarks
from tests.llm.rows import ROWS, documents, folded, order

ITEMS = [
    (1, "Which of these, then, is the 7th wonder of the ancient WORLD: Ünïcödé?"), (2, "A short question?"), (10, "... ?!"),
    (3, None), (4, ""), (5, "t1 t2 t3 t4 t5 t6 t7 t8 t9 t10 t11"), (5, "t1 t2 t3 t4 t5 t6 t7 t8 t9 t10 t11"),
    (50, "0 1 of t5 t6 t7 t8 t9 t10 t11 t12 t13 t14 0"), (None, "somebody's words"),
]
TEXTS = [
    *ROWS, (30, "So - which of these then is the 7th WONDER, of the ancient world (ünïcödé)"), (30, "a SHORT\n\tquestion; a short question"),
    (31, "Say: which of these then is the 7th wonder of the ancient world, ÜnïCödé"), (32, "x a short   question, y\n short question"),
    (33, "somebody s words"), (None, "a short question"), (34, "which of these then is the 7th wonder of"), (34, "which of these then is the 7th wonder"),
]


def plain_words(text):
    return re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", folded(text))


def expected_hits():
    passages = {}
    for i, text in ITEMS:
        words = plain_words(text)
        for k in range(max(1, len(words) - 9) if words else 0):
            passages.setdefault(tuple(words[k:k + 10]), set()).add(i)
    for i, text in TEXTS:
        words, items, hit = plain_words(text), set(), set()
        for passage, ids in passages.items():
            for k in range(len(words) - len(passage) + 1):
                if tuple(words[k:k + len(passage)]) == passage:
                    items |= ids
                    hit |= set(range(k, k + len(passage)))
        yield i, text, words, sorted(str(item) for item in items - {None}), hit


def test_words_in_benchmark_passages(spark):
    benchmark = spark.createDataFrame(ITEMS, "item_id long, text string")
    table = documents(spark, TEXTS).withColumnRenamed("n", "document")
    found = mark_benchmark_words(table, benchmark)
    assert found.columns == ["doc_id", "text", "document", "n_words", "n_hit", "item_ids", "spans"]
    rows = found.collect()
    expected = sorted((order(i), len(words), len(hit), items, sorted(hit)) for i, _, words, items, hit in expected_hits())
    assert sum(hit != [] for *_, hit in expected) >= 8
    assert sorted((order(r.doc_id), r.n_words, r.n_hit, r.item_ids, [k for a, b in r.spans for k in range(a, b)]) for r in rows) == expected
    assert all(a[1] < b[0] for r in rows for a, b in zip(r.spans, r.spans[1:]))
    distinct = {(order(i), text, len(hit)) for i, text, _, _, hit in expected_hits() if hit}
    shuffled = benchmark_hits(table, benchmark, broadcast_windows=0).collect()
    assert sorted((order(r.document.doc_id), r.n_hit) for r in shuffled) == sorted((i, n) for i, _, n in distinct)


def test_passages_or_documents_are_removed(spark):
    benchmark = spark.createDataFrame(ITEMS, "item_id long, text string")
    table = documents(spark, TEXTS).withColumnRenamed("n", "spans")
    cut = remove_benchmarks(table, benchmark)
    assert cut.columns == table.columns
    expected = [(order(i), [w for k, w in enumerate(words) if k not in hit]) for i, _, words, _, hit in expected_hits()]
    assert sorted((order(r.doc_id), plain_words(r.text)) for r in cut.collect()) == sorted(expected)
    texts = {r.doc_id: r.text for r in cut.collect()}
    assert texts[32] == "x y\n short question".replace("x y", "x , y") and texts[8] is None
    kept = remove_benchmarks(table, benchmark, whole=True)
    assert sorted((order(r.doc_id), r.text or "") for r in kept.collect()) == \
        sorted((order(i), text or "") for i, text, _, _, hit in expected_hits() if not hit)
    assert remove_benchmarks(table, benchmark.limit(0)).count() == len(TEXTS)
    assert mark_benchmark_words(table.limit(0), benchmark).count() == 0
