"""Line, passage and near-duplicate removal against brute force."""

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import blocks
from ledgerlens.llm.components import connected_components
from ledgerlens.llm.lines import drop_shared_lines
from ledgerlens.llm.near_duplicates import group_near_duplicates, links_within
from ledgerlens.llm.passages import remove_repeated_passages
from ledgerlens.llm.queries import repeated_passages
from tests.llm.rows import LATE, PASSAGE, ROWS, documents, folded, order, words


def test_shared_lines_stay_in_the_last_document_only(spark):
    holders, expected = defaultdict(set), []
    key = lambda line: folded(line.strip(" \t\n\x0b\f\r"))
    for i, text in ROWS:
        for line in (text or "").split("\n"):
            if i is not None and len(key(line)) >= 40:
                holders[key(line)].add(i)
    for i, text in ROWS:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(holders[key(x)]) < 5 or max(holders[key(x)]) == i]
        expected.append((order(i), len(lines), len(lines) - len(kept), "\n".join(kept)))
    found = drop_shared_lines(documents(spark))
    assert found.columns == ["doc_id", "text", "n", "n_lines", "n_dropped"]
    assert sorted((order(r.doc_id), r.n_lines, r.n_dropped, r.text) for r in found.collect()) == sorted(expected)
    assert drop_shared_lines(documents(spark, [])).count() == 0


@pytest.mark.parametrize("size", [13, 30])
def test_passages_of_earlier_documents_go(spark, size, monkeypatch):
    monkeypatch.setattr(blocks.deal, "__defaults__", (5000,))  # several blocks
    first, expected = {}, []
    for i, text in ROWS:
        w = words(text)
        for k in range(len(w) - size + 1):
            window = tuple(w[k:k + size])
            first[window] = min(first.get(window, LATE), order(i))
    for i, text in ROWS:
        w = words(text)
        keep = [True] * len(w)
        for k in range(len(w) - size + 1):
            if first[tuple(w[k:k + size])] < order(i):
                keep[k:k + size] = [False] * size
        expected.append((order(i), len(w), len(w) - sum(keep), " ".join(x for x, y in zip(w, keep) if y)))
    found = remove_repeated_passages(documents(spark), size).collect()
    assert sorted((order(r.doc_id), r.n_words, r.n_removed, " ".join(words(r.text))) for r in found) == sorted(expected)
    untouched = [(order(r.doc_id), r.text or "") for r in found if not r.n_removed]
    assert len(untouched) > 10 and set(untouched) <= {(order(i), text or "") for i, text in ROWS}
    assert remove_repeated_passages(documents(spark, []), size).count() == 0


def test_cut_passages_leave_the_layout_of_the_rest(spark, tmp_path):
    lines = PASSAGE.replace(" ", "\n\t")
    rows = [(1, PASSAGE), (2, f"Ünï:\n\n    - a\tb {lines} c  d\n{PASSAGE}\n    - e\n"), (3, "def f():\n    return  1\n"), (4, None)]
    expected = {1: PASSAGE, 2: "Ünï:\n\n    - a\tb c  d\n\n    - e\n", 3: rows[2][1], 4: None}
    assert {r.doc_id: r.text for r in remove_repeated_passages(documents(spark, rows)).collect()} == expected
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    assert {r.doc_id: r.kept_sha256 for r in repeated_passages(spark, str(tmp_path)).collect()} == \
        {i: hashlib.sha256(" ".join(words(text)).encode()).hexdigest() for i, text in expected.items()}


def test_near_duplicates_fall_into_components(spark):
    base = [f"b{i}" for i in range(60)]
    rows = [*ROWS, *((100 - k, " ".join(base[k:] + [f"n{j}" for j in range(k)])) for k in range(0, 40, 4))]
    sets = []
    for _, text in rows:
        w = words(folded(text))
        sets.append({tuple(w[k:k + 5]) for k in range(len(w) - 4)} or ({tuple(w)} if w else set()))
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 75 * len(a | b):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    lowest = {g: min(order(rows[i][0]) for i, h in enumerate(group) if h == g) for g in group}
    found = group_near_duplicates(documents(spark, rows)).collect()
    assert sorted((order(r.doc_id), r.n_shingles, order(r.component_id), r.kept) for r in found) == \
        sorted((order(i), len(sets[k]), lowest[group[k]], order(i) == lowest[group[k]]) for k, (i, _) in enumerate(rows))
    assert group_near_duplicates(documents(spark, [])).count() == 0
    assert links_within([]) == []


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 150)] + [(7, 7), (3, 2)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r.node: r.root for r in found} == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 150)}
    assert len(found) == 91


@pytest.mark.parametrize("remove", [drop_shared_lines, remove_repeated_passages])
def test_columns_of_any_name_stay(spark, remove):
    names = ["_doc", "doc", "_text", "digest", "_dropped", "dropped", "_lines", "lines", "_block", "row", "keys", "Position"]
    table = documents(spark).select("*", *[F.lit(name).alias(name) for name in names])
    found = remove(table)
    assert found.columns[:len(table.columns)] == table.columns and found.count() == len(ROWS)
    assert all(row[name] == name for row in found.collect() for name in names)
