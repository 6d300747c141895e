"""The corpus pipeline, stage by stage, over odd rows."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.rows import ROWS, documents, words

PROSE = [(100 + i, " ".join(f"d{i}w{(i * k * k + 7 * k) % 97}" for k in range(60)) + "\n" + "a line of more than forty characters that all have") for i in range(7)]
COPY = (200, PROSE[3][1].replace("\n", " ", 1))
LATER = (201, "own words at first " + " ".join(f"e{k}" for k in range(30)) + " " + " ".join(PROSE[5][1].split()[5:30]) + " and at the end")


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """What each stage makes of its predecessor's rows, which are written and read again."""
    folder = tmp_path_factory.mktemp("corpus")
    docs, found = documents(spark, [*ROWS, *PROSE, COPY, LATER]), {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, str(folder)).write.parquet(f"{folder}/{name}")
        docs = found[name] = spark.read.parquet(f"{folder}/{name}")
    return found


def texts(rows):
    return {r.doc_id: r.text for r in rows.collect()}


def test_all_but_the_last_stage_keep_the_columns(results):
    assert [name for name, _ in corpus_pipeline.STAGES] == ["quality", "lines", "near_duplicates", "passages", "packing"]
    assert all(results[name].columns == ["doc_id", "text", "n"] for name in list(results)[:-1])


def test_clean_documents_pass_the_rules_and_bad_ones_go(results):
    kept = texts(results["quality"])
    assert {i for i, _ in PROSE} | {200, 201} <= set(kept) and not {8, 9, 10, 12, 13, 16} & set(kept)


def test_shared_lines_copies_and_passages_go_in_turn(results):
    without = texts(results["lines"])
    assert [without[i].count("\n") for i, _ in PROSE] == [0] * 6 + [1]
    one_each = texts(results["near_duplicates"])
    assert 103 in one_each and 200 not in one_each and {i for i, _ in PROSE} <= set(one_each)
    cut = texts(results["passages"])
    assert "d5w" not in cut[201] and cut[201].startswith("own words") and cut[201].endswith("at the end")
    assert cut[105] == one_each[105]


def test_every_kept_document_is_packed_whole(results):
    pieces, kept = results["packing"].collect(), results["passages"].collect()
    assert Counter(r.doc_id for r in pieces if r.start == 0) == Counter(r.doc_id for r in kept)
    assert all(len(r.ids) == r.length <= 2048 for r in pieces)
    assert sum(len(words(r.text)) for r in kept) < sum(r.length for r in pieces)


def test_an_empty_table_stays_empty(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
