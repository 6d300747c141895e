"""Token counts, encoding and packing against the tokenizer libraries."""

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

import corpus_pipeline
from ledgerlens.llm.bpe import PRE_TOKEN
from ledgerlens.llm.encoding import Encoder, decode, encode, read_ranks
from ledgerlens.llm.packing import fullest_window, pack, plan_windows, token_pieces
from ledgerlens.llm.queries import packed_windows
from ledgerlens.llm.token_counts import count_tokens
from tests.llm.rows import ROWS, documents, order


@pytest.fixture(scope="module")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def expected_ids(tokenizer_path):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    return [(order(i), tokenizer.encode(text or "", add_special_tokens=False).ids) for i, text in ROWS]


def test_counts_match_the_library(spark, tokenizer_path, expected_ids):
    found = count_tokens(documents(spark), tokenizer_path).collect()
    assert sorted((order(r.doc_id), r.n_tokens, r.over_limit) for r in found) == \
        sorted((i, len(ids), len(ids) > 512) for i, ids in expected_ids)
    assert count_tokens(documents(spark, []), tokenizer_path).count() == 0


@pytest.mark.parametrize("chunk_chars", [600, 1 << 14])
def test_encoding_matches_the_library_and_decodes_to_the_text(spark, chunk_chars):
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    library = tiktoken.Encoding("own", pat_str=PRE_TOKEN.pattern, mergeable_ranks=ranks, special_tokens={})
    rows = [*ROWS, (20, "x!'s " * 900 + "\n" * 700 + "y" * 900 + " it's" * 300)]
    found = decode(encode(documents(spark, rows), ranks, chunk_chars), ranks).collect()
    assert sorted((order(r.doc_id), r.ids, bytes(r.decoded)) for r in found) == \
        sorted((order(i), library.encode_ordinary(text or ""), (text or "").encode()) for i, text in rows)


def test_pieces_hold_each_id_once_and_fill_windows_without_gaps(spark, tokenizer_path, expected_ids):
    found = pack(token_pieces(documents(spark), tokenizer_path, 256), 256).collect()
    expected = []
    for i, ids in expected_ids:
        ids = [*ids, 1]
        expected += [(i, start, len(ids[start:start + 256]), ids[start:start + 256], len(ids))
                     for start in range(0, len(ids), 256)]
    assert sorted((order(r.doc_id), r.start, r.length, r.ids, r.doc_tokens) for r in found) == sorted(expected)
    windows = defaultdict(list)
    for r in found:
        windows[r.sequence_id].append((r.offset, r.length))
    for places in windows.values():
        places.sort()
        assert [at for at, _ in places] == [sum(n for _, n in places[:k]) for k in range(len(places))]
        assert sum(n for _, n in places) <= 256
    assert pack(token_pieces(documents(spark, []), tokenizer_path, 256), 256).count() == 0


def test_sequences_hold_the_ids_that_the_digests_are_of(spark, expected_ids, tmp_path):
    documents(spark).write.parquet(f"{tmp_path}/documents.parquet")
    expected = sorted((i, start, [*ids, 1][start:start + 2048]) for i, ids in expected_ids for start in range(0, len(ids) + 1, 2048))
    packed = corpus_pipeline.packing(spark, documents(spark), str(tmp_path)).collect()
    assert sorted((order(r.doc_id), r.start, r.ids) for r in packed) == expected
    digests = packed_windows(spark, str(tmp_path))
    assert digests.columns == ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    assert sorted((order(r.doc_id), r.start, r.length, r.ids_crc32) for r in digests.collect()) == \
        sorted((i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())) for i, start, ids in expected)


def test_a_million_spaces_are_encoded():
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    ids = np.frombuffer(Encoder(ranks).encode("a" + " " * 1_200_000 + "b c"), "<i4").tolist()
    token = {rank: text for text, rank in ranks.items()}
    assert b"".join(map(token.__getitem__, ids)) == b"a" + b" " * 1_200_000 + b"b c"
    assert [token[i] for i in ids[-2:]] == [b" b", b" c"]


def test_windows_have_the_least_slack():
    assert fullest_window({7: 1, 5: 2, 3: 4}, 12) == {7: 1, 5: 1}
    assert fullest_window({7: 3, 4: 1}, 12) == {7: 1, 4: 1}
    histogram = {9: 40, 6: 7, 3: 50, 1: 2}
    plan = plan_windows(histogram, 12)
    assert {n: sum(times * taken.get(n, 0) for times, taken in plan) for n in histogram} == histogram
