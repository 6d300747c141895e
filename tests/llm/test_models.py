"""Quality rules, fingerprints, language identification and scoring."""

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from ledgerlens.llm import blocks
from ledgerlens.llm.fingerprints import compare_with_edits, count_near, find_near
from ledgerlens.llm.language import ContextTrees, identify_language
from ledgerlens.llm.language_model import DISCOUNT, PRIOR, Automaton, score_texts
from ledgerlens.llm.quality import judge_quality, keep_good
from ledgerlens.llm.texts import chunks, read_documents
from tests.llm.rows import PASSAGE, ROWS, documents, folded, order, words


def quality_counts(text):
    w, seen, duplicates = words(text), set(), 0
    for line in (text or "").split("\n"):
        duplicates += bool(words(line)) and line in seen
        seen.add(line)
    windows = Counter(tuple(w[i:i + 8]) for i in range(len(w) - 7))
    covered = {i + k for i in range(len(w) - 7) if windows[tuple(w[i:i + 8])] > 1 for k in range(8)}
    return len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")), duplicates, len(covered)


def test_quality_counts_and_verdicts(spark):
    found = judge_quality(documents(spark)).collect()
    assert sorted((order(r[0]), *r[1:6]) for r in found) == sorted((order(i), *quality_counts(text)) for i, text in ROWS)
    assert all(r.base_failed == (r.n_words < 20 or 100 * r.n_repeat_words > 30 * r.n_words) for r in found)
    assert not any(r.base_failed and r.kept for r in found)
    kept = keep_good(documents(spark))
    assert kept.columns == ["doc_id", "text", "n"] and kept.count() == sum(r.kept for r in found)
    assert judge_quality(documents(spark, [])).count() == 0


def test_a_document_is_kept_unless_a_rule_rejects_it(spark):
    rows = [*ROWS, (20, "plain words of a document " * 2 + " ".join(f"w{i}" for i in range(20))), (21, " ".join(f"$ w{i}" for i in range(40))),
            (22, " ".join(f"WORD{i}" for i in range(40))), (23, "\n".join(f"line {i // 3} of this" for i in range(30))),
            (24, "\n".join(f"line {i} of this" for i in range(30))), (25, " ".join(f"w{i} #" if i < 4 else f"w{i}" for i in range(50)))]
    expected = {}
    for i, text in rows:
        n_words, chars, symbols, repeated_lines, repeated = quality_counts(text)
        expected.setdefault(i, []).append(
            n_words >= 20 and 100 * repeated <= 30 * n_words and 10 * symbols <= n_words
            and 2 * repeated_lines <= 1 + (text or "").count("\n") and 100 * len(re.findall("[A-Z]", text or "")) <= 30 * chars)
    found = judge_quality(documents(spark, rows)).collect()
    assert all(r.kept in expected[r.doc_id] for r in found)
    assert {i: expected[i] for i in range(20, 26)} == {20: [True], 21: [False], 22: [False], 23: [False], 24: [True], 25: [True]}


def test_fingerprints_are_weighted_votes_on_hashed_bits(spark):
    def fingerprint(text):
        votes, total = [0] * 64, 0
        for word in words(text):
            weight, h = min(len(word), 16) ** 2, xxhash.xxh64_intdigest(word.encode(), 42)
            total += weight
            votes = [v + weight * (h >> i & 1) for i, v in enumerate(votes)]
        return sum(1 << i for i, v in enumerate(votes) if 2 * v > total)

    rows = [(i, text) for i, text in ROWS if i not in (6, 7, None)]
    texts = dict(sorted(((i, text or "") for i, text in rows), reverse=True))
    following = dict(zip(texts, [*list(texts)[1:], next(iter(texts))]))
    for r in compare_with_edits(documents(spark, rows)).collect():
        text = texts[r.doc_id]
        edit = text[:len(text) - len(text) // 3] + texts[following[r.doc_id]][:len(text) // 3]
        assert (r.fingerprint, r.edited_fingerprint) == (f"{fingerprint(text):016x}", f"{fingerprint(edit):016x}")
        assert r.near_edited == 1 - (fingerprint(text) ^ fingerprint(edit)).bit_count() / 64


def test_edits_take_the_start_of_the_next_document(spark):
    rows = [(i, text) for i, text in ROWS if i not in (6, None)]
    texts = dict(sorted(((i, text or "") for i, text in rows), reverse=True))
    following = dict(zip(texts, [*list(texts)[1:], next(iter(texts))]))
    edit = {i: text[:len(text) - len(text) // 3] + texts[following[i]][:len(text) // 3] for i, text in texts.items()}
    found = compare_with_edits(documents(spark, rows)).collect()
    assert sorted((r.doc_id, r.n_chars, r.edited_sha256) for r in found) == \
        sorted((i, len(text or ""), hashlib.sha256(edit[i].encode()).hexdigest()) for i, text in rows)
    prints = {r.doc_id: r.fingerprint for r in found}
    assert prints[8] == prints[9] == "0" * 16 and len(set(prints.values())) > 8
    assert all(r.near_next == 1 - (int(r.fingerprint, 16) ^ int(prints[following[r.doc_id]], 16)).bit_count() / 64 for r in found)
    assert compare_with_edits(documents(spark, [])).count() == 0


def test_block_tables_find_all_near_fingerprints(spark):
    rng = random.Random(3)
    numbers = [rng.getrandbits(64) for _ in range(60)]
    numbers += [n ^ sum(1 << b for b in rng.sample(range(64), k % 5 + 1)) for k, n in enumerate(numbers)]
    table = spark.createDataFrame([(n - (1 << 63),) for n in numbers], "fingerprint long")
    found = {(r[0] + (1 << 63), r[1] + (1 << 63)) for r in find_near(table, table).collect()}
    assert found == {(a, b) for a in numbers for b in numbers if (a ^ b).bit_count() <= 3}


def test_near_fingerprints_are_counted_with_their_copies(spark):
    prints = [0, 0, 0, 7, 15, (1 << 64) - 1, (1 << 64) - 2, 1 << 63, 0]
    ids = [1, 2, 3, 4, 5, 6, 7, 8, None]
    table = spark.createDataFrame([(i, f"{n:016x}") for i, n in zip(ids, prints)], "doc_id long, fingerprint string")
    found = count_near(table, F.col("doc_id") % 2 == 0).collect()
    expected = {i: sum((n ^ m).bit_count() <= 3 for m in prints) if i and i % 2 == 0 else None for i, n in zip(ids, prints)}
    assert {r.doc_id: r.n_near for r in found} == expected and len(found) == len(ids)
    assert count_near(table.limit(0), F.lit(True)).count() == 0


@pytest.mark.parametrize("block_bytes", [1 << 23, 2000])
def test_scores_use_all_training_documents(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(blocks.deal, "__defaults__", (block_bytes,))
    held_out = lambda i: i in (2, 8)
    rows = [*ROWS, *[(30 + k, "one two three " * 60 + "four") for k in range(5)]]
    counts, arcs, histories = Counter(), Counter(), Counter()
    tokens_of = lambda text: [None, None, *words(folded(text)), None]
    for i, text in rows:
        tokens = tokens_of(text)
        if not held_out(i):
            counts.update(tokens[2:])
            arcs.update(zip(tokens, tokens[1:], tokens[2:]))
            histories.update(zip(tokens[:-1], tokens[1:-1]))
    total, kinds = sum(counts.values()), len(counts)

    def probability(before, last, token):
        alone = (counts[token] - DISCOUNT if counts[token] else DISCOUNT * kinds / (kinds + 1)) / total
        return (arcs[before, last, token] + PRIOR * alone) / (histories[before, last] + PRIOR)

    expected = []
    for i, text in rows:
        tokens = tokens_of(text)
        base = sum(math.log10((counts[t] + 0.1) / (total + 0.1 * (kinds + 1))) for t in tokens[2:])
        score = sum(math.log10(probability(*tokens[k:k + 3])) for k in range(len(tokens) - 2))
        expected.append((order(i), held_out(i), len(tokens) - 2, sum(counts[t] > 0 for t in tokens[2:]), total,
                         pytest.approx(base), pytest.approx(score)))
    found = score_texts(documents(spark, rows), ~F.col("doc_id").isin(2, 8)).collect()
    assert sorted(((order(r[0]), *r[1:]) for r in found), key=lambda r: (r[0], r[2])) == sorted(expected, key=lambda r: (r[0], r[2]))
    assert {r.score for r in score_texts(documents(spark, rows), F.lit(False)).collect()} == {0.0}
    assert score_texts(documents(spark, []), F.lit(True)).count() == 0


def test_arcs_of_each_state_add_up_to_one():
    text = random.Random(8).choices(range(6), k=200)
    arcs = Counter(zip(text, text[1:], text[2:]))
    ngrams = np.array(list(arcs))
    histories = Counter()
    for (a, b, _), n in arcs.items():
        histories[a, b] += n
    seen = np.bincount(text, minlength=7)  # the last one is unknown
    automaton = Automaton(seen, seen.sum(), 6)
    automaton.learn(*ngrams.T, np.array(list(arcs.values())), np.array([histories[a, b] for a, b, _ in arcs]))
    for before, last in [*list(histories)[:20], (6, 1), (6, 6)]:
        begins = np.arange(7)
        scores = automaton.walk(np.arange(7), begins, begins + 1, np.full(7, before), np.full(7, last))
        assert np.dot(10 ** scores, [1] * 6 + [7]) == pytest.approx(1)


def test_counts_of_any_size_are_packed():
    counts = np.array([0, 1, 254, 255, 256, 2**40, 3])
    assert blocks.unpacked_counts(pa.scalar(blocks.packed_counts(counts).tobytes(), pa.binary())).tolist() == counts.tolist()
    assert not len(blocks.unpacked_counts(pa.scalar(blocks.packed_counts(counts[:0]).tobytes(), pa.binary())))


def test_unknown_words_score_below_known_ones(spark):
    rows = [*ROWS, (20, PASSAGE), (21, " ".join(f"unheard{i}" for i in range(13)))]
    found = {r.doc_id: r for r in score_texts(documents(spark, rows), F.col("doc_id") < 20).collect()}
    assert found[20].n_tokens == found[21].n_tokens and found[21].n_known == 1
    assert found[21].score < found[20].score


def test_held_out_texts_score_above_single_words(spark, sample_dir):
    scores = score_texts(read_documents(spark, sample_dir), F.col("doc_id") % 10 != 0).where("held_out")
    base, score = scores.agg(F.sum("base_score"), F.sum("score")).first()
    assert score > base


def test_languages_of_held_out_documents(spark, sample_dir):
    known = read_documents(spark, sample_dir)
    found = identify_language(known, F.col("doc_id") % 4 != 2).join(known.select("doc_id", "lang"), "doc_id").where("doc_id % 4 = 2")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95
    odd = known.select("doc_id", "text", "lang").limit(0).union(spark.createDataFrame(
        [(1, None, "en"), (2, "12 3", "en"), (3, "the", None)], "doc_id long, text string, lang string"))
    assert {r.doc_id: r.lang_pred for r in identify_language(odd, F.lit(True)).collect()} == {1: "und", 2: "und", 3: "en"}
    assert identify_language(odd.limit(0), F.lit(True)).count() == 0


def test_languages_of_texts_of_one_and_two_bytes(spark):
    rows = [(1, "an ant and a banana", "aa"), (2, "zu zig zag, zoo", "bb"), (3, "z", None), (4, "zo", None), (5, "a", None), (6, "", None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r.doc_id: r.lang_pred for r in identify_language(table, F.lit(True)).collect()}
    assert found == {1: "aa", 2: "bb", 3: "bb", 4: "bb", 5: "aa", 6: "und"}


def test_code_lengths_escape_to_shorter_contexts():
    learned = {"aa": ["an ant and a banana", "bananas"], "bb": ["zu zig zag, zoo", "Ünï"]}
    rows, counts = [], {}
    for lang, texts in learned.items():
        grams = Counter(data[k:k + 3] for text in texts for data in [text.encode()] for k in range(len(data) - 2))
        rows += [{"lang": lang, "gram": int.from_bytes(gram), "n": n} for gram, n in grams.items()]
        counts[lang] = [Counter(), Counter(), grams]
        for gram, n in grams.items():
            counts[lang][0][gram[2:]] += n
            counts[lang][1][gram[1:]] += n

    def bits(lang, data):
        total = 0.0
        for k in range(len(data)):
            p = 1 / 256
            for size in range(min(k, 2) + 1):
                context = data[k - size:k]
                seen = {gram[-1]: n for gram, n in counts[lang][size].items() if gram[:-1] == context}
                n, kinds = sum(seen.values()), len(seen)
                p = seen[data[k]] / (n + kinds) if data[k] in seen else p * (kinds / (n + kinds) if n else 1)
            total -= math.log2(p)
        return total

    texts = ["", "a", "zo", "ban", "an ant zag", "Ünï 日本", "q" * 50]
    (_, chunk), = chunks(pa.array(texts))
    found = ContextTrees(rows).code_lengths(chunk)
    assert found == pytest.approx(np.array([[bits(lang, text.encode()) for text in texts] for lang in ("aa", "bb")]), rel=1e-5)
