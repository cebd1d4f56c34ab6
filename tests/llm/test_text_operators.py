"""Each text operator against a brute-force version, an exact round trip or held-out labels.

All texts are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import os
import re
import textwrap
import tracemalloc
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from sparktally.llm import (
    bpe,
    chat,
    decontamination,
    exact_dedup,
    language_model,
    licenses,
    line_dedup,
    ngram_join,
    quality,
    toxicity,
)
from sparktally.llm.common import components

DOCS = "doc_id long, text string"
WORDS = "red blue green one two three four five six seven eight nine ten hill lake tree road".split()


def passage(seed: int, n: int = 60) -> str:
    return " ".join(WORDS[(seed * 7 + i * i * (seed + 3)) % len(WORDS)] + str((seed * i) % 13) for i in range(n))


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Nulls, empty and blank texts, a very long one, repeated rows and a row without an id."""
    long = passage(5, 30_000)
    near = passage(1).replace("red", "rot", 1)
    rows = [(1, passage(1)), (2, near), (3, passage(1)), (4, None), (5, ""), (6, " \n "), (7, long), (8, long),
            (9, passage(2)), (9, passage(2)), (None, passage(2)), (10, "one two"), (11, "One\ttwo")]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)


def test_components_follow_chains_and_hubs(spark):
    edges = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 140)] + [(7, 7)]
    found = {r.node: r.root for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 1 for i in range(1, 41)} | {i: 100 for i in range(100, 140)}


def test_exact_duplicates(odd_docs, no_docs):
    got = exact_dedup.exact_duplicates(odd_docs).collect()
    rows = [(r.doc_id, re.sub(r"[\x20\x09-\x0D]+", " ", r.text or "")) for r in odd_docs.collect()]
    groups: dict = {}
    for doc_id, text in rows:
        groups.setdefault(text, []).append(doc_id)
    want = Counter()
    for doc_id, text in rows:
        keep = min(i for i in groups[text] if i is not None)
        want[doc_id, keep, len(groups[text]), doc_id == keep, hashlib.sha256(text.encode()).hexdigest()] += 1
    assert Counter(map(tuple, got)) == want
    assert exact_dedup.exact_duplicates(no_docs).count() == 0


def test_exact_duplicates_shuffle_digests_not_texts(odd_docs):
    plan = exact_dedup.exact_duplicates(odd_docs)._jdf.queryExecution().optimizedPlan().toString()
    before_join = plan.partition("Join LeftSemi")[2].splitlines()[1]
    assert "AS text_sha256#" in before_join and not re.search(r"[\[ ]text#\d+[,\]]", before_join)
    assert "isnotnull(sha2" not in plan


@pytest.mark.parametrize("by", [ngram_join.Similarity(), ngram_join.Similarity(3, 90)])
def test_near_duplicates(spark, odd_docs, by):
    changed = [(100 + i, " ".join(w if j != i * 5 else "new" for j, w in enumerate(passage(3, 90).split()))) for i in range(12)]
    docs = odd_docs.where("doc_id is not null").unionAll(spark.createDataFrame(changed, DOCS))
    sets = {}
    for r in docs.collect():
        w = (r.text or "").lower().split()
        sets[r.doc_id] = {tuple(w[i : i + by.words]) for i in range(max(len(w) - by.words + 1, 1))} if w else set()
    root = {i: i for i in sets}
    for _ in sets:
        for a, x in sets.items():
            for b, y in sets.items():
                if x and y and 100 * len(x & y) >= by.percent * len(x | y):
                    root[a] = root[b] = min(root[a], root[b])
    got = ngram_join.near_duplicates(docs, by).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(sets[i]), root[i]) for i in sets}
    assert len(got) == docs.count()


def test_near_duplicates_read_a_few_characters_at_once(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "_CHARS_AT_ONCE", 10)
    docs = spark.createDataFrame([*((i, passage(i % 3)) for i in range(9)), (9, None), (10, "")], DOCS)
    got = {r.doc_id: r.component_id for r in ngram_join.near_duplicates(docs.coalesce(1)).collect()}
    assert got == {i: i % 3 for i in range(9)} | {9: 9, 10: 10}


def test_near_duplicates_of_nothing(no_docs):
    assert ngram_join.near_duplicates(no_docs).count() == 0


def test_repeated_lines_go_but_the_first(spark, odd_docs, no_docs):
    rows = [(1, "a long line of six words\n}\nfirst"), (2, "second\na long line of six words\n}"), (3, "}\nthird"), (4, None)]
    docs = spark.createDataFrame(rows, DOCS).selectExpr("*", "'kept' as pos", "7 as _id", "8 as lines", "9 as row")
    got = {r.doc_id: (r.text, r.n_lines_removed, r.pos) for r in line_dedup.dedup_lines(docs).collect()}
    # The brace goes where it follows the repeated line; on its own it stays.
    assert got == {1: (rows[0][1], 0, "kept"), 2: ("second", 2, "kept"), 3: (rows[2][1], 0, "kept"), 4: (None, 0, "kept")}
    assert line_dedup.dedup_lines(docs).select("_id", "lines", "row").distinct().collect() == [(7, 8, 9)]
    assert line_dedup.dedup_lines(odd_docs).count() == odd_docs.count()
    assert line_dedup.dedup_lines(no_docs).count() == 0


@pytest.mark.parametrize("min_words", [1, 5, 6])
def test_whole_repeated_runs_go(spark, min_words):
    """Against all runs of all texts, made up of few distinct lines so that many runs repeat."""
    kinds = ["a", "b", "c c", "d d d", "e e e e e e", "", " ", " a "]
    picks = np.random.default_rng(3).integers(0, len(kinds), (60, 9)).tolist()
    texts = ["\n".join(kinds[k] for k in row[: 1 + i % 9]) for i, row in enumerate(picks)]
    texts += ["one\n" + "w " * 10 + "\nx\ny", "two\n" + "w " * 10 + "\nx\ny\nend", "p q\nr s\n\nt u", "p q\nr s\nt u\n\nlast"]
    seen, want = set(), {}
    for i, text in enumerate(texts):
        lines = [k for k, line in enumerate(text.split("\n")) if line.strip()]
        words = [text.split("\n")[k].split() for k in lines]
        gone = set()
        for a in range(len(lines)):
            for b in range(a + 1, len(lines) + 1):
                run = tuple(map(tuple, words[a:b]))
                if sum(map(len, run)) >= min_words:
                    gone.update(range(a, b) if run in seen else ())
                    seen.add(run)
        ends = [*lines[1:], text.count("\n") + 1]
        removed = {k for j in gone for k in range(lines[j], ends[j])}
        want[i] = ("\n".join(line for k, line in enumerate(text.split("\n")) if k not in removed), len(gone))
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS)
    assert {r.doc_id: (r.text, r.n_lines_removed) for r in line_dedup.dedup_lines(docs, min_words).collect()} == want


def test_toxicity_on_unseen_rows(spark, odd_docs, no_docs):
    rows = [(i, passage(i, 40 + i % 9) + (" you vile snarkle" if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(400)]
    frame = spark.createDataFrame(rows, DOCS + ", toxic int")
    model = toxicity.fit(frame.where("doc_id < 300"), frame.where("doc_id < 300").select("doc_id", "toxic"))
    held = toxicity.score_toxicity(frame.where("doc_id >= 300"), model).collect()
    assert sum(r.predicted == r.toxic for r in held) >= 0.95 * len(held)
    assert all(0 <= r.score <= 1 for r in toxicity.score_toxicity(odd_docs, model).collect())
    empty = toxicity.fit(no_docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert {r.predicted for r in toxicity.score_toxicity(odd_docs, empty).collect()} == {0}


def test_toxicity_of_words_scored_together(monkeypatch):
    """Against one word after the other, for odd white space, capitals, long words and texts without words."""
    counts = toxicity._sequences(pd.Series([passage(1), "you vile snarkle"]), pd.Series([0, 1]))
    model = toxicity.ToxicityModel({s: tuple(n) for s, n in counts.items()})
    texts = [passage(1), None, "", " \n\u3000", "Vile\x1csnarkle\x00 \u2028red1", "vile", "\u0391\u03a3 \u0130 red", "vile" * 400 + " lake", passage(3)]

    def highest(text):
        words = (text or "").lower().split()
        sums = np.cumsum([0.0, *map(model.word, words)])
        span = min(toxicity.SPAN_WORDS, len(words))
        return (sums[span:] - sums[:-span]).max() / span if words else 0.0

    want = [highest(t) for t in texts]
    for most in (10, 1_000_000):
        monkeypatch.setattr(toxicity, "CHARS_AT_ONCE", most)
        assert model.texts(pa.array(texts, pa.string())).tolist() == want
    assert model.texts(pa.array([], pa.string())).tolist() == []


def test_toxicity_looks_up_each_sequence_once(monkeypatch):
    model, seen = toxicity.ToxicityModel({"\x02r": (1, 1)}), []
    monkeypatch.setattr(model, "sequence", lambda s: seen.append(s) or 0.0)
    model.texts(pa.array([passage(1), passage(2)]))
    assert seen and len(seen) == len(set(seen))


def test_quality_on_unseen_rows(spark, odd_docs, no_docs):
    rows = [(i, passage(i) if i % 4 else passage(i).upper().replace(" ", "!! "), int(i % 4 > 0)) for i in range(400)]
    frame = spark.createDataFrame(rows, DOCS + ", quality int")
    model = quality.fit(frame.where("doc_id < 300"), frame.where("doc_id < 300").select("doc_id", "quality"))
    held = quality.score_quality(frame.where("doc_id >= 300"), model).collect()
    assert sum(r.predicted == r.quality for r in held) >= 0.95 * len(held)
    assert all(0 <= r.score <= 1 for r in quality.score_quality(odd_docs, model).collect())
    empty = quality.fit(no_docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert {r.score for r in quality.score_quality(odd_docs, empty).collect()} == {0.5}


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a tokenizer file")
def test_bpe_agrees_with_the_tokenizer_library(spark, odd_docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    own, library = bpe.read_tokenizer(path), Tokenizer.from_file(path)
    texts = ["I'm here  now \n\n ok", "<|endoftext|> a<|endoftext|>", "é 中文 ½ 😀 x \x1f", " lead", "trail "]
    docs = odd_docs.unionAll(spark.createDataFrame([(50 + i, t) for i, t in enumerate(texts)], DOCS))
    for most in (3, bpe.COMMON_WORDS):  # most words are rare, or none
        for r in bpe.decode(bpe.encode(docs, own, most=most), own, text="back").collect():
            assert r.ids == library.encode(r.text or "", add_special_tokens=False).ids
            assert r.back == library.decode(r.ids, skip_special_tokens=False)


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a tokenizer file")
def test_decoding_odd_ids(spark):
    own = bpe.read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = own["pieces"]
    half = ids["é".encode()[:1]]
    rows = [(1, [ids[b"a"], None, -4, 10**6, ids[b"b"]]), (2, None), (3, []), (4, [half, ids[b"b"]]), (5, [ids[b"\0"]])]
    got = bpe.decode(spark.createDataFrame(rows, "doc_id long, ids array<int>"), own).collect()
    assert {r.doc_id: r.text for r in got} == {1: "ab", 2: "", 3: "", 4: "\ufffdb", 5: "\0"}


def test_licenses(spark, odd_docs):
    rows = [(1, "Copyright 2020 A. Writer\nReleased under the MIT Licence"), (2, "text\n*All rights reserved*\nmore"), (3, "MIT")]
    known = licenses.known_licenses(spark)
    got = {tuple(r) for r in licenses.scan_licenses(spark.createDataFrame(rows, DOCS), known).collect()}
    assert got == {(1, 0, "MIT"), (2, 2, "All rights reserved")}
    assert licenses.scan_licenses(odd_docs, known).count() == 0


def test_complete_licenses(spark):
    """Neither other line breaks nor another copyright line hide a license."""
    texts = dict(licenses.full_texts())
    names = ["MIT", "ISC", "BSD-2-Clause", "BSD-3-Clause", "Zlib", "Apache-2.0"]
    wraps = [(name, width) for name in names for width in range(30, 100, 3)]
    # The holder is made up for the test.
    rows = [(i, "Copyright (c) 2021 A. Writer\n\n" + textwrap.fill(texts[name], width)) for i, (name, width) in enumerate(wraps)]
    got = licenses.scan_licenses(spark.createDataFrame(rows, DOCS), licenses.known_licenses(spark)).where("unit = 0")
    assert {(r.doc_id, r.license) for r in got.collect()} == {(i, name) for i, (name, _) in enumerate(wraps)}


def test_snapshots_of_longer_conversations_go(spark):
    # Chat turns made up for the test.
    turns = [("user", "hello"), ("assistant", "hi <|im_end|>"), ("user", None), (None, "bye")]
    rows = [(c, t, *turns[t]) for c, n in ((1, 2), (2, 4), (3, 4), (4, 1)) for t in range(n)] + [(5, 0, "user", "other"), (5, 0, "user", "other"), (None, 0, "user", "x")]
    got = chat.render_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert {(r.conv_id, r.part, r.n_turns) for r in got} == {(2, 0, 4), (5, 0, 1)}
    assert "hi < |im_end|><|im_end|>" in next(r.text for r in got if r.conv_id == 2)


def test_conversations_against_all_prefixes(spark):
    """Chat turns made up for the test: few distinct ones, so that many conversations begin alike."""
    picks = np.random.default_rng(4).integers(0, 2, (80, 6)).tolist()
    chats = {c: [(t, "user", f"text {k}") for t, k in enumerate(row[: 1 + c % 6])] for c, row in enumerate(picks)}
    chats[90] = [(1020 + t, "user", "late") for t in range(10)]
    chats[91] = [(5000 * t, "user", "rare") for t in range(3)]
    chats[92] = [(7 + t, "user", "long") for t in range(chat.BLOCK_TURNS + 1)]
    kept = {
        c for c, turns in chats.items()
        if not any(o[: len(turns)] == turns and (len(o), -d) > (len(turns), -c) for d, o in chats.items() if d != c)
    }
    rows = [(c, *turn) for c, turns in chats.items() for turn in turns]
    got = chat.render_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert {(r.conv_id, r.part, r.n_turns) for r in got} == {(c, 0, min(len(chats[c]), chat.BLOCK_TURNS)) for c in kept} | {(92, 1, 1)}
    assert next(r.text for r in got if r.conv_id == 91) == "\n".join(["<|im_start|>user\nrare<|im_end|>"] * 3)


def test_leaks(spark, odd_docs, no_docs):
    items = [(1, passage(40, 30)), (2, passage(41, 45)), (3, None), (4, "")]
    words = passage(41, 45).split()
    words[5] = words[20] = "changed"
    rows = [(1, passage(50, 100) + " " + passage(40, 30) + " " + passage(51, 70)), (2, passage(52, 33) + " " + " ".join(words)), (3, passage(53, 200))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.find_leaks(spark.createDataFrame(rows, DOCS).unionAll(odd_docs.where("doc_id = 4")), benchmark)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(1, 1), (2, 2)}
    assert decontamination.find_leaks(no_docs, benchmark).count() == 0


def test_copies_of_many_distinct_items_are_found(spark):
    """Passages with few words in common need more dimensions than one latent space has."""
    words = np.random.default_rng(1).integers(0, 10_000, (5_000, 24))
    items = [(i, " ".join(f"w{w}" for w in row)) for i, row in enumerate(words.tolist())]
    docs = [(k, " so it went on ".join(text for _, text in items[k * 50 : k * 50 + 50])) for k in range(100)]
    found = decontamination.find_leaks(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(i // 50, i) for i in range(5_000)}


def test_language_model(spark, odd_docs, no_docs):
    docs = odd_docs.selectExpr("*", "coalesce(doc_id, 0) % 3 > 0 as learned")
    counts = Counter(w for r in docs.where("learned").collect() for w in [*(r.text or "").lower().split(), "\n"])
    total, kinds = sum(counts.values()), len(counts)
    want = sorted(sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (kinds + 1))) for w in [*(r.text or "").lower().split(), "\n"]) for r in docs.collect())
    got = language_model.score_texts(docs).collect()
    assert sorted(r.base_score for r in got) == pytest.approx(want)
    assert all(r.train_tokens == total and r.score < 0 for r in got)
    assert language_model.score_texts(no_docs.selectExpr("*", "true as learned")).count() == 0


def test_byte_model_gives_probabilities():
    trie = language_model.ByteTrie({b"a": 5, b"b": 2, b" a": 3, b"  a": 1})
    assert sum(10 ** trie.log10(b"  " + bytes([b])) for b in range(256)) == pytest.approx(1)


def test_language_model_reads_few_characters_at_once():
    texts = ["a" * 3, None, "b" * 5, "c" * 40, "", "d" * 2, "e" * 9]
    batches = [pd.DataFrame({"text": texts, "row": range(7)}), pd.DataFrame({"text": [], "row": []}), pd.DataFrame({"text": [None], "row": [7]})]
    parts = [part["row"].tolist() for part in language_model.in_parts(iter(batches), 10)]
    assert parts == [[0, 1, 2], [3], [4, 5], [6], [7]]


def test_language_model_keeps_few_words_in_python():
    """Every word is another one; as Python objects they take hundreds of bytes each."""
    texts = pa.array([" ".join(f"w{i}" for i in range(k, k + 100)) for k in range(0, 100_000, 100)])
    tracemalloc.start()
    try:
        units = language_model.units_of(texts)
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert len(units.word) == 101_000 and most < 100 * len(units.word)


def test_language_model_against_brute_force(spark, odd_docs):
    """Counts every context of every byte of the learned texts in one dictionary."""
    rows = [(r.text or "", (r.doc_id or 0) % 3 > 0) for r in odd_docs.collect()]
    rows += [("the rain in the plain", True), ("a rain of plain thé", False), ("x" * 300 + " the", True)]

    def sequences(text):
        tail = b"\n"
        for word in [*text.encode().lower().split(), b"\n"]:
            coded = word if word == b"\n" else word + b" "
            for k in range(len(coded)):
                before = tail[-3:] + b" " if k < 3 else b" "
                yield (before + coded[: k + 1])[-7:]
            tail = word

    counts = Counter(q[k:] for text, learned in rows if learned for q in sequences(text) for k in range(len(q)))
    trie = language_model.ByteTrie(counts)
    want = sorted(sum(map(trie.log10, sequences(text))) for text, _ in rows)
    docs = spark.createDataFrame([(k, *row) for k, row in enumerate(rows)], "doc_id long, text string, learned boolean")
    assert sorted(r.score for r in language_model.score_texts(docs).collect()) == pytest.approx(want)


def test_rare_words_count_in_full(spark, odd_docs, monkeypatch):
    """What tasks hold in memory is a matter of speed alone."""
    docs = odd_docs.selectExpr("*", "coalesce(doc_id, 0) % 3 > 0 as learned")
    scores = lambda: sorted(r.score for r in language_model.score_texts(docs).collect())
    want = scores()
    monkeypatch.setattr(language_model, "MAX_COMMON", 5)
    assert scores() == pytest.approx(want)
