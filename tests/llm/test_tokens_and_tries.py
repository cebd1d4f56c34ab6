"""Token alignment, the BPE transducer and the prefix trie against brute force and libraries.

All texts and chat turns are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
import tiktoken
import tokenizers
from pyspark.sql import functions as F

from sparktally.llm import bpe, byte_transducer, queries, token_alignment
from sparktally.llm.prefix_trie import prefix_trie

DOCS = "doc_id long, text string"
ODD_TEXTS = [
    None, "", " ", "a  b \n\t c", "a▁b", "<s>it's</s><|endoftext|>", "日本語 é\x00", "x" * 5000, "1234 't aaaa",
    "the hill by the lake", "the hill by the lake", "The lake, the lake and the lakes.", "über allen Gipfeln \r\n ist",
]


def tokenizer_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def texts(spark):
    rows = [*enumerate(ODD_TEXTS), (None, "a row without an id"), (3, "a repeated id")]
    return spark.createDataFrame(rows, DOCS).selectExpr("*", "'kept' as block", "1 as place")


@pytest.fixture(scope="module")
def ranks():
    return byte_transducer.read_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken"))


def test_transducer_agrees_with_merging(ranks):
    merges = tiktoken.Encoding("merges", pat_str=r"(?s).+", mergeable_ranks=ranks, special_tokens={})
    transducer = byte_transducer.Transducer(ranks)
    chance = random.Random(7)
    for signs in ("aab", "the nino", "abcdefghilnorst ", " \n", "é日本ü"):
        for _ in range(2000):
            word = "".join(chance.choices(signs, k=chance.randint(1, 30)))
            assert transducer.encode(word.encode()) == merges.encode_ordinary(word)


def test_transducer_survives_restarts(ranks, monkeypatch):
    words = [f"{a}{b}ing" for a in ODD_TEXTS[9].split() for b in ODD_TEXTS[11].split()]
    want = [byte_transducer.Transducer(ranks).encode(w.encode()) for w in words]
    monkeypatch.setattr(byte_transducer, "MAX_STEPS", 3)
    forgetful = byte_transducer.Transducer(ranks)
    assert [forgetful.encode(w.encode()) for w in words] == want


@pytest.mark.parametrize("most", [800_000, 300])
def test_transducer_reads_many_words_at_once(ranks, monkeypatch, most):
    monkeypatch.setattr(byte_transducer, "MAX_STEPS", most)
    monkeypatch.setattr(byte_transducer, "MAX_PAIRS", 50)
    merges = tiktoken.Encoding("merges", pat_str=r"(?s).+", mergeable_ranks=ranks, special_tokens={})
    transducer, chance = byte_transducer.Transducer(ranks), random.Random(8)
    for _ in range(5):
        words = ["".join(chance.choices("abehilnst é日", k=chance.randint(0, 90))) for _ in range(300)]
        ids = [np.frombuffer(i, np.uint32).tolist() for i in transducer.encode_all([w.encode() for w in words])]
        assert ids == [merges.encode_ordinary(w) for w in words]
    assert transducer.encode_all([]) == []


def test_transducer_states_stay_small(ranks):
    transducer, chance = byte_transducer.Transducer(ranks), random.Random(9)
    words = ["".join(chance.choices("abcdefghilnorst", k=10)).encode() for _ in range(5000)]
    tracemalloc.start()
    for word in words:
        transducer.encode(word)
    kept = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert kept < 600 * len(transducer.ways)


def test_transducer_needs_all_bytes():
    with pytest.raises(ValueError, match="each byte"):
        byte_transducer.Transducer({b"a": 0})


def test_packed_ids_round_trip(texts, ranks):
    library = tiktoken.Encoding("library", pat_str=bpe.CUTS, mergeable_ranks=ranks, special_tokens={})
    encoded = byte_transducer.encode(texts, ranks)
    rows = byte_transducer.decode(encoded, ranks, text="back").collect()
    assert len(rows) == len(ODD_TEXTS) + 2
    for r in rows:
        assert np.frombuffer(r.ids, "<u4").tolist() == library.encode_ordinary(r.text or "")
        assert (r.back, r.block) == (r.text or "", "kept")
    assert byte_transducer.decode(byte_transducer.encode(texts.limit(0), ranks), ranks).count() == 0


def test_ids_are_written_before_they_are_decoded(texts, scratch):
    texts.select("doc_id", "text").write.parquet(f"{scratch}/documents.parquet")
    found = queries.multilingual_bpe_round_trip(texts.sparkSession, scratch)
    digests = [hashlib.sha256((text or "").encode()).hexdigest() for text in [*ODD_TEXTS, "a row without an id", "a repeated id"]]
    assert sorted(r.decoded_sha256 for r in found.collect()) == sorted(digests)
    # A second Python step would give each task a second worker.
    assert found._jdf.queryExecution().sparkPlan().toString().count("ArrowEvalPython") == 1


def test_decoder_keeps_unfinished_characters(ranks, monkeypatch):
    monkeypatch.setattr(byte_transducer, "DECODED_AT_ONCE", 1)
    tokens = {i: bytes([i]) for i in range(256)}
    ids = np.array([*"a日é".encode(), 0xE6, 0x97], "<u4").tobytes()
    assert byte_transducer.decoded_text(ids, tokens) == "a日é�"
    assert byte_transducer.decoded_text(None, tokens) == ""


def aligned_by_hand(text, a, b, pieces_a, pieces_b):
    """Tokens of both sides, their groups as text and all overlapping pairs, byte by byte."""
    ids_a, ids_b = (a.encode(f" {text}", add_special_tokens=False).ids, b.encode(text)) if text else ([], [])
    owner = [[k for k, i in enumerate(ids) for _ in pieces[i]] for ids, pieces in ((ids_a, pieces_a), (ids_b, pieces_b))]
    spelt = [b"".join(pieces[i] for i in ids) for ids, pieces in ((ids_a, pieces_a), (ids_b, pieces_b))]
    if not text or spelt != [f" {text}".encode()] * 2:
        return 0, 0, 0, 0, "", []
    overlaps = list(dict.fromkeys(zip(*owner)))
    groups, i, j = [], 0, 0
    for k in range(1, len(owner[0]) + 1):
        if k == len(owner[0]) or (owner[0][k] != owner[0][k - 1] and owner[1][k] != owner[1][k - 1]):
            m, n = owner[0][k - 1] + 1, owner[1][k - 1] + 1
            groups.append(",".join(map(str, ids_a[i:m])) + "|" + ",".join(map(str, ids_b[j:n])))
            i, j = m, n
    return len(ids_a), len(ids_b), len(groups), len(overlaps), ";".join(groups), [(ids_a[x], ids_b[y]) for x, y in overlaps]


@pytest.mark.parametrize("block_chars", [4_000_000, 40])
def test_alignment_and_its_counts(texts, block_chars):
    with open(tokenizer_file("piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    pieces = bpe.read_tokenizer(tokenizer_file("byte_bpe_50k.json"))["pieces"]
    a = tokenizers.Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_proto=model)
    pieces_b = token_alignment.Tokenizers(pieces, model).bytes_b
    by_hand = [(r.doc_id, *aligned_by_hand(r.text, a, b, {i: p for p, i in pieces.items()}, pieces_b)) for r in texts.collect()]
    docs = Counter(pair for *_, links in by_hand for pair in set(links))
    links = Counter(pair for *_, links in by_hand for pair in links)
    most = defaultdict(int)
    for (x, _), n in docs.items():
        most[x] = max(most[x], n)
    want = Counter((*row, sum(docs[p] == most[p[0]] for p in pairs), sum(docs[p] for p in pairs)) for *row, pairs in by_hand)
    aligned = token_alignment.align(texts, pieces, model, block_chars=block_chars)
    assert Counter(map(tuple, token_alignment.document_scores(aligned).collect())) == want
    assert {(r.a, r.b): (r.n_docs, r.n_links) for r in token_alignment.pair_counts(aligned).collect()} == {
        p: (n, links[p]) for p, n in docs.items()
    }
    assert token_alignment.document_scores(token_alignment.align(texts.limit(0), pieces, model)).count() == 0


@pytest.fixture(scope="module")
def aligner():
    with open(tokenizer_file("piece_bpe_32k.model"), "rb") as file:
        return token_alignment.Tokenizers(bpe.read_tokenizer(tokenizer_file("byte_bpe_50k.json"))["pieces"], file.read())


def test_words_are_aligned_once_for_all_texts(aligner, monkeypatch):
    align_words, given = aligner._align_words, []
    monkeypatch.setattr(aligner, "_align_words", lambda words: given.extend(words) or align_words(words))
    numbers, groups, _ = aligner.align(["a table and a chair", "a chair and a table", None] * 50)
    assert sorted(given) == ["a", "and", "chair", "table"]
    assert numbers[0].tolist() == [5, 5, 0] * 50 and len(set(groups)) == 3


def test_words_align_like_whole_texts(aligner, monkeypatch):
    # Made-up texts: white space of all kinds beside each other, and the sign that B uses for a space.
    signs = [*"abé日9'-. \n\t\xa0\u3000\x85", " ", " ", " the", "  ", "▁"]
    draw = random.Random(5)
    texts = [None, "", *("".join(draw.choices(signs, k=draw.randrange(1, 12))) for _ in range(3000))]
    by_word = aligner.align(texts)
    monkeypatch.setattr(aligner, "gap", re.compile("(?!)"))
    whole = aligner.align(texts)
    assert by_word[1] == whole[1]
    assert all(np.array_equal(by_word[i], whole[i]) for i in (0, 2))


def test_full_bitmaps_hold_the_same_documents():
    pairs, places = np.repeat([3, 9], [4000, 2]), np.array([*range(4000), 5, 4095])
    found, counts, bitmaps = token_alignment._bitmaps(pairs, places)
    assert (found.tolist(), counts.tolist()) == ([3, 9], [4000, 2])
    assert [len(b) for b in bitmaps] == [token_alignment.BITMAP_BYTES, 4]
    assert [token_alignment._documents_in(b).tolist() for b in bitmaps] == [[*range(4000)], [5, 4095]]


def trie_by_hand(rows, origin, kept):
    own = defaultdict(list)
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            own[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    own = {c: [t[2:] for t in sorted(turns)] for c, turns in own.items()}
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(list)
    for c in sorted(own):
        whole = own.get(origin(c), [])[: kept(c)] + own[c][kept(c) :]
        ends[tuple(whole)].append(c)
        for depth in range(len(whole) + 1):
            members[tuple(whole[:depth])].append(c)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    found, leaves, saved = [], {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[k] for k in children[node]) or 1
        saved[node] = sum(saved[k] for k in children[node]) + (len(members[node]) - 1) * (len(node[-1][1]) if node else 0)
        digest = hashlib.sha256(",".join(map(str, ends[node])).encode()).hexdigest()
        parent = members[node[:-1]][0] if node else None
        found.append((members[node][0], len(node), parent, len(members[node]), len(children[node]), leaves[node], saved[node], digest))
    return found


TURNS = "conv_id long, turn long, role string, text string"


def test_trie_of_branched_conversations(spark):
    # Made-up chats: short origins, a missing origin, copies, null turns and roles, repeated rows
    # and one that is longer than a block.
    chance = random.Random(3)
    rows = [(c, t, "user" if t % 2 else None, chance.choice(["yes", "no", "", None, "why?"]))
            for c in range(60) if c % 10 != 3 for t in range(c * 7 % 9)]
    rows += [(70, None, "user", "first"), (70, 1, "user", "b"), (70, 1, "user", "a"), (70, 1, "user", "a"), (None, 1, "user", "lost")]
    rows += [(c, t, "user", str(t % 7)) for c in (80, 81) for t in range(1500 + c)]
    turns = spark.createDataFrame(rows, TURNS).selectExpr("*", "0 as pos", "'x' as depth")
    got = prefix_trie(turns, F.expr("conv_id - conv_id % 10"), F.col("conv_id") % 4, 3)
    assert Counter(map(tuple, got.collect())) == Counter(trie_by_hand(rows, lambda c: c - c % 10, lambda c: c % 4))


def test_trie_of_nothing(spark):
    assert prefix_trie(spark.createDataFrame([], TURNS), F.col("conv_id"), F.lit(0), 0).count() == 0
