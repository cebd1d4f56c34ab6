"""Benchmark leaks: retrieve passages in a latent space, then compare their words in order."""

from __future__ import annotations

from collections.abc import Collection, Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparktally.llm.common import lower_words

#: Words in a passage of a document, and from the start of one to that of the next.
WINDOW, STRIDE = 16, 8
#: Dimensions of the latent space.
RANK = 256
#: Cosine between a passage and a benchmark passage from which their words are compared.
MIN_COSINE = 0.35
#: Part of its length that a benchmark passage keeps in the latent space it is searched in.  The
#: rest is lost to its cosines, those with its own copies included.
MIN_KEPT = 0.98
#: Part of an item's words, and of its answer's, that a document holds in the same order.
MIN_OVERLAP, MIN_ANSWER = 0.7, 0.5
#: Benchmark items that are searched for in one pass over the documents.
BLOCK_ITEMS = 10_000
#: Windows of a document that are compared with the benchmark at once, which bounds memory.
_SEARCHED = 1024
#: Benchmark passages that one task multiplies.
_MULTIPLIED = 2048
#: Benchmark passages whose vectors are held at once, and that share a space that loses nothing.
_HELD = 128
_SIGNS = b".,;:!?\"'()[]"


def _plain_words(text: str | None) -> list[bytes]:
    return [word for raw in lower_words(text) if (word := raw.strip(_SIGNS))]


def _forms(vocabulary: list[bytes]) -> dict[bytes, int]:
    """The place of each word of ``vocabulary``, also when a sign follows it."""
    return {word + end: i for i, word in enumerate(vocabulary) for end in (b"", b".", b",", b";", b":", b"!", b"?")}


def _places(words: Collection[bytes], forms: dict[bytes, int]) -> np.ndarray:
    """The place of each word, that after the last for words that the benchmark lacks."""
    return np.fromiter(map(forms.get, words, repeat(len(forms) // 7)), np.int64, len(words))


def word_weights(docs: DataFrame, vocabulary: list[bytes]) -> np.ndarray:
    """The inverse document frequency over all of ``docs`` of each word of ``vocabulary``.

    One more weight, the mean of the others, stands for all words beyond the vocabulary.
    """
    forms = _forms(vocabulary)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = np.zeros(len(vocabulary) + 1, np.int64)
        for batch in batches:
            for text in batch["text"]:
                found[np.unique(_places(set(lower_words(text)), forms))] += 1
        held = np.flatnonzero(found[:-1])
        yield pd.DataFrame({"place": held, "n": found[held]})

    counts = docs.select("text").mapInPandas(count, "place long, n long").groupBy("place").agg(F.sum("n").alias("n"))
    rows, n = counts.toArrow(), np.zeros(len(vocabulary))  # a row for each word of the block at most
    n[rows["place"].to_numpy()] = rows["n"].to_numpy()
    weights = np.log((docs.count() + 1) / (n + 1)) + 0.1
    return np.append(weights, weights.mean())


def _vectors(places: list[np.ndarray], weights: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The TF-IDF vectors of passages, each of length 1, some at a time with the words they cover."""
    for start in range(0, len(places), _HELD):
        part = places[start : start + _HELD]
        words, at = np.unique(np.concatenate(part), return_inverse=True)
        found = np.zeros((len(part), len(words)))
        np.add.at(found, (np.repeat(np.arange(len(part)), [len(each) for each in part]), at), weights[words[at]])
        yield words, found / np.maximum(np.linalg.norm(found, axis=1, keepdims=True), 1e-9)


def latent_space(passages: DataFrame, weights: np.ndarray, rounds: int = 3) -> np.ndarray:
    """The leading right singular vectors of the passages' TF-IDF matrix, by randomised SVD.

    Random directions are multiplied with the matrix and its transpose, which partitions of
    ``passages`` (``places``) do on their own rows, and made orthogonal again after each round.
    Only products with RANK columns leave a partition, never the matrix.
    """
    width = len(weights) - 1
    basis = np.linalg.qr(np.random.default_rng(0).standard_normal((width, min(RANK, width))))[0]
    for _ in range(rounds):

        def multiply(batches: Iterator[pd.DataFrame], basis: np.ndarray = basis) -> Iterator[pd.DataFrame]:
            total = np.zeros_like(basis)
            for batch in batches:
                for words, rows in _vectors(list(batch["places"]), weights):
                    total[words] += rows.T @ (rows @ basis[words])
            yield pd.DataFrame({"row": np.arange(len(total)), "product": list(total)})

        parts = passages.mapInPandas(multiply, "row int, product array<double>")
        sums = parts.select("row", F.posexplode("product")).groupBy("row", "pos").agg(F.sum("col").alias("v")).toArrow()
        product = np.zeros_like(basis)
        product[sums["row"].to_numpy(), sums["pos"].to_numpy()] = sums["v"].to_numpy()
        basis = np.linalg.qr(product)[0]
    return basis


def common_subsequence(a: list[bytes], b: list[bytes]) -> int:
    """The length of the longest sequence of words that ``a`` and ``b`` hold in the same order."""
    places: dict[bytes, int] = {}
    for i, word in enumerate(a):
        places[word] = places.get(word, 0) | 1 << i
    full = (1 << len(a)) - 1
    open_ = full  # bits of ``a`` that end no longer sequence yet
    for word in b:
        hit = open_ & places.get(word, 0)
        open_ = ((open_ + hit) | (open_ - hit)) & full
    return len(a) - open_.bit_count()


@dataclass
class LatentSpace:
    """Some benchmark passages in a latent space that keeps nearly their full length."""

    rows: np.ndarray  # the row in ``latent`` of each place
    latent: np.ndarray  # of each word; the last row, all zero, is that of words the space lacks
    lengths: np.ndarray  # of each row of ``latent``
    vectors: np.ndarray
    owner: np.ndarray

    @classmethod
    def of(cls, words: np.ndarray, basis: np.ndarray, weights: np.ndarray, vectors: np.ndarray, owner: np.ndarray) -> LatentSpace:
        """The space that ``basis`` spans over ``words``, with passages of ``vectors`` in it."""
        rows = np.full(len(weights), len(words))
        rows[words] = np.arange(len(words))
        latent = np.vstack([weights[words, None] * basis, np.zeros(basis.shape[1])]).astype(np.float32)
        vectors = vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
        return cls(rows, latent, np.linalg.norm(latent, axis=1), vectors.astype(np.float32), owner)

    def near(self, places: np.ndarray, starts: np.ndarray, ends: np.ndarray, norm: np.ndarray) -> Iterator[tuple[int, int, float]]:
        """Each window, of squared length ``norm``, that is near a passage: its number, the item, the cosine."""
        at = self.rows[places]
        reach = np.concatenate([[0], np.cumsum(self.lengths[at])])
        # In latent space a passage is no longer than its words together, and no cosine is higher
        # than the part of its length that it keeps there.
        near = np.flatnonzero((reach[ends] - reach[starts]) ** 2 >= MIN_COSINE**2 * norm)
        for part in np.array_split(near, -(-len(near) // _SEARCHED)) if len(near) else ():
            latent = self._latent(at, starts[part])
            kept = np.flatnonzero(np.einsum("ij,ij->i", latent, latent) >= MIN_COSINE**2 * norm[part])
            if not len(kept):
                continue
            part, latent = part[kept], latent[kept]
            lengths = np.sqrt(np.maximum(norm[part], 1e-9)).astype(np.float32)
            cosines = (latent / lengths[:, None]) @ self.vectors.T
            windows, passages = np.nonzero(cosines >= MIN_COSINE)
            yield from zip(part[windows].tolist(), self.owner[passages].tolist(), cosines[windows, passages].tolist())

    def _latent(self, rows: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """The windows at ``starts`` in latent space, each the sum of its strides, which overlap."""
        each = starts[:, None] // STRIDE + np.arange(WINDOW // STRIDE)
        used = np.zeros(each[-1, -1] + 1, bool)
        used[each] = True
        strides, at = np.flatnonzero(used), np.cumsum(used) - 1
        words = strides[:, None] * STRIDE + np.arange(STRIDE)
        words = np.where(words < len(rows), rows[np.minimum(words, len(rows) - 1)], len(self.latent) - 1)
        sums = np.zeros((len(strides), self.latent.shape[1]), np.float32)
        for column in words.T:
            sums += self.latent[column]
        return sum(sums[at[column]] for column in each.T)


@dataclass
class BenchmarkIndex:
    """Some benchmark items, the latent spaces that hold their passages, and what to compare."""

    forms: dict[bytes, int]
    weights: np.ndarray
    spaces: list[LatentSpace]
    items: list[tuple[int, list[bytes], list[bytes]]]

    def leaks(self, text: str | None) -> dict[int, tuple[float, float]]:
        """The items that ``text`` holds, with the cosine and the overlap that gave them away."""
        words = lower_words(text)
        if not words:
            return {}
        at = _places(words, self.forms)
        whole = np.concatenate([[0], np.cumsum(self.weights[at] ** 2)])
        starts = np.arange(0, max(len(words) - WINDOW + STRIDE, 1), STRIDE)
        ends = np.minimum(starts + WINDOW, len(words))
        norm = whole[ends] - whole[starts]
        found: dict[int, tuple[float, float]] = {}
        plain: list[bytes] = []
        for space in self.spaces:
            for k, owner, cosine in space.near(at, starts, ends, norm):
                plain = plain or [w.strip(_SIGNS) for w in words]
                item_id, item, answer = self.items[owner]
                if item_id in found and found[item_id][0] >= cosine:
                    continue
                around = plain[max(0, starts[k] - len(item)) : ends[k] + len(item)]
                # A common sequence is no longer than the number of words that are there at all.
                if sum(map(set(around).__contains__, item)) < MIN_OVERLAP * len(item):
                    continue
                overlap = common_subsequence(item, around) / len(item)
                if overlap >= MIN_OVERLAP and common_subsequence(answer, around) >= MIN_ANSWER * len(answer):
                    found[item_id] = (cosine, overlap)
        return found


def _spaces(places: list[np.ndarray], owner: np.ndarray, weights: np.ndarray, basis: np.ndarray) -> list[LatentSpace]:
    """The space of ``basis`` with the passages it keeps, and further ones for all others.

    Many passages with few words in common need more dimensions than one space has.  Those that
    it would cut short are dealt out to small spaces, each spanned by its own passages.
    """
    vectors = np.vstack([rows @ basis[words] for words, rows in _vectors(places, weights)])
    kept = np.linalg.norm(vectors, axis=1) >= MIN_KEPT
    spaces = []
    if kept.any():
        spaces.append(LatentSpace.of(np.arange(len(basis)), basis, weights, vectors[kept], owner[kept]))
    others = np.flatnonzero(~kept)
    for start, (words, rows) in enumerate(_vectors([places[i] for i in others], weights)):
        own = np.linalg.qr(rows.T)[0]
        spaces.append(LatentSpace.of(words, own, weights, rows @ own, owner[others[start * _HELD :][:_HELD]]))
    return spaces


def _index(docs: DataFrame, benchmark: DataFrame) -> BenchmarkIndex | None:
    """The index of one block of items; none if they hold no words."""
    answers = "answer" if "answer" in benchmark.columns else F.lit(None).cast("string")
    rows = benchmark.select("item_id", "text", answers).toArrow()
    items = []
    for item_id, text, answer in zip(*(c.to_pylist() for c in rows.columns)):
        if words := _plain_words(text):
            items.append((item_id, words, _plain_words(answer) or words[-max(4, len(words) // 4) :]))
    if not items:
        return None
    passages = [
        (i, [words[k] for k in part])
        for i, (_, words, _) in enumerate(items)
        for part in np.array_split(range(len(words)), -(-len(words) // (2 * WINDOW)))
    ]
    vocabulary = sorted({word for _, words, _ in items for word in words})
    forms, weights = _forms(vocabulary), word_weights(docs, vocabulary)
    places = [_places(words, forms) for _, words in passages]
    frame = benchmark.sparkSession.createDataFrame(pd.DataFrame({"places": [p.tolist() for p in places]}), "places array<long>")
    # Each partition returns a product as large as the basis, so they are few.
    frame = frame.coalesce(-(-len(places) // _MULTIPLIED))
    basis = latent_space(frame, weights)
    owner = np.array([i for i, _ in passages])
    return BenchmarkIndex(forms, weights, _spaces(places, owner, weights, basis), items)


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The items of ``benchmark`` (``item_id``, ``text``, maybe ``answer``) that ``docs`` hold.

    Returns one row per document and item: ``doc_id``, ``item_id``, ``cosine`` and ``overlap``
    (the part of the item's words that the document holds in order).  Reworded items count as long
    as MIN_OVERLAP of their words and MIN_ANSWER of their answer's are left; without answers the
    closing words stand for them.  Null, empty and blank texts neither leak nor are leaked.
    Repeated rows of an id are one document.

    Benchmarks are searched for in blocks of BLOCK_ITEMS, so the index that tasks hold is bounded
    for benchmarks of any size.
    """
    blocks = max(1, -(-benchmark.count() // BLOCK_ITEMS))
    id_types = [t.schema[c].dataType.simpleString() for t, c in ((docs, "doc_id"), (benchmark, "item_id"))]
    schema = "doc_id {}, item_id {}, cosine double, overlap double".format(*id_types)
    found = docs.sparkSession.createDataFrame([], schema)
    for block in range(blocks):
        index = _index(docs, benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block))
        if index is None:
            continue

        def search(batches: Iterator[pd.DataFrame], index: BenchmarkIndex = index) -> Iterator[pd.DataFrame]:
            for batch in batches:
                rows = [
                    (doc_id, item_id, *how)
                    for doc_id, text in zip(batch["doc_id"], batch["text"])
                    for item_id, how in index.leaks(text).items()
                ]
                yield pd.DataFrame(rows, columns=["doc_id", "item_id", "cosine", "overlap"])

        found = found.unionAll(docs.select("doc_id", "text").mapInPandas(search, schema))
    return found.groupBy("doc_id", "item_id").agg(F.max("cosine").alias("cosine"), F.max("overlap").alias("overlap"))
