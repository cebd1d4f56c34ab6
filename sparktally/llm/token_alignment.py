"""Which tokens of two tokenizers stand for the same text, counted over a corpus with bitmaps.

Documents are cut into blocks.  For each pair of tokens that overlap somewhere in a block there is a
bitmap of the block's documents that hold it, and one for each binary digit of how often they do so
beyond once.  Blocks share no documents, so what the bitmaps count can be added up; afterwards the
same bitmaps carry each pair's count back to its documents.  Pairs are never kept one by one for
each document.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from itertools import chain, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from sparktally.llm.bpe import Merger
from sparktally.llm.common import staged

#: A block ends after so many documents or characters; a longer document is a block of its own.
BLOCK_DOCS = 4096
BLOCK_CHARS = 4_000_000
#: Bytes of a bitmap that has a bit for each document.  Shorter ones list the documents instead.
BITMAP_BYTES = BLOCK_DOCS // 8

DOC_FIELDS = "place int, n_a long, n_b long, n_groups long, n_links long, groups string"
PAIR_FIELDS = "a int, b int, plane int, n_docs long, docs binary"


def _cut_at_spaces(model: bytes) -> bool:
    """Whether a sentencepiece ``model`` ends a token before every space between two other signs.

    So does BPE without a piece that goes on after such a space, if it takes texts as they are.
    """
    parts = ModelProto.FromString(model)
    how, read = parts.trainer_spec, parts.normalizer_spec
    as_is = read.add_dummy_prefix and read.escape_whitespaces and not read.precompiled_charsmap
    return as_is and how.model_type == how.BPE and not any(re.search("[^▁]▁", p.piece) for p in parts.pieces)


class Tokenizers:
    """Byte-level BPE (A) and a sentencepiece model (B) over a space and the text."""

    def __init__(self, pieces: dict[bytes, int], model: bytes) -> None:
        self.a = Merger(pieces, {})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.bytes_b = {i: self._piece(i) for i in range(self.b.get_piece_size())}
        self.length_b = np.array([*map(len, self.bytes_b.values())])
        # Spaces at which both tokenizers cut, whatever stands around them; none for other models.
        self.gap = re.compile(r" (?<=\S )(?=\S)" if _cut_at_spaces(model) else "(?!)")
        # Each id before another of its row, as the last of A, and as the last of B in a group.
        self.written = [f"{i}{sign}" for i in range(max(*pieces.values(), *self.bytes_b) + 1) for sign in ",|;"]

    def _piece(self, i: int) -> bytes:
        piece = self.b.id_to_piece(i)
        return bytes([int(piece[3:-1], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()

    def align(self, texts: list[str | None]) -> tuple[np.ndarray, list[str], np.ndarray]:
        """Numbers of A tokens, B tokens, groups and links, the groups as text, and all links in order.

        Both tokenizers cut texts at the same spaces, so each distinct word between these is
        aligned once for all ``texts``.  A text that either tokenizer changes has no tokens.
        """
        words = [self.gap.split(text) if text else [] for text in texts]
        distinct = list(dict.fromkeys(chain.from_iterable(words)))
        numbers, groups, links, changed = self._align_words(distinct)
        words = [found if changed.isdisjoint(found) else [] for found in words]
        place, groups = dict(zip(distinct, range(len(distinct)))), dict(zip(distinct, groups))
        at = np.fromiter(map(place.__getitem__, chain.from_iterable(words)), np.int64)
        until = np.cumsum(numbers[:, at], axis=1)
        n_links = numbers[3]
        # The links of a word stand together; each place where it occurs takes them all.
        first = (np.cumsum(n_links) - n_links)[at] - until[3] + n_links[at]
        links = links[np.arange(n_links[at].sum()) + np.repeat(first, n_links[at])]
        ends = np.cumsum([0, *map(len, words)])
        numbers = np.diff(np.pad(until, ((0, 0), (1, 0)))[:, ends])
        return numbers, ["".join(map(groups.__getitem__, found))[:-1] for found in words], links

    def _align_words(self, words: list[str]) -> tuple[np.ndarray, list[str], np.ndarray, set[str]]:
        """The same for ``words`` with a space before each, and those that B changes; A keeps all bytes.

        Both rows of tokens are cut where both have an end.  A link is a place between two
        neighbouring ends of either row: it lies in one A token and one B token.
        """
        whole = [f" {word}".encode() for word in words]
        a, b = self.a.words(words), self.b.encode(words, num_threads=1)
        changed = {i for i, ids in enumerate(b) if b"".join(map(self.bytes_b.__getitem__, ids)) != whole[i]}
        for i in changed:
            whole[i], a[i], b[i] = b"", b"", []
        a, b = np.frombuffer(b"".join(a), np.int32).astype(np.int64), np.fromiter(chain.from_iterable(b), np.int64)
        ends_a, ends_b = np.cumsum(self.a.length[a]), np.cumsum(self.length_b[b])
        ends = np.sort(np.concatenate([ends_a, ends_b]), kind="stable")
        ends = ends[np.diff(ends, prepend=0) > 0]
        links = a[np.searchsorted(ends_a, ends)] * len(self.bytes_b) + b[np.searchsorted(ends_b, ends)]
        both = np.intersect1d(ends_a, ends_b, assume_unique=True)
        # Twice the number of a token's group, and one more in B, sorts tokens as they are written.
        place = np.concatenate([2 * np.searchsorted(both, ends_a), 2 * np.searchsorted(both, ends_b) + 1])
        order = np.argsort(place, kind="stable")
        place, ids = place[order], np.concatenate([a, b])[order]
        sign = np.where(np.diff(place, append=-1) != 0, 1 + place % 2, 0)
        written = [*map(self.written.__getitem__, (3 * ids + sign).tolist())]
        word_ends = np.cumsum([*map(len, whole)], dtype=np.int64)
        numbers = np.array([np.diff(np.searchsorted(of, word_ends, "right"), prepend=0) for of in (ends_a, ends_b, both, ends)])
        cuts = [0, *np.cumsum(numbers[0] + numbers[1]).tolist()]
        return numbers, ["".join(written[i:j]) for i, j in pairwise(cuts)], links, {words[i] for i in changed}


def _blocks(texts: list[str | None], most_chars: int) -> Iterator[slice]:
    start, chars = 0, 0
    for i, text in enumerate(texts):
        if i > start and (i - start == BLOCK_DOCS or chars + len(text or "") > most_chars):
            yield slice(start, i)
            start, chars = i, 0
        chars += len(text or "")
    if texts:
        yield slice(start, len(texts))


def _bitmaps(pairs: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    """The distinct ``pairs`` of sorted rows, their numbers of documents and their bitmaps."""
    starts = np.flatnonzero(np.diff(pairs, prepend=-1))
    counts = np.diff(starts, append=len(pairs))
    listed = places.astype("<u2").tobytes()
    bitmaps = [
        listed[2 * at : 2 * (at + n)]
        if 2 * n < BITMAP_BYTES
        else np.packbits(np.bincount(places[at : at + n], minlength=BLOCK_DOCS).astype(bool)).tobytes()
        for at, n in zip(starts.tolist(), counts.tolist())
    ]
    return pairs[starts], counts, bitmaps


def _documents_in(bitmap: bytes) -> np.ndarray:
    if len(bitmap) < BITMAP_BYTES:
        return np.frombuffer(bitmap, "<u2")
    return np.flatnonzero(np.unpackbits(np.frombuffer(bitmap, np.uint8)))


def align(
    docs: DataFrame,
    pieces: dict[bytes, int],
    model: bytes,
    keep: Callable[[Column], Column] = lambda groups: groups,
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """The alignment of both tokenizers over ``docs`` (``doc_id``, ``text``), written in blocks.

    ``pieces`` are the tokens of a byte-level BPE with their ids, ``model`` is a sentencepiece model
    file's content.  A row is one of two kinds: a document's numbers and ``groups`` (tokens in
    order, like ``a1,a2|b1;a3|b2,b3``), or a bitmap of the documents that link ``a`` with ``b``.
    ``keep`` may turn the groups into something shorter before they are written.
    """
    kind = docs.schema["doc_id"].dataType
    fields = StructType.fromDDL(f"block long, {DOC_FIELDS}, {PAIR_FIELDS}")
    fields = StructType([StructField("doc_id", kind), *fields])

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = Tokenizers(pieces, model)
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            texts = batch.column(1).to_pylist()
            schema = pa.schema([("doc_id", batch.schema.types[0]), *[(f.name, ARROW[f.dataType.typeName()]) for f in fields[1:]]])

            def rows(n: int, **known) -> pa.RecordBatch:
                known["block"] = np.full(n, block)
                arrays = [pa.array(known[f.name], f.type) if f.name in known else pa.nulls(n, f.type) for f in schema]
                return pa.RecordBatch.from_arrays(arrays, schema=schema)

            for part in _blocks(texts, block_chars):
                n = part.stop - part.start
                numbers, groups, links = tokenizers.align(texts[part])
                named = dict(zip(("n_a", "n_b", "n_groups", "n_links"), numbers))
                yield rows(n, doc_id=batch.column(0)[part], place=range(n), groups=groups, **named)
                places = np.repeat(np.arange(n), named["n_links"])
                keys, times = np.unique(links * BLOCK_DOCS + places, return_counts=True)
                planes = [times > 0, *[(times - 1) >> digit & 1 > 0 for digit in range(int(max(times, default=1) - 1).bit_length())]]
                for plane, there in enumerate(planes):
                    pairs, counts, bitmaps = _bitmaps(*np.divmod(keys[there], BLOCK_DOCS))
                    a, b = np.divmod(pairs, len(tokenizers.bytes_b))
                    yield rows(len(a), a=a, b=b, plane=np.full(len(a), plane), n_docs=counts, docs=bitmaps)
                block += 1

    written = docs.select("doc_id", "text").mapInArrow(aligned, fields)
    return staged(written.withColumn("groups", keep(F.col("groups"))), "token-alignment")


ARROW = {"long": pa.int64(), "integer": pa.int32(), "string": pa.string(), "binary": pa.binary()}
#: How often a document in a bitmap of this plane holds the pair, on top of the other planes.
TIMES = "if(plane = 0, 1L, shiftleft(1L, plane - 1))"


def pair_counts(aligned: DataFrame) -> DataFrame:
    """For each pair of linked tokens ``a`` and ``b`` its ``n_docs`` documents and ``n_links`` links."""
    return aligned.where("a is not null").groupBy("a", "b").agg(
        F.expr("sum(if(plane = 0, n_docs, 0L))").alias("n_docs"), F.expr(f"sum(n_docs * {TIMES})").alias("n_links")
    )


def document_scores(aligned: DataFrame) -> DataFrame:
    """How well the links of each document agree with those of the corpus.

    Returns ``doc_id``, ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``groups``, ``n_best`` (links
    of a token of A with its most frequent partner by documents, ties included) and ``count_sum``
    (documents that hold each link's pair, summed over the links).  One row for each row given to
    :func:`align`: null and empty texts have zeros, and repeated rows count as documents.
    """
    most = F.max("n_docs").over(Window.partitionBy("a"))
    counts = pair_counts(aligned).select("a", "b", F.col("n_docs").alias("count"), (F.col("n_docs") == most).cast("long").alias("best"))
    # Written first, so that Spark can split a pair that most blocks hold.
    counts = staged(counts, "token-pair-counts")
    bitmaps = aligned.where("a is not null").select("block", "a", "b", "docs", F.expr(TIMES).alias("times"))
    found = bitmaps.join(counts, ["a", "b"]).selectExpr("block", "docs", "times * count as count", "times * best as best")

    def scored(rows: pd.DataFrame) -> pd.DataFrame:
        sums = np.zeros((BLOCK_DOCS, 2), np.int64)
        for docs, *values in zip(rows["docs"], rows["count"], rows["best"]):
            sums[_documents_in(docs)] += values
        places = np.flatnonzero(sums[:, 0])
        return pd.DataFrame({"block": rows["block"].iat[0], "place": places, "count_sum": sums[places, 0], "n_best": sums[places, 1]})

    scores = found.groupBy("block").applyInPandas(scored, "block long, place int, count_sum long, n_best long")
    kept = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups"]
    return aligned.where("place is not null").join(scores, ["block", "place"], "left").select(
        *kept, *[F.coalesce(c, F.lit(0)).alias(c) for c in ("n_best", "count_sum")]
    )
