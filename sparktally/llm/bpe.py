"""Byte-level BPE: encode texts through a table of distinct words, decode ids through their pieces."""

from __future__ import annotations

import json
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparktally.llm.common import common_words, ids_by_word

#: How byte-level BPE cuts text before merging: contractions, letters, numbers, signs, spaces.
CUTS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Distinct words, the commonest of a corpus, whose ids every task holds.
COMMON_WORDS = 200_000
#: Texts whose distinct words a task looks up together.
TEXTS_AT_ONCE = 2000


def _byte_of_sign() -> dict[str, int]:
    """The byte that each sign of a byte-level vocabulary stands for.

    Printable bytes stand for themselves; the others follow in order from U+0100.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def read_tokenizer(path: str) -> dict[str, dict]:
    """The ``pieces`` (bytes and their ids) and ``added`` tokens of a byte-level BPE file.

    Tasks get them along with their code, so only the caller needs the file.  Raises
    ``ValueError`` for other kinds of tokenizers, for added tokens that depend on the text around
    them, and if merges aren't numbered in the order in which they apply.
    """
    with open(path, encoding="utf-8") as file:
        parts = json.load(file)
    cut, vocabulary = parts["pre_tokenizer"] or {}, parts["model"]["vocab"]
    if cut.get("type") != "ByteLevel" or cut.get("add_prefix_space") or parts["normalizer"]:
        raise ValueError(f"{path} is not a plain byte-level tokenizer")
    if any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in parts["added_tokens"]):
        raise ValueError(f"{path} has added tokens that change the text around them")
    merged = [vocabulary["".join(m if isinstance(m, list) else m.split(" "))] for m in parts["model"]["merges"]]
    if merged != sorted(merged):
        raise ValueError(f"{path} numbers its merges in another order than it applies them")
    byte_of, added = _byte_of_sign(), {t["content"]: t["id"] for t in parts["added_tokens"]}
    pieces = {bytes(map(byte_of.__getitem__, p)): i for p, i in vocabulary.items() if p not in added}
    return {"pieces": pieces, "added": added}


class Merger:
    """Merges the bytes of texts into token ids, four bytes each."""

    def __init__(self, pieces: dict[bytes, int], added: dict[str, int]) -> None:
        self.merges = tiktoken.Encoding("words", pat_str=CUTS, mergeable_ranks=pieces, special_tokens=added)
        self.added = set(added)
        lengths = {i: len(p) for p, i in pieces.items()} | {i: len(t.encode()) for t, i in added.items()}
        self.length = np.array([lengths.get(i, 0) for i in range(max(lengths) + 1)])

    def text(self, text: str) -> bytes:
        return np.array(self.merges.encode(text, allowed_special=self.added, disallowed_special=()), np.int32).tobytes()

    def words(self, words: list[str]) -> list[bytes]:
        """The ids of each word with a space before it.

        Words are put together to one text, as calls cost more than merges, and the ids are cut
        where words end.  White space at the end of a word could join the next one, so such words
        are merged on their own.
        """
        plain = [bool(w) and not w[0].isspace() and not w[-1].isspace() for w in words]
        together = [f" {w}" for w, p in zip(words, plain) if p]
        ids = self.text("".join(together))
        ends = np.cumsum(self.length[np.frombuffer(ids, np.int32)])
        cuts = 4 * np.searchsorted(ends, np.cumsum([0, *[len(w.encode()) for w in together]]), side="right")
        parts = (ids[a:b] for a, b in pairwise(cuts.tolist()))
        return [next(parts) if p else self.text(f" {w}") for w, p in zip(words, plain)]


def encode(docs: DataFrame, tokenizer: dict[str, dict], text: str = "text", ids: str = "ids", most: int = COMMON_WORDS) -> DataFrame:
    """``docs`` with the token ids of each whole text as an array in column ``ids``.

    Null and empty texts have no ids.  The ids of the commonest distinct words are worked out once
    for all texts and joined back by position in every task; the table of these words has a fixed
    size.  Rarer words are merged where they occur.  Texts are never shuffled.
    """
    words = common_words(docs, text, most).toArrow()["word"].to_pylist()
    common = dict(zip(words, Merger(**tokenizer).words([w or "" for w in words])))

    @F.arrow_udf("array<int>")
    def encoded(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        merger = Merger(**tokenizer)

        def of_words(words: list[str]) -> list[bytes]:
            found = [*map(common.get, words)]
            others = iter(merger.words([w for w, ids in zip(words, found) if ids is None]))
            return [next(others) if ids is None else ids for ids in found]

        for array in texts:
            parts = [array[at : at + TEXTS_AT_ONCE] for at in range(0, len(array) or 1, TEXTS_AT_ONCE)]
            yield pa.concat_arrays([ids_by_word(part, of_words, lambda starts: [*map(merger.text, starts)]) for part in parts])

    return docs.withColumn(ids, encoded(F.col(text)))


def decode(docs: DataFrame, tokenizer: dict[str, dict], ids: str = "ids", text: str = "text") -> DataFrame:
    """``docs`` with the text that each array of ``ids`` stands for in column ``text``.

    Each id is joined with its piece by position, in the order of the array.  Ids that the
    tokenizer lacks and nulls are skipped, bytes that aren't UTF-8 become U+FFFD, and a null array
    gives an empty text.
    """
    of = {i: piece for piece, i in tokenizer["pieces"].items()}
    of |= {i: sign.encode() for sign, i in tokenizer["added"].items()}
    # Pieces may hold parts of a character, so they are put together as hexadecimal digits.
    pieces = F.split(F.lit(" ".join(of.get(i, b"").hex() for i in range(max(of) + 1))), " ")
    digits = F.array_join(F.transform(ids, lambda i: F.get(pieces, i)), "")
    return docs.withColumn(text, F.coalesce(F.make_valid_utf8(F.unhex(digits).cast("string")), F.lit("")))
