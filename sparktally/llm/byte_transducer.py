"""Byte-level BPE as a finite-state transducer: reads the bytes of a word, writes its token ids.

Merging pairs by rank gives a row of tokens in which each two neighbours would also stay apart on
their own, and no other row has that property.  So a word can be read from left to right: at each
byte the transducer knows every token that may be under way and the token before it, and writes the
last token of the bytes so far.  From the end of the word backwards, each of these tokens says where
the one before it ended.  Sets of ways are the states of a deterministic machine, built when a word
first needs them.
"""

from __future__ import annotations

import base64
import codecs
from array import array
from collections.abc import Iterator
from itertools import chain, islice, pairwise, repeat

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparktally.llm.bpe import CUTS
from sparktally.llm.common import ids_by_word

#: Steps between states that a worker keeps before it starts afresh.
MAX_STEPS = 800_000
#: Pairs of tokens that it keeps with whether they stay apart.
MAX_PAIRS = 100_000
#: Longer words, in bytes, are read on their own.
LONG_WORD = 64
#: Texts that a worker handles at a time.
TEXTS_AT_ONCE = 1000
#: Tokens that the decoder turns into bytes at a time.
DECODED_AT_ONCE = 65_536
#: The rank of a merge that never happens.
NEVER = float("inf")
#: Stands for the token before a word's first.
NONE = -1


def read_ranks(path: str) -> dict[bytes, int]:
    """The tokens of a rank file, one base64 token and its rank a line, with their ids."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


class Transducer:
    """Turns the bytes of one word into token ids by the ``ranks`` of a byte-level BPE.

    A state is the set of ways in which the bytes so far can go on.  A way is the last whole token
    and the place in the tree of tokens that the next one has reached, both in one number.
    """

    def __init__(self, ranks: dict[bytes, int]) -> None:
        if any(bytes([b]) not in ranks for b in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for each byte")
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.length = np.zeros(max(self.tokens) + 1, np.int64)
        self.length[list(self.tokens)] = [*map(len, self.tokens.values())]
        self.tree: dict[int, int] = {}
        self.whole: dict[int, int] = {}
        for token, rank in ranks.items():
            place = 0
            for byte in token:
                place = self.tree.setdefault(place << 8 | byte, len(self.tree) + 1)
            self.whole[place] = rank
        self.inner = {key >> 8 for key in self.tree}
        self.ends: dict[tuple[bytes, int], list[tuple[bytes, float]]] = {}
        self.restart()

    def restart(self) -> None:
        """Forget all states; they are built again when needed."""
        self.apart: dict[int, bool] = {}
        self.ways = [array("q", [NONE << 32]).tobytes()]  # as bytes they take a third of the memory
        self.number = {self.ways[0]: 0}
        self.steps: dict[int, int] = {}  # new ones, which are sorted in with the others now and then
        self.sorted_steps = np.array([[-1], [0]])

    def make_room(self) -> None:
        if len(self.steps) + self.sorted_steps.shape[1] > MAX_STEPS:
            self.restart()

    def merged(self, word: bytes) -> list[bytes]:
        """The last two parts that merging pairs by rank leaves of ``word``."""
        parts = [word[i : i + 1] for i in range(len(word))]
        while len(parts) > 2:
            pairs = [self.ranks.get(a + b, NEVER) for a, b in zip(parts, parts[1:])]
            at = pairs.index(min(pairs))
            if pairs[at] == NEVER:
                raise ValueError(f"merging by rank never forms the token {word!r}")
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def parts_at_end(self, token: bytes, side: int) -> list[tuple[bytes, float]]:
        """The parts that stand at one end of ``token`` while it is put together.

        Each comes with the rank of the merge that takes it in.  Side 0 is the left end, 1 the right.
        """
        if (token, side) not in self.ends:
            parts = [(token, NEVER)]
            while len(parts[-1][0]) > 1:
                whole = parts[-1][0]
                parts.append((self.merged(whole)[side], self.ranks[whole]))
            self.ends[token, side] = parts
        return self.ends[token, side]

    def stay_apart(self, left: bytes, right: bytes) -> bool:
        """Whether no merge crosses the border between ``left`` and ``right``.

        One does if two parts that touch there form a token before either is taken into its own
        side.  Of merges of one rank the leftmost comes first.
        """
        for b, taken_right in self.parts_at_end(right, 0):
            for a, taken_left in self.parts_at_end(left, 1):
                rank = self.ranks.get(a + b, NEVER)
                if rank < taken_left and rank <= taken_right and rank != NEVER:
                    return False
        return True

    def step(self, state: int, byte: int) -> int:
        """The state after ``byte``, and in the lowest 32 bits the last token of the bytes so far."""
        ways, ended = array("q"), 0
        if len(self.apart) > MAX_PAIRS:
            self.apart.clear()
        for way in array("q", self.ways[state]):
            place = self.tree.get((way & 0xFFFFFFFF) << 8 | byte)
            if place is None:
                continue
            last = way >> 32
            if place in self.inner:
                ways.append(last << 32 | place)
            token = self.whole.get(place)
            if token is not None:
                pair = last << 32 | token
                if pair not in self.apart:
                    self.apart[pair] = last == NONE or self.stay_apart(self.tokens[last], self.tokens[token])
                if self.apart[pair]:
                    ended = token
                    ways.append(token << 32)
        ways = ways.tobytes()
        after = self.number.setdefault(ways, len(self.ways))
        if after == len(self.ways):
            self.ways.append(ways)
        self.steps[state << 8 | byte] = after << 32 | ended
        return after << 32 | ended

    def encode(self, word: bytes) -> list[int]:
        """The ids of ``word``."""
        if word in self.ranks:
            return [self.ranks[word]]
        self.make_room()
        state, ended, steps = 0, array("I"), self.steps
        for byte in word:
            step = steps.get(state << 8 | byte) or self.step(state, byte)
            state = step >> 32
            ended.append(step & 0xFFFFFFFF)
        ids, at = [], len(word)
        while at:
            ids.append(ended[at - 1])
            at -= len(self.tokens[ids[-1]])
        return ids[::-1]

    def steps_of(self, keys: np.ndarray) -> np.ndarray:
        """The steps from many states, each key a state and the byte that it reads."""
        known, steps = self.sorted_steps
        at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
        found = steps[at]
        new = np.flatnonzero(known[at] != keys)
        if len(new):
            distinct, which = np.unique(keys[new], return_inverse=True)
            taken = [self.steps.get(key) or self.step(key >> 8, key & 0xFF) for key in distinct.tolist()]
            found[new] = np.array(taken)[which]
        return found

    def encode_all(self, words: list[bytes]) -> list[bytes]:
        """The ids of each of ``words``, four bytes each.  All words read their next byte together."""
        ids = [array("I", self.encode(w)).tobytes() if w in self.ranks or not 0 < len(w) <= LONG_WORD else None for w in words]
        others = [w for w, known in zip(words, ids) if known is None]
        if not others:
            return ids
        self.make_room()
        if len(self.steps) > 0.1 * self.sorted_steps.shape[1]:
            new = [np.fromiter(part, np.int64, len(self.steps)) for part in (self.steps, self.steps.values())]
            steps = np.hstack([self.sorted_steps, new])
            self.sorted_steps = steps[:, np.unique(steps[0], return_index=True)[1]]
            self.steps.clear()
        size = np.fromiter(map(len, others), np.int64, len(others))
        end = np.cumsum(size)
        order = np.argsort(-size, kind="stable")  # longer words come first
        longest, begin = size[order], (end - size)[order]
        read = np.frombuffer(b"".join(others), np.uint8)
        ended, state = np.zeros(len(read), np.uint32), np.zeros(len(others), np.int64)
        for place in range(longest[0]):
            going = np.searchsorted(-longest, -place)
            at = begin[:going] + place
            step = self.steps_of(state[:going] << 8 | read[at])
            state[:going] = step >> 32
            ended[at] = step & 0xFFFFFFFF
        written, at, begin = np.zeros(len(read), bool), end, end - size
        while len(at):
            written[at - 1] = True
            at = at - self.length[ended[at - 1]]
            more = at > begin
            at, begin = at[more], begin[more]
        packed = ended[written].tobytes()
        rest = (packed[a:b] for a, b in pairwise([0, *(4 * np.cumsum(written)[end - 1]).tolist()]))
        return [next(rest) if known is None else known for known in ids]


class WordIds:
    """The ids of texts, four bytes each."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.transducer = Transducer(ranks)
        self.cuts = regex.compile(CUTS)

    def texts(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, whose words are merged on their own."""
        # A space and letters need no cutting.
        cut = [[t] if t[:1] == " " and t[1:].isalpha() else self.cuts.findall(t) for t in texts]
        ids = iter(self.transducer.encode_all([w.encode("utf-8", "surrogatepass") for w in chain.from_iterable(cut)]))
        return [b"".join(islice(ids, len(words))) for words in cut]

    def words(self, words: list[str]) -> list[bytes]:
        """The ids of each word with a space before it."""
        return self.texts([f" {word}" for word in words])


_words: dict[int, WordIds] = {}


def _word_ids(ranks: dict[bytes, int]) -> WordIds:
    """The states of this worker, which later tasks on it go on using."""
    key = hash(frozenset(ranks.items()))
    if key not in _words:
        _words.clear()
        _words[key] = WordIds(ranks)
    return _words[key]


def _packed(ids: pa.ListArray) -> pa.Array:
    """Each list of ids as the bytes that it takes in memory."""
    offsets = pa.array(ids.offsets.to_numpy() * 4, pa.int32())
    return pa.Array.from_buffers(pa.binary(), len(ids), [None, offsets.buffers()[1], ids.values.buffers()[1]])


def _in_parts(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """The arrays as short ones, so that little of them is in memory twice."""
    for whole in arrays:
        for at in range(0, len(whole) or 1, TEXTS_AT_ONCE):
            yield whole[at : at + TEXTS_AT_ONCE]


def encode(docs: DataFrame, ranks: dict[bytes, int], text: str = "text", ids: str = "ids") -> DataFrame:
    """``docs`` with the token ids of each whole text, packed as in files of training tokens.

    Column ``ids`` holds four bytes an id, the lowest first.  Null and empty texts have none.
    Texts are never shuffled, so repeated rows and rows without an id need no special care.
    """

    @F.arrow_udf("binary")
    def encoded(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        words = _word_ids(ranks)
        for part in _in_parts(texts):
            yield _packed(ids_by_word(part, words.words, words.texts))

    return docs.withColumn(ids, encoded(F.col(text)))


def decoded_text(ids: bytes | None, tokens: dict[int, bytes]) -> str:
    """The text of packed ``ids``, decoded piece by piece.

    A character may be spread over several tokens, so the decoder keeps the bytes of an unfinished
    one.  Bytes that never become a character turn into U+FFFD; ids without a token are skipped.
    """
    decoder = codecs.getincrementaldecoder("utf-8")("replace")
    ids = np.frombuffer(ids or b"", "<u4")
    pieces = [
        decoder.decode(b"".join(map(tokens.get, ids[at : at + DECODED_AT_ONCE].tolist(), repeat(b""))))
        for at in range(0, len(ids), DECODED_AT_ONCE)
    ]
    return "".join([*pieces, decoder.decode(b"", final=True)])


def decode(docs: DataFrame, ranks: dict[bytes, int], ids: str = "ids", text: str = "text") -> DataFrame:
    """``docs`` with the text that the packed ``ids`` stand for; null ids give an empty text."""

    @F.arrow_udf("string")
    def decoded(packed: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens = {rank: token for token, rank in ranks.items()}
        for part in _in_parts(packed):
            yield pa.array([decoded_text(ids, tokens) for ids in part.to_pylist()], pa.string())

    return docs.withColumn(text, decoded(F.col(ids)))
