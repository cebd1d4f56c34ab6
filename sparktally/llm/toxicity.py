"""Toxicity scores from two Kneser-Ney models, one of toxic and one of ordinary text."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparktally.llm.common import chosen_by_hash, in_parts

#: Characters in the longest counted sequence, the predicted one included.
ORDER = 6
#: Taken from each count and given to the shared lower-order model.
DISCOUNT = 0.75
#: Words per span; the most toxic span decides, so that one insult in a long text still counts.
SPAN_WORDS = 2
#: Labelled documents of each class that the models are fitted on at most.
MAX_DOCS_PER_CLASS = 4000
#: Characters of text whose distinct words are scored together.
CHARS_AT_ONCE = 1_000_000
#: Marked words of more characters are scored one by one: they share few sequences, which would only take memory.
LONG_WORD = 16


def _marked(word: str) -> str:
    return f"\x02{word}\x03"


def _sequences(text: pd.Series, toxic: pd.Series) -> dict[str, list[int]]:
    """How often each character sequence of up to ORDER occurs in ordinary and toxic words."""
    words = (Counter(), Counter())
    for t, y in zip(text, toxic):
        words[int(y)].update((t or "").lower().split())
    counts: dict[str, list[int]] = {}
    for y in (0, 1):
        for word, n in words[y].items():
            marked = _marked(word)
            for end in range(2, len(marked) + 1):
                counts.setdefault(marked[max(0, end - ORDER) : end], [0, 0])[y] += n
    return counts


def _count_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        counts = _sequences(batch["text"], batch["toxic"])
        yield pd.DataFrame(
            {
                "sequence": list(counts),
                "ordinary": [c[0] for c in counts.values()],
                "toxic": [c[1] for c in counts.values()],
            }
        )


class ToxicityModel:
    """Log-likelihood ratios of character sequences, toxic over ordinary.

    Both models back off to one shared distribution of continuations.  Where neither class has
    seen a sequence its shared part cancels, so only the weights given to backing off remain:
    rare expressions speak for a class as little as the counts allow.
    """

    def __init__(self, counts: dict[str, tuple[int, int]]) -> None:
        shared, contexts = _continuations(counts)
        seen: dict[str, np.ndarray] = {}
        for sequence, (ordinary, toxic) in counts.items():
            total = seen.setdefault(sequence[:-1], np.zeros(4))
            total += (ordinary, toxic, ordinary > 0, toxic > 0)
        self.ratio: dict[str, float] = {}
        self.backoff: dict[str, float] = {}
        weight = {}
        for context, (n0, n1, kinds0, kinds1) in seen.items():
            w = (DISCOUNT * kinds0 / n0 if n0 else 1.0, DISCOUNT * kinds1 / n1 if n1 else 1.0)
            weight[context] = w
            self.backoff[context] = math.log(w[1] / w[0])
        for sequence, both in counts.items():
            low = _continued(sequence[1:], shared, contexts)
            context = sequence[:-1]
            p = [
                (max(c - DISCOUNT, 0) / seen[context][y] if c else 0) + weight[context][y] * low
                for y, c in enumerate(both)
            ]
            self.ratio[sequence] = math.log(p[1] / p[0])
        self.low, self.scale = 0.0, 1.0

    def sequence(self, sequence: str) -> float:
        """The log-likelihood ratio of the last character of ``sequence`` after the others."""
        ratio = self.ratio.get(sequence)
        return self.backoff.get(sequence[:-1], 0.0) if ratio is None else ratio

    def word(self, word: str) -> float:
        """The log-likelihood ratio of one word, its end included."""
        marked, total = _marked(word), 0.0
        for end in range(2, len(marked) + 1):
            total += self.sequence(marked[max(0, end - ORDER) : end])
        return total

    def words(self, words: list[str]) -> np.ndarray:
        """As :meth:`word` for each of ``words``; a sequence that many of them hold is looked up once."""
        marked = pa.array(map(_marked, words), pa.string())
        length = pc.utf8_length(marked).to_numpy()
        at = [np.flatnonzero((length >= end) & (length <= LONG_WORD)) for end in range(2, LONG_WORD + 1)]
        sequences = pa.concat_arrays(
            pc.utf8_slice_codeunits(marked.take(pa.array(i)), max(0, end - ORDER), end) for end, i in enumerate(at, 2)
        ).dictionary_encode()
        ratios = np.array([*map(self.sequence, sequences.dictionary.to_numpy(zero_copy_only=False))], float)
        totals = np.bincount(np.concatenate(at), ratios[sequences.indices], len(words))
        for i in np.flatnonzero(length > LONG_WORD):
            totals[i] = self.word(words[i])
        return totals

    def texts(self, texts: pa.Array) -> np.ndarray:
        """The highest log-likelihood ratio per word among the spans of each text; 0 if it has no words."""
        highest = []
        for part in in_parts(iter([pa.record_batch([texts], ["text"])]), CHARS_AT_ONCE):
            found = pc.utf8_split_whitespace(pc.utf8_trim_whitespace(pc.fill_null(part["text"], "")))
            each = found.flatten().dictionary_encode()
            distinct = each.dictionary.to_numpy(zero_copy_only=False)
            # A text without words is split into one empty string.
            ratios = np.where(distinct == "", 0.0, self.words([word.lower() for word in distinct]))
            for words in np.split(ratios[each.indices], np.cumsum(found.value_lengths())[:-1]):
                sums = np.cumsum(np.append(0.0, words))
                span = min(SPAN_WORDS, len(words))
                highest.append((sums[span:] - sums[:-span]).max() / span)
        return np.array(highest, float)

    def calibrate(self, ratios: np.ndarray, toxic: np.ndarray) -> None:
        """Fit the slope and offset that turn span ratios into probabilities."""
        if not 0 < toxic.sum() < len(toxic):
            self.low, self.scale = math.inf, 1.0
            return
        x = (ratios - ratios.mean()) / (ratios.std() or 1.0)
        a, b = 1.0, 0.0
        for _ in range(2000):
            p = 1 / (1 + np.exp(-(a * x + b)))
            a -= 0.5 * (np.mean((p - toxic) * x) + 0.001 * a)
            b -= 0.5 * np.mean(p - toxic)
        self.scale = a / (ratios.std() or 1.0)
        self.low = ratios.mean() - b / self.scale

    def score(self) -> Column:
        """A vectorised function of a text column: the probability that the text is toxic."""

        @F.arrow_udf("double")
        def toxic_probability(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in texts:
                z = np.clip(self.scale * (self.texts(batch) - self.low), -500, 500)
                yield pa.array(1 / (1 + np.exp(-z)))

        return toxic_probability


def _continuations(counts: dict) -> tuple[Counter, dict[str, list[int]]]:
    """In how many longer sequences each shorter one ends, over both classes, and per context."""
    shared: Counter = Counter()
    longer = set(counts)
    while longer := {s for s in longer if len(s) > 1}:
        shorter = Counter(s[1:] for s in longer)
        shared.update(shorter)
        longer = set(shorter)
    contexts: dict[str, list[int]] = {}
    for sequence, n in shared.items():
        total = contexts.setdefault(sequence[:-1], [0, 0])
        total[0] += n
        total[1] += 1
    return shared, contexts


def _continued(sequence: str, shared: Counter, contexts: dict[str, list[int]]) -> float:
    """The shared probability of the last character after the others."""
    p = 1 / 0x10000
    for start in range(len(sequence) - 1, -1, -1):
        total = contexts.get(sequence[start:-1])
        if total:
            p = (max(shared[sequence[start:]] - DISCOUNT, 0) + DISCOUNT * total[1] * p) / total[0]
    return p


def fit(docs: DataFrame, labels: DataFrame, max_docs: int = MAX_DOCS_PER_CLASS) -> ToxicityModel:
    """Fit the two models on the texts of ``docs`` that ``labels`` marks (``doc_id``, ``toxic``).

    At most ``max_docs`` documents of each class are used, taken by the hash of their id.  Four
    fifths of them are counted; the others set the point at which a ratio means toxic.  Null
    labels are left out.  Without rows of both classes every text scores 0.
    """
    marked = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).distinct()
    ids = [chosen_by_hash(marked.where(F.col("toxic") == y), max_docs) for y in (0, 1)]
    # The broadcast holds 2 * max_docs ids at most.
    sample = docs.select("doc_id", "text").join(F.broadcast(ids[0].unionAll(ids[1])), "doc_id")
    part = F.pmod(F.xxhash64(F.lit("part"), "doc_id"), F.lit(5))
    counted = (
        sample.where(part != 0)
        .select("text", "toxic")
        .mapInPandas(_count_batches, "sequence string, ordinary long, toxic long")
        .groupBy("sequence")
        .agg(F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic"))
        .toArrow()
    )
    sequence, ordinary, toxic = (column.to_pylist() for column in counted.columns)
    model = ToxicityModel(dict(zip(sequence, zip(ordinary, toxic))))

    @F.arrow_udf("double")
    def ratio(texts: pa.Array) -> pa.Array:
        return pa.array(model.texts(texts))

    tuned = sample.where(part == 0).select(ratio("text").alias("ratio"), "toxic").toPandas()
    model.calibrate(tuned["ratio"].to_numpy(float), tuned["toxic"].to_numpy(float))
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """``docs`` with ``score`` (0 to 1, higher: more likely toxic) and ``predicted`` (0 or 1).

    Null, empty and blank texts hold no evidence and score like a text of neutral words.  Whole
    texts are read, whatever their length; columns named ``score`` or ``predicted`` are replaced.
    """
    scored = docs.withColumn("score", model.score()(F.col(text)))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
