"""Quality scores learned from trusted good texts and unlabelled ones."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparktally.llm.common import chosen_by_hash

#: Texts of either kind, trusted or unlabelled, that the classifier is fitted on at most.
MAX_DOCS_PER_KIND = 10_000
_OTHER = np.array([b for b in range(32, 127) if not chr(b).isalpha()])


def text_features(text: str | None) -> np.ndarray:
    """Measures of writing style that do not depend on a text's length or language.

    Shares of each ASCII digit, sign and space among the bytes, of capitals among ASCII letters,
    of words without letters or in capitals; mean word length; how often a word repeats the one
    before or one of the last distinct words; how much the commonest words take up.
    """
    raw = (text or "").encode("utf-8", "surrogatepass")
    words = raw.split()
    n = max(len(words), 1)
    counts = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    upper, lower = counts[65:91].sum(), counts[97:123].sum()
    kinds = Counter(words)
    common = kinds.most_common(10)
    shares = [
        upper / max(upper + lower, 1),
        counts[128:].sum() / max(len(raw), 1),
        sum(a == b for a, b in zip(words, words[1:])) / n,
        sum(w.isupper() for w in words) / n,
        sum(not w.isalpha() and w.isascii() for w in words) / n,
        common[0][1] / n if common else 0.0,
        sum(c for _, c in common) / n,
        sum(c for c in kinds.values() if c == 1) / n,
    ]
    lengths = [len(raw) / n / 20, np.log1p(n) / 10]
    return np.concatenate([np.sqrt(counts[_OTHER] / max(len(raw), 1)), np.sqrt(shares), lengths])


def _matrix(texts: pd.Series) -> np.ndarray:
    return np.array([text_features(t) for t in texts])


def _expanded(x: np.ndarray) -> np.ndarray:
    """Features with their squares: too little and too much of a measure may both be bad."""
    return np.hstack([x, x * x, np.ones((len(x), 1))])


@dataclass
class QualityModel:
    """A logistic model over expanded style measures."""

    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray

    def probability(self, features: np.ndarray) -> np.ndarray:
        x = np.clip((features - self.mean) / self.spread, -8, 8)
        return 1 / (1 + np.exp(-np.clip(_expanded(x) @ self.weights, -500, 500)))

    def score(self) -> Column:
        """A vectorised function of a text column: the probability that the text is good."""

        @F.pandas_udf("double")
        def good_probability(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for batch in texts:
                yield pd.Series(self.probability(_matrix(batch)) if len(batch) else [], dtype=float)

        return good_probability


def fit_positive_unlabelled(
    positive: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 1500
) -> QualityModel:
    """Minimise the non-negative unbiased risk by gradient descent.

    The risk of taking good texts for bad is measured on the trusted texts.  The risk of taking
    bad ones for good is that of calling all unlabelled texts good, less the part ``prior`` that
    good texts have in it.  That difference estimates a risk and so cannot be below zero; a step
    at which it is goes the other way, which keeps the model from fitting the noise.
    """
    mean, spread = unlabelled.mean(axis=0), unlabelled.std(axis=0) + 1e-3
    model = QualityModel(mean, spread, np.zeros(2 * len(mean) + 1))
    xp, xu = (_expanded(np.clip((x - mean) / spread, -8, 8)) for x in (positive, unlabelled))
    first = second = np.zeros_like(model.weights)
    for step in range(1, steps + 1):
        gp, gu = xp @ model.weights, xu @ model.weights
        up, uu = (1 / (1 + np.exp(-np.clip(g, -500, 500))) for g in (gp, gu))
        loss_as_bad = np.logaddexp(0, gu).mean() - prior * np.logaddexp(0, gp).mean()
        as_bad = uu @ xu / len(xu) - prior * (up @ xp) / len(xp)
        as_good = prior * ((up - 1) @ xp) / len(xp)
        gradient = (as_good + as_bad if loss_as_bad >= 0 else -as_bad) + 1e-4 * model.weights
        first = 0.9 * first + 0.1 * gradient
        second = 0.999 * second + 0.001 * gradient**2
        move = first / (1 - 0.9**step) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
        model.weights = model.weights - 0.02 * move
    return model


def fit(docs: DataFrame, labels: DataFrame, max_docs: int = MAX_DOCS_PER_KIND) -> QualityModel:
    """Fit the classifier on ``docs``, of which ``labels`` marks some (``doc_id``, ``quality``).

    Trusted texts are those labelled 1.  The unlabelled set is drawn from all of ``docs`` without
    looking at labels.  The class prior is estimated as the share of ones among the labels.  Each
    set has at most ``max_docs`` texts, taken by the hash of their id.  Null labels are left out;
    without trusted texts every score is 0.5.
    """
    marked = labels.where("quality is not null").select("doc_id", "quality").distinct()
    prior = marked.agg(F.avg("quality")).first()[0]
    good = chosen_by_hash(marked.where("quality = 1").select("doc_id"), max_docs)
    some = chosen_by_hash(docs.where("doc_id is not null").select("doc_id").distinct(), max_docs)
    # The broadcast holds 2 * max_docs ids at most.
    ids = good.withColumn("trusted", F.lit(True)).unionAll(some.withColumn("trusted", F.lit(False)))

    @F.pandas_udf("array<double>")
    def features(texts: pd.Series) -> pd.Series:
        return pd.Series(list(_matrix(texts)))

    sample = docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id")
    rows = sample.select("trusted", features("text").alias("x")).toPandas()
    sets = [np.array(rows.loc[rows["trusted"] == t, "x"].tolist()) for t in (True, False)]
    if not len(sets[0]):
        size = len(text_features(None))
        return QualityModel(np.zeros(size), np.ones(size), np.zeros(2 * size + 1))
    return fit_positive_unlabelled(*sets, float(prior))


def score_quality(docs: DataFrame, model: QualityModel, text: str = "text") -> DataFrame:
    """``docs`` with ``score`` (0 to 1, higher: more likely good) and ``predicted`` (0 or 1).

    Null texts score like empty ones.  Whole texts are read, whatever their length; columns named
    ``score`` or ``predicted`` are replaced.
    """
    scored = docs.withColumn("score", model.score()(F.col(text)))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
