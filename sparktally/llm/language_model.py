"""Language-model scores by prediction by partial matching (PPM) over bytes, and by word counts."""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import chain, groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparktally.llm.common import in_parts, staged

#: Bytes of context at most.
ORDER = 6
#: The first bytes of a word, whose context reaches back into the word before.
START = 3
#: Bytes of the word before that they see.
TAIL = 3
#: All tasks hold the contexts of so many bytes and less: 2^16 of the longest at most.
SHARED = 2
#: Costs that tasks hold at most of one kind, those with this share of all uses or more; others are joined.
MAX_COMMON = 1 << 22
#: Characters of texts that a task cuts into units together, if no single text has more.  The units of a
#: text take many times its memory.
CUT_AT_ONCE = 8_000_000
#: What ends a text; no word can hold it.
END = b"\n"
_JOB = "language-model"


class ByteTrie:
    """The bytes that followed each context, longer contexts first.

    A context that saw a byte ``n`` times gives it ``2n - 1`` parts, and leaves one part for each
    distinct byte for the case that another follows (method D); then the next shorter context
    decides, without the bytes that the longer one has ruled out.  Bytes never seen at all are
    equally likely.
    """

    def __init__(self, counts: dict[bytes, int], shared: ByteTrie | None = None) -> None:
        self.next: dict[bytes, dict[int, int]] = {}
        self.shared = shared.next if shared else {}  # further contexts
        self.open: dict[tuple, tuple[int, int]] = {}
        for sequence, n in counts.items():
            self.next.setdefault(sequence[:-1], {})[sequence[-1]] = n

    def log10(self, sequence: bytes) -> float:
        """The log10 probability of the last byte of ``sequence`` after the others."""
        context, byte = sequence[:-1], sequence[-1]
        total, ruled_out, longer = 0.0, {}, None
        for start in range(len(context) + 1):
            here = context[start:]
            seen = self.next.get(here) or self.shared.get(here)
            if not seen:
                continue
            # What the bytes that are still possible have of this context.
            left = self.open.get((longer, here))
            if left is None:
                parts = 2 * (sum(seen.values()) - sum(seen[b] for b in ruled_out))
                left = self.open[longer, here] = (parts, len(seen) - len(ruled_out))
            parts, kinds = left
            if byte in seen:
                return total + math.log10((2 * seen[byte] - 1) / parts)
            if kinds:
                total += math.log10(kinds / parts)
            ruled_out, longer = seen, here
        return total - math.log10(256 - len(ruled_out))


class Units(NamedTuple):
    """Texts as the units whose costs add up to theirs.

    Each token has two: its start, with the end of the word before as context, and the whole word,
    of which only the bytes after the start are to be coded.
    """

    unit: pa.BinaryArray
    skip: np.ndarray  # bytes of each unit that are only context
    word: np.ndarray  # for each token, the place of its word among the units
    start: np.ndarray  # for each token, the place of its start
    first: np.ndarray  # for each text, the place of its first token


def units_of(texts: pa.StringArray) -> Units:
    """Cut ``texts``, one or more, into units; each text begins as if after the end of another.

    Words stay in Arrow's arrays: as Python objects they would take many times the memory.
    """
    lowered = pc.ascii_trim_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    # The space at the end leaves an empty word there, which stands for the end of the text.
    spaced = pc.if_else(pc.equal(lowered, ""), "", pc.binary_join_element_wise(lowered, "", " "))
    tokens = pc.ascii_split_whitespace(spaced)
    words = tokens.flatten().dictionary_encode()
    is_end = pc.equal(words.dictionary, "")
    word, found = words.indices.to_numpy(), words.dictionary.cast(pa.binary())
    coded = pc.if_else(is_end, END, pc.binary_join_element_wise(found, b"", b" "))
    tails = pc.binary_slice(pc.if_else(is_end, END, found), -TAIL).dictionary_encode()
    starts = pc.binary_slice(coded, 0, START).dictionary_encode()
    tail, start = (x.indices.to_numpy().astype(np.int64) for x in (tails, starts))
    before = np.append(pc.index(is_end, True).as_py(), word[:-1])
    pairs = pa.array(tail[before] * len(starts.dictionary) + start[word]).dictionary_encode()
    tail_of, start_of = np.divmod(pairs.dictionary.to_numpy(), len(starts.dictionary))
    befores = tails.dictionary.take(pa.array(tail_of))
    unit = pa.concat_arrays([
        pc.binary_join_element_wise(b"", coded, b" "),
        pc.binary_join_element_wise(befores, starts.dictionary.take(pa.array(start_of)), b" "),
    ])
    skip = np.append(np.full(len(found), 1 + START), pc.binary_length(befores).to_numpy() + 1)
    first = np.cumsum(np.append(0, pc.list_value_length(tokens).to_numpy()))[:-1]
    return Units(unit, skip, word, pairs.indices.to_numpy() + len(found), first)


def _count_units(docs: DataFrame) -> DataFrame:
    """How often each unit of ``docs`` occurs in all texts (``n_all``) and the learned (``n``)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in in_parts(batches, CUT_AT_ONCE):
            units = units_of(part["text"])
            learned = np.repeat(part["learned"].to_numpy(zero_copy_only=False), np.diff([*units.first, len(units.word)]))
            n, n_all = (
                sum(np.bincount(used[chosen], minlength=len(units.unit)) for used in (units.word, units.start))
                for chosen in (learned, slice(None))
            )
            yield pa.RecordBatch.from_arrays([units.unit, pa.array(units.skip, pa.int32()), pa.array(n), pa.array(n_all)], ["unit", "skip", "n", "n_all"])

    learned = F.coalesce(F.col("learned"), F.lit(False)).alias("learned")
    counted = docs.select("text", learned).mapInArrow(count, "unit binary, skip int, n long, n_all long")
    return counted.groupBy("unit", "skip").agg(F.sum("n").alias("n"), F.sum("n_all").alias("n_all"))


def _codes(ends: np.ndarray, joined: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The sequences of ``length`` bytes that end at ``ends`` of ``joined``, each as one number."""
    codes = np.left_shift(1, 8 * length)
    for back in range(ORDER + 1):
        byte = joined[np.maximum(ends - back, 0)].astype(np.int64) << (8 * back)
        codes += np.where(back < length, byte, 0)
    return codes


def _sequence_costs(sequences: DataFrame) -> DataFrame:
    """The log10 probability (``cost``) of the last byte of each ``sequence`` after the others.

    Sequences are returned as numbers (``code``) with their ``uses``.  ``n`` is how often learned texts hold one.  Sequences are dealt out by the last bytes of their
    context, so all contexts of a byte meet in one task, but for the shortest, which all tasks hold.
    """
    short = sequences.where("n > 0").select(F.explode(F.expr(f"sequence(1, {SHARED + 1})")).alias("k"), "sequence", "n")
    short = short.groupBy(F.expr("substring(sequence, length(sequence) - k + 1, k)").alias("end")).agg(F.sum("n").alias("n")).toArrow()
    shared = ByteTrie(dict(zip(short["end"].to_pylist(), short["n"].to_pylist())))

    def cost(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = chain.from_iterable(zip(b["context_end"], b["sequence"], b["n"], b["uses"]) for b in batches)
        for _, group in groupby(rows, itemgetter(0)):
            _, found, learned, uses = zip(*group)
            counts: dict[bytes, int] = {}
            for sequence, n in zip(found, learned):
                if n:
                    for begin in range(len(sequence) - SHARED - 1):
                        counts[sequence[begin:]] = counts.get(sequence[begin:], 0) + n
            trie = ByteTrie(counts, shared)
            codes = [int.from_bytes(b"\x01" + sequence) for sequence in found]
            yield pd.DataFrame({"code": codes, "uses": uses, "cost": [trie.log10(sequence) for sequence in found]})

    k = SHARED + 1
    end = F.expr(f"substring(sequence, greatest(1, length(sequence) - {k}), least({k}, length(sequence) - 1))")
    dealt = sequences.withColumn("context_end", end).repartition("context_end").sortWithinPartitions("context_end")
    return dealt.mapInPandas(cost, "code long, uses long, cost double")


def _unit_costs(units: DataFrame) -> DataFrame:
    """``units`` with ``cost``, the log10 probability of the bytes that each one codes."""
    begin = f"greatest(1, place - {ORDER})"
    sequences = f"transform(sequence(skip + 1, length(unit)), place -> substring(unit, {begin}, place - {begin} + 1))"
    coded = units.where("length(unit) > skip").select("n", F.explode(F.expr(sequences)).alias("sequence"))
    counted = staged(coded.groupBy("sequence").agg(F.sum("n").alias("n"), F.count("*").alias("uses")), _JOB)
    costs = staged(_sequence_costs(counted), _JOB)
    common = F.col("uses") * MAX_COMMON >= (costs.agg(F.sum("uses")).first()[0] or 0)
    held = costs.where(common).select("code", "cost").toArrow()
    order = np.argsort(held["code"].to_numpy())
    # The first entry stands for no sequence.
    codes, values = (np.append(0, held[c].to_numpy()[order]) for c in ("code", "cost"))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = batch["unit"].to_pylist()
            size = np.fromiter(map(len, found), np.int64, len(found))
            place = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
            ends = np.flatnonzero(place >= np.repeat(batch["skip"].to_numpy(), size))
            unit = np.repeat(np.arange(len(found)), size)[ends]
            code = _codes(ends, np.frombuffer(b"".join(found), np.uint8), np.minimum(place[ends], ORDER) + 1)
            at = np.searchsorted(codes, code, "right") - 1
            known = codes[at] == code
            cost = np.bincount(unit[known], values[at[known]], len(found))
            offsets = np.cumsum([0, *np.bincount(unit[~known], minlength=len(found))])
            others = pa.ListArray.from_arrays(offsets.astype(np.int32), code[~known])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cost, pa.float64()), others], [*batch.schema.names, "cost", "others"])

    schema = "unit binary, skip int, n long, n_all long, id long, cost double, others array<long>"
    begun = staged(units.mapInArrow(add, schema), _JOB)
    more = begun.select("id", F.explode("others").alias("code")).join(costs.where(~common).select("code", F.col("cost").alias("more")), "code")
    more = more.groupBy("id").agg(F.sum("more").alias("more"))
    return begun.drop("others").join(more, "id", "left").withColumn("cost", F.expr("cost + coalesce(more, 0)"))


def score_texts(docs: DataFrame) -> DataFrame:
    """Score each row of ``docs`` (``doc_id``, ``text``, ``learned``) with models of the learned.

    Returns ``doc_id``, ``learned``, ``n_tokens`` (words and the end of the text), ``n_known``
    (those that learned texts hold), ``train_tokens``, ``base_score`` (log10 probability by word
    counts, with half a count added to each word and one for all unknown ones) and ``score`` (that
    of the byte model).  White space and the case of A-Z don't count.  Null and empty texts
    consist of their end alone; rows whose ``learned`` is null are not learned from.

    Bytes are predicted from up to ORDER bytes before them.  The first ones of a word also see the
    end of the word before; the others look back to the start of their own word at most.  So a
    text is a sum over units that recur, and each distinct unit is costed once for the whole
    corpus.  Tasks hold the costs of common units; others are joined with theirs and summed up,
    which spreads well, as none of them is common.
    """
    units = staged(_count_units(docs).withColumn("id", F.monotonically_increasing_id()), _JOB)
    is_word = F.expr("substring(unit, 1, 1) = X'20'")
    total, kinds, tokens = units.where(is_word).agg(F.sum("n"), F.sum((F.col("n") > 0).cast("long")), F.sum("n_all")).first()
    total, kinds, tokens = total or 0, kinds or 0, tokens or 0
    base = F.log10((F.col("n") + 0.5) / (total + 0.5 * (kinds + 1)))
    costs = staged(
        _unit_costs(units).select(
            "unit",
            (F.col("n_all") * MAX_COMMON >= tokens).alias("common"),
            F.when(is_word & (F.col("n") > 0), 1).otherwise(0).alias("known"),
            F.when(is_word, base).otherwise(0.0).alias("base"),
            "cost",
        ),
        _JOB,
    )
    held = costs.where("common").toArrow().combine_chunks()
    common = pa.concat_arrays(held["unit"].chunks) if held.num_rows else pa.array([], pa.binary())
    # Units that are not held add nothing here.
    values = np.vstack([np.column_stack([held[c].to_numpy() for c in ("known", "base", "cost")]), np.zeros(3)])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in in_parts(batches, CUT_AT_ONCE):
            units = units_of(part["text"])
            at = pc.fill_null(pc.index_in(units.unit, value_set=common), -1).to_numpy()
            known, base, cost = (np.add.reduceat(of[units.word] + of[units.start], units.first) for of in values[at].T.copy())
            ends = np.append(units.first, len(units.word))
            used = np.column_stack([units.word, units.start]).ravel()
            rare = at[used] < 0
            offsets = np.append(0, np.cumsum(rare))[2 * ends].astype(np.int32)
            others = pa.ListArray.from_arrays(offsets, units.unit.take(pa.array(used[rare])))
            sums = [np.diff(ends), known.astype(np.int64), base, cost]
            yield pa.RecordBatch.from_arrays([part["doc_id"], part["learned"], *map(pa.array, sums), others], names)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    names = ["doc_id", "learned", "n_tokens", "n_known", "base_score", "score", "others"]
    schema = f"doc_id {id_type}, learned boolean, n_tokens long, n_known long, base_score double, score double, others array<binary>"
    scored = docs.select("doc_id", "learned", "text").mapInArrow(add, schema)
    scored = staged(scored.withColumn("row", F.monotonically_increasing_id()), _JOB)
    more = (
        scored.select("row", F.explode("others").alias("unit"))
        .join(costs.where("not common"), "unit")
        .groupBy("row")
        .agg(*[F.sum(c).alias(c) for c in ("known", "base", "cost")])
    )
    with_more = lambda c, other: (F.col(c) + F.coalesce(other, F.lit(0))).alias(c)
    return scored.drop("others").join(more, "row", "left").select(
        "doc_id",
        "learned",
        "n_tokens",
        with_more("n_known", "known"),
        F.lit(total).cast("long").alias("train_tokens"),
        with_more("base_score", "base"),
        with_more("score", "cost"),
    )
