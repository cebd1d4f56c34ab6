"""Helpers shared by the text operators: words, splits by id, staged tables, connected rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparktally.session import run_dir

#: All that counts as white space in Unicode, for Arrow's patterns.
_SPACE = r"[\s\v\x1c-\x1f\x{85}\p{Z}]"


def lower_words(text: str | None) -> list[bytes]:
    """The words of ``text`` in UTF-8 with A-Z lower-cased; none for null or empty text."""
    return (text or "").encode("utf-8", "surrogatepass").lower().split()


def id_bucket(doc_id: str | Column, n: int) -> Column:
    """A stable bucket 0..n-1 from the checksum of the id's text; null ids get bucket 0."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % n, F.lit(0))


def staged(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once below the shared folder and read back.

    Later steps read the written rows, so they agree on them even when executors are lost, and
    nothing before this point runs twice.
    """
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class PerWord(dict):
    """``compute(word)`` of each distinct word, worked out once and kept up to ``limit`` words."""

    def __init__(self, compute: Callable, limit: int = 200_000) -> None:
        super().__init__()
        self.compute = compute
        self.limit = limit

    def __missing__(self, word):
        if len(self) >= self.limit:
            self.clear()
        value = self[word] = self.compute(word)
        return value


def in_parts(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in parts of at most ``most`` characters of ``text``, or of one longer text."""
    for batch in batches:
        until = np.cumsum(pc.fill_null(pc.utf8_length(pa.array(batch["text"], pa.string())), 0))
        begin = 0
        while begin < len(batch):
            before = until[begin - 1] if begin else 0
            end = max(begin + 1, int(np.searchsorted(until, before + most, "right")))
            yield batch[begin:end]
            begin = end


def common_words(docs: DataFrame, text: str, most: int) -> DataFrame:
    """The ``most`` common words between spaces in ``docs``, as ``word``.

    Spark combines equal words before it shuffles them, so a frequent one costs a row per task.
    """
    words = docs.select(F.explode(F.split(text, " ")).alias("word")).groupBy("word").count()
    return words.orderBy(F.desc("count"), "word").limit(most).select("word")


def ids_by_word(texts: pa.Array, of_words: Callable[[list[str]], list[bytes]], of_texts: Callable[[list[str]], list[bytes]]) -> pa.ListArray:
    """The token ids of whole ``texts``, each distinct word looked up once and joined back by position.

    A space between two signs always starts a new word for byte-level BPE, so ``of_words`` gives the
    ids of each word with the space before it, four bytes each.  ``of_texts`` does so for the start of
    each text, and for all of one in which a space has other white space beside it, as words depend on
    each other there.  Null and empty texts have no ids.
    """
    texts = pc.fill_null(texts, "")
    whole = pc.match_substring_regex(texts, f" {_SPACE}|{_SPACE} ")
    parts = pc.split_pattern(pc.if_else(whole, "", texts), " ")
    starts = parts.offsets.to_numpy() - parts.offsets[0].as_py()
    words = parts.flatten().dictionary_encode()
    firsts = pc.if_else(whole, texts, pc.list_element(parts, 0))
    ids = [*of_words(words.dictionary.to_pylist()), *of_texts(firsts.to_pylist())]
    at = words.indices.to_numpy().astype(np.int64)
    at[starts[:-1]] = np.arange(len(texts)) + len(words.dictionary)
    length = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
    begin = np.cumsum(length) - length
    taken = length[at]
    ends = np.concatenate([[0], np.cumsum(taken)])
    places = np.arange(ends[-1]) + np.repeat(begin[at] - ends[:-1], taken)
    return pa.ListArray.from_arrays(ends[starts].astype(np.int32), np.frombuffer(b"".join(ids), np.int32)[places])


def chosen_by_hash(ids: DataFrame, n: int) -> DataFrame:
    """At most ``n`` rows of ``ids``, those whose ``doc_id`` hashes lowest: a repeatable sample."""
    return ids.orderBy(F.xxhash64("doc_id"), *ids.columns).limit(n)


def components(edges: DataFrame, max_rounds: int = 50) -> DataFrame:
    """Connected components of the undirected ``edges`` (columns ``a`` and ``b``).

    Returns one row per linked node: ``node`` and ``root``, the smallest node it is connected
    with.  Each round points all neighbours of a node at the smallest one among them, first over
    the larger neighbours, then over the smaller; the number of rounds grows with the logarithm
    of the longest chain.  Only minima are aggregated, so a hub with many links stays spread out.
    """
    edges = staged(_downward(edges.where("a <> b")), "components")
    before = None
    for _ in range(max_rounds):
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        larger = _downward(larger)
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a")
        smaller = smaller.select(F.col("b").alias("a"), F.col("m").alias("b")).unionAll(
            least.select("a", F.col("m").alias("b"))
        )
        edges = staged(_downward(smaller.where("a <> b")), "components")
        # When no node has two parents and no parent has one, every edge ends at its root.
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    else:
        raise RuntimeError(f"components did not settle in {max_rounds} rounds")
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionAll(roots)


def _downward(edges: DataFrame) -> DataFrame:
    """Each edge once, from its larger end ``a`` to its smaller end ``b``."""
    return edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
