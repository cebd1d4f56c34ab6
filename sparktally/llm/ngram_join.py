"""Near-duplicate texts: an exact Jaccard join of word n-gram sets through grouped prefixes."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparktally.llm.common import components, in_parts, lower_words, staged

#: N-grams that are ranked by how many texts hold them; all others count as rare.
MAX_RANKED = 1 << 20
#: N-grams that a task gathers before it counts them.
_GATHERED = 1_000_000
#: Characters of texts whose n-grams a task holds together, if no single text has more.
_CHARS_AT_ONCE = 2_000_000
#: Bits in the sketch of a set at least, and for each member in which a linked set may differ: unrelated
#: sets then differ in about twice as many bits as linked ones may.
SKETCH_BITS = 128
BITS_PER_CHANGE = 4.5


@dataclass(frozen=True)
class Similarity:
    """Texts are linked when their sets of ``words``-grams overlap by ``percent`` of their union."""

    words: int = 5
    percent: int = 80

    def prefix(self, n: int) -> int:
        """So many n-grams of a set of ``n``, in a common order, meet those of any linked set."""
        return n - -(-self.percent * n // 100) + 1 if n else 0

    def sizes_fit(self, n: str, m: str) -> Column:
        """Whether sets of ``n`` and ``m`` members can be linked."""
        return 100 * F.least(n, m) >= self.percent * F.greatest(n, m)

    def possible(self, a: str, b: str) -> Column:
        """Whether sets with the sizes and sketches of ``a`` and ``b`` can be linked.

        A bit of a sketch is the parity of the members that fall on it, so two sets differ in as
        many members as their sketches differ in bits, or more.  The longer sketch is folded to
        the length of the shorter.
        """
        x, y, n, m = (F.col(f"{side}.{c}") for c in ("sketch", "n") for side in (a, b))
        words, xor = F.least(F.size(x), F.size(y)), lambda p, q: p.bitwiseXOR(q)
        half = lambda s: F.zip_with(F.slice(s, 1, words), F.slice(s, words + 1, words), xor)
        x, y = (F.when(F.size(s) == words, s).otherwise(half(s)) for s in (x, y))
        differ = F.aggregate(F.zip_with(x, y, lambda p, q: F.bit_count(xor(p, q))), F.lit(0), lambda total, k: total + k)
        return self.sizes_fit(f"{a}.n", f"{b}.n") & (differ * (100 + self.percent) <= (n + m) * (100 - self.percent))


def _sketch(ngrams: np.ndarray, by: Similarity) -> np.ndarray:
    """The parities of ``ngrams`` as 64-bit words; the stricter ``by``, the fewer bits tell sets apart."""
    changes = 2 * len(ngrams) * (100 - by.percent) / (100 + by.percent)
    size = max(SKETCH_BITS, 1 << int(BITS_PER_CHANGE * changes).bit_length())
    slots = (ngrams & np.uint64(size - 1)).astype(np.int64)
    return np.packbits(np.bincount(slots, minlength=size).astype(np.uint8) & 1).view(np.int64)


def _ngrams(text: str | None, size: int) -> np.ndarray:
    """The 64-bit hashes of the ``size``-grams of ``text`` in order.

    A text of fewer words has one, its whole sequence; one without words has none.
    """
    words = lower_words(text)
    if not words:
        return np.empty(0, np.uint64)
    each = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(size, len(each))
    mixed = np.full(len(each) - size + 1, size, np.uint64)
    for i in range(size):
        mixed = (mixed ^ each[i : len(each) - size + 1 + i]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(32)
    return mixed


def shingles(text: str | None, size: int) -> np.ndarray:
    """The sorted hashes of the distinct ``size``-grams of ``text``."""
    return np.unique(_ngrams(text, size))


def _lists(arrays: list[np.ndarray]) -> pa.ListArray:
    """One list of 64-bit numbers for each of ``arrays``."""
    ends = np.cumsum([0, *map(len, arrays)])
    return pa.ListArray.from_arrays(ends.astype(np.int32), np.concatenate(arrays).view(np.int64))


def _common_ngrams(docs: DataFrame, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The commonest n-grams, sorted, and how often each was counted.

    Tasks leave out n-grams that they meet once among a million.  The counts only order the
    n-grams, so a count that is off costs time, never a link.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered, n = [], 0

        def repeated() -> pa.RecordBatch:
            ngram, times = np.unique(np.concatenate(gathered), return_counts=True)
            return pa.RecordBatch.from_pydict({"ngram": ngram[times > 1].view(np.int64), "n": times[times > 1]})

        for part in in_parts(batches, _CHARS_AT_ONCE):
            for text in part["text"].to_pylist():
                gathered.append(_ngrams(text, size))
                n += len(gathered[-1])
                if n > _GATHERED:
                    yield repeated()
                    gathered, n = [], 0
        if gathered:
            yield repeated()

    counts = docs.select("text").mapInArrow(count, "ngram long, n long").groupBy("ngram").agg(F.sum("n").alias("n"))
    top = counts.orderBy(F.desc("n"), "ngram").limit(MAX_RANKED).toArrow()
    ngram, n = top["ngram"].to_numpy().view(np.uint64), top["n"].to_numpy()
    order = np.argsort(ngram)
    return ngram[order], n[order]


def _sketches(docs: DataFrame, by: Similarity) -> DataFrame:
    """Size, identity, sketch and prefix of each text's set, the rarest n-grams first."""
    common, times = _common_ngrams(docs, by.words)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in in_parts(batches, _CHARS_AT_ONCE):
            rows = []
            for text in part["text"].to_pylist():
                ngrams = shingles(text, by.words)
                rank = np.zeros(len(ngrams), np.int64)
                if len(common):
                    at = np.minimum(np.searchsorted(common, ngrams), len(common) - 1)
                    rank = np.where(common[at] == ngrams, times[at], 0)
                prefix = ngrams[np.argsort(rank, kind="stable")[: by.prefix(len(ngrams))]]
                key = lambda x: hashlib.blake2b(x.tobytes(), digest_size=16, salt=len(ngrams).to_bytes(8, "big")).digest()
                rows.append((len(ngrams), int((rank == 0).sum()), key(ngrams), key(prefix), prefix, _sketch(ngrams, by)))
            n, rare, set_key, prefix_key, prefix, sketches = map(list, zip(*rows))
            columns = {"n": n, "rare": rare, "set_key": set_key, "prefix_key": prefix_key, "prefix": _lists(prefix), "sketch": _lists(sketches)}
            yield pa.RecordBatch.from_pydict({"doc_id": part["doc_id"], "text_key": part["text_key"], **columns})

    schema = "doc_id {}, text_key long, n long, rare long, set_key binary, prefix_key binary, prefix array<long>, sketch array<long>"
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    return rows.mapInArrow(sketch, schema.format(docs.schema["doc_id"].dataType.simpleString()))


def _sets(docs: DataFrame, nodes: DataFrame, by: Similarity) -> DataFrame:
    """The n-grams of ``nodes`` (``node``, ``doc_id``, ``text_key``), each read from one text."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in in_parts(batches, _CHARS_AT_ONCE):
            found = [shingles(text, by.words) for text in part["text"].to_pylist()]
            yield pa.RecordBatch.from_pydict({"node": part["node"], "ngrams": _lists(found)})

    source = nodes.select("node", F.col("doc_id").alias("source"), F.col("text_key").alias("source_key"))
    same = F.col("doc_id").eqNullSafe(F.col("source")) & (F.xxhash64("text") == F.col("source_key"))
    # Repeated rows go before their texts are cut, so no n-grams are shuffled for that.
    texts = docs.join(source, same).select("node", "text").dropDuplicates(["node"])
    return texts.mapInArrow(read, "node long, ngrams array<long>")


def _verified(pairs: DataFrame, docs: DataFrame, nodes: DataFrame, by: Similarity) -> DataFrame:
    """The ``pairs`` (``a``, ``b``) of ``nodes`` whose sets are linked, compared in full.

    Only texts in ``pairs`` are read again.  Pairs and wanted nodes are written first, so Spark
    knows their size and shuffles texts and sets only where it has to.
    """
    pairs = staged(pairs, "ngram-join-pairs")
    met = pairs.select("a").unionAll(pairs.select("b")).distinct().toDF("node")
    wanted = staged(nodes.join(met, "node", "left_semi").select("node", "doc_id", "text_key"), "ngram-join-wanted")
    sets = staged(_sets(docs, wanted, by), "ngram-join-sets")
    left = pairs.join(sets.toDF("a", "x"), "a")
    right = sets.toDF("b", "y").join(pairs.select("b").distinct(), "b", "left_semi")
    both = F.size(F.array_intersect("x", "y"))
    union = F.size("x") + F.size("y") - both
    return left.join(right, "b").where(100 * both >= by.percent * union).select("a", "b")


def near_duplicates(docs: DataFrame, by: Similarity = Similarity()) -> DataFrame:
    """Each row of ``docs`` with the texts it is linked with, directly or through others.

    Returns ``doc_id``, ``n_shingles`` (the size of its set) and ``component_id`` (the smallest id
    in reach, its own included).  Null, empty and blank texts have no n-grams and are linked with
    nothing.  Rows without an id take part and get the smallest id that others in reach have.

    Texts with equal sets are one node.  Nodes of equal size and prefix form one group, groups
    meet where their prefixes share an n-gram, and their members are then compared.  In each such
    meeting place all members are first compared with one node, that with the fewest rare n-grams,
    from which copies usually derive.  Members linked with it need no comparison among themselves,
    so large groups of copies cost one comparison a member.  Then all others are compared with
    everyone they aren't yet connected with.  No link is lost, and sketches settle most pairs.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    sketches = staged(_sketches(docs, by), "ngram-join")
    nodes = sketches.where("n > 0").dropDuplicates(["set_key"])
    nodes = staged(nodes.withColumn("node", F.monotonically_increasing_id()), "ngram-join")

    groups = nodes.groupBy("prefix_key").agg(
        F.min("node").alias("group"), F.count("*").alias("size"), F.first("prefix").alias("prefix")
    )
    postings = groups.select("group", F.explode("prefix").alias("place"))
    shared = postings.groupBy("place").count().where("count > 1").select("place")
    meetings = postings.join(shared, "place", "left_semi")
    several = groups.where("size > 1").select("group", F.xxhash64("prefix_key").alias("place"))
    grouped = nodes.join(groups.select("prefix_key", "group"), "prefix_key").select("group", "node", "n", "rare")
    members = staged(meetings.unionByName(several).join(grouped, "group").drop("group"), "ngram-join-members")
    hubs = members.groupBy("place").agg(
        F.min_by(F.struct(F.col("node").alias("hub"), F.col("n").alias("hub_n")), F.struct("rare", "node")).alias("first"),
        F.count("*").alias("size"),
    )
    hubs = hubs.select("place", "first.*", "size")
    sketches_of = nodes.select("node", "n", "sketch")

    with_hub = members.join(hubs, "place").where("node <> hub").where(by.sizes_fit("n", "hub_n"))
    pairs = with_hub.select("node", "hub").distinct().join(sketches_of.alias("l"), "node")
    pairs = pairs.join(sketches_of.alias("r"), F.col("hub") == F.col("r.node")).where(by.possible("l", "r"))
    pairs = pairs.select(F.col("l.node").alias("a"), F.col("r.node").alias("b"))
    found = staged(_verified(pairs, docs, nodes, by), "ngram-join")

    # Nodes with the same ``known`` hub are connected through it.  Two members have met already.
    known = found.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("known"))
    others = members.join(hubs.where("size > 2").select("place", "hub"), "place").where("node <> hub").select("place", "hub", "node")
    others = others.join(known, "node", "left").withColumn("known", F.coalesce("known", "node")).join(sketches_of, "node")
    others = staged(others, "ngram-join-others")
    rest = (
        others.where("known <> hub").alias("l")
        .join(others.alias("r"), "place")
        .where("l.known <> r.known and l.node <> r.node")
        .where(by.possible("l", "r"))
        .select(F.least("l.node", "r.node").alias("a"), F.greatest("l.node", "r.node").alias("b"))
        .distinct()
    )
    links = found.unionAll(_verified(rest, docs, nodes, by))

    roots = components(links)
    rows = sketches.select("doc_id", "n", "set_key").join(nodes.select("set_key", "node"), "set_key", "left")
    rows = rows.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    least = rows.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return rows.join(least, "root", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")
    )
